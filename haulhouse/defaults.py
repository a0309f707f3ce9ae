"""Default values for job parameters."""

from datetime import date

# As-of date for loads and reports. Fixed rather than read from the system clock, so runs are reproducible.
AS_OF = date(2026, 1, 1)

# The city at the center of the route network.
HUB = "Brevoloquí"

SEED = 42
