"""Generate synthetic addresses and syllable-based person names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions.draws import RandomSampler

_NAME_PREFIXES = (
    "Al Bel Car Dor El Fer Gal Her Is Jor Lu Mar Nor Ol Pal Ros Sal Tor Val Zu".split()
)
_NAME_INFIXES = "a ba ce di fe go la li ma mi na ne ra ri sa ta to va ve zo".split()
_GIVEN_NAME_SUFFIXES = "na no lia lio ra ro".split()
_FAMILY_NAME_SUFFIXES = "dez rrez nes les ldo zar".split()
_STREET_TYPES = "Calle Carrera Avenida Diagonal Transversal".split()

_MAX_STREET_NUMBER = 199


def _random_name(sampler: RandomSampler, tag: str, suffixes: Sequence[str]) -> Column:
    return F.concat(
        sampler.choice(f"{tag} opening", _NAME_PREFIXES),
        sampler.choice(f"{tag} middle", _NAME_INFIXES),
        sampler.choice(f"{tag} ending", suffixes),
    )


def random_given_name(sampler: RandomSampler) -> Column:
    """Return a random first name, such as "Belmira"."""
    return _random_name(sampler, "given name", _GIVEN_NAME_SUFFIXES)


def random_family_name(sampler: RandomSampler) -> Column:
    """Return a random last name, such as "Torvedez"."""
    return _random_name(sampler, "family name", _FAMILY_NAME_SUFFIXES)


def random_person_name(sampler: RandomSampler) -> Column:
    """Return a random first and last name, separated by a space."""
    return F.concat_ws(" ", random_given_name(sampler), random_family_name(sampler))


def random_address(sampler: RandomSampler, city_col: str) -> Column:
    """Return a random address, such as "Calle 12 # 34-56", followed by the value of ``city_col``."""
    street_number, block_number, door_number = (
        sampler.integer(tag, 1, _MAX_STREET_NUMBER).cast("string")
        for tag in ("street", "block", "door")
    )
    street_type = sampler.choice("street kind", _STREET_TYPES)
    return F.concat(
        street_type,
        F.lit(" "),
        street_number,
        F.lit(" # "),
        block_number,
        F.lit("-"),
        door_number,
        F.lit(", "),
        city_col,
    )
