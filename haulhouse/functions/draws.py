"""Deterministic random sampling that is reproducible on any cluster.

``rand(seed)`` depends on partitioning, so its values can change when a lost task is retried.
This module instead hashes the seed, a tag naming the sample's purpose, and the row's key columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName, as_column, item_at

# Number of hash bits a double can represent exactly, even after adding 0.5.
_FRACTION_BITS = 52


class RandomSampler:
    """Generates random values for rows identified by ``key_columns``. Samples with different tags are independent."""

    def __init__(self, seed: int, *key_columns: ColumnOrName) -> None:
        self._seed = seed
        self._identity = [as_column(column) for column in key_columns]

    def unit(self, tag: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        return (
            F.shiftrightunsigned(self._hash(tag), 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS

    def uniform(self, tag: str, low: float, high: float) -> Column:
        """Sample a double uniformly between ``low`` and ``high``."""
        return self.unit(tag) * (high - low) + low

    def exponential(self, tag: str) -> Column:
        """Sample a positive double from an exponential distribution with mean 1."""
        return -F.ln(self.unit(tag))

    def chance(self, tag: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.unit(tag) < probability

    def integer(self, tag: str, low: int | Column, high: int | Column) -> Column:
        """Sample a bigint from ``low`` to ``high``, inclusive."""
        return F.pmod(self._hash(tag), F.lit(high - low + 1)) + low

    def choice(self, tag: str, values: Sequence[object]) -> Column:
        """Sample uniformly from ``values``."""
        return item_at(values, F.pmod(self._hash(tag), len(values)))

    def weighted_choice(self, tag: str, weights: Mapping[object, int]) -> Column:
        """Sample a key with probability proportional to its weight. Weights must be small integers."""
        return self.choice(
            tag, [value for value, weight in weights.items() for _ in range(weight)]
        )

    def _hash(self, tag: str) -> Column:
        # The inner hash is a constant, so it is computed once per query and not per row.
        return F.xxhash64(F.xxhash64(F.lit(f"{self._seed}:{tag}")), *self._identity)
