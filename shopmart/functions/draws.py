"""Deterministic pseudorandom values for generating sample data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get, lit, pmod, xxhash64

from shopmart.schemas import MONEY


class DeterministicRandom:
    """Pseudorandom columns derived only from a seed, the row key and a per-column salt.

    Unlike `rand`, the values are stable across repartitioning and task retries.
    """

    def __init__(self, seed: int, key: str):
        self._seed = seed
        self._key = key

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        row_hash = xxhash64(lit(f"{self._seed}/{self._key}/{salt}"), col(self._key))
        return pmod(row_hash, lit(high - low + 1)) + low

    def amount(self, salt: str, low: int, high: int) -> Column:
        """Sample an amount uniformly from `low` to `high`, in whole cents."""
        return (self.integer(salt, low * 100, high * 100).cast(MONEY) / 100).cast(MONEY)

    def choice(self, salt: str, values: Sequence[str | Column]) -> Column:
        options = array(*map(lit, values))
        return get(options, self.integer(salt, 0, len(values) - 1).cast("int"))

    def weighted(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample a key in proportion to its weight. Weights must be small integers."""
        return self.choice(
            salt, [value for value, weight in weights.items() for _ in range(weight)]
        )
