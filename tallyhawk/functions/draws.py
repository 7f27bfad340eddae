"""Deterministic random values generated by hashing a seed, a row key and a salt.

Unlike `rand()`, they do not depend on partitioning or row order, so task retries produce the same values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class SeededRandom:
    """Generate an independent random value per row and salt. The key columns must uniquely identify each row."""

    seed: int
    key: Sequence[str] = ("invoice_id",)

    def bits(self, salt: str) -> Column:
        """Return 64 random bits, usable as a sort key for random ordering."""
        return xxhash64(lit(f"{self.seed}/{salt}"), *self.key)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in `[low, high)`."""
        return (
            shiftrightunsigned(self.bits(salt), 64 - _DOUBLE_BITS)
            * ((high - low) / 2**_DOUBLE_BITS)
            + low
        )

    def index(self, salt: str, count: int) -> Column:
        """Return a random bigint from 0 to `count - 1`, inclusive."""
        return pmod(self.bits(salt), lit(count))

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from `low` to `high`, inclusive."""
        return (self.index(salt, high - low + 1) + low).cast("int")

    def choice(self, salt: str, options: Sequence[Any]) -> Column:
        """Return a random element from a small sequence of literals."""
        return get(lit(list(options)), self.integer(salt, 0, len(options) - 1))
