"""Seeded random values that are deterministic regardless of partitioning or task retries.

Each value is a hash of the seed, a salt and the row id. Different salts produce independent values
for the same row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    char,
    concat,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

DOUBLE_BITS = 53


def letter(index: Column) -> Column:
    """Return the lowercase ASCII letter for an index from 0 to 25."""
    return char(index + ord("a"))


@dataclass(frozen=True)
class SeededRandom:
    """Deterministic random column generator keyed by ``seed`` and the ``row_id`` column."""

    seed: int
    row_id: str

    def bits(self, salt: str) -> Column:
        """Return a uniform signed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}:{salt}"), self.row_id)

    def uniform(self, salt: str) -> Column:
        """Return a uniform double in [0, 1)."""
        return shiftrightunsigned(self.bits(salt), 64 - DOUBLE_BITS) / float(
            2**DOUBLE_BITS
        )

    def below(self, n: int, salt: str) -> Column:
        """Return a uniform integer from 0 to ``n - 1``."""
        return pmod(self.bits(salt), lit(n))

    def choice(self, options: Sequence[Column], salt: str) -> Column:
        """Select one of ``options`` uniformly at random."""
        return get(array(*options), self.below(len(options), salt).cast("int"))

    def beta(self, a: int, b: int, salt: str) -> Column:
        """Sample from Beta(a, b) by taking the a-th smallest of ``a + b - 1`` uniform samples."""
        samples = [self.uniform(f"{salt}:{index}") for index in range(a + b - 1)]
        return get(sort_array(array(*samples)), a - 1)

    def code(self, length: int, salt: str) -> Column:
        """Return a string of independently sampled lowercase ASCII letters."""
        letter_indices = [
            self.below(len(ascii_lowercase), f"{salt}:{position}")
            for position in range(length)
        ]
        return concat(*map(letter, letter_indices))
