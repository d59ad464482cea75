"""Deterministic, hash-based random values.

`rand(seed)` depends on partitioning, so it changes with the file layout and can change when a lost
task is recomputed. These expressions hash the seed, a set of labels and the row ID instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


@dataclass(frozen=True, eq=False)
class Draw:
    """Generates one random value per `row_id`, independently for each `purpose`."""

    seed: int
    purpose: tuple[Column | str, ...] = ()

    def about(self, *labels: Column | str) -> "Draw":
        """Derive an independent generator keyed by extra labels or columns, e.g. an array index."""
        return Draw(self.seed, self.purpose + labels)

    def bits(self) -> Column:
        """Return a random bigint, unique per `row_id` as xxHash64 is bijective on a 64-bit input."""
        labels = (F.lit(label) for label in (str(self.seed), *self.purpose))
        return F.xxhash64(F.xxhash64(*labels), F.expr("CAST(row_id AS BIGINT)"))

    def uniform(self) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return F.shiftrightunsigned(self.bits(), 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def happens(self, probability: float) -> Column:
        return self.uniform() < probability

    def below(self, upper_bound: Column | int) -> Column:
        """Return a uniformly distributed int in [0, `upper_bound`)."""
        return F.floor(self.uniform() * upper_bound).cast("int")

    def choice(self, values: Sequence[str | float]) -> Column:
        return F.get(F.lit(list(values)), self.below(len(values)))
