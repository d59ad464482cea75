"""Consecutive row numbering and exact order statistics without a single-partition sort."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.bitmaps import fits_bitmap, with_keys_from_bitmap
from wardline.session import get_shuffle_partitions
from wardline.sources.scratch import materialize

SAMPLES_PER_TASK = 200
MAX_SAMPLES = 1_000_000
# AQE cannot coalesce ranges, so use more than one per core only if each gets this many rows.
MIN_RANGE_ROWS = 100_000
TOP_K_MAX_ROWS = 10_000

_RANGE = "_range"
_ROW_NUMBER_BITS = 33
_HISTOGRAM_BITS = 12


def with_range_buckets(
    rows: DataFrame, column: str, name: str, buckets_per_task: int = 1
) -> DataFrame:
    """Add the range bucket index of a numeric, non-null `column` as `name`.

    Creates `buckets_per_task` roughly equal-frequency buckets per task, with the task count derived
    from the row count. As in Spark's range partitioning, boundaries come from a bounded sample.
    Unlike Spark's, they are then fixed, so bucket assignment is stable across scans and retries.
    """
    values = rows.select(column)
    row_count = values.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        get_shuffle_partitions(rows.sparkSession),
        max(num_cores, row_count // MIN_RANGE_ROWS),
    )
    num_buckets = max(buckets_per_task * num_tasks, 2)
    sample_size = min(SAMPLES_PER_TASK * num_tasks, MAX_SAMPLES)
    sampled_rows = values.sample(
        sample_size / max(row_count, sample_size), seed=0
    ).collect()
    sample = sorted(float(value) for (value,) in sampled_rows) or [0.0]
    bounds = sorted(
        {sample[len(sample) * i // num_buckets] for i in range(1, num_buckets)}
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=column, outputCol=name
    )
    return bucketizer.transform(rows).withColumn(name, F.col(name).cast("int"))


def with_dense_keys(
    rows: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys from `after` + 1, ordered by columns that form a unique key.

    The first sort column must be numeric and nearly unique. Only that column is scanned to compute
    range boundaries and counts; the full rows are then shuffled once and numbered within ranges.
    The range index is used as the partition ID, since hashing could put several ranges in one task.
    """
    bucketed = with_range_buckets(rows, order_by[0], _RANGE)
    offsets = _compute_range_offsets(bucketed, after)
    local_row_number = F.row_number().over(
        Window.partitionBy(_RANGE).orderBy(*order_by)
    )
    return (
        bucketed.repartitionById(len(offsets), _RANGE)
        .withColumn(name, _lookup_range_offset(offsets) + local_row_number)
        .drop(_RANGE)
    )


def with_dense_keys_by_id(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Assign dense keys to wide, materialized rows, shuffling only the IDs if they fit a bitmap."""
    if not fits_bitmap(rows, column):
        return with_dense_keys(rows, [column], name)
    return with_keys_from_bitmap(
        rows, with_dense_keys(rows.select(column), [column], name), column, name
    )


def with_ranks(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Assign 1-based ranks using any total ordering, such as a count with a text tiebreaker.

    Spark resamples range boundaries on every sort, so sorted rows are materialized before counting.
    """
    sorted_rows = rows.orderBy(*order_by).withColumn(
        name, F.monotonically_increasing_id()
    )
    bucketed = materialize(sorted_rows, "ranks").withColumn(
        _RANGE, F.shiftright(name, _ROW_NUMBER_BITS).cast("int")
    )
    local_row_number = F.col(name) % (1 << _ROW_NUMBER_BITS) + 1
    return bucketed.withColumn(
        name,
        _lookup_range_offset(_compute_range_offsets(bucketed, 0)) + local_row_number,
    ).drop(_RANGE)


def kth_smallest(rows: DataFrame, value: Column, k: int) -> int:
    """Return the exact `k`-th smallest (1-based) of a column of unique bigint values.

    `orderBy().limit(k)` would send k rows from every partition to a single task. Instead, a radix
    select uses 12-bit histograms to narrow the search to a small bin containing the result.
    """
    values = rows.select(value.alias("value"))
    shift = 64
    num_candidates = math.inf
    while num_candidates > TOP_K_MAX_ROWS and shift > 0:
        shift = max(shift - _HISTOGRAM_BITS, 0)
        prefix = F.shiftright("value", shift)
        for bin_prefix, num_candidates in sorted(
            values.groupBy(prefix).count().collect()
        ):
            if k <= num_candidates:
                values = values.where(prefix == bin_prefix)
                break
            k -= num_candidates
        else:
            raise ValueError("k exceeds the number of rows")
    return values.orderBy("value").limit(k).agg(F.max("value")).first()[0]


def _compute_range_offsets(bucketed: DataFrame, start: int) -> list[int]:
    """Return `start` plus the preceding row count for each range. Collects one count per range."""
    counts = dict(bucketed.groupBy(_RANGE).count().collect())
    return list(
        accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0))), initial=start
        )
    )


def _lookup_range_offset(offsets: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE}]")
