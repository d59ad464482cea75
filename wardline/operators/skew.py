"""Skew-resistant joins and per-group operations.

Hot keys are common here: all unidentified walk-ins share one patient id, and a single diagnosis or
input file can account for a third of the rows. Salts are deterministic hashes of column values,
never random numbers, so a retried task sends every row to the same partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.summaries import union_by_name
from wardline.session import get_shuffle_partitions

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
ROWS_PER_SALT = 100
# Salts hash to partitions unevenly, so use several per partition to balance the load.
SALTS_PER_PARTITION = 16
# Any key outside the N most frequent accounts for less than 1/N of the rows.
MAX_SALTED_KEYS = 10_000

_SALT = "_salt"
_SALTS = "_salts"


def repartition_if_underparallelized(
    rows: DataFrame, spread_by: str = "row_id"
) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    A Parquet row group is read by one task regardless of its size. For inputs with few files, this
    therefore counts the non-empty partitions, which does not read any columns.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(rows.inputFiles()) < parallelism / 2:
        return rows
    partition_ids = rows.select(F.spark_partition_id()).distinct().collect()
    return (
        rows.repartition(parallelism, spread_by)
        if len(partition_ids) < parallelism / 2
        else rows
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys compare equal.

    Spark plans the rank filter as a partial `WindowGroupLimit` before the shuffle, so each task
    emits at most one row per key. The hash is the leading sort column because ids share long
    prefixes, which would defeat Spark's eight-byte prefix comparison.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast, first by row count and then by byte size.

    The data is measured directly because compressed file size is not a reliable estimate.
    """
    if df.count() > BROADCAST_MAX_ROWS:
        return False
    [size_bytes] = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return (size_bytes or 0) <= BROADCAST_MAX_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("row_id",),
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join `lookup` if it is small enough, otherwise fall back to a salted join."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, spread_by, counted_in)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("row_id",),
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `rows` to a lookup table of any size that has few rows per key.

    Each hot key is salted in proportion to its row count, and its lookup rows are replicated for
    every salt. All other keys join as usual. `how` must be inner, left, left_semi or left_anti.
    `counted_in` is an optional table for hot key detection that has the same keys as `rows` but is
    cheaper to scan. Its counts affect only the partitioning, never the result.
    """
    hot_keys = _find_hot_keys(rows if counted_in is None else counted_in, keys)
    salted_rows = _assign_salts(rows, hot_keys, keys, spread_by).drop(_SALTS)
    replicated_lookup = _replicate_for_salts(lookup, hot_keys, keys).drop(_SALTS)
    return salted_rows.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def many_to_many_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left-join two tables without duplicate rows, where either may be skewed on `key`.

    Hot keys in `other` are split into salt buckets, and `rows` is replicated for each bucket before
    a salted join. These keys always have a match, so unmatched rows from empty buckets are dropped.
    """
    hot_keys = _find_hot_keys(other.where(F.isnotnull(key)), [key])
    right = _assign_salts(other, hot_keys, [key], other.columns).withColumn(
        "_matched", F.lit(True)
    )
    left, right = (
        df.withColumnsRenamed({_SALT: "_share", _SALTS: "_shares"})
        for df in (_replicate_for_salts(rows, hot_keys, [key]), right.drop(_SALTS))
    )
    return (
        salted_join(left, right, [key, "_share"], spread_by=rows.columns)
        .where("_matched OR _shares IS NULL")
        .drop("_share", "_shares", "_matched")
    )


def tables_with_hot_keys(keys: Mapping[str, DataFrame]) -> set[str]:
    """Return the names of the single-column tables that contribute to a non-null hot join key.

    Joins multiply row counts, so a key is hot if the product of its per-table counts exceeds
    `ROWS_PER_SALT`. With n tables, one contributes if its count exceeds the nth root of that limit.
    """
    tagged_keys = union_by_name(
        df.dropna().select(
            F.lit(name).alias("name"), F.xxhash64(*df.columns).alias("key")
        )
        for name, df in keys.items()
    )
    duplicate_keys = tagged_keys.groupBy("name", "key").count().where("count > 1")
    joined_row_count = F.product("count").over(Window.partitionBy("key"))
    hot_keys = duplicate_keys.withColumn("joined_rows", joined_row_count).where(
        (F.col("joined_rows") > ROWS_PER_SALT)
        & (F.pow("count", len(keys)) > ROWS_PER_SALT)
    )
    return {name for (name,) in hot_keys.select("name").distinct().collect()}


def _max_salts(rows: DataFrame) -> int:
    return SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the top `MAX_SALTED_KEYS` hot keys and their salt counts, with a broadcast hint."""
    return F.broadcast(
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias(_SALTS))
        .where(F.col(_SALTS) > 1)
        .orderBy(F.desc(_SALTS), *keys)
        .limit(MAX_SALTED_KEYS)
        .withColumn(_SALTS, F.least(_SALTS, F.lit(_max_salts(rows))))
    )


def _assign_salts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Assign each row one of its key's salts. Null keys never match, so they can take any salt."""
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    num_salts = F.when(has_null_key, _max_salts(rows)).otherwise(
        F.coalesce(_SALTS, F.lit(1))
    )
    salt = F.pmod(F.xxhash64(*spread_by), num_salts)
    return rows.join(hot_keys, list(keys), "left").withColumn(_SALT, salt)


def _replicate_for_salts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once for every salt of its key."""
    salts = F.sequence(F.lit(0), F.coalesce(_SALTS, F.lit(1)) - 1)
    return rows.join(hot_keys, list(keys), "left").withColumn(_SALT, F.explode(salts))
