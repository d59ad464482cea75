"""Sharding with jump consistent hashing, using only built-in Spark functions.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Going from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard (Lamping
and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.batches import make_temp_column_name
from wardline.session import get_shuffle_partitions

MAX_SHARDS = 1 << 20
RANGES_PER_PARTITION = 16
# A key needs about ln(num_shards) jumps. The odds of any 64-bit key exceeding this are negligible.
MAX_JUMPS = 96
# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

_LOW_32_BITS_MASK = 0xFFFFFFFF


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based bucket of a bigint `key`, interpreted as unsigned."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")

    def make_state(high: Column, low: Column, bucket: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "bucket": bucket, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        jump_factor = F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)
        next_state = make_state(
            high, low, state["target"], F.floor((state["target"] + 1) * jump_factor)
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    initial_state = make_state(
        F.shiftrightunsigned(key, 32),
        key.bitwiseAND(_LOW_32_BITS_MASK),
        F.lit(0),
        F.lit(0),
    )
    steps = F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS)))
    return F.aggregate(steps, initial_state, jump)["bucket"].cast("int")


def compute_shard_id(key: Column | str, num_shards: int) -> Column:
    """Return the shard id for any key, hashed as a string so widening its type moves no rows."""
    return jump_hash(F.xxhash64(_cast_to_string(key)), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str | None = None
) -> DataFrame:
    """Add or replace `shard` and `slot`, a row's contiguous zero-based index within its shard.

    Slots are ordered by a second hash of `row_id` (default: `key`), so the order within a shard is
    pseudorandom but reproducible on any cluster. Pass `row_id` when many rows share a key, such as
    a source. All rows are kept. Rows with the same key, including null, share a shard, and ties get
    consecutive slots. Empty input produces empty output.

    To avoid numbering a whole shard in one task, shards are split into ranges of the second hash.
    A key-only scan counts each range, and a slot is the row's index in its range plus the range's
    offset. There are at most 2 * `MAX_SHARDS` ranges, which bounds the broadcast size.
    """
    target_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SHARDS
    )
    range_col = make_temp_column_name("range")
    offset_col = make_temp_column_name("before")
    row_id = row_id or key
    sort_hash = F.xxhash64(_cast_to_string(row_id), F.lit("slot"))
    sharded = df.drop("slot").withColumn("shard", compute_shard_id(key, num_shards))
    range_bits = max((target_ranges // num_shards).bit_length(), 1)
    with_ranges = sharded.withColumn(
        range_col, F.shiftright(sort_hash, 64 - range_bits)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    )
    offsets = (
        with_ranges.groupBy("shard", range_col)
        .count()
        .select(
            "shard", range_col, (cumulative_count - F.col("count")).alias(offset_col)
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(sort_hash, row_id)
    )
    return (
        with_ranges.join(F.broadcast(offsets), ["shard", range_col], "left")
        .withColumn("slot", F.col(offset_col) + row_number - 1)
        .drop(range_col, offset_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by several tasks. Reading its files in name order preserves slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _cast_to_string(key: Column | str) -> Column:
    return (F.col(key) if isinstance(key, str) else key).cast("string")


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute `key * LCG_MULTIPLIER + 1` mod 2^64 on 32-bit halves, as Spark raises on overflow.

    The multiplier's low half is treated as signed, which keeps each product within 63 bits.
    """
    multiplier_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_LOW_32_BITS_MASK)
    carry = F.shiftright(product, 32)
    return (cross_terms + carry).bitwiseAND(_LOW_32_BITS_MASK), product.bitwiseAND(
        _LOW_32_BITS_MASK
    )
