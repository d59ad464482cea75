"""Compute corpus-wide counts of hashed keys and make them available to each block of the corpus.

A corpus has about one key, such as a shingle, per word, and most occur once. With one row per key,
the aggregation would shuffle several times the size of the text, as would joining the counts back.
Instead, each block pre-aggregates its keys, so a hot key found in a third of the documents costs
one entry per block. A block sends one packed row to each hash bucket, at four bytes per key, and
only repeated keys are returned. More buckets mean fewer keys per row; from about a terabyte up,
each row holds a single key and the cost per key matches a plain aggregation.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wardline.llm import ragged
from wardline.llm.ragged import Ragged
from wardline.session import settings, get_shuffle_partitions
from wardline.sources.scratch import materialize

BLOCK_BYTES = 1 << 22
BLOCKS_PER_BUCKET = 2
ROW_OVERHEAD_BYTES = 64

_PACKED_SCHEMA = "block int, bucket int, keys binary, counts binary, tags binary"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_UINT32_MAX = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class CorpusKeyStats:
    """Corpus-wide counts and tags for the keys of one block.

    Keys are identified by their bucket plus 32 more bits, so about one in a thousand collides
    with another key. Counts are never underestimated and are consistent across blocks.
    """

    dropped_bits: int
    repeated: pd.Index
    counts: np.ndarray
    tags: np.ndarray

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count and, if the count is above one, its minimum tag."""
        indices = self.repeated.get_indexer(keys >> self.dropped_bits)
        return self.counts[indices], self.tags[indices]


def map_with_key_stats(
    df: DataFrame,
    content: str,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    map_block: Callable[[pa.Table, CorpusKeyStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Process `df` in two passes, in blocks of about `BLOCK_BYTES` of the `content` column.

    Rows are assigned to blocks by hashing all columns, so duplicate texts are spread by their ids.
    `extract_keys` returns a block's well-mixed 64-bit keys and, optionally, a 32-bit tag for each.
    `map_block` then receives the block and the corpus-wide stats for those keys, and returns rows
    matching `schema`. The result is materialized and its shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    row_count, content_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(content))
    ).first()
    min_blocks = math.ceil(
        ((content_bytes or 0) + ROW_OVERHEAD_BYTES * row_count) / BLOCK_BYTES
    )
    block_count = max(min_blocks, spark.sparkContext.defaultParallelism)
    bucket_bits = ((block_count - 1) // BLOCKS_PER_BUCKET).bit_length()
    dropped_bits = 32 - bucket_bits

    def aggregate_block(block: pa.Table) -> pa.Table:
        keys, tags = extract_keys(block)
        distinct_keys, counts = np.unique(keys >> dropped_bits, return_counts=True)
        min_tags = np.full(len(distinct_keys), _UINT32_MAX, np.uint32)
        if tags is not None:
            np.minimum.at(
                min_tags,
                ragged.lookup_indices(keys >> dropped_bits, distinct_keys),
                tags,
            )
        bucket_groups = ragged.from_start_mask(
            distinct_keys >> 32, ragged.run_start_mask(distinct_keys >> 32)
        )
        buckets = bucket_groups.reduce(np.maximum).astype(np.int32)
        block_ids = np.full(len(buckets), block["block"][0].as_py(), np.int32)
        return _pack_key_stats(
            block_ids, buckets, bucket_groups.bounds, distinct_keys, counts, min_tags
        )

    def apply_stats(block: pa.Table, packed_stats: pa.Table) -> pa.Table:
        keys, counts, tags = _unpack_key_stats(packed_stats)
        buckets = np.repeat(
            packed_stats["bucket"].to_numpy().astype(np.uint64), keys.sizes
        )
        repeated_keys = pd.Index(buckets << 32 | keys.values)
        # Missing keys get index -1, which resolves to the default entry appended here.
        counts = np.append(counts.values, 1)
        tags = np.append(tags.values, 0)
        return map_block(
            block, CorpusKeyStats(dropped_bits, repeated_keys, counts, tags)
        )

    block_id = F.pmod(F.xxhash64(*df.columns), F.lit(block_count)).cast("int")
    blocks = _group_round_robin(df.withColumn("block", block_id), "block")
    stats_df = _group_round_robin(
        blocks.applyInArrow(aggregate_block, _PACKED_SCHEMA), "bucket"
    ).applyInArrow(_aggregate_bucket, _PACKED_SCHEMA)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        result_df = blocks.cogroup(_group_round_robin(stats_df, "block")).applyInArrow(
            apply_stats, schema
        )
        return materialize(result_df, "census")


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Assign groups to partitions round-robin. Hash partitioning so few groups would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col).groupBy(
        id_col
    )


def _aggregate_bucket(partial_stats: pa.Table) -> pa.Table:
    """Merge one bucket's partial aggregates and return the stats of each block's repeated keys."""
    keys, counts, tags = _unpack_key_stats(partial_stats)
    codes, distinct_keys = pd.factorize(keys.values)
    totals = np.minimum(np.bincount(codes, counts.values), _UINT32_MAX)
    repeated_codes = Ragged(codes, keys.bounds).where(is_repeated := totals[codes] > 1)
    min_tags = np.full(len(distinct_keys), _UINT32_MAX, np.uint32)
    np.minimum.at(min_tags, repeated_codes.values, tags.values[is_repeated])
    fields = (
        field[repeated_codes.values] for field in (distinct_keys, totals, min_tags)
    )
    return _pack_key_stats(
        partial_stats["block"], partial_stats["bucket"], repeated_codes.bounds, *fields
    )


def _pack_key_stats(block, bucket, bounds: np.ndarray, *fields: np.ndarray) -> pa.Table:
    packed = (Ragged(field.astype(np.uint32), bounds).to_binary() for field in fields)
    table = pa.table(
        [block, bucket, *packed], ["block", "bucket", "keys", "counts", "tags"]
    )
    return table.filter(np.diff(bounds) > 0)


def _unpack_key_stats(table: pa.Table) -> list[Ragged]:
    return [
        ragged.from_binary(table[field], np.uint32)
        for field in ("keys", "counts", "tags")
    ]
