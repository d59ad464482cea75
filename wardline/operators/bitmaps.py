"""Encode sets of bigint ids as bitmaps that can be broadcast to avoid shuffling wide rows.

A bitmap is a table with one 64-bit word for each block of 64 consecutive values containing an id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.scratch import materialize

# Enough for 256 million contiguous ids.
BROADCAST_MAX_WORDS = 4_000_000

_WORD = "_word"
_BITS = "_bits"


def fits_bitmap(df: DataFrame, id_column: str) -> bool:
    """Check that `df` is non-empty, with unique, non-null ids whose bitmap fits in a broadcast."""
    word_count, id_count, row_count = (
        _build_bitmap(df, id_column, F.count("*").alias("_rows"))
        .selectExpr("count(*)", f"sum(bit_count({_BITS}))", "sum(_rows)")
        .first()
    )
    return 0 < word_count <= BROADCAST_MAX_WORDS and id_count == row_count


def bitmap_semi_join(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of `df` whose id appears in `ids_df`."""
    return _matched(df, _build_bitmap(ids_df, id_column), id_column).drop(_BITS)


def with_keys_from_bitmap(
    df: DataFrame, keys_df: DataFrame, id_column: str, name: str
) -> DataFrame:
    """Add the key column `name` from `keys_df`, whose keys must be consecutive in id order.

    Each word stores only its first key; an id's offset from it is the count of lower set bits.
    """
    bitmap = _build_bitmap(keys_df, id_column, F.min(name).alias(name))
    offset = F.expr(f"bit_count({_BITS} & ~shiftleft(-1L, int({id_column} & 63)))")
    return (
        _matched(df, bitmap, id_column)
        .withColumn(name, F.col(name) + offset)
        .drop(_BITS)
    )


def _word(id_column: str) -> Column:
    return F.shiftright(id_column, 6).alias(_WORD)


def _bit_mask(id_column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({id_column} & 63))")


def _build_bitmap(df: DataFrame, id_column: str, *extra_aggs: Column) -> DataFrame:
    return df.groupBy(_word(id_column)).agg(
        F.bit_or(_bit_mask(id_column)).alias(_BITS), *extra_aggs
    )


def _matched(df: DataFrame, bitmap: DataFrame, id_column: str) -> DataFrame:
    """Return rows whose bit is set. The bitmap is materialized first to avoid a broadcast timeout."""
    broadcast_bitmap = F.broadcast(materialize(bitmap, "bitmap"))
    joined_df = (
        df.select("*", _word(id_column)).join(broadcast_bitmap, _WORD).drop(_WORD)
    )
    return joined_df.where(F.col(_BITS).bitwiseAND(_bit_mask(id_column)) != 0)
