"""Find benchmark items inside documents by MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so their signatures would not
match. The relevant metric is containment: the fraction of the item's shingles found in the document.
An item's lowest hashes are a random sample of its shingles, so the fraction of them in a document
estimates containment (Broder, "On the resemblance and containment of documents", 1997).

Items are partitioned by size, and each partition has its own sketch length and minimum hit count,
derived from its size bounds so that no item at the threshold can be missed. A document is only
matched against partitions it is large enough for, and candidates are verified on full shingle sets.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import words
from wardline.llm.batches import add_computed_columns
from wardline.llm.filtering import exclude_documents
from wardline.llm.ragged import Ragged
from wardline.operators.skew import lookup_join
from wardline.sources.scratch import materialize

# The largest size in a partition is at most this many times its smallest.
PARTITION_RATIO = 1.5
MIN_SKETCH_HITS = 3
FILTER_BITS_PER_HASH = 256
MAX_FILTER_BITS = 1 << 28

_PROBE_SHIFTS = (0, 12, 24)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    width: int = words.SHINGLE_WORDS,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for pairs with containment >= `threshold`.

    The `text` of both inputs is split into shingles of `width` words, compared by hash, ignoring
    case and punctuation. A shorter item matches only if it is the whole document. Null texts,
    texts without words and rows with a null `doc_id` never match. Duplicate rows or ids yield each
    pair once, with its maximum containment. Other columns are ignored; empty input yields no pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    def min_overlap(size: Column) -> Column:
        return F.ceil(size * numerator / denominator)

    shingles_df = add_computed_columns(
        items.select("item_id", "text", F.xxhash64("text").alias("item")),
        ["text"],
        "item_shingles array<long>",
        lambda texts: [_compute_shingle_hashes(texts, width).to_lists()],
    )
    item_size = F.size("item_shingles").cast("long")
    partition = F.floor(F.log(PARTITION_RATIO, item_size))
    min_size = F.floor(F.pow(F.lit(PARTITION_RATIO), partition))
    max_size = F.ceil(F.pow(F.lit(PARTITION_RATIO), partition + 1))
    min_hits = F.least(min_overlap(min_size), F.lit(MIN_SKETCH_HITS))
    sketch_length = (max_size - min_overlap(max_size) + min_hits).cast("int")
    sketches_df = shingles_df.where(item_size > 0).select(
        "item_id",
        "item",
        "item_shingles",
        F.slice("item_shingles", 1, sketch_length).alias("sketch"),
        min_hits.alias("votes_needed"),
        min_overlap(min_size).alias("size_needed"),
    )
    sketches_df = materialize(sketches_df, "benchmark")
    index_df = sketches_df.select(
        F.explode("sketch").alias("hash"), "item", "votes_needed", "size_needed"
    )

    candidate_docs_df = _filter_candidate_docs(
        docs, _build_bloom_filter(index_df), width
    )
    probes_df = candidate_docs_df.select(
        "doc_id", "size", F.explode("hits").alias("hash")
    )
    candidate_pairs_df = (
        lookup_join(probes_df, index_df, ["hash"], "inner", spread_by=["doc_id"])
        .where("size >= size_needed")
        .groupBy("doc_id", "item", "votes_needed")
        .count()
        .where("count >= votes_needed")
    )
    item_shingles_df = sketches_df.select("item", "item_id", "item_shingles")
    return (
        lookup_join(
            candidate_pairs_df,
            item_shingles_df,
            ["item"],
            "inner",
            spread_by=["doc_id"],
        )
        .join(candidate_docs_df.select("doc_id", "shingles"), "doc_id")
        .withColumn("held", F.size(F.array_intersect("shingles", "item_shingles")))
        .where(F.col("held") >= min_overlap(item_size))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("held") / item_size).alias("containment"))
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    width: int = words.SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents in which `find_leaks` finds a benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, items, threshold, width))


def _compute_shingle_hashes(texts: pa.Array, width: int) -> Ragged:
    shingles = words.shingle_sets(words.normalize_unicode(texts), width)
    return Ragged(shingles.values.view(np.int64), shingles.bounds)


def _build_bloom_filter(index_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of sketch hashes. The `MAX_FILTER_BITS` cap only adds false positives."""
    target_bits = min(FILTER_BITS_PER_HASH * max(index_df.count(), 1), MAX_FILTER_BITS)
    num_bits = 1 << math.ceil(math.log2(target_bits))
    bit_positions = F.array(
        *(F.shiftright("hash", n).bitwiseAND(num_bits - 1) for n in _PROBE_SHIFTS)
    )
    nonzero_words = (
        index_df.select(F.explode(bit_positions).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _filter_candidate_docs(docs: DataFrame, bloom: np.ndarray, width: int) -> DataFrame:
    """Return documents with Bloom filter `hits` and their shingles, pruning the rest at scan time."""

    def probe(texts: pa.Array) -> list:
        shingles = _compute_shingle_hashes(texts, width)
        hits = shingles
        for shift in _PROBE_SHIFTS:
            bit = hits.values >> shift & (64 * len(bloom) - 1)
            hits = hits.where(bloom[bit >> 6] >> (bit & 63) & 1)
        candidate_shingles = shingles.where(np.repeat(hits.sizes > 0, shingles.sizes))
        return [shingles.sizes, hits.to_lists(), candidate_shingles.to_lists()]

    valid_df = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    output_schema = "size long, hits array<long>, shingles array<long>"
    probed_df = add_computed_columns(valid_df, ["text"], output_schema, probe)
    return materialize(probed_df.where("size(hits) > 0").drop("text"), "suspects")
