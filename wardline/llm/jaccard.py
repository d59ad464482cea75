"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

With shingles globally ordered by ascending frequency, two sufficiently similar sets must share a
shingle in their prefixes. Only the prefixes are joined, and a candidate pair must pass length,
positional and suffix filters before its sets are fetched and compared (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", 2008).

The edge count of a duplicate group is quadratic in its size, but connected components need only a
few of those edges. Identical sets are therefore deduplicated first. Each document is then compared
with one hub per prefix shingle, and finally with that shingle's remaining documents that it is not
yet connected to. This pruning never splits a component.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import ragged, words
from wardline.llm.batches import split_into_slices, add_computed_columns
from wardline.llm.census import CorpusKeyStats, map_with_key_stats
from wardline.llm.filtering import exclude_documents
from wardline.llm.ragged import Ragged
from wardline.operators.components import connected_components
from wardline.operators.skew import salted_join
from wardline.sources.scratch import materialize

SUFFIX_PARTS = 128
FREQUENCY_BITS = 8

_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, linkable boolean, digest binary,"
    " prefix array<long>, parts array<int>, shared binary"
)
_LINKABLE_CONDITION = "linkable AND doc_id IS NOT NULL"
# A posting's `reach` is the size of the largest set it can still match if no earlier shingle is
# shared. Checking it in both directions is the positional filter, which implies the length filter.
_SIZE_FILTER_CONDITION = "size <= other_reach AND other_size <= reach"


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = words.SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    `text` is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of `width` words, or a single shingle if it has fewer words. Shingles are
    compared by hash. Documents match if their Jaccard similarity is at least `threshold`, and
    `component_id` is the smallest `doc_id` in the connected component.

    Null or blank texts never match. Rows with a null id never match and get a null component.
    Rows with the same id share a component. Other columns are ignored, and empty input gives an
    empty result.
    """
    index = _build_index(docs, threshold, width)
    hub_pairs = materialize(_find_hub_pairs(index.postings), "hub-pairs")
    hub_components = connected_components(_verified(hub_pairs, index).select("a", "b"))
    remaining_pairs = _find_cross_component_pairs(index.postings, hub_components).join(
        hub_pairs, ["a", "b"], "left_anti"
    )
    edges = (
        _verified(remaining_pairs, index)
        .select("a", "b")
        .union(index.members)
        .union(hub_components)
    )
    components = connected_components(edges).toDF("doc_id", "root")
    return index.sets.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = words.SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the exact duplicates of each set.

    Matching is defined as in `find_near_duplicate_groups`. Each set is represented by its smallest
    `doc_id`. Pairs have columns `a`, `b` (with `a < b`) and `jaccard`; duplicates have `doc_id` and
    `representative`. The number of pairs can be very large.
    """
    index = _build_index(docs, threshold, width)
    other_postings = index.postings.toDF(
        "shingle", "other", "other_size", "other_reach"
    )
    similar_pairs = _verified(
        _generate_candidate_pairs(index.postings, other_postings, "doc_id < other"),
        index,
    )
    return similar_pairs, index.members.where("doc_id <> representative").distinct()


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = words.SHINGLE_WORDS
) -> DataFrame:
    """Drop rows whose component contains a smaller `doc_id`, preserving all columns."""
    groups = find_near_duplicate_groups(docs, threshold, width)
    return exclude_documents(docs, groups.where("component_id < doc_id"))


@dataclass(frozen=True)
class _PrefixIndex:
    """Materialized shingle sets, representatives of the linkable sets, and their prefix postings."""

    least: Fraction
    sets: DataFrame
    members: DataFrame
    postings: DataFrame


def _build_index(docs: DataFrame, threshold: float, width: int) -> _PrefixIndex:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sets = map_with_key_stats(
        docs.select(F.col("doc_id").cast("long"), "text"),
        "text",
        lambda block: (_compute_shingle_sets(block, width).values, None),
        partial(_order_shingles_by_frequency, least=min_similarity, width=width),
        _SHINGLE_SET_SCHEMA,
    )
    digests = sets.where(_LINKABLE_CONDITION).select("doc_id", "digest")
    min_doc_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    members = salted_join(digests, min_doc_ids, ["digest"], spread_by=["doc_id"]).drop(
        "digest"
    )
    members = materialize(members, "members")
    representatives = members.where("doc_id = representative")
    postings = _build_postings(
        sets.where(_LINKABLE_CONDITION).join(representatives, "doc_id", "left_semi"),
        min_similarity,
    )
    return _PrefixIndex(min_similarity, sets, members, postings)


def _compute_shingle_sets(block: pa.Table, width: int) -> Ragged:
    normalized = (
        words.normalize_ascii(block["text"][row_slice])
        for row_slice in split_into_slices(block["text"])
    )
    return ragged.stack([words.shingle_sets(texts, width) for texts in normalized])


def _order_shingles_by_frequency(
    block: pa.Table, census: CorpusKeyStats, least: Fraction, width: int
) -> pa.Table:
    """Return each document's set size and, if linkable, its shared shingles by ascending frequency.

    Shingles unique to one document would sort first and never match, so they are omitted. The rest
    store their log-scaled document frequency in the leading bits of their hash.
    """
    sets = _compute_shingle_sets(block, width)
    doc_frequency, _ = census.of(sets.values)
    min_overlap = -(-sets.sizes * least.numerator // least.denominator)
    linkable = sets.where(doc_frequency > 1).sizes >= np.maximum(min_overlap, 1)
    keep_mask = (doc_frequency > 1) & np.repeat(linkable, sets.sizes)
    filtered_sets = sets.where(keep_mask)
    log_frequency = (3 * np.log2(doc_frequency[keep_mask])).astype(np.uint64)
    sort_keys = (
        log_frequency << (64 - FREQUENCY_BITS) | filtered_sets.values >> FREQUENCY_BITS
    )
    shared = Ragged(sort_keys.view(np.int64), filtered_sets.bounds).as_sets()

    prefix_sizes = (shared.sizes - min_overlap + 1) * linkable
    prefix = ragged.gather(shared.values, shared.bounds[:-1], prefix_sizes)
    bucket_indices = shared.owners * SUFFIX_PARTS + shared.values % SUFFIX_PARTS
    bucket_counts = np.bincount(
        bucket_indices, minlength=len(block) * SUFFIX_PARTS
    ).reshape(len(block), -1)
    bucket_counts = ragged.from_sizes(
        bucket_counts[linkable].ravel().astype(np.int32), SUFFIX_PARTS * linkable
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sets.sizes,
            "linkable": linkable,
            "digest": sets.where(np.repeat(linkable, sets.sizes)).digests(),
            "prefix": prefix.to_lists(),
            "parts": bucket_counts.to_lists(),
            "shared": shared.to_binary(),
        }
    )


def _build_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Materialize an inverted index with one row per document and prefix shingle."""
    numerator, denominator = least.as_integer_ratio()
    min_overlap_expr = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    max_overlap_expr = f"{min_overlap_expr} + size(prefix) - 1 - position"
    postings = sets.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).selectExpr(
        "shingle",
        "doc_id",
        "size",
        f"({max_overlap_expr}) * {numerator + denominator} DIV {numerator} - size AS reach",
    )
    return materialize(postings, "postings")


def _select_hub_posting(*columns: str) -> Column:
    """Select a shingle's hub: the posting whose document has the lowest share of rarer shingles."""
    return F.max(F.struct(F.col("reach") / F.col("size"), "doc_id", *columns))


def _find_hub_pairs(postings: DataFrame) -> DataFrame:
    hubs = (
        postings.groupBy("shingle")
        .agg(_select_hub_posting("size", "reach").alias("hub"))
        .select("shingle", "hub.doc_id", "hub.size", "hub.reach")
        .toDF("shingle", "other", "other_size", "other_reach")
    )
    return _generate_candidate_pairs(postings, hubs, "doc_id <> other")


def _find_cross_component_pairs(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidate pairs that share a prefix shingle but belong to different components.

    At least one side of such a pair is outside the hub's component, so the join never enumerates
    pairs within that component. Postings whose `reach` is below the shingle's smallest set size
    are pruned.
    """
    labeled_postings = postings.join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    )
    labeled_postings = labeled_postings.withColumn("root", F.coalesce("root", "doc_id"))
    cross_component_shingles = (
        labeled_postings.groupBy("shingle")
        .agg(
            _select_hub_posting("root")["root"].alias("hub"),
            F.min("size").alias("smallest"),
            (F.min("root") < F.max("root")).alias("is_mixed"),
        )
        .where("is_mixed")
    )
    candidate_postings = salted_join(
        labeled_postings,
        cross_component_shingles,
        ["shingle"],
        "inner",
        ["doc_id"],
        counted_in=postings,
    )
    candidate_postings = materialize(
        candidate_postings.where("smallest <= reach"), "unsettled"
    )
    non_hub_postings = (
        candidate_postings.where("root <> hub")
        .select("shingle", "doc_id", "size", "reach", "root")
        .toDF("shingle", "other", "other_size", "other_reach", "other_root")
    )
    return _generate_candidate_pairs(
        candidate_postings, non_hub_postings, "(root = hub OR root < other_root)"
    )


def _generate_candidate_pairs(
    postings: DataFrame, other_postings: DataFrame, condition: str
) -> DataFrame:
    """Join postings on shingle, apply `condition` and the size filter, and deduplicate the pairs."""
    return (
        salted_join(
            postings, other_postings, ["shingle"], "inner", spread_by=["doc_id"]
        )
        .where(f"{condition} AND {_SIZE_FILTER_CONDITION}")
        .selectExpr("least(doc_id, other) AS a", "greatest(doc_id, other) AS b")
        .distinct()
    )


def _verified(pairs: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their `jaccard` similarity.

    The suffix filter buckets each set's non-unique shingles. All sets use the same buckets, so the
    sum of the smaller count in each bucket bounds the overlap without reading the sets. Adaptive
    query execution handles the join skew caused by hubs.
    """
    sets = index.sets.where(_LINKABLE_CONDITION)

    def join_set_columns(df: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            side_df = sets.select("doc_id", *columns).toDF(
                side, *(f"{c}_{side}" for c in columns)
            )
            df = df.join(side_df, side)
        return df

    numerator, denominator = index.least.as_integer_ratio()
    meets_threshold = f"* {numerator + denominator} >= {numerator} * (size_a + size_b)"
    max_overlap_expr = "aggregate(zip_with(parts_a, parts_b, (x, y) -> least(x, y)), 0L, (n, x) -> n + x)"
    filtered_pairs = (
        join_set_columns(pairs, "size", "parts")
        .where(f"{max_overlap_expr} {meets_threshold}")
        .select("a", "b")
    )
    pairs_with_overlap = add_computed_columns(
        join_set_columns(filtered_pairs, "size", "shared"),
        ["shared_a", "shared_b"],
        "overlap long",
        _compute_intersection_sizes,
    )
    jaccard_expr = "overlap / (size_a + size_b - overlap) AS jaccard"
    return pairs_with_overlap.where(f"overlap {meets_threshold}").selectExpr(
        "a", "b", jaccard_expr
    )


def _compute_intersection_sizes(*sides: pa.Array) -> list[list[int]]:
    pairs = zip(*(ragged.from_binary(side, np.int64).rows() for side in sides))
    return [[len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]]
