"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish, Ooi, Tan, Yu and
Zhang, "iDistance", 2005). By the triangle inequality, a vector at distance r from a pivot is at
least |d - r| from a query at distance d. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this gives an
upper bound on the scores in an annulus, or in a pivot's entire cluster.

A query first searches one cell of its nearest pivot to get a lower bound on its k-th score. It then
probes only the pivots whose upper bound reaches that threshold, scanning annuli in descending order
of upper bound until the rest can be pruned. Vectors are hash-partitioned by id into cells, and
queries into lanes, so task size stays bounded even if a third of the vectors are identical.
Unclustered data gives loose bounds and degrades to a brute-force search.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from wardline.llm import ragged
from wardline.llm.batches import add_computed_columns
from wardline.operators.skew import lookup_join
from wardline.sources.scratch import materialize

CELL_VECTORS = 1 << 14
LANE_QUERIES = 1 << 13
ANNULUS_VECTORS = 256
MAX_PIVOTS = 1024
KMEANS_ITERATIONS = 5
MAX_SQUARED_NORM = 2.0**62

_NO_LOWER_BOUND = np.iinfo(np.int64).min + 1
# Bounds are widened by this fraction of the squared norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VectorIndex:
    """The materialized index `entries`, with each pivot's cell count and pruning statistics."""

    entries: DataFrame
    pivots: np.ndarray
    cells: list[int]
    inner_radii: np.ndarray
    outer_radii: np.ndarray
    squared_lengths: np.ndarray


def build_index(
    vectors: DataFrame, vectors_per_pivot: int = 1024, sample_size: int = 16_384
) -> VectorIndex:
    """Build an index from the valid rows of `vec_id` and `vector`, an array of integers.

    The pivots are the k-means centroids of at most `sample_size` rows. A row is invalid if its id,
    its vector or a component is null, or if its norm is so large that scores would overflow a bigint.
    """
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    row_count = max(vectors.count(), 1)
    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(row_count))
    sample = (
        valid_df.where(sample_key < sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    num_pivots = min(math.ceil(row_count / vectors_per_pivot), MAX_PIVOTS)
    pivots = _kmeans(_to_matrix(sample["vector"]).astype(float), num_pivots)
    entries = materialize(_with_nearest_pivot(valid_df, pivots), "vector-index")

    pivot_stats = np.zeros((len(pivots), 4))
    stats_df = entries.groupBy("pivot").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max("squared_length")
    )
    for pivot, *stats in stats_df.collect():
        pivot_stats[pivot] = stats
    sizes, *bound_stats = pivot_stats.T
    return VectorIndex(
        entries,
        pivots,
        [max(math.ceil(n / CELL_VECTORS), 1) for n in sizes],
        *bound_stats,
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, skip_own_id: bool = False
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id`, `score`.

    `queries` must have `query_id` and `vector`; invalid rows are dropped and other columns are
    ignored. Ties go to the smaller `vec_id`, shorter vectors are zero-padded, and a query with fewer
    than `k` candidates returns all of them. Duplicate index rows are returned once per occurrence.
    Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    query_df = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_cells = F.lit(index.cells)[F.col("pivot")]
    query_df = _with_nearest_pivot(query_df, index.pivots).withColumn(
        "cell", _share("query_id", num_cells)
    )
    query_df = materialize(
        query_df.select("query_id", "vector", "pivot", "cell"), "vector-queries"
    )
    entries = index.entries.withColumn("cell", _share("vec_id", num_cells))
    pivots = index.pivots

    def find_top_k(probes: DataFrame) -> DataFrame:
        matches = _cogroup_by_cell(probes, entries).applyInArrow(
            lambda lane, cell: _search_cell(lane, cell, pivots, k, skip_own_id),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return matches.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )

    initial_matches = find_top_k(query_df.withColumn("floor", F.lit(None).cast("long")))
    lower_bounds = initial_matches.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    candidates = add_computed_columns(
        query_df.join(materialize(lower_bounds, "vector-floors"), "query_id", "left"),
        ["vector", "floor"],
        "pivots array<int>",
        partial(_find_candidate_pivots, pivots, _get_cell_bounds(index)),
    )
    probes = candidates.select(
        "query_id", "vector", "floor", F.explode("pivots").alias("pivot")
    )
    matches = find_top_k(
        probes.withColumn("cell", F.explode(F.sequence(F.lit(0), num_cells - 1)))
    )
    return matches.select("query_id", "rank", "vec_id", "score")


def score_bounds(
    queries: np.ndarray,
    pivots: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    squared_lengths: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score for each query and each annulus around one of `pivots`."""
    query_sq_norms = _squared_lengths(queries)[:, None]
    distances = _distances(queries, pivots)
    gaps = np.maximum(np.maximum(inner_radii - distances, distances - outer_radii), 0)
    distance_bound = (query_sq_norms + squared_lengths - gaps**2) / 2
    direction_bound = (
        _dot_products(queries, pivots) + np.sqrt(query_sq_norms) * outer_radii
    )
    tolerance = _BOUND_TOLERANCE * (
        query_sq_norms + squared_lengths + _squared_lengths(pivots)
    )
    return np.minimum(distance_bound, direction_bound) + tolerance


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    typed_df = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.where(
        F.col(id_column).isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )


def _share(id_column: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(id_column), num_buckets).cast("int")


def _cogroup_by_cell(probes: DataFrame, entries: DataFrame) -> PandasCogroupedOps:
    """Cogroup each cell with each lane of queries probing it. Unprobed cells are not shuffled."""
    cell_keys = ["pivot", "cell"]
    lane_counts = probes.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / LANE_QUERIES).alias("lanes")
    )
    lane_counts = materialize(lane_counts, "vector-lanes")
    query_side = lookup_join(probes, lane_counts, cell_keys, "inner", ["query_id"])
    index_side = lookup_join(entries, lane_counts, cell_keys, "inner", ["vec_id"])
    query_side = query_side.withColumn(
        "lane", F.pmod(F.hash("query_id"), F.col("lanes"))
    )
    index_side = index_side.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    query_side, index_side = (
        side.drop("lanes").groupBy(*cell_keys, "lane")
        for side in (query_side, index_side)
    )
    return query_side.cogroup(index_side)


def _get_cell_bounds(index: VectorIndex) -> list[np.ndarray]:
    return [index.inner_radii, index.outer_radii, index.squared_lengths]


def _with_nearest_pivot(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_pivots(list_array: pa.Array) -> list[np.ndarray]:
        vectors = _to_matrix(list_array)
        distances = _distances(vectors, pivots)
        return [
            distances.argmin(axis=1),
            distances.min(axis=1),
            _squared_lengths(vectors),
        ]

    return add_computed_columns(
        df,
        ["vector"],
        "pivot int, distance double, squared_length double",
        assign_pivots,
    )


def _find_candidate_pivots(
    pivots: np.ndarray,
    bound_stats: list[np.ndarray],
    vectors: pa.Array,
    lower_bounds: pa.Array,
) -> list[pa.Array]:
    upper_bounds = score_bounds(_to_matrix(vectors), pivots, *bound_stats)
    is_candidate = (
        upper_bounds >= lower_bounds.fill_null(_NO_LOWER_BOUND).to_numpy()[:, None]
    )
    return [
        ragged.from_sizes(
            np.nonzero(is_candidate)[1].astype(np.int32), is_candidate.sum(1)
        ).to_lists()
    ]


def _search_cell(
    probes: pa.Table, cell: pa.Table, pivots: np.ndarray, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top `k` matches in one cell that score at least its lower bound."""
    query_ids = probes["query_id"].to_numpy()
    queries = _to_matrix(probes["vector"])
    top_k = _TopK(probes["floor"].fill_null(_NO_LOWER_BOUND).to_numpy().copy(), k)
    if len(probes) and len(cell):
        cell = cell.sort_by("distance")
        ids = cell["vec_id"].to_numpy()
        vectors = _to_matrix(cell["vector"])
        starts = np.arange(0, len(cell), ANNULUS_VECTORS)
        radii = cell["distance"].to_numpy()
        upper_bounds = score_bounds(
            queries,
            pivots[[cell["pivot"][0].as_py()]],
            radii[starts],
            np.maximum.reduceat(radii, starts),
            np.maximum.reduceat(cell["squared_length"].to_numpy(), starts),
        )
        for next_annuli in np.argsort(-upper_bounds, axis=1).T:
            is_active = (
                upper_bounds[np.arange(len(queries)), next_annuli] >= top_k.floors
            )
            for annulus in np.unique(next_annuli[is_active]):
                active_idx = np.flatnonzero(is_active & (next_annuli == annulus))
                annulus_slice = slice(
                    starts[annulus], starts[annulus] + ANNULUS_VECTORS
                )
                scores = _exact_dot_products(
                    queries[active_idx], vectors[annulus_slice]
                )
                is_self_match = skip_own_id & (
                    query_ids[active_idx, None] == ids[annulus_slice]
                )
                row, column = np.nonzero(
                    (scores >= top_k.floors[active_idx, None]) & ~is_self_match
                )
                top_k.offer(
                    active_idx[row], ids[annulus_slice][column], scores[row, column]
                )
            top_k.settle()
    query_idx, vec_id, score = top_k.found
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_id, "score": score}
    )


class _TopK:
    """Tracks each query's running top `k` and the minimum score a new candidate must reach."""

    def __init__(self, lower_bounds: np.ndarray, k: int):
        self.floors, self.k = lower_bounds, k
        self.found = np.empty((3, 0), np.int64)
        self._offered: list[np.ndarray] = []

    def offer(
        self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        self._offered.append(np.stack([query_idx, vec_id, score]))

    def settle(self) -> None:
        query_idx, vec_id, score = candidates = np.hstack([self.found, *self._offered])
        candidates = candidates[:, np.lexsort((vec_id, -score, query_idx))]
        rank = ragged.concat_ranges(np.bincount(query_idx)) + 1
        query_idx, _, score = candidates[:, rank == self.k]
        self.floors[query_idx] = score
        self.found, self._offered = candidates[:, rank <= self.k], []


def _kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, 0))
    centroids = sample[:num_clusters]
    for _ in range(KMEANS_ITERATIONS):
        chunks = np.array_split(sample, math.ceil(len(sample) / ANNULUS_VECTORS))
        labels = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.stack(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = ragged.from_lists(list_array)
    matrix = np.zeros((len(list_array), rows.sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < rows.sizes[:, None]] = rows.values
    return matrix


def _dot_products(
    left: np.ndarray, right: np.ndarray, dtype: type = float
) -> np.ndarray:
    shared_dims = min(left.shape[1], right.shape[1])
    return left[:, :shared_dims].astype(dtype) @ right[:, :shared_dims].astype(dtype).T


def _exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact dot products, using much faster doubles when no partial sum can exceed 2^53."""
    fits_double = (
        _squared_lengths(left).max() * _squared_lengths(right).max() < 2.0**104
    )
    return _dot_products(left, right, float if fits_double else np.int64).astype(
        np.int64
    )


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_norm_sums = _squared_lengths(vectors)[:, None] + _squared_lengths(pivots)
    return np.sqrt(np.maximum(sq_norm_sums - 2 * _dot_products(vectors, pivots), 0))
