"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to cover different scripts, registers and text lengths.
Each centroid has a radius, and a text outside the radius of its nearest centroid is rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import ragged, words
from wardline.llm.batches import add_computed_columns
from wardline.llm.ragged import Ragged
from wardline.llm.sampling import sample_balanced_classes
from wardline.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
KMEANS_ITERATIONS = 8
# A centroid's minimum cosine similarity is the slack times this quantile of member similarities.
RADIUS_SLACK, RADIUS_QUANTILE = 0.5, 0.02

# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. `centroids` has one unit vector per entry of `languages` and `least_cosines`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray


def fit(
    docs: DataFrame, centroids_per_language: int = 4, docs_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `docs_per_language` rows per language.

    Rows are sampled by a hash of `doc_id`. Rows with no language or no letters are ignored; if none
    remain, the model has no languages. Each language is clustered in a separate task.
    """
    labeled_docs = docs.select("doc_id", F.col("lang").alias("label"), "text")
    ngram_counts = add_computed_columns(
        sample_balanced_classes(labeled_docs, docs_per_language),
        ["text"],
        "features array<int>, counts array<int>",
        lambda texts: [array.to_lists() for array in count_ngrams(texts)],
    )
    sample = materialize(
        ngram_counts.drop("text").where("size(features) > 0"), "language-sample"
    )

    doc_frequencies = np.zeros(NUM_FEATURES)
    for feature, count in (
        sample.select(F.explode("features")).groupBy("col").count().collect()
    ):
        doc_frequencies[feature] = count
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_frequencies))).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        features = ragged.from_lists(group["features"])
        weights = compute_normalized_tfidf(
            features, ragged.from_lists(group["counts"]), idf
        )
        centroids, min_similarities = _fit_spherical_kmeans(
            features, weights, centroids_per_language
        )
        labels = group["label"][: len(centroids)]
        centroid_bytes = list(map(bytes, centroids))
        return pa.table(
            {"label": labels, "least": min_similarities, "unit": centroid_bytes}
        )

    centroids_df = sample.groupBy("label").applyInArrow(
        fit_centroids, "label string, least float, unit binary"
    )
    centroid_rows = sorted(centroids_df.collect())
    return LanguageModel(
        idf,
        np.frombuffer(b"".join(row.unit for row in centroid_rows), np.float32).reshape(
            -1, NUM_FEATURES
        ),
        [row.label for row in centroid_rows],
        np.array([row.least for row in centroid_rows]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Classify each full text and add three columns, replacing any with the same names.

    `nearest_language` is the language of the nearest centroid, with ties broken alphabetically, and
    `cosine` is the similarity to it, from 0 to 1. `language` equals `nearest_language`, or `und` if
    the text is outside that centroid's radius. Both are `und`, with cosine 0, if the text is null
    or has no letters, or if the model has no languages. All rows are kept, including duplicates.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    min_similarities = np.append(model.least_cosines, 0)

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        features, counts = count_ngrams(texts)
        similarities = _compute_cosine_similarities(
            features,
            compute_normalized_tfidf(features, counts, model.idf),
            model.centroids,
        )
        similarities = np.column_stack([similarities, np.zeros(len(texts))])
        nearest_idx = np.where(features.sizes > 0, similarities.argmax(axis=1), -1)
        max_similarity = similarities.max(axis=1).clip(0, 1)
        predicted_idx = np.where(
            max_similarity >= min_similarities[nearest_idx], nearest_idx, -1
        )
        return [labels[nearest_idx], max_similarity, labels[predicted_idx]]

    output_schema = "nearest_language string, cosine double, language string"
    return add_computed_columns(docs, [text_col], output_schema, predict_batch)


def count_ngrams(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the distinct hashed n-grams and their counts for each text in a batch slice.

    N-grams consist of letters, combining marks and word boundaries. Texts with no letters have none.
    """
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    normalized = words.normalize_unicode(texts, categories="LM")
    is_letter = (normalized.values != words.SPACE) & np.repeat(
        has_letter, normalized.sizes
    )
    row_prefix = normalized.owners.astype(np.uint32) << FEATURE_BITS
    hashes = normalized.values * _HASH_MULTIPLIER
    keys = [(row_prefix | hashes >> (32 - FEATURE_BITS))[is_letter]]
    # Texts are separated by two spaces, so an n-gram with no consecutive spaces cannot span texts.
    is_valid_bigram = is_letter[:-1] | is_letter[1:]
    is_valid_ngram = np.ones(len(hashes), bool)
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + normalized.values[offset:]
        ) * _HASH_MULTIPLIER
        is_valid_ngram = is_valid_ngram[:-1] & is_valid_bigram[offset - 1 :]
        keys.append(
            (row_prefix[:-offset] | hashes >> (32 - FEATURE_BITS))[is_valid_ngram]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(unique_keys >> FEATURE_BITS, np.arange(len(texts) + 1))
    features = (unique_keys % NUM_FEATURES).astype(np.int32)
    return Ragged(features, bounds), Ragged(counts.astype(np.int32), bounds)


def compute_normalized_tfidf(
    features: Ragged, counts: Ragged, idf: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF weights with sublinear term frequency, L2-normalized per text."""
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[features.values]
    norms = np.sqrt(Ragged(weights * weights, features.bounds).reduce(np.add))
    return weights / np.repeat(norms, features.sizes)


def _compute_cosine_similarities(
    features: Ragged, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a cosine similarity matrix with one row per text and one column per centroid."""
    similarities = np.empty((len(features.sizes), len(centroids)))
    feature_indices = features.values.astype(np.intp)
    for column, centroid in enumerate(centroids):
        similarities[:, column] = Ragged(
            centroid.take(feature_indices) * weights, features.bounds
        ).reduce(np.add)
    return similarities


def _fit_spherical_kmeans(
    features: Ragged, weights: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids and their cosine thresholds. Clusters are initialized by text length."""
    length_ranks = np.argsort(np.argsort(features.sizes, kind="stable"))
    assignments = length_ranks * num_clusters // len(length_ranks)
    for _ in range(KMEANS_ITERATIONS):
        flat_indices = assignments[features.owners] * NUM_FEATURES + features.values
        sums = np.bincount(flat_indices, weights, num_clusters * NUM_FEATURES).reshape(
            num_clusters, NUM_FEATURES
        )
        sums = sums[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = _compute_cosine_similarities(features, weights, centroids)
        assignments = similarities.argmax(axis=1)
    nonempty_clusters = np.unique(assignments)
    quantiles = [
        np.quantile(similarities[assignments == k, k], RADIUS_QUANTILE)
        for k in nonempty_clusters
    ]
    return centroids[nonempty_clusters], RADIUS_SLACK * np.array(quantiles, np.float32)
