"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

A word's features are the word itself and its prefixes, so a stem learnt from some word forms
generalises to others. `fit` trains on texts with annotated spans; `toxicity_training` derives such
spans from document-level labels. Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import crf, logistic, ragged, words
from wardline.llm.batches import make_temp_column_name, add_computed_columns
from wardline.llm.ragged import Ragged

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
FEATURES_PER_WORD = len(PREFIX_LENGTHS) + 1
NO_FEATURE = 0
THRESHOLD = 0.3
DILUTION_WORD_COUNT = 200
NEGLIGIBLE_PROBABILITY = 0.05
SPANS_TYPE = "array<struct<start:long,end:long,score:double>>"


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts. `kinds` holds token ids indexing `features`, one row per distinct word."""

    words: words.Words
    kinds: Ragged
    features: np.ndarray

    def feature_places(self, vocabulary: np.ndarray) -> np.ndarray:
        return ragged.lookup_indices(self.features.ravel(), vocabulary).reshape(
            self.features.shape
        )

    def feature_lists(self, mask: np.ndarray | bool = True) -> Ragged:
        """Return, per text, the features of each distinct word selected by `mask`."""
        token_ids = self.kinds.where(
            np.broadcast_to(mask, len(self.kinds.values))
        ).as_sets()
        text_features = Ragged(
            self.features[token_ids.values].ravel(),
            token_ids.bounds * FEATURES_PER_WORD,
        )
        return text_features.where(text_features.values != NO_FEATURE)

    def stretches(self, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the runs of words selected by `mask` within each text, and per-text run bounds."""
        indices = np.flatnonzero(mask)
        after_gap = ragged.run_start_mask(indices - np.arange(len(indices)))
        runs = ragged.from_start_mask(indices, after_gap | self.kinds.firsts()[indices])
        return runs, np.searchsorted(indices[runs.bounds[:-1]], self.kinds.bounds)

    def spans(self, probabilities: np.ndarray, threshold: float) -> pa.ListArray:
        """Return, per text, the code point spans of word runs with probability >= `threshold`."""
        runs, bounds = self.stretches(probabilities >= threshold)
        text_offsets = np.repeat(self.words.units.bounds[:-1] + 1, np.diff(bounds))
        return ragged.to_struct_lists(
            bounds,
            start=self.words.starts[runs.reduce(np.minimum)] - text_offsets,
            end=self.words.ends[runs.reduce(np.maximum)] - text_offsets,
            score=Ragged(probabilities[runs.values], runs.bounds).reduce(np.maximum),
        )

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that overlap one of their text's spans."""
        span_counts = spans.value_lengths().fill_null(0).to_numpy()
        units = self.words.units
        text_offsets, text_lengths = np.repeat(
            [units.bounds[:-1] + 1, units.sizes - 2], span_counts, axis=1
        )
        edges = (
            spans.flatten().field(name).fill_null(0).to_numpy()
            for name in ("start", "end")
        )
        starts, ends = (edge.clip(0, text_lengths) + text_offsets for edge in edges)
        starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
        num_started = np.searchsorted(starts, self.words.ends)
        return num_started > np.searchsorted(ends, self.words.starts, "right")


@dataclass(frozen=True)
class TaggedTexts:
    """Tokenized texts with each word's marginal probability of being toxic."""

    tokens: Tokens
    chances: Ragged

    def summaries(self) -> np.ndarray:
        """Return per-text pooling features: intercept, expected toxic words, and normalized count.

        The last is the expected count normalized by text length, and both counts are log-scaled.
        Negligible probabilities are excluded because they would accumulate in long texts.
        """
        expected_counts = self.chances.where(
            self.chances.values > NEGLIGIBLE_PROBABILITY
        ).reduce(np.add)
        normalized_counts = expected_counts / (
            1 + self.chances.sizes / DILUTION_WORD_COUNT
        )
        return np.column_stack(
            [
                np.ones(len(expected_counts)),
                np.log1p(expected_counts),
                np.log1p(normalized_counts),
            ]
        )


@dataclass(frozen=True)
class Tagger:
    """A CRF toxicity tagger. `features` holds the feature hashes for the weights of `chain`.

    `pooling` holds the logistic regression weights that map a text's summary features to log odds.
    If it is None, a text's score is its maximum word probability.
    """

    features: np.ndarray
    chain: crf.LinearChainCrf
    pooling: np.ndarray | None = None

    @staticmethod
    def untrained() -> "Tagger":
        return Tagger(
            np.empty(0, np.int64),
            crf.LinearChainCrf(np.empty(0), -np.inf, np.zeros((2, 2))),
        )

    def read(self, texts: pa.Array) -> TaggedTexts:
        tokens = tokenize(texts)
        scores = self.chain.scores(tokens.feature_places(self.features))[
            tokens.kinds.values
        ]
        marginals = crf.compute_marginals(
            Ragged(scores, tokens.kinds.bounds), self.chain.transitions
        )
        return TaggedTexts(tokens, Ragged(marginals, tokens.kinds.bounds))

    def text_scores(self, tagged: TaggedTexts) -> np.ndarray:
        if self.pooling is None:
            return tagged.chances.reduce(np.maximum)
        return logistic.sigmoid(tagged.summaries() @ self.pooling) * (
            tagged.chances.sizes > 0
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase alphanumeric tokens and compute their hashed features."""
    text_words = words.split(words.normalize_unicode(texts))
    token_ids, unique_hashes = pd.factorize(text_words.hashes.values)
    example_indices = np.empty(len(unique_hashes), np.intp)
    example_indices[token_ids] = np.arange(len(token_ids))
    starts = text_words.starts[example_indices]
    lengths = (text_words.ends - text_words.starts)[example_indices]

    features = np.full((len(unique_hashes), FEATURES_PER_WORD), NO_FEATURE, np.uint64)
    features[:, -1] = ragged.mix64(unique_hashes)
    for column, length in enumerate(PREFIX_LENGTHS):
        prefix_starts = starts[long_enough := lengths >= length]
        features[long_enough, column] = ragged.hash_spans(
            text_words.units.values, prefix_starts, prefix_starts + length
        )
    return Tokens(
        text_words, Ragged(token_ids, text_words.hashes.bounds), features.view(np.int64)
    )


def fit(
    annotated_docs: DataFrame, max_features: int = 200_000, max_sequences: int = 200_000
) -> Tagger:
    """Train a tagger on `text` and its toxic `spans`, whose `start` and `end` are in code points.

    Only the `max_features` most frequent features of toxic words get weights. The model cannot tell
    other words apart, so texts are reduced to runs of words with a known feature plus one word of
    context on each side. Spark counts identical sequences, and the model is fitted on the
    `max_sequences` most frequent. With no toxic words, returns a tagger that detects nothing.
    """

    def extract_toxic_features(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        tokens = tokenize(texts)
        return [tokens.feature_lists(tokens.within(spans)).to_lists()]

    with_features = add_computed_columns(
        annotated_docs, ["text", "spans"], "found array<long>", extract_toxic_features
    )
    features = np.array(
        [key for key, _ in _get_most_frequent(with_features, max_features)], np.int64
    )
    if not len(features):
        return Tagger.untrained()

    def extract_sequences(texts: pa.Array, spans: pa.Array) -> list:
        tokens = tokenize(texts)
        feature_indices = tokens.feature_places(features)[tokens.kinds.values]
        has_feature = (feature_indices >= 0).any(axis=1)
        in_context = has_feature | np.roll(has_feature, 1) | np.roll(has_feature, -1)
        runs, bounds = tokens.stretches(in_context)
        rows = np.column_stack([tokens.within(spans), feature_indices])[
            runs.values
        ].astype(np.int32)
        packed = Ragged(rows.ravel(), runs.bounds * rows.shape[1]).to_binary()
        return [
            Ragged(packed, bounds).to_lists(),
            tokens.kinds.where(~in_context).sizes,
        ]

    with_sequences = add_computed_columns(
        annotated_docs,
        ["text", "spans"],
        "found array<binary>, plain long",
        extract_sequences,
    )
    featureless_pair = np.array(2 * [0, *[-1] * FEATURES_PER_WORD], np.int32).tobytes()
    featureless_count = with_sequences.agg(F.sum("plain")).first()[0]
    packed, counts = zip(
        (featureless_pair, featureless_count / 2),
        *_get_most_frequent(with_sequences, max_sequences),
    )
    sequences = ragged.from_binary(pa.array(packed, pa.binary()), np.int32)
    rows = sequences.values.reshape(-1, FEATURES_PER_WORD + 1)
    tags = Ragged(rows[:, 0], sequences.bounds // rows.shape[1])
    return Tagger(features, crf.fit(rows[:, 1:], tags, np.array(counts), len(features)))


def score(
    docs: DataFrame,
    tagger: Tagger,
    threshold: float = THRESHOLD,
    output_col: str = "toxicity",
) -> DataFrame:
    """Score each full `text` for toxicity, adding or replacing the struct column `output_col`.

    Its `score` field, from 0 to 1, pools the word-level probabilities. Its `spans` field lists the
    runs of words with probability >= `threshold`, in code points with exclusive ends. Null texts
    and texts without words score 0 and have no spans.
    All rows, including duplicates, and all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        tagged = tagger.read(texts)
        spans = tagged.tokens.spans(tagged.chances.values, threshold)
        fields = [tagger.text_scores(tagged), spans]
        return [pa.StructArray.from_arrays(fields, ["score", "spans"])]

    return add_computed_columns(
        docs,
        ["text"],
        f"{output_col} struct<score:double,spans:{SPANS_TYPE}>",
        score_batch,
    )


def drop_toxic(
    docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, preserving all columns."""
    toxicity_col = make_temp_column_name("toxicity")
    scored = score(docs, tagger, threshold, toxicity_col)
    return scored.where(F.col(toxicity_col)["score"] < threshold).drop(toxicity_col)


def _get_most_frequent(df: DataFrame, limit: int) -> list:
    """Return the `limit` most frequent elements of the array column `found`, with their counts."""
    counts = df.select(F.explode("found").alias("value")).groupBy("value").count()
    return counts.orderBy(F.desc("count"), "value").take(limit)
