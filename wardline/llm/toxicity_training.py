"""Train the toxicity tagger with weak supervision from document-level labels.

A cue is a word or prefix that is far more frequent in toxic documents than in clean ones. Words
matching a cue are annotated in toxic documents only, and the tagger is trained on those spans.
The document labels are then used to fit the pooling of word probabilities into a document score.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import logistic, ragged, toxicity
from wardline.llm.batches import add_computed_columns
from wardline.llm.ragged import Ragged
from wardline.llm.sampling import sample_balanced_classes
from wardline.sources.scratch import materialize

MAX_CANDIDATES = 20_000
# Minimum lift (toxic-to-clean frequency ratio) for any cue and for a high-lift cue.
LEAST_LIFT, TELLING_LIFT = 4, 50
# Log-likelihood ratio thresholds, reached by chance by about 1 in 1,000 and 1 in 10M features.
LEAST_EVIDENCE = math.log(1e3)
STRONG_EVIDENCE = math.log(1e7)
# A cue is redundant if an already selected cue occurs in at least this fraction of its documents.
VARIANT_OVERLAP = 0.8


def train(
    docs: DataFrame, labels: DataFrame, docs_per_label: int = 4000
) -> toxicity.Tagger:
    """Train a tagger on the `text` of at most `docs_per_label` documents per class.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Other values and unknown ids are not
    trained on, and a document with conflicting labels counts as toxic. If either class is missing,
    returns an untrained tagger that detects nothing.
    """
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    valid_labels = materialize(valid_labels, "toxicity-labels")
    sampled_labels = F.broadcast(sample_balanced_classes(valid_labels, docs_per_label))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = materialize(sample, "toxicity-sample")
    toxic_rate, base_rate = (
        df.agg(F.avg("label")).first()[0] for df in (sample, valid_labels)
    )
    cues = find_cues(sample, toxic_rate) if toxic_rate and toxic_rate < 1 else []
    if not len(cues):
        return toxicity.Tagger.untrained()

    # Materialize, or annotation and fitting would share tasks, each holding two Python workers.
    tagger = toxicity.fit(materialize(add_cue_spans(sample, cues), "toxicity-spans"))

    def compute_summaries(texts: pa.Array) -> list[list[np.ndarray]]:
        return [list(tagger.read(texts).summaries())]

    with_summaries = add_computed_columns(
        sample, ["text"], "summary array<double>", compute_summaries
    )
    targets, summaries = map(
        np.array, zip(*sorted(with_summaries.select("label", "summary").collect()))
    )
    pooling = logistic.fit(
        summaries, targets, np.ones(len(targets)), np.zeros(summaries.shape[1])
    )
    pooling[0] += logistic.log_odds(base_rate) - logistic.log_odds(toxic_rate)
    return replace(tagger, pooling=pooling)


def add_cue_spans(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    """Add a `spans` column covering the words that match a cue in texts whose `label` is 1."""

    def compute_spans(texts: pa.Array, labels: pa.Array) -> list[pa.Array]:
        tokens = toxicity.tokenize(texts)
        has_cue = (tokens.feature_places(cues) >= 0).any(axis=1)[tokens.kinds.values]
        probabilities = has_cue * np.repeat(
            labels.to_numpy().astype(float), tokens.kinds.sizes
        )
        return [tokens.spans(probabilities, threshold=1)]

    return add_computed_columns(
        sample, ["text", "label"], f"spans {toxicity.SPANS_TYPE}", compute_spans
    )


def find_cues(sample: DataFrame, toxic_rate: float) -> np.ndarray:
    """Return the cue hashes for a bounded sample of `text` and `label`, given its `toxic_rate`."""

    def log_likelihood_term(count_col: str, expected_rate: float) -> Column:
        expected_count = (F.col("toxic") + F.col("clean")) * expected_rate
        return F.col(count_col) * F.log(
            F.greatest(count_col, F.lit(1)) / expected_count
        )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [toxicity.tokenize(texts).feature_lists().to_lists()]

    candidates = (
        add_computed_columns(sample, ["text"], "found array<long>", extract_features)
        .select("label", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(
            F.col("toxic") / toxic_rate
            >= LEAST_LIFT * F.col("clean") / (1 - toxic_rate)
        )
        .withColumn(
            "evidence",
            log_likelihood_term("toxic", toxic_rate)
            + log_likelihood_term("clean", 1 - toxic_rate),
        )
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(MAX_CANDIDATES)
        .withColumn("strong", F.col("evidence") >= STRONG_EVIDENCE)
        .withColumn(
            "lift",
            F.col("toxic") / (F.col("clean") + 1) * (1 - toxic_rate) / toxic_rate,
        )
        .toArrow()
        .sort_by(
            [("strong", "descending"), ("lift", "descending"), ("feature", "ascending")]
        )
    )
    features = candidates["feature"].to_numpy()

    def match_candidates(texts: pa.Array) -> list[pa.Array]:
        text_features = toxicity.tokenize(texts).feature_lists()
        indices = Ragged(
            ragged.lookup_indices(text_features.values, features), text_features.bounds
        )
        return [indices.where(indices.values >= 0).as_sets().to_lists()]

    with_candidates = add_computed_columns(
        sample.where("label = 1"), ["text"], "held array<long>", match_candidates
    )
    candidates_by_doc = ragged.from_lists(
        with_candidates.select("held").toArrow()["held"]
    )
    return features[
        _select_cues(
            candidates_by_doc,
            candidates["strong"].to_numpy(),
            candidates["lift"].to_numpy(),
        )
    ]


def _select_cues(
    candidates_by_doc: Ragged, is_strong: np.ndarray, lifts: np.ndarray
) -> np.ndarray:
    """Greedily select cues from candidates ranked best first, returning a boolean mask.

    `candidates_by_doc` lists the candidates in each toxic document. A candidate with strong
    evidence and high lift is selected unless it mostly co-occurs with an already selected cue, as
    the rare words of a heavily duplicated document do. Any other candidate must cover at least two
    new documents, and if its evidence is weak, most of its documents must be new. A prefix shared
    by insults and harmless words is therefore skipped in favour of longer ones.
    """
    is_selected = np.zeros(len(lifts), bool)
    is_covered = np.zeros(len(candidates_by_doc.sizes), bool)
    grouped_doc_indices = candidates_by_doc.owners[np.argsort(candidates_by_doc.values)]
    docs_by_candidate = ragged.from_sizes(
        grouped_doc_indices, np.bincount(candidates_by_doc.values, minlength=len(lifts))
    )
    for candidate, doc_indices in enumerate(docs_by_candidate.rows()):
        num_uncovered = np.count_nonzero(~is_covered[doc_indices])
        is_selected[candidate] = num_uncovered > (
            1 if is_strong[candidate] else max(1, len(doc_indices) / 2)
        )
        if (
            is_strong[candidate]
            and lifts[candidate] >= TELLING_LIFT
            and len(doc_indices) > 1
        ):
            cooccurrences = np.bincount(
                candidates_by_doc.take(doc_indices).values, minlength=len(lifts)
            )[is_selected]
            is_selected[candidate] |= cooccurrences.max(
                initial=0
            ) < VARIANT_OVERLAP * len(doc_indices)
        is_covered[doc_indices] |= is_selected[candidate]
    return is_selected
