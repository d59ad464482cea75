"""Detect and redact PII with boosted trees, using built-in Spark functions and no shuffle.

Generators produce candidate spans that may overlap. Candidates that pass strict format validation,
such as a card number's checksum, are marked certain. The trees score the rest on format and
context, and a per-kind threshold, tuned on held-out examples, selects which are also redacted.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import boosting, logistic
from wardline.llm.batches import make_temp_column_name
from wardline.llm.expressions import evaluate_once, replace_spans, prefix_scan
from wardline.llm.pii_candidates import PII_KINDS, candidates

CALIBRATION_FOLDS = 3
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees. A span's probability is `sigmoid(slope * margin + offset)`."""

    trees: list[boosting.Tree]
    slope: float
    offset: float
    thresholds: list[float]


def fit(
    examples: DataFrame, min_precision: float = 0.97, max_rows: int = 100_000
) -> PiiModel:
    """Fit a model on `text` and its ground-truth `spans`, each with `kind`, `start` and `end`.

    Identical feature rows are aggregated in Spark, and the `max_rows` most frequent are used. One
    in `CALIBRATION_FOLDS` texts is held out to calibrate probabilities and select each kind's
    lowest threshold that meets `min_precision`. Kinds with no examples only yield `certain` spans.
    """
    candidates_df = examples.select(
        "spans",
        (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
        F.inline_outer(candidates(F.col("text"))),
    )
    kind_name = F.lit(list(PII_KINDS))[F.col("kind")]
    is_positive = F.exists(
        "spans",
        lambda s: (s["kind"] == kind_name)
        & (s["start"] == F.col("start"))
        & (s["end"] == F.col("end")),
    )
    rows = (
        candidates_df.where("NOT certain")
        .groupBy("held_out", "features")
        .agg(F.count_if(is_positive).alias("positives"), F.count("*").alias("total"))
        .orderBy(F.desc("total"), "held_out", "features")
        .take(max_rows)
    )
    if not rows:
        return PiiModel([0.0], 1.0, 0.0, [_UNREACHABLE_THRESHOLD] * len(PII_KINDS))

    held_out, *columns = map(np.array, zip(*rows))
    trees = boosting.fit_trees(*(column[~held_out] for column in columns))
    features, positives, totals = (column[held_out] for column in columns)
    design_matrix = np.column_stack(
        [boosting.predict_margins(trees, features), np.ones(len(features))]
    )
    slope, offset = logistic.fit(
        design_matrix, positives, totals, prior=np.array([1, 0])
    ).tolist()
    probabilities = logistic.sigmoid(design_matrix @ [slope, offset])
    kind_masks = (features[:, 0] == kind for kind in range(len(PII_KINDS)))
    thresholds = [
        _select_threshold(
            probabilities[mask], positives[mask], totals[mask], min_precision
        )
        for mask in kind_masks
    ]
    return PiiModel(trees, slope, offset, thresholds)


def find_pii(
    docs: DataFrame, model: PiiModel, text_col: str = "text", output_col: str = "pii"
) -> DataFrame:
    """Add or replace `output_col` with the PII spans detected in each full text.

    Each span has `kind`, `start` and `end` (code points, end exclusive), `certain` and `score`.
    Spans are sorted by start, then by `PII_KINDS` order. All `certain` spans are kept, even if they
    overlap; other spans are dropped if contained in a retained span. Null or empty texts have no
    spans. All columns and rows are kept, including duplicate rows.
    """

    def score_candidate(candidate: Column) -> Column:
        margin = boosting.build_margin_column(model.trees, candidate["features"])
        probability = 1 / (1 + F.exp(-model.slope * margin - model.offset))
        # Fields are ordered so that a span sorts after any span that could make it redundant.
        return F.struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("longest_first"),
            (~candidate["certain"]).alias("in_doubt"),
            candidate["kind"].alias("kind"),
            candidate["end"].alias("end"),
            F.when(candidate["certain"], 1.0).otherwise(probability).alias("score"),
        )

    def is_selected(span: Column) -> Column:
        return ~span["in_doubt"] | (
            span["score"] >= F.lit(model.thresholds)[span["kind"]]
        )

    def drop_nested_spans(spans: Column) -> Column:
        return evaluate_once(
            evaluate_once(spans["end"], lambda ends: prefix_scan(ends, F.greatest)),
            lambda max_ends: F.filter(
                spans, lambda s, i: ~s["in_doubt"] | (s["end"] > max_ends[i])
            ),
        )

    def compare_by_start_and_kind(a: Column, b: Column) -> Column:
        return F.coalesce(F.nullifzero(a["start"] - b["start"]), a["kind"] - b["kind"])

    def to_output_span(span: Column) -> Column:
        return F.struct(
            F.lit(list(PII_KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (~span["in_doubt"]).alias("certain"),
            span["score"].alias("score"),
        )

    selected_spans = F.sort_array(
        F.filter(F.transform(candidates(F.col(text_col)), score_candidate), is_selected)
    )
    pii_spans = F.array_sort(
        evaluate_once(selected_spans, drop_nested_spans), compare_by_start_and_kind
    )
    return docs.withColumn(output_col, F.transform(pii_spans, to_output_span))


def redact(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each span from `find_pii` with its kind, e.g. `[EMAIL]`. Null texts remain null."""
    spans_col = make_temp_column_name("pii")
    redacted = replace_spans(
        F.col(text_col),
        F.col(spans_col),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    return (
        find_pii(docs, model, text_col, spans_col)
        .withColumn(text_col, redacted)
        .drop(spans_col)
    )


def _select_threshold(
    probabilities: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    min_precision: float,
) -> float:
    """Select a decision threshold that meets `min_precision`.

    It is the midpoint between the lowest qualifying true-positive score and the next lower score.
    """
    negated_scores, score_indices = np.unique(-probabilities, return_inverse=True)
    positive_counts = np.bincount(score_indices, positives)
    total_counts = np.bincount(score_indices, totals)
    valid_cutoffs = np.flatnonzero(
        (positive_counts > 0)
        & (positive_counts.cumsum() >= min_precision * total_counts.cumsum())
    )
    if not len(valid_cutoffs):
        return _UNREACHABLE_THRESHOLD
    return float(
        -np.append(negated_scores, 0)[valid_cutoffs[-1] : valid_cutoffs[-1] + 2].mean()
    )
