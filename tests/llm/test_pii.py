"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import get_query_plan, collect_records, collect_sorted_rows
from wardline.llm import boosting, pii
from wardline.llm.pii_examples import generate_synthetic_examples


def passes_luhn(digits):
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def find_certain_spans(body):
    """Find unambiguous PII spans using simple reference regexes and validators."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 < len(digits) < 20 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, body or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(generate_synthetic_examples(spark))


def test_certain_spans_match_reference_patterns_on_random_text(spark, model):
    fragments = [
        *"x@.-+_7👩é\n",
        "a@b.c",
        "0255",
        "256",
        "10.0.0.1",
        "4" + "1" * 15,
        "+1(555)0100123",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices([*fragments, " ", " "], k=14)) for _ in range(1_500)]
    for row in collect_records(pii.find_pii(documents(spark, texts), model)):
        certain_spans = [
            (s["kind"], s["start"], s["end"]) for s in row["pii"] if s["certain"]
        ]
        assert certain_spans == find_certain_spans(row["text"]), row["text"]


def test_ambiguous_numbers_are_classified_by_context(spark, model):
    redactions = {
        "Please call 2025550143 after six": "Please call [PHONE] after six",
        "We are on (202) 555-0143, mostly": "We are on [PHONE], mostly",
        "👩 wrote to jo [at] example [dot] org.": "👩 wrote to [EMAIL].",
        "mistyped 4111 1111 1111 1112 twice": "mistyped [CARD] twice",
        "has SSN 078051120, once 078-05-1120": "has SSN [NATIONAL_ID], once [NATIONAL_ID]",
        "\ufefffrom 2001:db8::8a2e:370:7334 and 192.0.2.1": "\ufefffrom [IP] and [IP]",
        "+1 (202) 555-0143 4111111111111111 ok": "[PHONE] [CARD] ok",
        "to 4111111111111111@example.org!": "to [EMAIL]!",
    }
    non_pii_texts = [
        "Your order 2025550143 is in",
        "tracking 4111111111111112",
        "on 2021-03-04 at 10:30:00",
    ]
    expected = [*redactions.values(), *non_pii_texts]
    actual = sorted(
        collect_sorted_rows(
            pii.redact(documents(spark, [*redactions, *non_pii_texts]), model)
        )
    )
    assert [body for _, body in actual] == expected


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, per_template=3).exceptAll(
        generate_synthetic_examples(spark)
    )
    spans_by_row = [
        [
            {(n, s["kind"], s["start"], s["end"]) for s in row[column]}
            for column in ("spans", "pii")
        ]
        for n, row in enumerate(collect_records(pii.find_pii(held_out_df, model)))
    ]
    expected, predicted = (set().union(*span_sets) for span_sets in zip(*spans_by_row))
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted
    ) > 0.9 * len(predicted)


def test_handles_edge_case_rows(spark, model, capsys):
    repetitive_texts = ["a" * 300_000 + "@", "7" * 100_000, "1 " * 30_000]
    rows = [
        None,
        "",
        *repetitive_texts,
        "é a@b.co " * 3_000,
        (None, "a@b.co"),
        (None, "a@b.co"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "pii", "start", "kind")
    redacted_df = pii.redact(docs, model)
    assert redacted_df.columns == docs.columns
    expected = [None, "", *repetitive_texts, "é [EMAIL] " * 3_000, "[EMAIL]", "[EMAIL]"]
    assert [
        body for _, body in collect_sorted_rows(redacted_df, "doc_id", "text")
    ] == expected
    assert pii.redact(docs.limit(0), model).isEmpty()
    assert not re.search(
        "Python|Exchange",
        get_query_plan(pii.redact(generate_synthetic_examples(spark), model), capsys),
    )


def test_untrained_model_redacts_only_certain_spans(spark):
    untrained_model = pii.fit(generate_synthetic_examples(spark).limit(0))
    docs = documents(spark, ["a@b.co, call 202-555-0143"])
    assert collect_sorted_rows(pii.redact(docs, untrained_model), "text") == [
        ("[EMAIL], call 202-555-0143",)
    ]


def test_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.array([(a, b) for a in range(4) for b in range(4)])
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 2)
    trees = boosting.fit_trees(features, 50 * labels, np.full(16, 50))
    margins = boosting.predict_margins(trees, features)
    df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    sql_margins = df.select(
        boosting.build_margin_column(trees, F.col("features"))
    ).collect()
    assert ((margins > 0) == labels).all() and [
        m for (m,) in sql_margins
    ] == pytest.approx(margins)
