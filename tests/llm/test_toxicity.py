"""Test the CRF against brute-force enumeration and the tagger on synthetic toxic text."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import documents, text, add_conflicting_columns
from tests.support import collect_by_key, collect_sorted_rows
from wardline.llm import crf, ragged, toxicity, toxicity_training

TOXIC_WORDS = ["snork", "grumblix", "grumblox", "grumblax"]


@pytest.fixture(scope="module")
def tagger(spark):
    def make_text(n):
        toxic_phrase = (
            f"{TOXIC_WORDS[n % 4]} {text(-n, 3)} {TOXIC_WORDS[n // 5 % 4]}"
            if n % 5 == 0
            else ""
        )
        return f"{text(n, 30)} {toxic_phrase} {text(n + 1_000, 10)}"

    docs = documents(
        spark, [*map(make_text, range(400)), None, (0, make_text(0)), (None, "snork")]
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(401)),
        (1, None),
        (None, 1),
        (0, 1),
        (999, 0),
    ]
    return toxicity_training.train(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize("coupling", [0.5, 6])
def test_marginals_match_brute_force_enumeration(coupling):
    rng = np.random.default_rng(3)
    scores = ragged.from_sizes(2 * rng.standard_normal(14), [1, 0, 9, 4])
    transitions = coupling * rng.standard_normal((2, 2))
    expected = []
    for row in filter(len, scores.rows()):
        tag_sequences = np.array(list(product([0, 1], repeat=len(row))))
        transition_scores = [
            sum(transitions[pair] for pair in pairwise(tags)) for tags in tag_sequences
        ]
        weights = np.exp(tag_sequences @ row + transition_scores)
        expected += list(weights @ tag_sequences / weights.sum())
    assert crf.compute_marginals(scores, transitions) == pytest.approx(expected)


def test_fit_learns_context_dependent_toxicity():
    features = np.array([[-1], [0], [1], [-1], [-1], [1], [-1]])
    tags = ragged.from_sizes(np.array([0, 1, 1, 0, 0, 0, 0]), [4, 3])
    model = crf.fit(features, tags, np.array([200, 200]), size=2)
    marginals = crf.compute_marginals(
        ragged.Ragged(model.scores(features), tags.bounds), model.transitions
    )
    assert marginals == pytest.approx(tags.values, abs=0.1)


def test_spans_use_code_point_offsets_and_cover_unseen_variants(spark, tagger):
    body = "İ 👩 bé “SNORK”, kale mino grumblux!"
    [(prediction,)] = collect_sorted_rows(
        toxicity.score(documents(spark, [body]), tagger), "toxicity"
    )
    assert [body[span["start"] : span["end"]] for span in prediction["spans"]] == [
        "SNORK",
        "grumblux",
    ]
    assert prediction["score"] > 0.9


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, tagger):
    long_text = text(7, 200_000)
    rows = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} snork snork",
        (None, "kale"),
        (6, "snork"),
        (6, "snork"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "toxicity", "score")
    filtered_df = toxicity.drop_toxic(docs, tagger)
    assert filtered_df.columns == docs.columns and collect_by_key(
        filtered_df, "doc_id"
    ).keys() == {0, 1, 2, 3, None}
    scores = dict(
        collect_sorted_rows(toxicity.score(docs, tagger), "doc_id", "toxicity.score")
    )
    assert scores[0] == scores[1] == scores[2] == 0
    assert toxicity.drop_toxic(docs.limit(0), tagger).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)], [(0, 1), (1, 0)]])
def test_drops_nothing_with_insufficient_training_data(spark, labels):
    docs = documents(spark, ["snork", "kale"])
    model = toxicity_training.train(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert toxicity.drop_toxic(docs, model).count() == 2
