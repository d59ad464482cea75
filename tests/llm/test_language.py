"""Tests for language identification."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import collect_by_key, collect_sorted_rows
from wardline.llm import language, sampling
from wardline.sources.extracts import read_table


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return language.fit(
        add_conflicting_columns(docs, "label", "place"), docs_per_language=60
    )


def test_each_language_has_several_centroids(model):
    centroid_counts = Counter(model.languages)
    assert len(centroid_counts) == 4 and min(centroid_counts.values()) > 1


def test_ngrams_are_case_insensitive_and_do_not_span_documents():
    features, counts = language.count_ngrams(pa.array(["Ab", "aB!", None, "12"]))
    first, second, *rest = features.rows()
    assert first.tolist() == second.tolist() and not any(map(len, rest))
    assert counts.rows()[0].sum() == len(["a", "b", " a", "ab", "b ", " ab", "ab "])


def test_handles_edge_case_texts_and_unknown_languages(spark, docs, model):
    german_text = docs.where("lang = 'de' AND n_chars > 2000").first().text
    texts = [None, "", "12 ?!", "Это совсем другой язык", german_text * 300]
    df = add_conflicting_columns(documents(spark, texts), "language")
    actual = collect_by_key(language.identify_language(df, model), "doc_id")
    assert [actual[n]["language"] for n in range(5)] == [
        "und",
        "und",
        "und",
        "und",
        "de",
    ]
    assert [actual[n]["nearest_language"] == "und" for n in range(5)] == [True] * 3 + [
        False
    ] * 2
    assert actual[0]["cosine"] == 0 and 0.5 < actual[4]["cosine"] <= 1
    assert language.identify_language(df.union(df), model).count() == 10


def test_language_is_undetermined_without_training_examples(spark, docs):
    invalid_df = spark.createDataFrame(
        [(1, None, "en"), (2, "word", None)], docs.columns[:3]
    )
    for training_df in (docs.limit(0), invalid_df):
        predictions_df = language.identify_language(
            documents(spark, ["word"]), language.fit(training_df)
        )
        assert collect_sorted_rows(predictions_df, "nearest_language", "cosine") == [
            ("und", 0.0)
        ]


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "id AS doc_id", "IF(id < 5, 'rare', 'usual') AS label"
    )
    sample = collect_sorted_rows(sampling.sample_balanced_classes(df, 40))
    assert Counter(label for _, label in sample) == {"rare": 5, "usual": 40}
    assert (
        collect_sorted_rows(sampling.sample_balanced_classes(df.repartition(3), 40))
        == sample
    )
    with pytest.raises(ValueError, match="different labels"):
        sampling.sample_balanced_classes(df.selectExpr("doc_id", "doc_id AS label"), 1)
