"""Integration tests for the LLM queries and the corpus pipeline on the sample data."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_decontamination, test_jaccard, test_pii, test_vector_search
from tests.llm.corpus import text, add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    collect_sorted_rows,
    read_table_records,
)
from wardline.llm import queries
from wardline.sources.scratch import materialize


@pytest.fixture(scope="module")
def texts(medium_dir):
    return read_column_by_id(medium_dir, "documents", "text")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


def read_column_by_id(data_dir, table_name, column):
    return {
        next(iter(row.values())): row[column]
        for row in read_table_records(data_dir, table_name)
    }


def digest(content):
    return sha256(content.encode()).hexdigest()


def test_token_digests_match_reference_tokenizer(spark, medium_dir, texts, library):
    actual = collect_sorted_rows(queries.bpe_round_trip(spark, medium_dir))
    assert len(actual) == len(texts)
    for doc_id, *summary in actual:
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert summary == [len(ids), digest(" ".join(map(str, ids))), digest(decoded)]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores = collect_by_key(queries.toxicity_scores(spark, large_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    labels = read_column_by_id(large_dir, "labels", "toxic")
    confusion_matrix = Counter(
        (toxic, scores[doc_id]["predicted"])
        for doc_id, toxic in labels.items()
        if scores[doc_id]["held_out"]
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "documents", "lang")
    predictions = collect_sorted_rows(
        queries.document_languages(spark, medium_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in predictions])
        > 0.98
    )


def test_shard_manifest(spark, medium_dir, texts):
    manifest = collect_by_key(queries.document_shards(spark, medium_dir), "doc_id")
    for doc_id, body in texts.items():
        row, text_bytes = manifest[doc_id], body.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 24)
    assert {row["shard"] for row in manifest.values()} == set(range(24))


def test_certain_pii_spans_match_reference_patterns(spark, medium_dir, texts):
    for doc_id, *counts, certain_digest, spans in collect_sorted_rows(
        queries.personal_data(spark, medium_dir)
    ):
        expected = test_pii.find_certain_spans(texts[doc_id])
        kind_counts, serialized_spans = Counter(span[0] for span in expected), [
            "%s:%d:%d" % s for s in expected
        ]
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert certain_digest == digest(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(spans.split(","))


def test_extracted_text_matches_article_elements(spark, medium_dir):
    actual_df = queries.page_main_text(spark, medium_dir)
    assert_matches_sql(
        actual_df.columns,
        collect_sorted_rows(actual_df),
        queries.ARTICLE_ELEMENT_TEXT_SQL,
        medium_dir,
    )


def test_nearest_vectors_match_brute_force(spark, medium_dir):
    embeddings = read_column_by_id(medium_dir, "embeddings", "embedding")
    vectors = [
        (vec_id, [int(1024 * x // 1) for x in vector])
        for vec_id, vector in embeddings.items()
    ]
    expected = test_vector_search.search_brute_force(
        vectors, [v for v in vectors if v[0] % 100 == 0], 10
    )
    assert (
        sorted(collect_sorted_rows(queries.nearest_vectors(spark, medium_dir)))
        == expected
    )


def test_non_finite_embeddings_are_excluded(spark, tmp_path):
    vectors = [[0.5], [-0.0001], [float("nan")], [float("-inf")], [None], None, [1e30]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(queries.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, -512)
    ]


def test_benchmark_leaks_match_brute_force(spark, medium_dir, texts):
    items = read_column_by_id(medium_dir, "benchmark", "text")
    leak_counts = Counter(
        doc_id
        for doc_id, *_ in test_decontamination.find_leaks_brute_force(
            texts.items(), items.items()
        )
    )
    actual = collect_sorted_rows(
        queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated", "n_items"
    )
    assert leak_counts and sorted(actual) == [
        (doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id in sorted(texts)
    ]


def test_pipeline_filters_in_order_then_redacts_and_tokenizes(
    spark, medium_dir, texts, library
):
    non_toxic_ids = collect_sorted_rows(
        queries.toxicity_scores(spark, medium_dir).where("predicted = 0"), "doc_id"
    )
    groups = test_jaccard.find_components_brute_force(
        {doc_id: texts[doc_id] for (doc_id,) in non_toxic_ids}
    )
    deduplicated = {
        doc_id: texts[doc_id]
        for doc_id, _, component_id in groups
        if doc_id == component_id
    }
    items = read_column_by_id(medium_dir, "benchmark", "text")
    contaminated_ids = {
        doc_id
        for doc_id, *_ in test_decontamination.find_leaks_brute_force(
            deduplicated.items(), items.items()
        )
    }

    actual = collect_by_key(corpus_pipeline.run(spark, medium_dir), "doc_id")
    assert len(actual) < len(deduplicated) < len(non_toxic_ids) < len(texts)
    assert actual.keys() == deduplicated.keys() - contaminated_ids
    for doc_id, row in actual.items():
        assert not test_pii.find_certain_spans(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        assert row["text"] == texts[doc_id] or any(map(str.isdigit, texts[doc_id]))
        assert (
            row["token_ids"]
            == library.encode(row["text"], add_special_tokens=False).ids
        )


@pytest.mark.parametrize("count", [0, 6])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, medium_dir, count):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a@b.co"),
        (3, "a@b.co"),
        (None, "x"),
        (5, text(1, 30_000)),
    ]
    rows = [(doc_id, body, None, None, None) for doc_id, body in edge_cases[:count]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = input_df = add_conflicting_columns(
        spark.createDataFrame(rows, schema), "component_id", "n_tokens"
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, medium_dir), name)
    assert docs.count() == count
