"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_words,
    text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardline.llm import census, jaccard


def find_components_brute_force(texts, threshold_percent=75, width=5):
    """Return sorted (doc id, shingle count, component id) tuples for an id-to-text mapping."""
    shingles = {}
    for doc_id, body in texts.items():
        words = (body or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = (
            len(shingles[a] & shingles[b])
            if component_ids[a] != component_ids[b]
            else 0
        )
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                n: low if root == high else root for n, root in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (50, 1)])
def test_groups_match_brute_force_near_threshold(spark, monkeypatch, percent, width):
    monkeypatch.setattr(census, "BLOCK_BYTES", 9_000)
    rng = random.Random(percent)
    chain_words = generate_words(9, 400)
    texts = [
        replace_random_words(generate_words(n % 4, 100 + n % 9), rng.randrange(6), n)
        for n in range(160)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 6)))
        for _ in range(90)
    ]
    rng.shuffle(texts)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, texts), percent / 100, width
    )
    assert sorted(collect_sorted_rows(groups_df)) == find_components_brute_force(
        dict(enumerate(texts)), percent, width
    )


def test_finds_all_similar_representative_pairs_and_exact_duplicates(spark):
    words = generate_words(5, 60)
    texts = [" ".join(words[start : start + 39]) for start in (0, 2, 5, 6, 2, 20)]
    pairs_df, duplicates_df = jaccard.find_similar_pairs(documents(spark, texts))
    offsets = {(0, 1): 2, (0, 2): 5, (1, 2): 3, (1, 3): 4, (2, 3): 1}
    assert collect_sorted_rows(pairs_df) == [
        (*pair, (35 - n) / (35 + n)) for pair, n in offsets.items()
    ]
    assert collect_sorted_rows(duplicates_df) == [(4, 1)]


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(1, 150_000)
    texts = [None, "", " \n", "One two", "one\tTWO ", "É x", "é x", "one\xa0two"]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, 99, 1),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*texts, (4, texts[4]), (None, "one two")]), "size", "block"
    )
    actual = collect_sorted_rows(jaccard.find_near_duplicate_groups(docs))
    assert actual.pop() == (None, 1, None)
    assert sorted(actual) == sorted(
        [*find_components_brute_force(dict(enumerate(texts))), (4, 1, 3)]
    )

    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")} == {
        *range(12),
        None,
    } - {4, 9}


def test_empty_input_returns_empty_result(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_large_duplicate_groups_need_few_comparisons_per_document(spark, monkeypatch):
    original_verify = jaccard._verified
    compared_pairs = []

    def verify_spy(pairs, *args):
        compared_pairs.extend(collect_sorted_rows(pairs))
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    texts = [
        replace_random_words(generate_words(1, 300), 3, n) for n in range(1_000)
    ] + [text(2, 50)] * 1_000
    groups_df = jaccard.find_near_duplicate_groups(documents(spark, texts))
    assert set(collect_sorted_rows(groups_df, "component_id")) == {(0,), (1_000,)}
    assert len(compared_pairs) == len(set(compared_pairs)) < 10_000
