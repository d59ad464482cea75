"""Tests for benchmark leak detection, checked against a brute-force all-pairs comparison."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_words,
    text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from wardline.llm import decontamination
from wardline.operators import skew


def find_leaks_brute_force(docs, items, threshold=0.75):
    def extract_shingles(body):
        words = re.findall(r"[^\W_]+", (body or "").lower())
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingles_by_doc, shingles_by_item = (
        {n: extract_shingles(body) for n, body in rows} for rows in (docs, items)
    )
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and len(item_shingles & doc_shingles) >= threshold * len(item_shingles)
    ]


def benchmark(spark, rows):
    return add_conflicting_columns(
        documents(spark, rows).toDF("item_id", "text"), "item", "size"
    )


@pytest.mark.parametrize(("threshold", "fits"), [(0.75, True), (0.5, False)])
def test_leaks_match_brute_force_across_item_sizes(spark, monkeypatch, threshold, fits):
    if not fits:
        monkeypatch.setattr(skew, "BROADCAST_MAX_ROWS", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 1 << 10)
    rng = random.Random(2)
    items = [generate_words(-size, size) for size in [*range(5, 45), 90, 400]]
    docs = []
    for n in range(300):
        item = rng.choice(items)
        prefix = item[: rng.randint(len(item) // 2, len(item))]
        docs.append(
            f"{text(n + 500, 80)} {replace_random_words(prefix, n % 2, n)} {text(n + 900, 80)}"
        )
    items = list(map(" ".join, items))
    leaks_df = decontamination.find_leaks(
        documents(spark, docs), benchmark(spark, items), threshold
    )
    expected = find_leaks_brute_force(enumerate(docs), enumerate(items), threshold)
    assert 50 < len(expected) < 250
    assert_same_rows(collect_sorted_rows(leaks_df), expected)


def test_handles_edge_case_rows(spark):
    item = text(1, 14)
    items = benchmark(
        spark, [None, "", item, (2, item), "Yes, sir", (None, text(2, 9))]
    )
    contaminated_text = f'{text(3, 200_000)} "{item.upper().replace(" ", ", ")}"'
    rows = [
        None,
        "",
        contaminated_text,
        (2, contaminated_text),
        "yes sir",
        "oh yes sir",
        text(2, 30),
        (None, item),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "item_id", "hits", "size")
    assert collect_sorted_rows(decontamination.find_leaks(docs, items)) == [
        (2, 2, 1),
        (4, 4, 1),
        (6, None, 1),
    ]

    clean_df = decontamination.drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(0,), (1,), (5,), (None,)]
    assert decontamination.find_leaks(docs, items.limit(0)).isEmpty()
    assert decontamination.find_leaks(docs.limit(0), items).isEmpty()
