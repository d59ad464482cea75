"""Test suffix arrays and repeated substring removal against brute-force implementations."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_words,
    text,
    add_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_rows
from wardline.llm import census, ragged, repeats
from wardline.llm.suffix_array import compute_permuted_lcp, build_suffix_array

REPETITIVE_BYTES = st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff"])).map(
    b"".join
)


def remove_repeats_brute_force(rows, length=50):
    """Map each (doc_id, text) pair to its removed spans and remaining bytes."""
    first_doc_ids = {}
    for doc_id, body in sorted((row for row in rows if None not in row), reverse=True):
        data = body.encode()
        first_doc_ids |= {
            data[i : i + length]: doc_id for i in range(len(data) - length + 1)
        }
    results = {}
    for doc_id, body in rows:
        data = (body or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if doc_id is not None and first_doc_ids[data[i : i + length]] < doc_id:
                removed_mask[i : i + length] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, body] = list(zip(*ragged.runs(removed_mask))), kept_bytes
    return results


def assert_repeats_removed(docs, length=50, **options):
    actual = collect_records(repeats.remove_repeats(docs, length, **options))
    rows = collect_sorted_rows(docs, "doc_id", "text")
    expected = remove_repeats_brute_force(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[row["doc_id"], row["text"]]


@settings(deadline=None, max_examples=300)
@given(st.binary() | REPETITIVE_BYTES)
@example(text(1, 40).encode() * 9)
def test_suffix_array_and_lcp_match_brute_force(data):
    expected_order = sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = {
        b: len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in pairwise(expected_order)
    }
    values = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(values)
    assert suffix_array.tolist() == expected_order
    assert compute_permuted_lcp(values, suffix_array).tolist() == [
        expected_lcp.get(i, 0) for i in range(len(data))
    ]


def test_remove_repeats_handles_edge_case_rows_and_match_boundaries(spark):
    a = text(1, 40)
    b = text(2, 40)
    c = "".join(map(chr, range(48, 123)))
    rows = [
        (9, f"{a} {b}"),
        (-3, a),
        (10, f"{text(3, 30)} " * 3),
        (11, c[:60]),
        (12, f"({c[:49]})({c[5:55]})"),
        (13, c[35:] + "é"),
        (14, c[20:] + "è"),
        (15, c[20:] + "é"),
        (9, b),
        (16, b),
        (16, b),
        (None, a),
        (17, None),
        (18, ""),
        (19, "\0" * 300),
        (20, "\0" * 51 + "ab" * 400),
        (21, "ba" * 40),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "source", "start", "spans", "kept_bytes", "block"
    )
    assert_repeats_removed(docs)
    assert_repeats_removed(docs.limit(0))


@pytest.mark.parametrize(
    "routing",
    [repeats.RoutingThresholds(), repeats.RoutingThresholds(4, 30)],
    ids=["rare", "hot"],
)
def test_removes_repeats_across_blocks_parts_and_shards(spark, monkeypatch, routing):
    monkeypatch.setattr(census, "BLOCK_BYTES", 9_000)
    monkeypatch.setattr(repeats, "PART_BYTES", 4_096)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3_000)
    rng = random.Random(1)
    original = generate_words(0, 120)
    passage = text(-1, 55)
    texts = [replace_random_words(original, rng.randrange(5), n) for n in range(60)]
    texts += [f"{text(n, 20)} {passage} {text(n + 99, 9)}" for n in range(2, 60)]
    texts += [replace_random_words(generate_words(500, 4_000), 9, n) for n in range(3)]
    assert_repeats_removed(
        documents(spark, rng.sample(texts, len(texts))), routing=routing
    )


def test_removes_repeats_from_long_texts_with_custom_length(spark):
    long_text = text(1, 120_000)
    assert_repeats_removed(
        documents(spark, [long_text, long_text[250_000:280_000] + text(2, 9)]),
        length=17,
    )
