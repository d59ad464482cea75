"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, text, add_conflicting_columns
from tests.support import collect_records, collect_sorted_rows
from wardline.llm import bpe, ragged
from wardline.llm.vocabulary import read_vocabulary, required_lookahead, token_widths

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's DON'T we'll ''s 12,5%",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u212b",
    "a\x1cb\x85c\xa0 d \u2003e\u200bf\x00g  h \n i",
    "x<|endoftext|> y <|startoftext|><|endoftext|><|ENDOFTEXT|>",
    "日本語のテキスト 👩‍👩‍👧 é à ",
    "a" * 5_001 + " " + "!" * 3_000,
    "".join(random.Random(1).choices("etaoinshr", k=6_000)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_to_lists(texts, vocabulary):
    return [
        ids.tolist()
        for ids in bpe.encode_texts(pa.array(texts, pa.string()), vocabulary).rows()
    ]


def expected(texts, tokenizer):
    return [
        tokenizer.encode(body or "", add_special_tokens=False).ids for body in texts
    ]


def test_round_trip_matches_reference_on_edge_cases(spark, vocabulary, library):
    texts = [None, *EDGE_CASE_TEXTS, text(1, 50_000)]
    docs = documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    actual = collect_records(
        bpe.round_trip(add_conflicting_columns(docs, "token_ids"), vocabulary)
    )
    assert len(actual) == len(texts) + 2
    for row in actual:
        assert [row["token_ids"]] == expected([row["text"]], library) and row[
            "a.b"
        ] == "mine"
        assert row["decoded_text"] == library.decode(
            row["token_ids"], skip_special_tokens=False
        )
    assert bpe.encode(docs.limit(0), vocabulary).isEmpty()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.sampled_from(" \n's1a") | st.characters(max_codepoint=0x52F)),
        max_size=4,
    )
)
def test_encoding_matches_reference_on_arbitrary_text(vocabulary, library, texts):
    assert encode_to_lists(texts, vocabulary) == expected(texts, library)


def test_encoding_is_independent_of_segment_batch_size(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "SEGMENTS_IN_STEP", 3)
    assert encode_to_lists(EDGE_CASE_TEXTS[:7], vocabulary) == expected(
        EDGE_CASE_TEXTS[:7], library
    )


def test_long_word_is_encoded_incrementally_and_requires_lookahead(vocabulary, library):
    long_word = EDGE_CASE_TEXTS[-1:]
    assert (
        len(list(bpe.transduce(ragged.from_binary(pa.array(long_word)), vocabulary)))
        > 3
    )
    assert encode_to_lists(long_word, replace(vocabulary, lookahead=0)) != expected(
        long_word, library
    )


def test_lookahead_is_longest_merge_chain_with_increasing_rank():
    a, b, c, d = range(4)
    right_to_left = [(c, d, 4), (b, c, 5), (a, b, 6)]
    left_to_right = [(a, b, 4), (b, c, 5), (c, d, 6)]
    for merges, lookahead in ((right_to_left, 3), (left_to_right, 1), ([], 0)):
        assert required_lookahead(merges, token_widths(range(4), merges)) == lookahead
    with pytest.raises(ValueError, match="out of order"):
        token_widths(range(4), [(a, 5, 4), (a, b, 5)])


def test_incremental_decoding_matches_batch_decoding(vocabulary, library):
    ids = expected(EDGE_CASE_TEXTS[6:7], library)[0] + random.Random(2).choices(
        range(300), k=400
    )
    decoder, chunks = bpe.Decoder(vocabulary), []
    for token_id in ids:
        chunks.append(decoder.feed([token_id]))
        assert len(decoder.pending) <= 3
    assert "".join(chunks) + decoder.finish() == library.decode(
        ids, skip_special_tokens=False
    )


def test_null_and_unknown_ids_are_skipped(spark, vocabulary, library):
    df = spark.createDataFrame(
        [(None,), ([],), ([0, None, 10**9, -1, 1],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(df, vocabulary), "text") == [
        (library.decode([0, 1]),),
        ("",),
        ("",),
    ]


def test_rejects_unsupported_tokenizer(path, tmp_path):
    unsupported_config = json.loads(Path(path).read_text()) | {
        "normalizer": {"type": "StripAccents"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="StripAccents"):
        read_vocabulary(str(tmp_path / "tokenizer.json"))
