"""Test that bitmap-based deduplication and row numbering match the shuffle-based results."""

import pytest

from tests.support import collect_sorted_rows
from wardline.operators import bitmaps
from wardline.operators.cleaning import deduplicate_visits
from wardline.operators.numbering import with_dense_keys_by_id


@pytest.mark.parametrize(
    ("row_ids", "fits"),
    [
        ((64, 63, -1, -64, 2**62), True),
        ((7, 7, 1, 2, 3), False),
        ((1, 2, 3, 4, 2), False),
        ((None, 1, 2, 3, 4), False),
        ((), False),
    ],
)
def test_keys_first_deduplication_matches_default(spark, row_ids, fits):
    visit_keys = [
        ("A", "2020-01-01"),
        ("A", "2020-01-01"),
        ("A", ""),
        ("A", None),
        (None, None),
    ]
    df = spark.createDataFrame(
        [(row_id, *key) for row_id, key in zip(row_ids, visit_keys, strict=False)],
        "row_id bigint, patient_id string, admit_date string",
    )
    assert bitmaps.fits_bitmap(df, "row_id") == fits
    assert collect_sorted_rows(
        deduplicate_visits(df, keys_first=True)
    ) == collect_sorted_rows(deduplicate_visits(df))


@pytest.mark.parametrize(("most_words", "fits"), [(100, True), (3, False)])
def test_dense_keys_follow_id_order_with_and_without_bitmap(
    spark, monkeypatch, most_words, fits
):
    monkeypatch.setattr(bitmaps, "BROADCAST_MAX_WORDS", most_words)
    ids = [-(2**63), *range(-130, 130), *range(200, 900, 7), 2**62 + 1, 2**63 - 1]
    df = spark.createDataFrame([(n,) for n in reversed(ids)], "id bigint")
    assert bitmaps.fits_bitmap(df, "id") == fits
    assert dict(collect_sorted_rows(with_dense_keys_by_id(df, "id", "key"))) == {
        n: key for key, n in enumerate(ids, 1)
    }
