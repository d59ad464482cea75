"""Tests for shared column expressions, covering boundary and invalid values."""

import math
from collections import Counter
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import collect_by_key, create_dataframe, collect_sorted_rows
from wardline.functions import dates, text
from wardline.functions.draws import Draw


def assert_expression_results(spark, expression, data_type, cases):
    """Assert that `expression`, evaluated on the `value` column, returns each expected result."""
    rows = [{"row_id": n, "value": value} for n, value in enumerate(cases)]
    df = create_dataframe(spark, rows, {"row_id": "bigint", "value": data_type})
    results = collect_by_key(df.select("row_id", expression.alias("result")))
    assert {value: results[n]["result"] for n, value in enumerate(cases)} == cases


def test_trim_whitespace_strips_only_unicode_whitespace(spark):
    cases = {"\t a b\xa0　\n": "a b", " ": "", "​x": "​x", None: None}
    assert_expression_results(spark, text.trim_whitespace("value"), "string", cases)


def test_entries_are_trimmed_and_preserve_order_and_duplicates(spark):
    cases = {
        "b| a c ||\xa0|b": ["b", "a c", "b"],
        "|": [],
        "": [],
        None: [],
        "x\ny": ["x\ny"],
    }
    assert_expression_results(spark, text.entries("value"), "string", cases)


def test_pieces_preserves_element_positions(spark):
    assert_expression_results(
        spark, text.pieces("value"), "string", {"a|| b|": ["a", "", " b", ""], None: []}
    )


def test_parse_iso_date_accepts_only_year_month_day(spark):
    invalid_dates = [
        "2021",
        "2021-02-29",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T08",
        "1/5/2020",
    ]
    cases = {"2020-2-29": date(2020, 2, 29), **dict.fromkeys([*invalid_dates, None])}
    assert_expression_results(spark, dates.parse_iso_date("value"), "string", cases)


def test_parse_hour_requires_valid_hh_mm(spark):
    cases = {"00:00": 0, "23:59": 23, "24:00": None, "7:05": None, "07:60": None}
    assert_expression_results(spark, dates.parse_hour(F.col("value")), "string", cases)


def test_to_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2020, 1, 5, 23, 59, tzinfo=UTC): date(2020, 1, 5),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_expression_results(spark, dates.to_utc_date("value"), "timestamp", cases)


def test_draws_are_uniform_and_independent_across_labels_and_seeds(spark):
    draws = [Draw(1).about("a"), Draw(1).about("b"), Draw(2).about("a")]
    random_bits = (draw.below(2).alias(f"coin_{n}") for n, draw in enumerate(draws))
    outcomes = Counter(
        collect_sorted_rows(spark.range(8_000).toDF("row_id").select(*random_bits))
    )
    assert len(outcomes) == 8
    assert all(abs(count - 1_000) < 150 for count in outcomes.values())
