"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import get_query_plan
from wardline.operators.cleaning import clean
from wardline.plans import named_queries
from wardline.plans.inputs import raw_visits

pytestmark = pytest.mark.usefixtures("as_if_large")

VISIT_KEY_COLUMNS = {"row_id", "patient_id", "admit_date"}


@pytest.fixture
def plan(spark, small_dir, capsys):
    return lambda name: get_query_plan(named_queries()[name](spark, small_dir), capsys)


def get_shuffle_column_counts(plan_text):
    """Return the number of columns in each shuffle."""
    return [
        int(count) for count in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan_text)
    ]


def test_cleaning_uses_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    plan_text = get_query_plan(clean(raw_visits(spark, small_dir)), capsys)
    assert len(get_shuffle_column_counts(plan_text)) == 1
    assert "Python" not in plan_text


def test_table_read_preserves_session_config_and_uses_vectorized_scan(
    spark, small_dir, capsys
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    raw_visits(session, small_dir)
    assert session.conf.getAll == original_conf
    assert "Batched: true" in get_query_plan(raw_visits(spark, small_dir), capsys)
