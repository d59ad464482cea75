"""Tests for publishing extracts and formatting the data quality report."""

import pytest

from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows, visit
from wardline.jobs import publishing
from wardline.plans.inputs import raw_visits
from wardline.schema import ISSUE_LOG_COLUMNS, VISITS_SCHEMA, MissingColumnsError


@pytest.mark.parametrize("file_format", publishing.FILE_FORMATS)
def test_round_trip_preserves_edge_case_values(
    spark, awkward_dir, tmp_path, file_format
):
    raw_df = raw_visits(spark, awkward_dir)
    path = str(tmp_path / "new" / "visits.csv")
    publishing.publish_extract(
        create_dataframe(spark, [visit(10**6)]), path, file_format
    )
    published_df = publishing.publish_extract(raw_df, path, file_format)
    assert_same_rows(
        collect_sorted_rows(published_df),
        collect_sorted_rows(raw_df, *VISITS_SCHEMA.numbered_columns),
    )
    assert [directory.name for directory in (tmp_path / "new").iterdir()] == [
        f"visits.{file_format}"
    ]


@pytest.mark.parametrize("file_format", publishing.FILE_FORMATS)
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, file_format, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="not replaced"):
        publishing.publish_extract(
            create_dataframe(spark, [visit(1)]), str(tmp_path / target), file_format
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_overwrites_partial_output_from_interrupted_write(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "part-00007.csv").write_text("half a fi")
    assert (
        publishing.publish_extract(
            create_dataframe(spark, [visit(1)]), str(tmp_path)
        ).count()
        == 1
    )


def test_missing_columns_are_reported_in_order_and_nothing_is_written(spark, tmp_path):
    raw_df = create_dataframe(spark, [visit(1)]).drop("state", "bmi", "hba1c_pct")
    with pytest.raises(MissingColumnsError) as exc_info:
        publishing.publish_extract(raw_df, str(tmp_path / "visits.csv"))
    assert exc_info.value.names == ["bmi", "state"]
    assert not list(tmp_path.iterdir())


def test_quality_report_lists_counts_then_examples(spark, tmp_path):
    log_rows = [
        (1, 2, "typo", 7, "second worker"),
        (2, 1, "typo", 8, "two\nlines, 100%s"),
        (3, 1, "invalid_zip", None, "no row"),
    ]
    issue_log_df = create_dataframe(
        spark,
        [dict(zip(ISSUE_LOG_COLUMNS, row)) for row in log_rows],
        ISSUE_LOG_COLUMNS,
    )
    publishing.publish_quality_report(issue_log_df, str(tmp_path / "report.txt"))
    assert (tmp_path / "report.txt").read_text().splitlines() == [
        "Data quality report",
        "",
        "Issues by type",
        "  1. typo: 2",
        "  2. invalid_zip: 1",
        "",
        "Examples",
        "  typo",
        "    row 8: two lines, 100%s",
        "    row 7: second worker",
    ]
