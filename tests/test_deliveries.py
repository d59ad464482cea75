"""Tests for ingesting CSV deliveries. All patient data and malformed lines are synthetic."""

import csv
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    format_csv_line,
    format_csv_text,
    create_dataframe,
    get_query_plan,
    collect_sorted_rows,
    read_table_records,
    visit,
)
from wardline.operators import deliveries
from wardline.operators.cleaning import clean
from wardline.plans import specification
from wardline.plans.cleaning import clean_csv_files, csv_header_check, csv_read_visits
from wardline.schema import VISITS_SCHEMA, ExtractSchema, MissingColumnsError
from wardline.sources.extracts import delivery_to_extract, read_extract


@pytest.fixture
def read_delivery(spark, tmp_path):
    def write_and_read(file_contents):
        for name, text in file_contents.items():
            (tmp_path / "delivery" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "delivery" / name).write_bytes(text.encode())
        return read_extract(
            spark, str(tmp_path / "delivery"), str(tmp_path / "quarantine")
        )

    return write_and_read


def test_matches_columns_by_name_regardless_of_order_and_line_endings(read_delivery):
    record = visit(1, last_name=' O"Hara, Jr. ', zip_code="00845", first_name="Zoë")
    extract_df = read_delivery(
        {
            "a.csv": format_csv_text([record]),
            "b.csv": format_csv_text(
                [record], ["note", *reversed(VISITS_SCHEMA.required)], line_end="\r\n"
            ),
            "c.csv": "﻿" + format_csv_text([record]),
        }
    )
    assert (
        collect_sorted_rows(extract_df, *VISITS_SCHEMA.columns)
        == [tuple(map(record.get, VISITS_SCHEMA.columns))] * 3
    )


def test_ignores_leading_row_id_column(read_delivery):
    records = [visit(7, state="N/A", age="65.0"), visit(8, patient_id="NULL")]
    extract_df = read_delivery(
        {"a.csv": format_csv_text(records, ["row_id", *VISITS_SCHEMA.columns])}
    )
    assert collect_sorted_rows(extract_df, "row_id", "patient_id", "state", "age") == [
        (2, "PT7", None, 65)
    ]


def test_rejects_hidden_files_with_reason(spark, read_delivery, tmp_path):
    file_names = ["a.csv", "_b.csv", "late/.c.csv", "_old/d.csv"]
    extract_df = read_delivery(
        dict.fromkeys(file_names, format_csv_text([visit(1)])) | {"_SUCCESS": ""}
    )
    assert extract_df.count() == 1
    rejected_files = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine/files")), "file_name", "reason"
    )
    assert [path.split("delivery/")[1] for path, _ in rejected_files] == [
        "_b.csv",
        "_old",
        "late/.c.csv",
    ]
    assert all("starts with _" in reason for _, reason in rejected_files)
    with pytest.raises(ValueError, match="_b.csv"):
        read_extract(
            spark, str(tmp_path / "delivery"), str(tmp_path / "unused"), "export"
        )


def test_reads_partitioned_parquet_regardless_of_directory_name(spark, tmp_path):
    visits_df = create_dataframe(spark, [visit(1), visit(2, state="QB")])
    visits_df.write.partitionBy("state").parquet(str(tmp_path / "extract"))
    extract_df = read_extract(
        spark, str(tmp_path / "extract"), str(tmp_path / "unused"), "parquet"
    )
    assert collect_sorted_rows(extract_df, "row_id", "state") == [(1, "QA"), (2, "QB")]


def test_unparseable_values_become_null(read_delivery):
    records = [
        visit(1, age="65.0", bmi="2.5e1", has_pcp="TRUE", state="Unknown"),
        visit(2, age="2.5", bmi="high", has_pcp="yes", state="N/A"),
        visit(3, age="3000000000", bmi="Infinity", has_pcp=" true", state="None"),
    ]
    extract_df = read_delivery({"a.csv": format_csv_text(records)})
    assert collect_sorted_rows(
        extract_df, "patient_id", "age", "bmi", "has_pcp", "state"
    ) == [
        ("PT1", 65, 25.0, True, "Unknown"),
        ("PT2", None, None, None, None),
        ("PT3", None, None, None, None),
    ]


def test_long_field_is_not_truncated(read_delivery):
    medications = '"Examplol", oral|' * 20_000
    extract_df = read_delivery(
        {"a.csv": format_csv_text([visit(1, medications=medications)])}
    )
    assert extract_df.first().medications == medications


def test_parse_lines_matches_standard_csv_for_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(1, 8) for chars in product(',"x', repeat=size)
    ]
    numbered_lines = [
        (n, "a.csv", line) for n, line in enumerate(["one,other", *lines], -1)
    ]
    lines_df = spark.createDataFrame(numbered_lines, ["line_id", "file_name", "line"])
    delivery = deliveries.parse_lines(
        lines_df, ExtractSchema({"one": "string", "other": "string"})
    )

    field_pattern = '("([^"]|"")*"|[^",]*)'
    expected = [
        (n, *(text or None for text in next(csv.reader([line]))))
        for n, line in enumerate(lines)
        if re.fullmatch(f"{field_pattern},{field_pattern}", line)
    ]
    assert (
        sorted(collect_sorted_rows(delivery.usable_rows().drop("file_name")))
        == expected
    )


def test_quarantines_rejected_lines_and_files_with_reason(
    spark, read_delivery, tmp_path
):
    valid_line = format_csv_line(visit(1))
    rejected_lines = {
        "": "empty line",
        f'"{valid_line}': "broken quoting",
        f"{valid_line},": "wrong number of fields",
        format_csv_line(visit(2, patient_id="NULL")): "no patient_id",
    }
    columns_without_age = [name for name in VISITS_SCHEMA.required if name != "age"]
    extract_df = read_delivery(
        {
            "a.csv": format_csv_text([]) + "\n".join([*rejected_lines, valid_line]),
            "b.csv": format_csv_text([visit(3)], columns_without_age),
        }
    )
    rejected_lines[format_csv_line(visit(3), columns_without_age)] = "header lacks age"

    assert collect_sorted_rows(extract_df, "patient_id") == [("PT1",)]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "lines"))
    assert dict(collect_sorted_rows(quarantined_df, "line", "reason")) == rejected_lines
    [rejected_file] = spark.read.parquet(
        str(tmp_path / "quarantine" / "files")
    ).collect()
    assert (
        rejected_file.file_name.endswith("b.csv")
        and rejected_file.missing_columns == "age"
    )


def test_raises_when_no_file_has_all_required_columns(read_delivery, tmp_path):
    with pytest.raises(MissingColumnsError, match="patient_id"):
        read_delivery(
            {"a.csv": format_csv_text([visit(1)], VISITS_SCHEMA.required[1:])}
        )
    assert not (tmp_path / "quarantine").exists()


def test_raises_when_directory_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_extract(spark, str(tmp_path / "nowhere"), str(tmp_path / "quarantine"))


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_clean_csv_files_matches_reference_sql(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    extract_df = delivery_to_extract(csv_read_visits(spark, data_dir)).selectExpr(
        "*", "0 AS received_at"
    )
    pq.write_table(extract_df.toArrow(), tmp_path / "visits_raw.parquet")
    cleaned_df = clean_csv_files(spark, data_dir)
    statement = specification.load_statements()["clean_visits"]
    assert_matches_sql(
        cleaned_df.columns, collect_sorted_rows(cleaned_df), statement, tmp_path
    )


def test_cleaning_lines_table_matches_cleaning_csv_files(
    spark, small_dir, read_delivery
):
    lines = sorted(
        read_table_records(small_dir, "visit_csv_lines"),
        key=lambda line: line["line_id"],
    )
    file_contents = {}
    for line in lines:
        file_contents[line["file_name"]] = (
            file_contents.get(line["file_name"], "") + line["line"] + "\n"
        )
    from_files_df = clean(
        read_delivery(
            {f"{n:04d}.csv": text for n, text in enumerate(file_contents.values())}
        )
    )
    from_table_df = clean_csv_files(spark, small_dir)
    assert_same_rows(
        collect_sorted_rows(from_files_df.drop("row_id")),
        collect_sorted_rows(from_table_df.drop("row_id")),
    )


def test_header_check_plan_has_no_sort(spark, small_dir, capsys):
    assert "Sort" not in get_query_plan(csv_header_check(spark, small_dir), capsys)
