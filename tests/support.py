"""Shared helpers for building test data and comparing results."""

import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wardline.schema import CLEANED_COLUMNS, VISITS_SCHEMA, WAREHOUSE_TABLES, to_ddl
from wardline.streaming.runner import INCOMING_VISIT_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A valid visit record for a fictional patient.
DEFAULT_VISIT = {
    "first_name": "Ada",
    "last_name": "Example",
    "date_of_birth": "1960-03-04",
    "age": 60,
    "gender": "Female",
    "race_ethnicity": "Group A",
    "state": "QA",
    "zip_code": "27513",
    "insurance_type": "Private",
    "visit_number": 1,
    "admit_date": "2020-01-05",
    "admit_time": "08:30",
    "discharge_date": "2020-01-08",
    "length_of_stay_days": 3.0,
    "department": "Cardiology",
    "admit_type": "Elective",
    "primary_dx_code": "A10.1",
    "primary_dx_description": "Example condition",
    "secondary_dx_codes": "B20|C30.55",
    "procedure_codes": "00100",
    "procedure_descriptions": "Scan",
    "medications": "Examplol",
    "attending_provider_id": "AP1",
    "bp_systolic": 120.0,
    "bp_diastolic": 80.0,
    "heart_rate_bpm": 70.0,
    "o2_saturation_pct": 97.0,
    "temperature_f": 98.6,
    "bmi": 25.0,
    "total_charges_usd": 9000.0,
    "readmitted_30day": 0,
    "discharge_disposition": "Home",
    "patient_satisfaction_score": 8.0,
    "inpatient_mortality": 0,
    "has_pcp": True,
    "lives_alone": False,
    "has_transportation": True,
    "ed_visits_past_6mo": 1,
    "glucose_mg_dl": 100.0,
    "creatinine_mg_dl": 1.0,
    "potassium_meq_l": 4.0,
    "sodium_meq_l": 140.0,
    "wbc_k_ul": 7.0,
    "hemoglobin_g_dl": 13.0,
    "received_at": datetime(2020, 1, 9, tzinfo=UTC),
}


def visit(row_id, **overrides):
    """Build a default raw visit with a patient ID derived from `row_id`, then apply `overrides`."""
    return {"row_id": row_id, "patient_id": f"PT{row_id}", **DEFAULT_VISIT, **overrides}


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def stay(row_id, admitted, discharged, patient="PT1", **overrides):
    """Build a raw visit with dates given as day offsets from 2020-01-01 or as literal values."""
    admit_date, discharge_date = (
        str(day(value)) if isinstance(value, int) else value
        for value in (admitted, discharged)
    )
    dates = {"admit_date": admit_date, "discharge_date": discharge_date}
    return visit(row_id, patient_id=patient, **dates, **overrides)


def create_arrow_table(rows, columns):
    return pa.Table.from_pylist(
        rows, pa.schema({n: ARROW_TYPES[t] for n, t in columns.items()})
    )


def create_dataframe(spark, rows, columns=INCOMING_VISIT_COLUMNS):
    return spark.createDataFrame(create_arrow_table(rows, columns), to_ddl(columns))


def get_warehouse_columns(table):
    return {
        name: CLEANED_COLUMNS.get(name, "bigint") for name in WAREHOUSE_TABLES[table]
    }


def format_csv_line(record, columns=tuple(VISITS_SCHEMA.columns)):
    def format_field(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    return ",".join(format_field(record.get(name)) for name in columns)


def format_csv_text(records, columns=tuple(VISITS_SCHEMA.columns), line_end="\n"):
    return line_end.join(
        [
            ",".join(columns),
            *(format_csv_line(record, columns) for record in records),
            "",
        ]
    )


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame as a sorted list of tuples, optionally selecting `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key="row_id"):
    records = collect_records(df)
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records), f"{key} repeats"
    return records_by_key


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, with float tolerance and NaNs treated as equal."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(map(_values_equal, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} is not {expected_row}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(columns, rows, statement, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())


def query_sql_records(statement, data_dir):
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def read_table_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def largest_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(monkeypatch, target, method, when=lambda *args: True):
    """Patch `method` to raise `Stopped` if its positional arguments satisfy `when`."""
    original = getattr(target, method)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, wrapper)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def _sort_rows(rows):
    def sort_key(row):
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
