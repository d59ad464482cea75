"""Tests for streaming jobs, covering restarts between batches and recovery from failures."""

import os
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    format_csv_text,
    largest_partition_share,
    collect_sorted_rows,
    stay,
    inject_failure,
    read_table_records,
    visit,
)
from wardline.operators import cleaning
from wardline.plans.inputs import cleaned_visits
from wardline.schema import IDENTIFYING_COLUMNS, ISSUE_LOG_COLUMNS, VISITS_SCHEMA
from wardline.session import SHUFFLE_PARTITIONS_KEY
from wardline.sources import files, store
from wardline.sources.store import TableStore
from wardline.streaming import changelog, ingest, monitors, runner, visits

TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class StreamHarness:
    """Manages a landing directory and restarts a streaming job to process its new files."""

    def __init__(self, spark, base_dir, job, source=runner.visit_stream):
        self.landing = base_dir / "landing"
        self.target = str(base_dir / "store")
        self.landing.mkdir()
        self._commits = base_dir / "store" / "_checkpoint" / "commits"
        self._start = lambda: job(source(spark, str(self.landing), 1), self.target)

    def land(self, *records, columns=runner.INCOMING_VISIT_COLUMNS):
        file_name = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(records, columns), self.landing / file_name)
        return self

    def catch_up(self):
        self._start().awaitTermination()

    def lose_last_acknowledgement(self):
        """Simulate a crash after a batch is written but before its checkpoint commit."""
        batch_id = max(int(path.name) for path in self._commits.glob("[0-9]*"))
        for name in (
            str(batch_id),
            f".{batch_id}.crc",
            f"{batch_id}.crc",
            f".{batch_id}.crc.crc",
        ):
            (self._commits / name).unlink(missing_ok=True)


def test_streaming_cleaning_matches_batch_on_edge_cases(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 4)
    harness = StreamHarness(spark, tmp_path, visits.keep_cleaned_visits)
    records = read_table_records(awkward_dir, "visits_raw")
    for start in (0, 1, 2, 3, 0):
        harness.land(*records[start::4])
    harness.catch_up()

    stored_df = visits.read_cleaned_visits(spark, harness.target)
    assert_same_rows(
        collect_sorted_rows(stored_df),
        collect_sorted_rows(cleaned_visits(spark, awkward_dir)),
    )
    tables = TableStore(spark, harness.target).tables
    assert len(tables[visits.VISITS_TABLE].parts) == 4
    assert all(
        set(table.columns).isdisjoint(IDENTIFYING_COLUMNS) for table in tables.values()
    )


def test_stream_cleans_each_record_once_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(patient_id):
        call_count.add(1)
        return patient_id

    monkeypatch.setattr(
        cleaning, "research_id", lambda _: F.udf(count_calls)("patient_id")
    )
    original_conf = session.conf.getAll
    StreamHarness(session, tmp_path, visits.keep_cleaned_visits).land(
        visit(1), visit(2)
    ).catch_up()
    assert call_count.value == 2
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("lacking", ["patient_id", "row_id", "has_pcp"])
def test_file_missing_required_column_is_quarantined(spark, tmp_path, lacking):
    harness = StreamHarness(spark, tmp_path, visits.keep_cleaned_visits)
    columns = {
        name: dtype
        for name, dtype in runner.INCOMING_VISIT_COLUMNS.items()
        if name != lacking
    }
    harness.land(visit(5), visit(6, patient_id=None)).land(
        visit(1, patient_id="PT5"), columns=columns
    )
    harness.catch_up()
    assert collect_sorted_rows(
        visits.read_cleaned_visits(spark, harness.target), "row_id"
    ) == [(5,)]
    quarantined_df = TableStore(spark, harness.target).read(visits.QUARANTINE_TABLE)
    assert collect_sorted_rows(quarantined_df, "reason") == [
        (f"file lacks {lacking}",),
        ("no patient_id",),
    ]


def test_small_batch_prunes_unrelated_month_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.keep_readmission_alerts)
    harness.land(
        stay(1, 0, 2), stay(2, 9, 10), stay(3, 400, 470), stay(5, 520, 521)
    ).catch_up()
    unrelated_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob(f"*={2020 * 12 + 1}/*.parquet")
    }
    assert len(unrelated_files) == 2
    for path in unrelated_files:
        path.write_text("damaged on purpose, so that reading it would fail")
    harness.land(stay(4, 500, 510)).catch_up()
    for path, content in unrelated_files.items():
        path.write_bytes(content)
    alerts = collect_sorted_rows(
        visits.read_alerts(spark, harness.target), "index_row_id", "row_id"
    )
    assert alerts == [(1, 2), (3, 4), (4, 5)]


def test_compaction_applies_retractions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    harness = StreamHarness(spark, tmp_path, visits.keep_rolling_rates)
    for row_id in (3, 2, 1):
        harness.land(stay(row_id, 0, 1)).catch_up()
    table_store = TableStore(spark, harness.target)
    assert collect_sorted_rows(table_store.read("visits"), "row_id") == [(1,), (2,)]
    assert collect_sorted_rows(table_store.read("withdrawn_visits"), "row_id") == [(2,)]


def test_late_visits_update_and_retract_alerts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.keep_readmission_alerts)

    def ingest_and_get_alerts(*records):
        harness.land(*records).catch_up()
        return collect_sorted_rows(
            visits.read_alerts(spark, harness.target),
            "index_row_id",
            "row_id",
            "gap_days",
        )

    other_patient_stays = [stay(80, 0, 1, "PT2"), stay(90, 3, 4, "PT2")]
    assert ingest_and_get_alerts(
        stay(10, 0, 2), stay(20, 20, 22), *other_patient_stays
    ) == [(10, 20, 18), (80, 90, 2)]
    assert ingest_and_get_alerts(stay(30, 10, 12)) == [
        (10, 30, 8),
        (30, 20, 8),
        (80, 90, 2),
    ]
    assert ingest_and_get_alerts(stay(25, 10, 20), stay(40, 0, 9)) == [
        (10, 25, 8),
        (80, 90, 2),
    ]


def test_rolling_rates_count_each_visit_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, visits.keep_rolling_rates)
    harness.land(
        stay(5, "2020-01-05", 9, department="ICU"), stay(6, "2020-01-05", 9, "PT2")
    )
    harness.catch_up()
    harness.lose_last_acknowledgement()
    harness.land(stay(4, "2020-01-05", 9, readmitted_30day=1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure(patch, files, "create_text")
        harness.catch_up()
    harness.catch_up()

    assert sorted(
        collect_sorted_rows(visits.read_rolling_rates(spark, harness.target))
    ) == [
        (date(2019, 12, monday), "Cardiology", 2, 1, 0.5) for monday in (9, 16, 23, 30)
    ]


def test_daily_counts_are_idempotent_on_batch_replay(spark, tmp_path):
    late_arrival = {"received_at": datetime(2020, 2, 8, 23, 59, tzinfo=UTC)}
    harness = StreamHarness(spark, tmp_path, monitors.keep_daily_quality)
    harness.land(
        visit(1, **late_arrival, total_charges_usd=-1.0, bmi=5.0), visit(2)
    ).catch_up()
    harness.lose_last_acknowledgement()
    harness.land(visit(3, admit_date="unknown", bmi=float("nan"))).catch_up()

    assert collect_sorted_rows(monitors.read_daily_quality(spark, harness.target)) == [
        (date(2020, 1, 9), 2, 1, 0, 0, 0),
        (date(2020, 2, 8), 1, 0, 1, 1, 1),
    ]


def test_small_state_uses_fixed_partition_count(spark, configure, tmp_path):
    configure({SHUFFLE_PARTITIONS_KEY: "2000"})
    StreamHarness(spark, tmp_path, monitors.keep_daily_quality).land(
        visit(1)
    ).catch_up()
    partitions = list(tmp_path.glob("store/_checkpoint/state/0/[0-9]*"))
    assert len(partitions) == monitors.STATE_PARTITIONS
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2000"


def test_issue_type_outside_top_n_retains_count(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, monitors.keep_top_issues, runner.ledger_stream
    )

    def ingest_and_get_ranking(worker_no, issue_types):
        entries = (
            {"worker_no": worker_no, "issue_type": issue} for issue in issue_types
        )
        harness.land(*entries, columns=ISSUE_LOG_COLUMNS).catch_up()
        return collect_sorted_rows(monitors.read_top_issues(spark, harness.target))

    assert ingest_and_get_ranking(1, "abcdefghijklmnop")[-1] == ("o", 15, 1, 1)
    assert ingest_and_get_ranking(2, "p")[-2:] == [("n", 15, 1, 1), ("p", 1, 2, 2)]


def test_join_parallelism_scales_with_store_size(
    spark, tmp_path, monkeypatch, configure, as_if_large
):
    configure({SHUFFLE_PARTITIONS_KEY: "1"})
    monkeypatch.setattr(visits, "VISITS_PER_TASK", 50, raising=False)
    partition_shares = []
    original_withdraw = changelog.withdraw

    def spy_withdraw(table_store, name, df):
        partition_shares.append(largest_partition_share(df))
        return original_withdraw(table_store, name, df)

    def make_admissions(first_id, count, readmitted):
        outcome = {
            "readmitted_30day": readmitted,
            "days_to_readmission": 5 if readmitted else None,
        }
        return [stay(first_id + n, 0, 1, f"PT{n}", **outcome) for n in range(count)]

    monkeypatch.setattr(changelog, "withdraw", spy_withdraw)
    harness = StreamHarness(spark, tmp_path, visits.keep_rolling_rates)
    harness.land(*make_admissions(1000, 400, 0)).catch_up()
    harness.land(*make_admissions(1, 50, 1)).catch_up()

    assert len(partition_shares) == 1 and partition_shares[0] < 0.3
    rates_df = visits.read_rolling_rates(spark, harness.target)
    assert (
        collect_sorted_rows(rates_df, "visits", "readmitted", "rate")
        == [(400, 50, 0.125)] * 4
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"


@pytest.mark.parametrize(("chosen", "task_size"), [(None, "16m"), ("48m", "48m")])
def test_alerts_use_bounded_partition_sizes(
    spark, tmp_path, monkeypatch, chosen, task_size
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if chosen:
        session.conf.set(TASK_SIZE_SETTING, chosen)
    monkeypatch.setattr(visits, "VISITS_PER_TASK", 50, raising=False)
    partition_shares = {}
    task_sizes = set()
    original_add = changelog.add

    def spy_add(table_store, name, df):
        partition_shares[name] = largest_partition_share(df)
        task_sizes.add(df.sparkSession.conf.get(TASK_SIZE_SETTING))
        return original_add(table_store, name, df)

    monkeypatch.setattr(changelog, "add", spy_add)
    harness = StreamHarness(session, tmp_path, visits.keep_readmission_alerts)
    index_stays = [stay(1 + n, 0, 1, f"PT{n}") for n in range(200)]
    readmissions = [stay(1001 + n, 11, 12, f"PT{n}") for n in range(200)]
    harness.land(*index_stays, *readmissions).catch_up()

    assert (
        partition_shares[visits.VISITS_TABLE] < 0.3
        and partition_shares[visits.ALERTS_TABLE] < 0.3
    )
    assert task_sizes == {task_size}
    alerts = collect_sorted_rows(
        visits.read_alerts(session, harness.target),
        "row_id",
        "index_row_id",
        "gap_days",
    )
    assert_same_rows(alerts, [(1001 + n, 1 + n, 10) for n in range(200)])
    assert session.conf.get(TASK_SIZE_SETTING, None) == chosen


def test_each_file_is_ingested_once_regardless_of_age(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ingest.keep_raw_visits, runner.line_stream)
    harness.catch_up()
    assert ingest.read_load_log(spark, harness.target).isEmpty()

    # The malformed line is synthetic test data.
    (harness.landing / "a.csv").write_text(
        format_csv_text([visit(1), visit(2)]) + "too,short\n"
    )
    harness.catch_up()
    harness.lose_last_acknowledgement()
    (harness.landing / "b.csv").write_text(
        format_csv_text([visit(3)], VISITS_SCHEMA.required[1:])
    )
    (harness.landing / "c.csv").write_text(format_csv_text([visit(4)]))
    os.utime(harness.landing / "c.csv", (0, 0))
    harness.catch_up()

    load_log = collect_sorted_rows(ingest.read_load_log(spark, harness.target))
    assert [(os.path.basename(path), *counts) for path, *counts in load_log] == [
        ("a.csv", True, 2, 1),
        ("b.csv", False, 0, 1),
        ("c.csv", True, 1, 0),
    ]
    raw_df = TableStore(spark, harness.target).read(ingest.RAW_TABLE)
    assert collect_sorted_rows(raw_df, "line_id", "patient_id") == [
        (2, "PT1"),
        (3, "PT2"),
        (6, "PT4"),
    ]
