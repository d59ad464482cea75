"""Incrementally maintain cleaned visits, readmission alerts and rolling rates from raw records.

Visits are deduplicated to the record with the lowest `row_id`, which can arrive arbitrarily late.
No watermark can finalize a visit, so state is kept in a table rather than in executor memory. Each
micro-batch appends its records and, for duplicate visits, retracts the higher `row_id`. Alerts and
rates are updated from those changes. Reprocessing a record does not change the results.
"""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.dates import week_start_date
from wardline.operators import cleaning, rates, timeline
from wardline.operators.skew import first_per_key
from wardline.schema import CLEANED_COLUMNS
from wardline.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    run_concurrently,
    apply_tuning_defaults,
)
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore
from wardline.streaming import changelog
from wardline.streaming.changelog import PERIOD_COLUMN
from wardline.streaming.runner import (
    SOURCE_FILE_COLUMN,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    missing_columns,
    write_stream_to_store,
)

log = logging.getLogger(__name__)

VISITS_TABLE = "visits"
ALERTS_TABLE = "alerts"
RATES_TABLE = "rolling_rates"
QUARANTINE_TABLE = "quarantine"
WINDOW_WEEKS = 4
NUM_UNDATED_PERIODS = 16
VISITS_PER_TASK = 250_000
# Narrow visit rows shuffle at about 60 bytes each, so AQE would coalesce a million into one task.
NARROW_TUNING_CONFIG = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

_RATE_INPUT_COLUMNS = ("admit_date", "department", "readmitted_30day")
_VALIDATION_COLUMNS = (SOURCE_FILE_COLUMN, "reason")
_ADMIT_MONTH_EXPR = "year(admit_date) * 12 + month(admit_date)"
_SHORTEST_MONTH_DAYS = 28


def keep_cleaned_visits(
    raw_df: DataFrame,
    target: str,
    id_salt: str = "",
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the table that `read_cleaned_visits` returns.

    Every action on a micro-batch recomputes all columns of the stream, so the stream stays raw and
    records are cleaned once, on write. Tuning applies only to the stream's own session.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        apply_tuning_defaults(batch.sparkSession)
        _upsert_visits(
            store,
            _clean_records(
                _quarantine_invalid_records(store, batch),
                list(CLEANED_COLUMNS),
                id_salt,
            ),
        )

    return write_stream_to_store(
        _validate_records(raw_df), target, process_batch, trigger
    )


def keep_readmission_alerts(
    raw_df: DataFrame,
    target: str,
    id_salt: str = "",
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the table that `read_alerts` returns. Only changed timelines are recomputed."""
    stays_df = _clean_records(
        _validate_records(raw_df),
        [*timeline.STAY_COLUMNS, *_VALIDATION_COLUMNS],
        id_salt,
    )
    return write_stream_to_store(stays_df, target, _update_alerts, trigger)


def keep_rolling_rates(
    raw_df: DataFrame,
    target: str,
    id_salt: str = "",
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain per-department readmission rates over four-week windows starting every Monday."""
    rate_input_df = _clean_records(
        _validate_records(raw_df),
        ["row_id", *_RATE_INPUT_COLUMNS, *_VALIDATION_COLUMNS],
        id_salt,
    )
    return write_stream_to_store(rate_input_df, target, _update_rates, trigger)


def read_cleaned_visits(spark: SparkSession, target: str) -> DataFrame:
    return changelog.read_active_rows(
        TableStore(spark, target), VISITS_TABLE
    ).selectExpr(*CLEANED_COLUMNS)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    alerts_df = changelog.read_active_rows(TableStore(spark, target), ALERTS_TABLE)
    return alerts_df.drop(changelog.ADDED_IN_COLUMN, PERIOD_COLUMN)


def read_rolling_rates(spark: SparkSession, target: str) -> DataFrame:
    return TableStore(spark, target).read(RATES_TABLE)


def _validate_records(raw_df: DataFrame) -> DataFrame:
    """Cast records to their declared types and add the source file and any rejection `reason`."""
    source_file = (
        F.col(SOURCE_FILE_COLUMN)
        if SOURCE_FILE_COLUMN in raw_df.columns
        else F.lit(None).cast("string")
    )
    missing_id_reasons = (
        F.when(F.isnull(name), f"no {name}") for name in ("row_id", "patient_id")
    )
    conformed_df = cleaning.conform(
        raw_df.withColumn(SOURCE_FILE_COLUMN, source_file), keep=[SOURCE_FILE_COLUMN]
    )
    return conformed_df.withColumn("reason", F.coalesce(*missing_id_reasons))


def _clean_records(
    records_df: DataFrame, columns: Sequence[str], id_salt: str
) -> DataFrame:
    """Clean records and add a hashed `visit_key` to deduplicate on without exposing the patient ID.

    Records of the same visit share a raw admission date string, and therefore a period: the
    admission month or, for undated visits, a negative hash bucket.
    """
    natural_key = F.to_json(F.expr("array(patient_id, coalesce(admit_date, ''))"))
    visit_key = F.unhex(F.sha2(F.concat(F.lit(id_salt), natural_key), 256))
    period_expr = f"coalesce({_ADMIT_MONTH_EXPR}, -1 - pmod(hash(visit_key), {NUM_UNDATED_PERIODS})) AS {PERIOD_COLUMN}"
    cleaned_df = cleaning.repair(records_df.withColumn("visit_key", visit_key), id_salt)
    return cleaned_df.selectExpr(*columns, "visit_key", period_expr)


def _quarantine_invalid_records(store: TableStore, batch: DataFrame) -> DataFrame:
    """Quarantine records with a missing ID or from a file with missing columns; return the rest.

    Invalid records are listed in `QUARANTINE_TABLE` with their source file and rejection reason.
    The scan that finds them also counts the batch to set the number of shuffle partitions.
    """
    file_counts = (
        batch.groupBy(SOURCE_FILE_COLUMN).agg(F.count("reason"), F.count("*")).collect()
    )
    _tune_shuffle_partitions(store, sum(row_count for _, _, row_count in file_counts))
    invalid_counts = {file: invalid_count for file, invalid_count, _ in file_counts}
    missing_by_file = missing_columns(store.spark, filter(None, invalid_counts))
    reasons = {
        file: f"file lacks {','.join(names)}"
        for file, names in missing_by_file.items()
        if names
    }
    if reasons:
        reason_map = F.map_from_arrays(
            F.lit(list(reasons)), F.lit(list(reasons.values()))
        )
        batch = batch.withColumn(
            "reason", F.coalesce(reason_map[F.col(SOURCE_FILE_COLUMN)], "reason")
        )
    if reasons or any(invalid_counts.values()):
        invalid_df = batch.where("reason IS NOT NULL").select(
            SOURCE_FILE_COLUMN, "row_id", "reason"
        )
        log.warning(
            "%d records are quarantined",
            store.append(QUARANTINE_TABLE, invalid_df).count(),
        )
    return batch.where("reason IS NULL").drop(SOURCE_FILE_COLUMN, "reason")


def _tune_shuffle_partitions(store: TableStore, batch_size: int) -> None:
    """Give the stream's own session enough shuffle partitions for the stored and incoming visits.

    A checkpoint restores the stream's initial partition count, so tasks that join against the
    stored visits would otherwise grow without bound as the table grows.
    """
    required_partitions = math.ceil(
        (store.row_count(VISITS_TABLE) + batch_size) / VISITS_PER_TASK
    )
    store.spark.conf.set(
        SHUFFLE_PARTITIONS_KEY,
        max(required_partitions, get_shuffle_partitions(store.spark)),
    )


def _upsert_visits(
    store: TableStore, batch: DataFrame, carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Upsert the batch's visits; return added rows, and retracted rows with the `carry` columns.

    Full records are written once. Deduplication against stored visits reads only the key and
    `carry` columns, and only from the batch's periods.
    """
    columns = [*changelog.ROW_KEY_COLUMNS, *carry]
    is_first_batch = VISITS_TABLE not in store
    added_df = changelog.add(store, VISITS_TABLE, first_per_key(batch, ["visit_key"]))
    if is_first_batch:
        return added_df, added_df.select(*columns).limit(0)

    existing_df = changelog.read_active_rows(
        store,
        VISITS_TABLE,
        added_df.select("visit_key"),
        _collect_periods(added_df).__contains__,
    ).where(F.col(changelog.ADDED_IN_COLUMN) <= store.version)
    conflicts_df = existing_df.select(
        "visit_key", F.struct(*columns).alias("holder")
    ).join(
        added_df.select("visit_key", F.struct(*columns).alias("challenger")),
        "visit_key",
    )
    duplicates_df = conflicts_df.select(
        F.greatest("holder", "challenger").alias("loser")
    ).select("loser.*")
    retracted_df = changelog.withdraw(store, VISITS_TABLE, duplicates_df)
    changelog.compact(store, VISITS_TABLE)
    return added_df, retracted_df


def _collect_periods(df: DataFrame) -> set[int]:
    return {period for (period,) in df.select(PERIOD_COLUMN).distinct().collect()}


def _update_alerts(store: TableStore, batch: DataFrame) -> None:
    """Recompute alerts for the batch's patients and write the diff against the stored alerts.

    A readmission follows its index admission by at most the longest stay plus the readmission
    window. A visit therefore affects only alerts up to that horizon after it, and recomputing them
    needs a lookback of the same length.
    """

    def compute_alerts(stays_df: DataFrame) -> DataFrame:
        return timeline.readmission_alerts(stays_df).withColumn(
            PERIOD_COLUMN, F.expr(_ADMIT_MONTH_EXPR)
        )

    apply_tuning_defaults(store.spark, NARROW_TUNING_CONFIG)
    added_df, _ = _upsert_visits(
        store, _quarantine_invalid_records(store, batch).where("admit_date IS NOT NULL")
    )
    [max_stay_days] = added_df.agg(
        F.max(F.datediff("discharge_date", "admit_date"))
    ).first()
    max_stay_days = max(max_stay_days or 0, store.progress.get("longest_stay", 0))
    store.progress["longest_stay"] = max_stay_days
    if ALERTS_TABLE not in store:
        changelog.add(store, ALERTS_TABLE, compute_alerts(added_df))
        return

    months = _collect_periods(added_df)
    patients_df = added_df.select("research_id")
    horizon_months = (
        max_stay_days + cleaning.READMISSION_WINDOW_DAYS
    ) // _SHORTEST_MONTH_DAYS + 1

    def make_period_filter(before: int, after: int) -> Callable[[int], bool]:
        return lambda period: any(
            -before <= period - month <= after for month in months
        )

    expected_df = compute_alerts(
        changelog.read_active_rows(
            store,
            VISITS_TABLE,
            patients_df,
            make_period_filter(horizon_months, horizon_months),
        )
    )
    months_array = F.lit(sorted(months)).cast("array<int>")
    expected_df = expected_df.where(
        F.exists(
            months_array,
            lambda month: (F.col(PERIOD_COLUMN) - month).between(0, horizon_months),
        )
    )
    comparison_df = expected_df.withColumn("is_due", F.lit(True)).join(
        changelog.read_active_rows(
            store, ALERTS_TABLE, patients_df, make_period_filter(0, horizon_months)
        ),
        expected_df.columns,
        "full",
    )
    is_new = F.isnull(changelog.ADDED_IN_COLUMN)
    is_stale = F.isnull("is_due")
    changes_df = materialize(comparison_df.where(is_new | is_stale), "alerts")
    run_concurrently(
        store.spark,
        lambda: changelog.add(
            store, ALERTS_TABLE, changes_df.where(is_new).select(*expected_df.columns)
        ),
        lambda: changelog.withdraw(
            store, ALERTS_TABLE, changes_df.where(is_stale).drop("is_due")
        ),
    )
    changelog.compact(store, ALERTS_TABLE)


def _update_rates(store: TableStore, batch: DataFrame) -> None:
    """Apply added (+1) and retracted (-1) visits to the rates per window and department."""
    apply_tuning_defaults(store.spark, NARROW_TUNING_CONFIG)
    dated_df = _quarantine_invalid_records(store, batch).where("admit_date IS NOT NULL")
    added_df, retracted_df = _upsert_visits(store, dated_df, carry=_RATE_INPUT_COLUMNS)
    changes_df = added_df.selectExpr(*_RATE_INPUT_COLUMNS, "1 AS sign").union(
        retracted_df.selectExpr(*_RATE_INPUT_COLUMNS, "-1")
    )
    weekly_df = (
        rates.filter_labelled(changes_df)
        .groupBy(week_start_date("admit_date").alias("week"), "department")
        .agg(
            F.sum("sign").alias("visits"),
            F.expr("sum(sign * readmitted_30day) AS readmitted"),
        )
    )
    counts_df = weekly_df.withColumn(
        "weeks_in", F.explode(F.lit(list(range(WINDOW_WEEKS))))
    ).selectExpr(
        "date_sub(week, 7 * weeks_in) AS window_start",
        "department",
        "visits",
        "readmitted",
    )
    if RATES_TABLE in store:
        counts_df = counts_df.unionByName(store.read(RATES_TABLE).drop("rate"))
    updated_df = (
        counts_df.groupBy("window_start", "department")
        .agg(F.sum("visits").alias("visits"), F.sum("readmitted").alias("readmitted"))
        .where("visits > 0")
    )
    store.replace(
        RATES_TABLE, updated_df.withColumn("rate", F.expr("readmitted / visits"))
    )
