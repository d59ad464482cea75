"""Running data quality counts over the visit and ledger streams.

These streaming aggregations use no watermark. Their state is only one row per day, or per issue
type and worker, so late data never needs to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.dates import parse_iso_date, to_utc_date
from wardline.operators import ledger
from wardline.operators.cleaning import PLAUSIBLE_RANGES
from wardline.session import fewer_shuffle_partitions
from wardline.sources.store import TableStore
from wardline.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    write_stream_to_store,
)

QUALITY_TABLE = "daily_quality"
TOP_ISSUES_TABLE = "top_issues"
LATE_THRESHOLD_DAYS = 30
# Each state store partition writes a file per micro-batch, however few rows it holds.
STATE_PARTITIONS = 16


def daily_quality(visits_df: DataFrame) -> DataFrame:
    """Count total, late and invalid raw records per UTC arrival date, in batch or streaming."""
    out_of_range_sql = " OR ".join(
        f"nanvl({name}, NULL) NOT BETWEEN {low} AND {high}"
        for name, (low, high) in PLAUSIBLE_RANGES.items()
        if name in visits_df.columns
    )
    parsed_df = visits_df.withColumns(
        {
            "received_day": to_utc_date("received_at"),
            "admitted": parse_iso_date("admit_date"),
            "discharged": parse_iso_date("discharge_date"),
            "implausible": F.expr(out_of_range_sql),
        }
    )
    return parsed_df.groupBy("received_day").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(admitted IS NULL OR discharged IS NULL) AS bad_dates"),
        F.expr(
            f"count_if(datediff(received_day, discharged) > {LATE_THRESHOLD_DAYS}) AS late_rows"
        ),
        F.expr("count_if(total_charges_usd < 0) AS negative_charges"),
        F.expr("count_if(implausible) AS out_of_range"),
    )


def keep_daily_quality(
    visits_df: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains the table returned by `read_daily_quality`."""

    def write_batch(store: TableStore, metrics_df: DataFrame) -> None:
        store.replace(QUALITY_TABLE, metrics_df)

    with fewer_shuffle_partitions(visits_df.sparkSession, STATE_PARTITIONS):
        return write_stream_to_store(
            daily_quality(visits_df), target, write_batch, trigger, "complete"
        )


def keep_top_issues(
    issues_df: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains the ranking returned by `read_top_issues`.

    The streaming state retains counts for all issue types, not just the top ones.
    """

    def write_batch(store: TableStore, counts_df: DataFrame) -> None:
        store.replace(TOP_ISSUES_TABLE, ledger.top_issues(counts_df))

    worker_counts_df = issues_df.groupBy("issue_type", "worker_no").agg(
        F.count("*").alias("issues")
    )
    with fewer_shuffle_partitions(issues_df.sparkSession, STATE_PARTITIONS):
        return write_stream_to_store(
            worker_counts_df, target, write_batch, trigger, "complete"
        )


def read_daily_quality(spark: SparkSession, target: str) -> DataFrame:
    return TableStore(spark, target).read(QUALITY_TABLE)


def read_top_issues(spark: SparkSession, target: str) -> DataFrame:
    return TableStore(spark, target).read(TOP_ISSUES_TABLE)
