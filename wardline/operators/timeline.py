"""Build patient timelines from cleaned visits and derive 30-day readmissions from the dates.

Timelines are ordered by admission date (nulls last), then `row_id`. The patient key is skewed: one
id, such as the one shared by all walk-ins, can account for a third of the extract, so no visit-level
window is partitioned by patient alone:

- Cleaning deduplicates on patient and raw admission date string, and a date has at most four valid
  formats. A patient therefore has fewer than 1,500 dated visits per year, regardless of extract
  size, so these can share a window partition.
- Undated visits are unbounded, because the raw date field can contain any string. They are excluded
  from that partition and range-bucketed into segments where ordering is required.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardline.operators.cleaning import READMISSION_WINDOW_DAYS
from wardline.operators.numbering import with_range_buckets
from wardline.operators.skew import SALTS_PER_PARTITION, salted_join
from wardline.sources.scratch import materialize

STAY_COLUMNS = ("row_id", "research_id", "admit_date", "discharge_date")
# Planned admissions that would fall on a weekend are shifted by up to this many days.
MAX_SHIFT_DAYS = 2


def is_readmission_gap(gap_days: Column) -> Column:
    """Check whether a discharge-to-admission gap is 1 to 30 days. Same-day and null gaps are false."""
    return F.coalesce(gap_days.between(1, READMISSION_WINDOW_DAYS), F.lit(False))


def dated_visit_window() -> WindowSpec:
    """Return a window over a patient's dated visits. Each undated visit gets its own partition."""
    return Window.partitionBy(
        "research_id", F.when(F.isnull("admit_date"), F.col("row_id"))
    )


def with_next_visit(visits: DataFrame, *columns: str) -> DataFrame:
    """Add `days_to_next_visit`, `derived_readmitted` and the next dated visit's `next_<column>`."""
    window = dated_visit_window().orderBy("admit_date", "row_id")
    next_visit = F.lead(F.struct("admit_date", *columns)).over(window)
    gap_days = F.datediff("_next.admit_date", "discharge_date")
    return (
        visits.withColumn("_next", next_visit)
        .withColumns(
            {
                "days_to_next_visit": gap_days,
                "derived_readmitted": is_readmission_gap(gap_days),
                **{f"next_{name}": F.col(f"_next.{name}") for name in columns},
            }
        )
        .drop("_next")
    )


def readmission_alerts(visits: DataFrame) -> DataFrame:
    """Return one row per readmission, using the immediately preceding visit as the index visit."""
    return (
        with_next_visit(visits, "row_id")
        .where("derived_readmitted")
        .selectExpr(
            "next_row_id AS row_id",
            "row_id AS index_row_id",
            "research_id",
            "date_add(discharge_date, days_to_next_visit) AS admit_date",
            "days_to_next_visit AS gap_days",
        )
    )


def link_visits(visits: DataFrame) -> DataFrame:
    """Return each visit's sequence number, previous discharge date and days since that discharge.

    Visits are first numbered within their segment. Per-segment aggregates then supply the row
    offset and previous discharge date for the patient's next segment.
    """
    stays = materialize(visits.select(*STAY_COLUMNS), "stays")
    undated = with_range_buckets(
        stays.where("admit_date IS NULL"), "row_id", "segment", SALTS_PER_PARTITION
    )
    dated = stays.where("admit_date IS NOT NULL").withColumn("segment", F.lit(-1))

    segment_window = Window.partitionBy("research_id", "segment").orderBy(
        "admit_date", "row_id"
    )
    sequence_columns = {
        "place": F.row_number().over(segment_window),
        "before": F.lag("discharge_date").over(segment_window),
    }

    multi_segment_dated = dated.join(
        undated.select("research_id").distinct(), "research_id", "semi"
    )
    patient_window = Window.partitionBy("research_id").orderBy("segment")
    segment_offsets = (
        multi_segment_dated.unionByName(undated)
        .groupBy("research_id", "segment")
        .agg(
            F.count("*").alias("size"),
            F.max_by("discharge_date", F.struct("admit_date", "row_id")).alias(
                "last_discharge"
            ),
        )
        .select(
            "research_id",
            "segment",
            (F.sum("size").over(patient_window) - F.col("size")).alias(
                "carried_visits"
            ),
            F.lag("last_discharge").over(patient_window).alias("carried_discharge"),
        )
    )

    # Dated visits form the first segment and need no offset, so they skip the join.
    undated_with_offsets = undated.withColumns(sequence_columns).join(
        segment_offsets, ["research_id", "segment"], "left"
    )
    gap_days = F.datediff("admit_date", "prev_discharge")
    return (
        dated.withColumns(sequence_columns)
        .unionByName(undated_with_offsets, allowMissingColumns=True)
        .selectExpr(
            "row_id",
            "research_id",
            "CAST(coalesce(carried_visits, 0) + place AS INT) AS visit_sequence",
            "admit_date",
            "discharge_date",
            "IF(place = 1, carried_discharge, before) AS prev_discharge",
        )
        .withColumns(
            {
                "days_since_discharge": gap_days,
                "is_readmission": is_readmission_gap(gap_days),
            }
        )
    )


def return_pairs(visits: DataFrame) -> DataFrame:
    """Pair each discharge with all of the patient's other admissions in the next 30 days.

    The readmission window overlaps at most two 30-day date buckets. Adding the bucket to the join
    key makes the cost scale with the number of pairs, not quadratically with a patient's visits.
    """

    def to_date_bucket(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / READMISSION_WINDOW_DAYS)

    stays = materialize(visits.select(*STAY_COLUMNS), "stays")
    first_bucket, last_bucket = (
        to_date_bucket(F.date_add("discharge_date", n))
        for n in (1, READMISSION_WINDOW_DAYS)
    )
    discharges = stays.where("discharge_date IS NOT NULL").select(
        "row_id",
        "research_id",
        "discharge_date",
        F.explode(F.sequence(first_bucket, last_bucket)).alias("period"),
    )
    admissions = stays.where("admit_date IS NOT NULL").select(
        F.col("row_id").alias("return_row_id"),
        "research_id",
        "admit_date",
        to_date_bucket(F.col("admit_date")).alias("period"),
    )
    return (
        salted_join(discharges, admissions, ["research_id", "period"], "inner")
        .withColumn("gap_days", F.datediff("admit_date", "discharge_date"))
        .where(
            is_readmission_gap(F.col("gap_days"))
            & (F.col("row_id") != F.col("return_row_id"))
        )
        .selectExpr(
            "row_id AS index_row_id", "return_row_id", "research_id", "gap_days"
        )
    )


def audit_returns(visits: DataFrame, extract_end: date) -> DataFrame:
    """Match each visit flagged as readmitted to its readmission, or report why none matches.

    A readmission expected on or after `extract_end` cannot be in the extract. Each flagged visit is
    exploded to the expected date and the next two days, so the lookup is an equi-join with at most
    twelve matches per visit.
    """
    stays = materialize(
        visits.select(*STAY_COLUMNS, "readmitted_30day", "days_to_readmission"), "stays"
    )
    flagged = stays.where("readmitted_30day = 1").selectExpr(
        "row_id",
        "research_id",
        "date_add(discharge_date, days_to_readmission) AS expected_admit",
    )
    is_before_extract_end = F.col("expected_admit") < F.lit(extract_end)
    day_offsets = F.when(is_before_extract_end, F.lit(list(range(MAX_SHIFT_DAYS + 1))))
    candidate_dates = flagged.withColumn(
        "shift", F.explode_outer(day_offsets)
    ).withColumn("admit_date", F.date_add("expected_admit", "shift"))
    admissions = stays.selectExpr("research_id", "admit_date", "row_id AS candidate")
    status = (
        F.when(F.isnull("expected_admit"), "unverifiable")
        .when(~is_before_extract_end, "after_end")
        .when(F.col("best.shift") == 0, "exact")
        .when(F.col("best.shift") > 0, "shifted")
        .otherwise("missing")
    )
    return (
        salted_join(candidate_dates, admissions, ["research_id", "admit_date"])
        .groupBy(*flagged.columns)
        .agg(
            F.expr(
                "min(struct(shift, candidate)) FILTER (WHERE candidate <> row_id) AS best"
            )
        )
        .withColumns({"status": status, "return_row_id": F.col("best.candidate")})
        .drop("best")
    )
