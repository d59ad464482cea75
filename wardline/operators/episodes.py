"""Group visits linked directly or transitively by 30-day readmissions into episodes of care.

Visit pairs are never enumerated. One ordered scan of a patient's event dates groups successive
admission days into runs that are guaranteed to be connected, which resolves simple chains of any
length. Only overlapping stays or reversed dates link different runs, and those few edges are
resolved with connected components.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardline.operators.components import connected_components
from wardline.operators.skew import lookup_join, salted_join
from wardline.operators.timeline import STAY_COLUMNS, is_readmission_gap
from wardline.sources.scratch import materialize


def assign_episodes(visits: DataFrame) -> DataFrame:
    """Return each visit's episode id (lowest `row_id`), size and recorded readmission count."""
    stays = materialize(visits.select(*STAY_COLUMNS, "readmitted_30day"), "stays")
    visit_runs = materialize(
        _with_runs(stays, materialize(_build_event_calendar(stays), "calendar")), "runs"
    )
    nodes = visit_runs.selectExpr(
        "row_id",
        "IF(readmitted_30day = 1, 1L, 0L) AS flagged",
        "coalesce(own_run, reached_run) AS node",
    )

    roots = connected_components(visit_runs.select("own_run", "reached_run"))
    linked = lookup_join(nodes.where("node IS NOT NULL"), roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    totals = linked.groupBy("root").agg(
        F.min("row_id").alias("episode_id"),
        F.count("*").alias("episode_visits"),
        F.sum("flagged").alias("episode_flagged"),
    )
    singletons = nodes.where("node IS NULL").selectExpr(
        "row_id",
        "row_id AS episode_id",
        "1L AS episode_visits",
        "flagged AS episode_flagged",
    )
    return singletons.union(
        salted_join(linked, totals, ["root"]).select(*singletons.columns)
    )


def _build_event_calendar(stays: DataFrame) -> DataFrame:
    """Map the admission and discharge days that link a patient's visits to run ids.

    Events are aggregated to one row per patient and day before windowing. A day's `leader` is the
    lowest `row_id` admitted that day. Two successive leaders share a run if one readmission window
    covers both, or the second is a readmission after the first. A run's id is its first leader.
    A readmission window connects all admissions on a day that it covers, so such a day has an
    `own_run`. `reached_run` is the run of the next admission within the readmission window of a
    discharge on that day.
    """
    events = stays.selectExpr(
        "research_id",
        "discharge_date",
        "stack(2, admit_date, row_id, discharge_date, NULL) AS (day, admitted)",
    )
    days = (
        events.where("day IS NOT NULL")
        .groupBy("research_id", "day")
        .agg(
            F.min("admitted").alias("leader"),
            F.min_by("discharge_date", "admitted").alias("leader_discharge"),
            F.bool_or(F.isnull("admitted")).alias("has_discharge"),
        )
    )

    by_patient = Window.partitionBy("research_id")
    earlier_days = by_patient.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later_days = by_patient.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_admission = F.isnotnull("leader")

    def find_nearest_admission(window: WindowSpec, *columns: str) -> Column:
        return F.last(F.when(has_admission, F.struct(*columns)), ignorenulls=True).over(
            window
        )

    def is_readmission_after(discharge_column: str) -> Column:
        return is_readmission_gap(F.datediff("day", discharge_column))

    continues_run = is_readmission_after(
        "previous.last_discharge"
    ) | is_readmission_after("previous.leader_discharge")
    run_id = F.last(F.when(~continues_run, F.col("leader")), ignorenulls=True).over(
        by_patient.orderBy("day")
    )
    has_readmission = F.col("has_discharge") & is_readmission_gap(
        F.datediff("next.day", "day")
    )
    return (
        days.withColumn(
            "last_discharge",
            F.expr("max(IF(has_discharge, day, NULL))").over(earlier_days),
        )
        .withColumn(
            "previous",
            find_nearest_admission(earlier_days, "last_discharge", "leader_discharge"),
        )
        .withColumn("run", run_id)
        .withColumn("next", find_nearest_admission(later_days, "day", "run"))
        .select(
            "research_id",
            "day",
            F.when(
                has_admission & is_readmission_after("last_discharge"), F.col("run")
            ).alias("own_run"),
            F.when(has_readmission, F.col("next.run")).alias("reached_run"),
        )
        .dropna(how="all", subset=["own_run", "reached_run"])
    )


def _with_runs(stays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Look up each visit's `own_run` by admission date and `reached_run` by discharge date."""
    joined = stays
    for date_column, run_column in {
        "admit_date": "own_run",
        "discharge_date": "reached_run",
    }.items():
        run_lookup = calendar.where(F.isnotnull(run_column)).select(
            "research_id", F.col("day").alias(date_column), run_column
        )
        joined = salted_join(
            joined, run_lookup, ["research_id", date_column], counted_in=stays
        )
    return joined.select("row_id", "readmitted_30day", "own_run", "reached_run")
