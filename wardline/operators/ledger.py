"""Reports on the issue ledger, where upstream workers log an extract's data quality issues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.cleaning import clean
from wardline.operators.numbering import with_ranks
from wardline.operators.summaries import union_by_name

EXAMPLES_PER_TYPE = 5

# SQL predicates that hold for a cleaned visit once the given issue type has been repaired.
REPAIR_PREDICATES = {
    "negative_charge": "charge_sign_corrected = 1",
    "charge_data_entry_error": "total_charges_usd IS NULL",
    "invalid_satisfaction_score": "patient_satisfaction_score IS NULL",
    "invalid_zip": "zip_code IS NULL",
    "invalid_dob": "birth_year IS NULL",
    "discharge_before_admit": "length_of_stay_days IS NULL",
    "swapped_dates": "length_of_stay_days IS NULL",
}


def issue_sort_order() -> list[Column]:
    return [F.desc("issues"), F.asc("issue_type")]


def issue_report(ledger: DataFrame) -> DataFrame:
    """Return each issue type's count and rank, with one row per example.

    A type without examples gets a single row with `example_no` 0. Each task applies the per-type
    example limit before the shuffle, so a skewed issue type stays cheap.
    """
    counts = ledger.groupBy("issue_type").agg(F.count("*").alias("issues"))
    issue_window = Window.partitionBy("issue_type").orderBy("worker_no", "entry_id")
    examples = (
        ledger.where("row_id IS NOT NULL")
        .withColumn("example_no", F.row_number().over(issue_window))
        .where(F.col("example_no") <= EXAMPLES_PER_TYPE)
    )
    return (
        with_ranks(counts, issue_sort_order(), "issue_rank")
        .join(examples, "issue_type", "left")
        .selectExpr(
            "issue_type",
            "issues",
            "CAST(issue_rank AS INT) AS issue_rank",
            "coalesce(example_no, 0) AS example_no",
            "row_id",
            "details",
        )
    )


def report_lines(report: DataFrame) -> DataFrame:
    """Format the output of `issue_report` as ordered text lines: counts first, then examples."""
    columns = ("section", "issue_rank", "step", "line")

    def format_lines(
        rows: DataFrame, section: int, step_expr: str, line_expr: str
    ) -> DataFrame:
        return rows.selectExpr(str(section), "issue_rank", step_expr, line_expr).toDF(
            *columns
        )

    headings = report.sparkSession.sql(
        "VALUES (1, 0, 0, 'Data quality report'), (1, 0, 1, ''), (1, 0, 2, 'Issues by type'),"
        " (2, 0, 0, ''), (2, 0, 1, 'Examples')"
    ).toDF(*columns)
    details_expr = r"regexp_replace(coalesce(details, ''), r'\R', ' ')"
    counts = report.where("example_no <= 1")
    examples = report.where("example_no >= 1")
    return (
        union_by_name(
            [
                headings,
                format_lines(
                    counts,
                    1,
                    "0",
                    "printf('%3d. %s: %d', issue_rank, issue_type, issues)",
                ),
                format_lines(
                    report.where("example_no = 1"), 2, "0", "printf('  %s', issue_type)"
                ),
                format_lines(
                    examples,
                    2,
                    "example_no",
                    f"printf('    row %d: %s', row_id, {details_expr})",
                ),
            ]
        )
        .orderBy("section", "issue_rank", "step")
        .select("line")
    )


def top_issues(counts_by_worker: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the most frequent issue types, given `issues` per `issue_type` and `worker_no`."""
    return (
        counts_by_worker.groupBy("issue_type")
        .agg(F.sum("issues").alias("issues"), F.count("worker_no").alias("workers"))
        .orderBy(*issue_sort_order())
        .limit(top_n)
        .withColumn(
            "issue_rank", F.row_number().over(Window.orderBy(*issue_sort_order()))
        )
        .select("issue_type", "issue_rank", "issues", "workers")
    )


def cleaner_coverage(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Count reported rows per issue type by outcome: unknown, dropped, caught or missed."""
    reported = (
        ledger.where(
            F.isnotnull("row_id") & F.col("issue_type").isin(*REPAIR_PREDICATES)
        )
        .select("issue_type", "row_id")
        .distinct()
    )
    when_clauses = " ".join(
        f"WHEN '{issue}' THEN {predicate}"
        for issue, predicate in REPAIR_PREDICATES.items()
    )
    outcome = (
        F.when(F.isnull("delivered"), "unknown_row")
        .when(F.isnull("kept"), "dropped")
        .when(F.expr(f"CASE issue_type {when_clauses} END"), "caught")
        .otherwise("missed")
    )
    outcomes = (
        reported.join(raw.selectExpr("row_id", "true AS delivered"), "row_id", "left")
        .join(clean(raw).withColumn("kept", F.lit(True)), "row_id", "left")
        .select("issue_type", outcome.alias("fate"))
    )
    all_issue_types = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(REPAIR_PREDICATES))).alias("issue_type")
    )
    outcome_names = ("unknown_row", "dropped", "caught", "missed")
    return (
        outcomes.unionByName(all_issue_types, allowMissingColumns=True)
        .groupBy("issue_type")
        .agg(
            F.count("fate").alias("reported"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcome_names),
        )
    )
