"""End-to-end readmission study pipeline, from raw extract to reports."""

from pyspark.sql import DataFrame

from wardline.operators import rates, timeline
from wardline.operators.cleaning import clean
from wardline.session import run_concurrently_by_name
from wardline.sources.parquet_files import write_parquet

LINKED_COLUMNS = (
    *timeline.STAY_COLUMNS,
    "readmitted_30day",
    "days_to_readmission",
    *rates.RISK_FACTORS,
)


def run_study(
    raw_df: DataFrame, output_dir: str, id_salt: str = ""
) -> dict[str, DataFrame]:
    """Write `linked_visits`, `validation` and `rates` under `output_dir` and return them."""
    visits_df = clean(raw_df, id_salt).selectExpr(*LINKED_COLUMNS)
    linked_df = write_parquet(
        timeline.with_next_visit(visits_df), f"{output_dir}/linked_visits"
    )
    report_builders = {"validation": rates.agreement, "rates": rates.rates_by_factor}
    written_reports = run_concurrently_by_name(
        raw_df.sparkSession,
        lambda name: write_parquet(
            report_builders[name](linked_df), f"{output_dir}/{name}"
        ),
        report_builders,
    )
    return {"linked_visits": linked_df, **written_reports}
