"""Impute measurements still missing after cleaning, for analyses that need complete rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.medians import exact_medians
from wardline.operators.skew import lookup_join
from wardline.schema import ROUTINE_LABS, VITALS
from wardline.sources.scratch import materialize

# Sparse labs are missing by design, so they are not imputed.
IMPUTED_COLUMNS = (*VITALS, *ROUTINE_LABS, "patient_satisfaction_score")


def impute_with_medians(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Impute each cleaned visit's `IMPUTED_COLUMNS` and list those imputed in `filled_columns`.

    A null is replaced with the median for the visit's primary diagnosis, if that code is in the
    catalog and has non-null values, and otherwise with the global median. An all-null column
    stays null.
    """
    catalog_codes = dx_catalog.selectExpr("dx_code AS primary_dx_code", "dx_code")
    joined = lookup_join(visits, catalog_codes, ["primary_dx_code"])
    measurements = materialize(
        joined.select("row_id", "dx_code", *IMPUTED_COLUMNS), "measures"
    )

    values = measurements.unpivot("dx_code", IMPUTED_COLUMNS, "name", "value")
    global_values = values.withColumn("dx_code", F.lit(None))
    combined_values = values.where("dx_code IS NOT NULL").union(global_values)
    medians = materialize(
        exact_medians(combined_values, ["dx_code", "name"]), "medians"
    )
    global_medians = dict(
        medians.where("dx_code IS NULL").select("name", "median").collect()
    )
    medians_by_code = medians.groupBy("dx_code").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "median"))).alias("medians")
    )

    def impute(name: str) -> Column:
        return F.coalesce(
            name, F.col("medians")[name], F.lit(global_medians.get(name))
        ).alias(name)

    imputed_names = (F.when(F.isnull(name), name) for name in sorted(global_medians))
    return lookup_join(measurements, medians_by_code, ["dx_code"]).select(
        "row_id",
        *map(impute, IMPUTED_COLUMNS),
        F.concat_ws("|", *imputed_names).alias("filled_columns")
    )
