"""Aggregation helpers for summary reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_struct(**fields: Column | str | float | None) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Compute one report row per spec of labels and aggregates, in a single pass over `df`."""
    report_rows = F.array(*(named_struct(**spec) for spec in row_specs))
    return df.agg(report_rows.alias("report")).select(F.inline("report"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in `copies`, combining duplicates map-side."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
