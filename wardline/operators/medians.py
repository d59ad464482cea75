"""Exact per-group medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.skew import lookup_join
from wardline.sources.scratch import materialize

BANDS_PER_DOUBLING = 256
# Offset that keeps log2 positive: every nonzero double has a magnitude above 2 ** -1100.
_LOWEST_EXPONENT = 1100


def exact_medians(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `median` of the finite `value`s, grouped by `keys`. Null keys also form groups.

    Spark's built-in median collects each group's values in a single task. This instead builds a
    histogram of narrow log-scale bands and sorts only the one or two bands containing the median.
    """
    log_magnitude = F.log2(F.abs("value")) + _LOWEST_EXPONENT
    band = F.zeroifnull(
        F.signum("value") * F.floor(log_magnitude * BANDS_PER_DOUBLING)
    ).cast("int")
    value_counts = materialize(
        values.where(F.abs("value") < float("inf"))
        .groupBy(*keys, "value")
        .count()
        .select(F.struct(*keys).alias("group"), band.alias("band"), "value", "count"),
        "values",
    )
    contains_median = "before <= total DIV 2 AND before + count >= (total + 1) DIV 2"

    group_window = Window.partitionBy("group")
    median_bands = (
        value_counts.groupBy("group", "band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("band")) - F.col("count")
        )
        .withColumn("total", F.sum("count").over(group_window))
        .where(contains_median)
        .drop("count")
    )
    band_running_count = F.sum("count").over(
        Window.partitionBy("group", "band").orderBy("value")
    )
    median_bands = materialize(median_bands, "middle-bands")
    return (
        lookup_join(
            value_counts, median_bands, ["group", "band"], "inner", spread_by=["value"]
        )
        .withColumn("before", F.col("before") + band_running_count - F.col("count"))
        .where(contains_median)
        .groupBy("group")
        .agg((F.min("value") / 2 + F.max("value") / 2).alias("median"))
        .select("group.*", "median")
    )
