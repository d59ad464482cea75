"""Frequent itemset mining for diagnoses that co-occur in a visit.

MLlib's FP-growth cannot limit itemset size, so visits with dozens of codes cause a combinatorial
explosion. This module uses a level-wise Apriori search (Agrawal and Srikant, "Fast Algorithms
for Mining Association Rules", 1994), which only counts candidates that extend a frequent itemset.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.text import join_with_pipes
from wardline.operators.codes import diagnosis_codes
from wardline.operators.skew import lookup_join
from wardline.operators.summaries import union_by_name
from wardline.sources.scratch import materialize


def frequent_diagnosis_sets(
    visits: DataFrame,
    dx_catalog: DataFrame,
    min_support: float = 0.002,
    min_visits: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of 2 to `max_size` catalog codes that meet `min_support` and `min_visits`.

    Visits with identical code sets are first aggregated into one weighted basket.
    """
    baskets = materialize(
        visits.groupBy(
            F.sort_array(F.array_distinct(diagnosis_codes())).alias("basket")
        ).agg(F.count("*").alias("visits")),
        "baskets",
    )
    total_visits = baskets.agg(F.sum("visits")).first()[0] or 0
    min_count = max(min_visits, math.ceil(Fraction(str(min_support)) * total_visits))

    def find_frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("prefix", "code").agg(
            F.sum("visits").alias("visits")
        )
        return counts.where(F.col("visits") >= min_count)

    occurrences = baskets.selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS prefix",
        "explode(basket) AS code",
        "basket",
        "visits",
    )
    frequent_codes = find_frequent(occurrences).join(
        dx_catalog.selectExpr("dx_code AS code"), "code"
    )
    levels = [materialize(frequent_codes, "sets")]
    while len(levels) < max_size:
        occurrences = _extend_itemsets(occurrences, levels[-1])
        levels.append(materialize(find_frequent(occurrences), "sets"))

    return union_by_name(levels[1:]).select(
        join_with_pipes(F.array_append("prefix", F.col("code"))).alias("dx_codes"),
        (F.size("prefix") + 1).alias("set_size"),
        "visits",
        F.try_divide("visits", F.lit(total_visits)).alias("support"),
    )


def _extend_itemsets(occurrences: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Extend occurrences of k-itemsets (`prefix` + `code`) to those of candidate (k+1)-itemsets.

    A frequent itemset is extended only by codes that sort after its last code and are frequent with
    the same prefix. The catalog size bounds their number. Each level prunes baskets to these codes.
    """
    prefix_window = Window.partitionBy("prefix").orderBy(F.desc("code"))
    extensions = frequent_itemsets.select(
        "prefix",
        "code",
        F.collect_list("code")
        .over(prefix_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next"),
    ).where("size(next) > 0")
    return (
        lookup_join(
            occurrences, extensions, ["prefix", "code"], "inner", spread_by=["basket"]
        )
        .selectExpr(
            "array_append(prefix, code) AS prefix",
            "array_intersect(next, basket) AS basket",
            "visits",
        )
        .withColumn("code", F.explode("basket"))
    )
