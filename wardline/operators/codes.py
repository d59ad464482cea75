"""Validate the diagnosis, procedure and medication lists of cleaned visits against the catalogs.

Per-code reports aggregate visits before joining the catalog, so a frequent code never skews a
join.
"""

from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import (
    empty_to_null,
    entries,
    pieces,
    join_with_pipes,
    trim_whitespace,
)
from wardline.operators.skew import lookup_join
from wardline.operators.summaries import named_struct
from wardline.schema import MEASUREMENT_COLUMNS

# A truncated code keeps its category prefix; an unreadable character is entered as a placeholder.
CATEGORY_LENGTH = 3
UNREADABLE_CHARACTER = "X"

_HISTORY_LISTS = ("dx_codes", "medications")
# Covers nearly all admissions. Affects how histories are aggregated, not the result.
_EXPECTED_YEAR_RANGE = (1990, 2059)


def diagnosis_codes() -> Column:
    """Return a visit's trimmed codes: the primary code, if any, then secondary codes in order."""
    primary = F.array_remove(
        F.array(F.coalesce(trim_whitespace("primary_dx_code"), F.lit(""))), ""
    )
    return F.concat(primary, entries("secondary_dx_codes"))


def find_patients_by_medication(visits: DataFrame, drug: str) -> DataFrame:
    """Return the count and admission date range of each patient's visits listing exactly `drug`."""
    return (
        visits.where(F.col("medications").contains(drug))
        .where(F.array_contains(entries("medications"), drug))
        .groupBy("research_id")
        .agg(
            F.count("*").alias("visits"),
            F.min("admit_date").alias("first_admit"),
            F.max("admit_date").alias("last_admit"),
        )
    )


def explode_medications(visits: DataFrame) -> DataFrame:
    """Return one row per visit and distinct medication, numbered in list order."""
    exploded = F.posexplode(F.array_distinct(entries("medications")))
    return visits.select("row_id", "research_id", "admit_date", exploded).selectExpr(
        "row_id",
        "pos + 1 AS medication_no",
        "research_id",
        "admit_date",
        "col AS medication",
    )


def procedure_usage(visits: DataFrame, procedure_catalog: DataFrame) -> DataFrame:
    """Count mentions and visits per procedure code and description, paired by list position."""
    pairs = F.zip_with(
        pieces("procedure_codes"),
        pieces("procedure_descriptions"),
        lambda code, description: named_struct(
            procedure_code=empty_to_null(trim_whitespace(code)),
            description=empty_to_null(trim_whitespace(description)),
        ),
    )
    is_first_in_visit = F.array_position("pairs", F.col("pair")) == F.col("place") + 1
    catalog_pairs = procedure_catalog.selectExpr(
        "procedure_code", "description", "true AS listed"
    )
    return (
        visits.select(pairs.alias("pairs"))
        .select("pairs", F.posexplode_outer("pairs").alias("place", "pair"))
        .groupBy("pair.procedure_code", "pair.description")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(is_first_in_visit).alias("visits"),
        )
        .dropna(how="all", subset=["procedure_code", "description"])
        .join(catalog_pairs, ["procedure_code", "description"], "left")
        .selectExpr("* EXCEPT (listed)", "listed IS NOT NULL AS in_catalog")
    )


def code_history(visits: DataFrame) -> DataFrame:
    """Return each patient's distinct diagnoses and medications, ordered by first occurrence.

    Within `_EXPECTED_YEAR_RANGE`, the date range bounds a patient's visit count (see `timeline`),
    so those lists are collected in full. Visits with null or out-of-range dates are unbounded, so
    their items are deduplicated before being collected.
    """
    visit_lists = visits.select(
        "research_id",
        "admit_date",
        "row_id",
        diagnosis_codes().alias("dx_codes"),
        entries("medications").alias("medications"),
    )
    is_in_range = F.year("admit_date").between(*_EXPECTED_YEAR_RANGE).eqNullSafe(True)
    in_range_visits = visit_lists.where(is_in_range).select(
        "research_id",
        _mention_sort_key(F.lit(0)).alias("moment"),
        F.lit(1).alias("visits"),
        *_HISTORY_LISTS,
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("moment", *_HISTORY_LISTS)))
    history_columns = (
        join_with_pipes(F.array_distinct(F.flatten(f"parts.{name}"))).alias(name)
        for name in _HISTORY_LISTS
    )
    return (
        in_range_visits.unionByName(_first_mentions(visit_lists.where(~is_in_range)))
        .groupBy("research_id")
        .agg(F.sum("visits").alias("visits"), sorted_parts.alias("parts"))
        .select("research_id", "visits", *history_columns)
    )


def _mention_sort_key(position: Column) -> Column:
    """Build a sort key of admission date (nulls last), `row_id` and list `position`."""
    is_undated = F.isnull("admit_date").alias("undated")
    return F.struct(is_undated, "admit_date", "row_id", position.alias("place"))


def _first_mentions(visit_lists: DataFrame) -> DataFrame:
    """Return, per patient, one row for each item's first mention and one with the visit count."""
    lists = F.expr(f"array({', '.join(_HISTORY_LISTS)}, array('a visit'))")
    return (
        visit_lists.select("*", F.posexplode(lists).alias("list_no", "items"))
        .select("*", F.posexplode("items").alias("place", "item"))
        .groupBy("research_id", "list_no", "item")
        .agg(
            F.min(_mention_sort_key(F.col("place"))).alias("moment"),
            F.count("*").alias("mentions"),
        )
        .selectExpr(
            "research_id",
            "moment",
            f"IF(list_no = {len(_HISTORY_LISTS)}, mentions, 0) AS visits",
            *(
                f"IF(list_no = {index}, array(item), array()) AS {name}"
                for index, name in enumerate(_HISTORY_LISTS)
            ),
        )
    )


def find_invalid_codes(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Find diagnosis codes missing from the catalog and suggest a correction if unambiguous."""
    primary = F.array(F.coalesce(trim_whitespace("primary_dx_code"), F.lit("")))
    mentions = (
        visits.select(F.posexplode(F.concat(primary, entries("secondary_dx_codes"))))
        .where("col <> ''")
        .groupBy(F.col("col").alias("bad_code"))
        .agg(
            F.expr("count_if(pos = 0) AS primary_mentions"),
            F.expr("count_if(pos > 0) AS secondary_mentions"),
        )
    )
    return (
        mentions.join(
            dx_catalog.selectExpr("dx_code AS bad_code"), "bad_code", "left_anti"
        )
        .join(_build_correction_candidates(dx_catalog), "bad_code", "left")
        .fillna(0, "candidates")
    )


def restore_primary_codes(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Correct malformed primary codes so that reports by diagnosis include those visits.

    `recorded_dx_code` preserves the original value. `dx_evidence` names the first rule that
    resolves to a single catalog code: `recorded` (exact match), `tidied` (trimmed and uppercased),
    `description` (description match) or `only_candidate` (unambiguous typo correction). If no rule
    matches, it is `none` and the code is unchanged.
    """
    code_lookup = dx_catalog.selectExpr("dx_code AS text", "dx_code")
    unique_code = F.when(F.count("*") == 1, F.min("dx_code"))
    description_lookup = dx_catalog.groupBy("description").agg(unique_code)
    typo_lookup = _build_correction_candidates(dx_catalog).select(
        "bad_code", "suggested_code"
    )
    normalized_code = F.upper(trim_whitespace("primary_dx_code"))
    rules = {
        "recorded": (F.col("primary_dx_code"), code_lookup),
        "tidied": (normalized_code, code_lookup),
        "description": (F.col("primary_dx_description"), description_lookup),
        "only_candidate": (normalized_code, typo_lookup),
    }
    for name, (key, lookup) in rules.items():
        visits = lookup_join(
            visits.withColumn("_text", key), lookup.toDF("_text", name), ["_text"]
        )
    first_match = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in rules), F.lit("none")
    )
    return visits.withColumns(
        {
            "recorded_dx_code": F.col("primary_dx_code"),
            "primary_dx_code": F.coalesce(*rules, "primary_dx_code"),
            "dx_evidence": first_match,
        }
    ).drop("_text", *rules)


def _build_correction_candidates(dx_catalog: DataFrame) -> DataFrame:
    """Map each possible typo (`bad_code`) to its candidate count and, if unique, its correction.

    Each code has only a few typo variants, so candidates can be found with an equi-join instead
    of a cross join.
    """
    return (
        dx_catalog.select(
            "dx_code", F.explode(_typo_variants(F.col("dx_code"))).alias("bad_code")
        )
        .groupBy("bad_code")
        .agg(
            F.count("*").cast("int").alias("candidates"),
            F.when(F.count("*") == 1, F.min("dx_code")).alias("suggested_code"),
        )
    )


def _typo_variants(code: Column) -> Column:
    positions = F.filter(F.sequence(F.lit(1), F.length(code)), lambda pos: pos > 1)
    return F.array_distinct(
        F.concat(
            F.array(F.substring(code, 1, CATEGORY_LENGTH)),
            F.transform(
                positions, lambda pos: F.overlay(code, F.lit(UNREADABLE_CHARACTER), pos)
            ),
            F.transform(F.lit(list(digits)), lambda digit: F.concat(code, digit)),
        )
    )


def comorbidity_rates(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Compare observed and expected rates for each diagnosis-comorbidity pair in the catalog."""
    expected = (
        dx_catalog.select("dx_code", F.explode("comorbidities").alias("listed"))
        .where("listed.dx_code IS NOT NULL")
        .groupBy("dx_code", F.col("listed.dx_code").alias("comorbid_code"))
        .agg(F.max("listed.probability").alias("expected_rate"))
    )
    visit_codes = visits.select(
        "row_id",
        F.col("primary_dx_code").alias("dx_code"),
        entries("secondary_dx_codes").alias("secondary"),
    )
    observed = (
        lookup_join(visit_codes, expected, ["dx_code"], "inner")
        .groupBy("dx_code", "comorbid_code")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr(
                "count_if(array_contains(secondary, comorbid_code)) AS with_comorbidity"
            ),
        )
    )
    return (
        expected.join(observed, ["dx_code", "comorbid_code"], "left")
        .withColumn("observed_rate", F.expr("with_comorbidity / visits"))
        .fillna(0, ["visits", "with_comorbidity"])
    )


def medication_indications(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Count each medication's visits by indication: primary diagnosis, secondary only, or none."""
    indications = (
        dx_catalog.select("dx_code", F.explode("medications").alias("medication"))
        .groupBy("medication")
        .agg(F.collect_set("dx_code").alias("indications"))
    )
    visit_medications = visits.select(
        "row_id",
        empty_to_null(trim_whitespace("primary_dx_code")).alias("primary"),
        entries("secondary_dx_codes").alias("secondary"),
        "medications",
    ).withColumn("medication", F.explode(F.array_distinct(entries("medications"))))
    reason = (
        F.when(F.array_contains("indications", F.col("primary")), "for_primary")
        .when(F.arrays_overlap("indications", "secondary"), "for_secondary")
        .otherwise("unexplained")
    )
    reasons = ("for_primary", "for_secondary", "unexplained")
    return (
        lookup_join(visit_medications, indications, ["medication"])
        .withColumn("reason", reason)
        .groupBy("medication")
        .agg(
            F.count("*").alias("visits"),
            *(F.count_if(F.col("reason") == name).alias(name) for name in reasons),
        )
    )


def measures_by_diagnosis(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Compute count, mean and standard deviation of each vital and lab per catalog diagnosis."""
    statistics = (
        F.expr(
            f"struct(count({name}) AS measured, avg({name}) AS mean_value,"
            f" stddev_samp({name}) AS stddev_value) AS {name}"
        )
        for name in MEASUREMENT_COLUMNS
    )
    return (
        visits.groupBy(F.col("primary_dx_code").alias("dx_code"))
        .agg(F.count("*").alias("visits"), *statistics)
        .join(dx_catalog.select("dx_code"), "dx_code")
        .unpivot(["dx_code", "visits"], None, "measure", "statistics")
        .select("dx_code", "measure", "visits", "statistics.*")
    )
