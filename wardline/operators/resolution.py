"""Patient entity resolution for the trimmed extract, which has no patient id.

The star schema's fingerprint includes the visit number, so it splits a patient at every visit and
merges different patients with matching attributes. This module links visits into chains instead: a
visit numbered above 1 links to the latest earlier visit with a slightly lower number and matching
demographics. Several rules allow for a changed payer, gender entry or address. Each rule finds its
match with an ordered window scan, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import parse_iso_date
from wardline.functions.numbers import truncated
from wardline.functions.text import empty_to_null, trim_whitespace
from wardline.operators.cleaning import standardize_gender, standardize_insurance
from wardline.operators.components import connected_components
from wardline.operators.skew import first_per_key, salted_join
from wardline.operators.timeline import is_readmission_gap
from wardline.sources.scratch import materialize

# These are set at registration, so they must match under every rule.
STABLE_ATTRIBUTES = ("age", "race_ethnicity", "state")
# Additional attributes that must match under each rule, highest-confidence rule first.
LINK_RULES = {
    "recorded_return": ("gender", "return_day"),
    "same_details": ("gender", "zip_code", "insurance_type"),
    "changed_payer": ("gender", "zip_code"),
    "changed_gender_entry": ("zip_code", "insurance_type"),
    "moved": ("gender", "insurance_type"),
}
# Registration systems occasionally skip a visit number.
VISIT_NUMBER_OFFSETS = (1, 2)


def resolve_patients(extract: DataFrame) -> DataFrame:
    """Assign each row a `person_id` (the patient's lowest `row_id`) and its `linked_by` rule.

    Rows with the same demographics, visit number and admission date count as one visit. A row
    without a valid admission date cannot be linked and is treated as a separate patient.
    """
    records = extract.select(
        "row_id", _visit_key().alias("visit"), _expected_return_date().alias("due")
    )
    visits = materialize(
        records.where("visit.admit_date IS NOT NULL")
        .groupBy("visit")
        .agg(F.min("row_id").alias("node"), F.min("due").alias("due")),
        "visits",
    )
    links = materialize(_best_links(visits.select("node", "due", "visit.*")), "links")
    resolved_visits = (
        visits.join(
            connected_components(links.select("node", "earlier")), "node", "left"
        )
        .join(links, "node", "left")
        .select("visit", F.coalesce("root", "node").alias("person_id"), "linked_by")
    )
    return salted_join(records, resolved_visits, ["visit"]).select(
        "row_id", F.coalesce("person_id", "row_id").alias("person_id"), "linked_by"
    )


def _visit_key() -> Column:
    return F.struct(
        *(
            truncated(F.col(name)).alias(name)
            for name in ("age", "zip_code", "visit_number")
        ),
        *(
            empty_to_null(trim_whitespace(name)).alias(name)
            for name in ("race_ethnicity", "state")
        ),
        standardize_gender("gender").alias("gender"),
        empty_to_null(standardize_insurance("insurance_type")).alias("insurance_type"),
        parse_iso_date("admit_date").alias("admit_date"),
    )


def _expected_return_date() -> Column:
    days = truncated(F.col("days_to_readmission"))
    return F.when(
        is_readmission_gap(days), F.date_add(parse_iso_date("discharge_date"), days)
    )


def _best_links(visits: DataFrame) -> DataFrame:
    """Link visits one-to-one to `earlier` visits, ranked by rule priority and then shortest gap.

    For each rule, a visit emits a probe event for its own visit number and candidate predecessor
    events for the next numbers. Visits with the same blocking key differ only in date and in the
    attributes the rule ignores, which bounds the window partition size.
    """

    def build_event_sql(rule_no: int, attributes: tuple[str, ...], offset: int) -> str:
        date_col = "due" if offset else "admit_date"
        key_cols = [
            date_col if name == "return_day" else name
            for name in (*STABLE_ATTRIBUTES, *attributes)
        ]
        null_checks = [f"{name} IS NULL" for name in key_cols]
        block_key = f"xxhash64({rule_no}, visit_number + {offset}L, {', '.join(key_cols + null_checks)})"
        is_eligible = (
            f"{date_col} IS NOT NULL" if "return_day" in attributes else "true"
        )
        return (
            f"struct({rule_no} AS rule_no, {offset} > 0 AS offers,"
            f" IF(visit_number + {offset}L > 1 AND {is_eligible}, {block_key}, NULL) AS block)"
        )

    events_sql = ", ".join(
        build_event_sql(rule_no, attributes, offset)
        for rule_no, attributes in enumerate(LINK_RULES.values())
        for offset in (0, *VISIT_NUMBER_OFFSETS)
    )
    block_window = Window.partitionBy("block").orderBy("admit_date", "offers", "node")
    predecessor = F.when(F.col("offers"), F.struct("node", "admit_date"))
    candidates = (
        visits.selectExpr("node", "admit_date", f"inline(array({events_sql}))")
        .where("block IS NOT NULL")
        .withColumn("latest", F.last(predecessor, ignorenulls=True).over(block_window))
        .where("NOT offers AND latest IS NOT NULL")
        .selectExpr(
            "node",
            "latest.node AS earlier",
            "rule_no",
            "datediff(admit_date, latest.admit_date) AS gap",
        )
    )
    sort_cols = ["rule_no", "gap", "node", "earlier"]
    return (
        candidates.transform(first_per_key, ["node"], sort_cols)
        .transform(first_per_key, ["earlier"], sort_cols)
        .select(
            "node",
            "earlier",
            F.get(F.lit(list(LINK_RULES)), "rule_no").alias("linked_by"),
        )
    )
