"""Tests for code histories, frequent itemsets and restoring synthetically corrupted codes."""

from collections import Counter
from itertools import combinations

from tests.support import (
    collect_by_key,
    create_dataframe,
    collect_sorted_rows,
    stay,
    visit,
)
from wardline.operators import codes, injection, itemsets
from wardline.operators.cleaning import clean
from wardline.plans.inputs import cleaned_visits, dx_catalog


def test_code_history_orders_by_date_with_undated_visits_last(spark):
    def make_visit(row_id, admitted, primary, secondary, medications, patient="PT1"):
        list_fields = {"secondary_dx_codes": secondary, "medications": medications}
        return stay(
            row_id, admitted, None, patient, primary_dx_code=primary, **list_fields
        )

    records = [
        make_visit(1, "pending", "F", "A|E", "z"),
        make_visit(2, 9, " C ", "A||D", "y|x"),
        make_visit(3, 1, None, "B|A|B", "x"),
        make_visit(4, None, "E", "G|F", None),
        make_visit(5, None, "", "|", " ", patient="PT2"),
        make_visit(6, "0202-01-01", "D", "H", None),
        make_visit(7, "9020-01-01", "I", "B", None),
    ]
    history_df = codes.code_history(clean(create_dataframe(spark, records)))
    assert collect_sorted_rows(history_df, "visits", "dx_codes", "medications") == [
        (1, "", ""),
        (6, "D|H|B|A|C|I|F|E|G", "x|y|z"),
    ]


def test_frequent_itemsets_do_not_truncate_long_code_lists(spark):
    known_codes = [f"C{n:02}" for n in range(90)]
    baskets = [
        known_codes,
        *[known_codes[-6:]] * 3,
        known_codes[-5:] * 2,
        known_codes[:2],
    ]
    records = [
        visit(n, primary_dx_code="unknown", secondary_dx_codes="|".join(basket))
        for n, basket in enumerate(baskets)
    ]
    catalog_df = spark.createDataFrame([(code,) for code in known_codes], ["dx_code"])
    itemsets_df = itemsets.frequent_diagnosis_sets(
        clean(create_dataframe(spark, records)), catalog_df
    )
    expected = {
        "|".join(itemset): 5
        for n in (2, 3, 4)
        for itemset in combinations(known_codes[-5:], n)
    }
    assert dict(collect_sorted_rows(itemsets_df, "dx_codes", "visits")) == expected


def test_primary_code_is_restored_from_best_evidence_or_left_unchanged(
    spark, awkward_dir
):
    cases = {
        ("A10.1", "Condition 3"): ("A10.1", "recorded"),
        (" a10.1", "Condition 3"): ("A10.1", "tidied"),
        ("A10.X", "Condition 2"): ("A10.2", "description"),
        (None, "Condition 2"): ("A10.2", "description"),
        ("B207", None): ("B20", "only_candidate"),
        ("A10.X", None): ("A10.X", "none"),
    }
    records = [
        visit(n, primary_dx_code=code, primary_dx_description=description)
        for n, (code, description) in enumerate(cases)
    ]
    visits_df = clean(create_dataframe(spark, records))
    restored_df = codes.restore_primary_codes(visits_df, dx_catalog(spark, awkward_dir))
    results = collect_sorted_rows(
        restored_df, "row_id", "primary_dx_code", "dx_evidence"
    )
    assert [(code, evidence) for _, code, evidence in results] == list(cases.values())


def test_repairs_nearly_all_detectable_injected_defects(spark, medium_dir):
    catalog_df = dx_catalog(spark, medium_dir)
    known_codes_df = catalog_df.selectExpr("dx_code AS primary_dx_code")
    visits_df = cleaned_visits(spark, medium_dir).join(
        known_codes_df, "primary_dx_code"
    )
    corrupted_df = injection.code_defects(
        visits_df, injection.Settings(rates={"invalid_icd_code": 0.5})
    )
    restored_df = codes.restore_primary_codes(corrupted_df, catalog_df).where(
        "dx_evidence <> 'recorded'"
    )

    expected = collect_by_key(visits_df.select("row_id", "primary_dx_code"))
    actual = collect_sorted_rows(restored_df, "row_id", "primary_dx_code")
    match_counts = Counter(
        code == expected[row_id]["primary_dx_code"] for row_id, code in actual
    )
    assert (
        match_counts.total() > 2_000
        and match_counts[True] > 0.97 * match_counts.total()
    )
