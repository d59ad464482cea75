"""Inject known defects into a visit table to test cleaning jobs at full scale.

Each injector returns the corrupted rows with an extra array column that logs the defects applied
to each row. This lets injectors chain within a single scan; `hits` explodes the log. The same seed
corrupts the same cells regardless of how the input is stored or partitioned.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import parse_iso_date
from wardline.functions.draws import Draw
from wardline.functions.text import pieces, join_with_pipes, trim_whitespace
from wardline.operators import cleaning
from wardline.operators.codes import CATEGORY_LENGTH, UNREADABLE_CHARACTER
from wardline.operators.defects import swap_columns_when
from wardline.operators.numbering import kth_smallest, with_dense_keys
from wardline.operators.summaries import aggregate_rows
from wardline.schema import LABS, VISITS_SCHEMA
from wardline.sources.scratch import materialize

DEFECT_LOG_COLUMN = "_hits"

# Maps each column that can be blanked to its logged issue type and default missing rate.
MISSING_VALUES = {
    "age": ("missing_age", 0.03),
    "race_ethnicity": ("missing_race", 0.05),
    "length_of_stay_days": ("missing_los", 0.03),
    "primary_dx_description": ("missing_dx_desc", 0.03),
    "attending_provider_id": ("missing_provider", 0.05),
    **{
        vital: (f"missing_{vital}", 0.06)
        for vital in (
            "bp_systolic",
            "bp_diastolic",
            "heart_rate_bpm",
            "o2_saturation_pct",
            "temperature_f",
        )
    },
    "bmi": ("missing_bmi", 0.08),
    "total_charges_usd": ("missing_charges", 0.04),
    "days_to_readmission": ("missing_readmit_days", 0.08),
    "discharge_disposition": ("missing_disposition", 0.04),
    "patient_satisfaction_score": ("missing_satisfaction", 0.20),
    **{lab: (f"missing_{lab}", 0.10) for lab in LABS},
}
# These columns use an empty string for missing values; all others use null.
EMPTY_STRING_COLUMNS = (
    "primary_dx_description",
    "attending_provider_id",
    "discharge_disposition",
)

# Fraction of eligible values or rows affected by each defect type.
DEFAULT_RATES = {
    "typo": 0.02,
    "gender_format_inconsistency": 0.02,
    "invalid_dob": 0.03,
    "invalid_zip": 0.03,
    "discharge_before_admit": 0.005,
    "invalid_icd_code": 0.06,
    "charge_data_entry_error": 0.02,
    "negative_charge": 0.015,
    "invalid_satisfaction_score": 0.02,
    "los_outlier": 0.015,
    "impossible_vital_value": 0.002,
    "duplicate_row": 0.009,
    "swapped_fields": 0.005,
    **dict(MISSING_VALUES.values()),
}

# Replacement values that simulate data entry errors.
NONSTANDARD_GENDERS = ("M", "F", "male", "female", "MALE", "FEMALE", "")
INVALID_BIRTH_DATES = ("", "N/A", "Unknown", "1900-01-01")
INVALID_ZIPS = ("N/A", "", "0000", "99999", "XXXXX")
INVALID_SCORES = (0.0, 11.0, 99.0, -1.0)
IMPOSSIBLE_VITALS = {
    "o2_saturation_pct": (150.0, -5.0, 999.0),
    "heart_rate_bpm": (0.0, 500.0, -10.0),
    "temperature_f": (50.0, 150.0, 0.0),
}
OUTLIER_STAY_DAYS = (30, 120)
MAX_DAYS_BEFORE_ADMISSION = 5
# "truncate" must come last because it only applies to codes longer than their category.
CODE_CORRUPTIONS = ("bad_char", "extra_digit", "truncate")
SWAPS = {
    "swapped_dates": ("admit_date", "discharge_date"),
    "swapped_names": ("first_name", "last_name"),
}

_LOG_ENTRY_TYPE = (
    "struct<issue_type: string, column_name: string, old_value: string, new_value: string,"
    " position: int, damage: string>"
)
# SQL predicates that hold for a cleaned visit once the given numeric defect has been repaired.
_REPAIR_PREDICATES = {
    "negative_charge": "charge_sign_corrected = 1",
    "charge_data_entry_error": "total_charges_usd IS NULL",
    "invalid_satisfaction_score": "patient_satisfaction_score IS NULL",
    "impossible_vital_value": " OR ".join(
        f"column_name = '{name}' AND {name} IS NULL" for name in IMPOSSIBLE_VITALS
    ),
}


@dataclass(frozen=True)
class Settings:
    """Random seed and per-defect overrides of `DEFAULT_RATES`."""

    seed: int = 42
    rates: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self):
        for defect_type, rate in self.rates.items():
            if defect_type not in DEFAULT_RATES:
                raise ValueError(f"unknown kind of defect: {defect_type}")
            if not 0 <= rate <= 1:
                raise ValueError(f"the rate of {defect_type} must be from 0 to 1")

    def rate(self, defect_type: str) -> float:
        return self.rates.get(defect_type, DEFAULT_RATES[defect_type])

    def draw(self, *purpose: Column | str) -> Draw:
        return Draw(self.seed, purpose)

    def strikes(self, defect_type: str, target: Column | str) -> Column:
        return self.draw(defect_type, target).happens(self.rate(defect_type))


@dataclass(frozen=True, eq=False)
class _Defect:
    issue_type: str
    column: str
    hit: Column
    value: Column


def missing_values(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Replace populated values with nulls or empty strings, at a per-column rate."""

    def build_missing_defect(name: str) -> _Defect:
        issue, _ = MISSING_VALUES[name]
        blank = F.lit("" if name in EMPTY_STRING_COLUMNS else None)
        return _build_defect(settings, issue, name, blank, _is_present(name))

    return _apply_defects(
        rows,
        (build_missing_defect(name) for name in MISSING_VALUES if name in rows.columns),
    )


def text_defects(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Inject typos, nonstandard genders, invalid DOBs and ZIPs, and discharges before admission."""
    value_draw = settings.draw("value")

    def build_typo(name: str, variants: Mapping[str, tuple[str, ...]]) -> _Defect:
        misspelled = F.coalesce(
            *(
                F.when(
                    F.col(name) == canonical, value_draw.about(name).choice(spellings)
                )
                for canonical, spellings in variants.items()
            )
        )
        return _build_defect(
            settings, "typo", name, misspelled, F.col(name).isin(*variants)
        )

    def build_replacement(issue: str, name: str, values: tuple[str, ...]) -> _Defect:
        return _build_defect(
            settings, issue, name, value_draw.about(name).choice(values), F.lit(True)
        )

    admit_date = parse_iso_date("admit_date")
    invalid_discharge = F.date_sub(
        admit_date, 1 + value_draw.about("days").below(MAX_DAYS_BEFORE_ADMISSION)
    )
    return _apply_defects(
        rows,
        [
            build_typo("department", cleaning.DEPARTMENT_VARIANTS),
            build_typo("insurance_type", cleaning.INSURANCE_VARIANTS),
            build_replacement(
                "gender_format_inconsistency", "gender", NONSTANDARD_GENDERS
            ),
            build_replacement("invalid_dob", "date_of_birth", INVALID_BIRTH_DATES),
            build_replacement("invalid_zip", "zip_code", INVALID_ZIPS),
            _build_defect(
                settings,
                "discharge_before_admit",
                "discharge_date",
                invalid_discharge.cast("string"),
                admit_date.isNotNull(),
            ),
        ],
    )


def code_defects(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Corrupt diagnosis codes in place. Position 0 is the primary code; 1 and up are secondary."""

    def sample_defect(raw_code: Column, position: Column) -> Column:
        code = trim_whitespace(raw_code)
        code_draw = settings.draw("code", position)
        num_choices = F.when(F.length(code) > CATEGORY_LENGTH, 3).otherwise(2)
        corruption = F.get(
            F.lit(list(CODE_CORRUPTIONS)), code_draw.about("damage").below(num_choices)
        )
        char_pos = 2 + code_draw.about("place").below(F.length(code) - 1)
        corrupted = (
            F.when(
                corruption == "bad_char",
                F.overlay(code, F.lit(UNREADABLE_CHARACTER), char_pos),
            )
            .when(corruption == "truncate", F.substring(code, 1, CATEGORY_LENGTH))
            .otherwise(
                F.concat(code, code_draw.about("digit").below(10).cast("string"))
            )
        )
        column = F.when(position == 0, "primary_dx_code").otherwise(
            "secondary_dx_codes"
        )
        is_sampled = settings.strikes("invalid_icd_code", position) & (
            F.length(code) >= 2
        )
        return F.when(
            is_sampled,
            _log_entry(
                "invalid_icd_code", column, code, corrupted, position, corruption
            ),
        )

    def apply_defect(raw_code: Column, position: Column | int) -> Column:
        entry = F.get("_code_hits", position)
        corrupted = F.replace(raw_code, entry["old_value"], entry["new_value"])
        return F.when(entry.isNull(), raw_code).otherwise(corrupted)

    secondary_codes = pieces("secondary_dx_codes")
    codes = F.concat(F.array("primary_dx_code"), secondary_codes)
    new_secondary = join_with_pipes(
        F.transform(secondary_codes, lambda code, i: apply_defect(code, i + 1))
    )
    return (
        rows.withColumn("_code_hits", F.transform(codes, sample_defect))
        .withColumns(
            {
                "primary_dx_code": apply_defect(F.col("primary_dx_code"), 0),
                "secondary_dx_codes": F.when(
                    F.isnotnull("secondary_dx_codes"), new_secondary
                ),
                DEFECT_LOG_COLUMN: F.concat(
                    _existing_defect_log(rows), F.array_compact("_code_hits")
                ),
            }
        )
        .drop("_code_hits")
    )


def numeric_defects(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Inject inflated and negative charges, invalid scores, stay outliers and impossible vitals."""
    value_draw = settings.draw("value")
    charge = F.col("total_charges_usd")
    min_tenths, max_tenths = (10 * days for days in OUTLIER_STAY_DAYS)
    outlier_stay = (
        min_tenths + value_draw.about("stay").below(max_tenths - min_tenths + 1)
    ) / 10

    def build_replacement(issue: str, name: str, value: Column) -> _Defect:
        return _build_defect(settings, issue, name, value, _is_present(name))

    # A single draw selects among the vital signs, so each row gets at most one impossible value.
    rate = settings.rate("impossible_vital_value")
    uniform = settings.draw("vital").uniform()
    vital_defects = (
        _Defect(
            "impossible_vital_value",
            name,
            (uniform >= index * rate)
            & (uniform < (index + 1) * rate)
            & _is_present(name),
            value_draw.about(name).choice(values),
        )
        for index, (name, values) in enumerate(IMPOSSIBLE_VITALS.items())
    )
    invalid_score = value_draw.about("score").choice(INVALID_SCORES)
    corrupted = _apply_defects(
        rows,
        [
            build_replacement(
                "charge_data_entry_error", "total_charges_usd", F.round(charge * 100, 2)
            ),
            build_replacement(
                "invalid_satisfaction_score",
                "patient_satisfaction_score",
                invalid_score,
            ),
            build_replacement("los_outlier", "length_of_stay_days", outlier_stay),
            *vital_defects,
        ],
    )
    return _apply_defects(
        corrupted,
        [build_replacement("negative_charge", "total_charges_usd", -F.abs(charge))],
    )


def duplicates_and_shuffle(
    rows: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Duplicate an exact fraction of the rows and renumber all rows in random order.

    `row_id` becomes the new 1-based position. `source_row_id` and `is_copy` record the lineage.
    """
    is_sampled = _exact_sample(rows, settings, "duplicate_row")
    copy_flags = F.when(is_sampled, F.lit([False, True])).otherwise(F.lit([False]))
    sort_key = settings.draw("shuffle", F.col("is_copy")).bits()
    duplicate_log = F.when(
        F.col("is_copy"), F.array(_log_entry("duplicate_row", old=F.col("row_id")))
    )
    with_duplicates = rows.withColumn("is_copy", F.explode(copy_flags)).withColumns(
        {
            "_place": sort_key,
            DEFECT_LOG_COLUMN: duplicate_log.otherwise(_existing_defect_log(rows)),
        }
    )
    return (
        with_dense_keys(with_duplicates, ["_place", "is_copy"], "_new_row_id")
        .withColumns({"source_row_id": F.col("row_id"), "row_id": F.col("_new_row_id")})
        .drop("_place", "_new_row_id")
    )


def swapped_fields(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Swap admit and discharge dates, or first and last names, in an exact fraction of the rows."""
    is_sampled = _exact_sample(rows, settings, "swapped_fields")
    swap_type = F.when(is_sampled, settings.draw("swap").choice(list(SWAPS)))
    updates, entries = {}, []
    for issue, (left, right) in SWAPS.items():
        updates |= swap_columns_when(swap_type == issue, left, right)
        entries.append(
            (
                swap_type == issue,
                _log_entry(issue, f"{left},{right}", F.col(left), F.col(right)),
            )
        )
    return rows.withColumns(
        {**updates, DEFECT_LOG_COLUMN: _append_to_defect_log(rows, entries)}
    )


def inject_all_defects(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Run all injectors in order. Duplicates inherit defects but log only `duplicate_row`."""
    for inject in (text_defects, code_defects, numeric_defects, missing_values):
        rows = inject(rows, settings)
    shuffled = materialize(duplicates_and_shuffle(rows, settings), "shuffled")
    return swapped_fields(shuffled, settings)


def hits(corrupted: DataFrame, *columns: str) -> DataFrame:
    """Explode the defect log to one row per defect, keeping `row_id` and the given `columns`."""
    return corrupted.select(
        "row_id", *columns, F.inline_outer(DEFECT_LOG_COLUMN)
    ).where("issue_type IS NOT NULL")


def as_ledger(shuffled: DataFrame) -> DataFrame:
    """Convert a renumbered extract's defect log to issue ledger entries, with affected columns."""
    return (
        shuffled.select("row_id", "source_row_id", F.posexplode(DEFECT_LOG_COLUMN))
        .select("row_id", "source_row_id", "pos", "col.*")
        .selectExpr(
            "shiftleft(row_id, 20) + pos AS entry_id",
            "0 AS worker_no",
            "issue_type",
            "row_id",
            "IF(column_name IS NULL, printf('copy of source row %s', old_value),"
            " printf('%s: [%s] became [%s]', column_name, old_value, new_value)) AS details",
            "source_row_id",
            "column_name",
        )
    )


def run_summary(corrupted: DataFrame) -> DataFrame:
    """Return the output row count and logged defect count for each step of `inject_all_defects`."""
    before_duplication = {
        "inject_text_defects": (
            "typo",
            "gender_format_inconsistency",
            "invalid_dob",
            "invalid_zip",
            "discharge_before_admit",
        ),
        "inject_code_defects": ("invalid_icd_code",),
        "inject_numeric_defects": (*_REPAIR_PREDICATES, "los_outlier"),
        "inject_missing_values": tuple(issue for issue, _ in MISSING_VALUES.values()),
    }
    after_duplication = {
        "inject_duplicates_and_shuffle": ("duplicate_row",),
        "inject_swapped_fields": tuple(SWAPS),
    }
    total_count = F.expr("count_if(coalesce(pos, 0) = 0)")
    original_count = F.expr("count_if(coalesce(pos, 0) = 0 AND NOT is_copy)")
    return aggregate_rows(
        corrupted.select(
            "is_copy", F.posexplode_outer(f"{DEFECT_LOG_COLUMN}.issue_type")
        ),
        (
            {
                "injector": injector,
                "rows_after": (
                    original_count if injector in before_duplication else total_count
                ),
                "hits": F.count_if(F.col("col").isin(*issues)),
            }
            for injector, issues in (before_duplication | after_duplication).items()
        ),
    )


def cleaner_recall(raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Inject numeric defects into deduplicated visits and count how many the cleaner repairs."""
    deduplicated = cleaning.deduplicate_visits(cleaning.conform(raw))
    cleaned = cleaning.repair(numeric_defects(deduplicated, settings))
    return aggregate_rows(
        cleaned.select("*", F.inline_outer(DEFECT_LOG_COLUMN)),
        (
            {
                "issue_type": issue,
                "injected": F.expr(f"count_if(issue_type = '{issue}')"),
                "caught": F.expr(f"count_if(issue_type = '{issue}' AND ({predicate}))"),
            }
            for issue, predicate in _REPAIR_PREDICATES.items()
        ),
    )


def _is_present(name: str) -> Column:
    predicates = {
        "string": f"{name} <> ''",
        "double": f"nanvl({name}, NULL) IS NOT NULL",
    }
    return F.expr(predicates.get(VISITS_SCHEMA.columns[name], f"{name} IS NOT NULL"))


def _build_defect(
    settings: Settings, issue: str, name: str, value: Column, is_eligible: Column
) -> _Defect:
    return _Defect(issue, name, settings.strikes(issue, name) & is_eligible, value)


def _apply_defects(rows: DataFrame, defects: Iterable[_Defect]) -> DataFrame:
    """Apply defects in a single projection. Each defect must target a different column."""
    updates, entries = {}, []
    for defect in defects:
        old = F.col(defect.column)
        updates[defect.column] = F.when(defect.hit, defect.value).otherwise(old)
        entries.append(
            (
                defect.hit,
                _log_entry(defect.issue_type, defect.column, old, defect.value),
            )
        )
    return rows.withColumns(
        {**updates, DEFECT_LOG_COLUMN: _append_to_defect_log(rows, entries)}
    )


def _log_entry(
    issue_type: str,
    column_name: Column | str | None = None,
    old: Column | None = None,
    new: Column | None = None,
    position: Column | None = None,
    corruption: Column | None = None,
) -> Column:
    fields = (issue_type, column_name, old, new, position, corruption)
    return F.struct(*map(F.lit, fields)).cast(_LOG_ENTRY_TYPE)


def _empty_defect_log() -> Column:
    return F.expr(f"CAST(array() AS ARRAY<{_LOG_ENTRY_TYPE}>)")


def _existing_defect_log(rows: DataFrame) -> Column:
    return (
        F.col(DEFECT_LOG_COLUMN)
        if DEFECT_LOG_COLUMN in rows.columns
        else _empty_defect_log()
    )


def _append_to_defect_log(
    rows: DataFrame, entries: Iterable[tuple[Column, Column]]
) -> Column:
    """Return the row's defect log, appending each entry whose condition is true.

    Filtering nulls from a single array would be shorter, but Spark has no codegen support for it.
    """
    empty_log = _empty_defect_log()
    new_entries = (
        F.when(condition, F.array(entry)).otherwise(empty_log)
        for condition, entry in entries
    )
    return F.concat(_existing_defect_log(rows), *new_entries)


def _exact_sample(rows: DataFrame, settings: Settings, defect_type: str) -> Column:
    """Return a predicate matching the floor(rate * row count) rows with the lowest random keys."""
    sample_size = math.floor(rows.count() * Fraction(str(settings.rate(defect_type))))
    random_key = settings.draw(defect_type).bits()
    return (
        random_key <= kth_smallest(rows, random_key, sample_size)
        if sample_size
        else F.lit(False)
    )
