"""Transform raw visit records into the de-identified table used by all downstream analysis.

Cleaning drops only duplicate records: an invalid value is repaired if the correct one can be
recovered, and nulled otherwise. Deduplication takes one shuffle; every other step is a projection,
which Catalyst prunes to the columns that the downstream query uses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import parse_iso_date, years_between
from wardline.functions.text import empty_to_null, normalize_spelling, trim_whitespace
from wardline.operators.bitmaps import fits_bitmap, bitmap_semi_join
from wardline.operators.rules import (
    Rule,
    Step,
    apply_steps,
    audit_flags,
    null_outside,
    null_where,
)
from wardline.operators.skew import first_per_key, repartition_if_underparallelized
from wardline.schema import (
    CLEANED_COLUMNS,
    IDENTIFYING_COLUMNS,
    VISITS_SCHEMA,
    ExtractSchema,
    require_columns,
)

# Deduplication key: records with the same patient and admit date, as raw strings, are one visit.
VISIT_KEY = ("patient_id", "admit_date")
READMISSION_WINDOW_DAYS = 30
RESEARCH_ID_LENGTH = 12
MAX_AGE = 120
MAX_CHARGE_USD = 10_000_000
MAX_ED_VISITS = 20
SATISFACTION_SCALE = (1, 10)

# Known misspellings and aliases, keyed by canonical value.
DEPARTMENT_VARIANTS = {
    "Emergency": (
        "Emergancy",
        "emergancy",
        "Emrgency",
        "emrgency",
        "emergency",
        "EMERGENCY",
        "ER",
    ),
    "Cardiology": (
        "Cardio",
        "cardio",
        "Cardiolgy",
        "cardiolgy",
        "CARDIOLOGY",
        "cardiology",
    ),
}
INSURANCE_VARIANTS = {
    "Medicare": (
        "Medcare",
        "medcare",
        "Medicre",
        "medicre",
        "Medicar",
        "medicar",
        "medicare",
        "MEDICARE",
    ),
}
GENDER_VARIANTS = {
    "Male": ("male", "MALE", "M"),
    "Female": ("female", "FEMALE", "F"),
    "Non-binary": (),
}
UNKNOWN_GENDER = "Unknown"

# Valid discharge dispositions.
DISPOSITIONS = (
    "Home",
    "Skilled Nursing Facility",
    "Home Health",
    "AMA",
    "Expired",
    "Rehab",
    "Transfer",
    "Hospice",
    "Long-term Acute Care",
)

# Plausible ranges (inclusive) for vital signs and lab results in a living patient.
PLAUSIBLE_RANGES = {
    "bp_systolic": (50, 300),
    "bp_diastolic": (20, 200),
    "heart_rate_bpm": (20, 300),
    "o2_saturation_pct": (50, 100),
    "temperature_f": (90, 108),
    "bmi": (10, 80),
    "glucose_mg_dl": (20, 800),
    "creatinine_mg_dl": (0.1, 20),
    "potassium_meq_l": (1.5, 9),
    "sodium_meq_l": (100, 180),
    "wbc_k_ul": (0.5, 100),
    "hemoglobin_g_dl": (3, 22),
    "hba1c_pct": (3, 20),
    "lactate_mmol_l": (0.2, 30),
    "troponin_ng_ml": (0, 50),
}


def clean(
    raw_df: DataFrame, id_salt: str = "", audit: bool = False, keys_first: bool = False
) -> DataFrame:
    """Deduplicate, repair and de-identify raw visits, keeping the first record of each visit.

    With `audit`, the result has a flag column per rule. For `keys_first`, see `deduplicate_visits`.
    """
    cleaned_df = repair(deduplicate_visits(conform(raw_df), keys_first), id_salt, audit)
    return cleaned_df.selectExpr(*CLEANED_COLUMNS, *audit_flags(cleaned_df).values())


def repair(raw_df: DataFrame, id_salt: str = "", audit: bool = False) -> DataFrame:
    """Repair and de-identify every record without deduplicating. Supports streaming DataFrames."""
    steps = (
        categories(),
        stay_and_age_step(),
        measures(),
        charges_and_scores_step(),
        outcomes_step(),
        deidentification_step(id_salt),
    )
    return apply_steps(missing_to_null(raw_df), *steps, audit=audit).drop(
        *IDENTIFYING_COLUMNS
    )


def clean_first_visits(raw_df: DataFrame, visits: int, id_salt: str = "") -> DataFrame:
    """Clean the given number of visits, taking those with the lowest `row_id`s.

    The cutoff `row_id` is computed from the key columns alone, so later rows are never shuffled in full.
    """
    require_columns(raw_df, ["row_id", *VISITS_SCHEMA.required])
    keys_df = missing_to_null(raw_df.select("row_id", *VISIT_KEY))
    first_row_ids = keys_df.groupBy(*VISIT_KEY).agg(F.min("row_id").alias("row_id"))
    max_row_id = (
        first_row_ids.orderBy("row_id").limit(visits).agg(F.max("row_id")).first()[0]
    )
    return clean(raw_df.where(F.col("row_id") <= F.lit(max_row_id)), id_salt)


def conform(
    raw_df: DataFrame, schema: ExtractSchema = VISITS_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast `row_id` and the `schema` columns, then `keep`. Missing optional columns are null."""
    require_columns(raw_df, ["row_id", *schema.required])
    source_types = dict(raw_df.dtypes)

    def build_cast_expr(name: str, dtype: str) -> str:
        if source_types.get(name) == dtype:
            return name
        return (
            f"try_cast({name if name in source_types else 'NULL'} AS {dtype}) AS {name}"
        )

    return raw_df.selectExpr(
        *(build_cast_expr(*column) for column in schema.numbered_columns.items()), *keep
    )


def missing_to_null(raw_df: DataFrame) -> DataFrame:
    """Convert NaNs and empty strings to null. An empty `patient_id` is preserved as a valid id."""

    def build_null_expr(name: str, dtype: str) -> str:
        if dtype == "double":
            return f"nanvl(`{name}`, NULL) AS `{name}`"
        if dtype == "string" and name != "patient_id":
            return f"IF(`{name}` = '', NULL, `{name}`) AS `{name}`"
        return f"`{name}`"

    return raw_df.selectExpr(*(build_null_expr(*column) for column in raw_df.dtypes))


def deduplicate_visits(raw_df: DataFrame, keys_first: bool = False) -> DataFrame:
    """Keep the record with the lowest `row_id` for each visit, which also removes exact duplicates.

    Set `keys_first` for jobs that use all columns. It eagerly finds the ids to keep with two scans
    of the key columns, then filters the records with a broadcast bitmap. Full records are shuffled
    only if their ids do not fit a bitmap.
    """
    records = raw_df.withColumn("admit_date", empty_to_null("admit_date"))
    if keys_first and fits_bitmap(records, "row_id"):
        first_row_ids = first_per_key(records.select("row_id", *VISIT_KEY), VISIT_KEY)
        return bitmap_semi_join(
            repartition_if_underparallelized(records), first_row_ids, "row_id"
        )
    return first_per_key(records, VISIT_KEY)


def standardize_department(text: Column | str) -> Column:
    trimmed = trim_whitespace(text)
    return F.coalesce(normalize_spelling(trimmed, DEPARTMENT_VARIANTS), trimmed)


def standardize_insurance(text: Column | str) -> Column:
    trimmed = trim_whitespace(text)
    return F.coalesce(normalize_spelling(trimmed, INSURANCE_VARIANTS), trimmed)


def standardize_gender(text: Column | str) -> Column:
    """Standardize to Male, Female or Non-binary; return null for unrecognized values."""
    return normalize_spelling(trim_whitespace(text), GENDER_VARIANTS)


def research_id(id_salt: str = "") -> Column:
    """Return the truncated SHA-256 hash of `patient_id`.

    Sequential patient ids can be brute-forced from an unsalted hash. A secret `id_salt` prevents
    this, but must stay the same across loads.
    """
    return F.sha2(F.concat(F.lit(id_salt), "patient_id"), 256).substr(
        1, RESEARCH_ID_LENGTH
    )


def categories() -> Step:
    """Standardize known variants. Other departments and payers pass through; other genders become Unknown."""
    return [
        {
            "department": standardize_department("department"),
            "insurance_type": standardize_insurance("insurance_type"),
            "gender": F.coalesce(standardize_gender("gender"), F.lit(UNKNOWN_GENDER)),
        }
    ]


def stay_and_age_step() -> Step:
    """Parse the dates and trust them over the reported stay and the registered age."""
    return [
        {
            name: parse_iso_date(name)
            for name in ("admit_date", "discharge_date", "date_of_birth")
        },
        {
            "length_of_stay_days": F.datediff("discharge_date", "admit_date"),
            "age": F.coalesce(years_between("date_of_birth", "admit_date"), "age"),
            "birth_year": F.year("date_of_birth"),
        },
        [
            null_where(
                "negative_stay", "length_of_stay_days", "length_of_stay_days < 0"
            ),
            null_outside("implausible_age", "age", 0, MAX_AGE),
        ],
    ]


def measures() -> Step:
    """Null vital signs and lab results outside `PLAUSIBLE_RANGES`."""
    return [
        [null_outside(name, name, *limits) for name, limits in PLAUSIBLE_RANGES.items()]
    ]


def charges_and_scores_step() -> Step:
    """Correct and flag negative charges, then null implausible charges, scores and counts.

    A gross charge is never a credit, so a negative value is a sign error. The true amount of an
    extreme charge cannot be recovered.
    """
    charge = "total_charges_usd"
    ed_visits = "ed_visits_past_6mo"
    sign_correction = {charge: f"-{charge}", "charge_sign_corrected": "1"}
    return [
        {"charge_sign_corrected": F.lit(0)},
        [Rule("negative_charge", f"{charge} < 0", sign_correction)],
        [
            null_where("extreme_charge", charge, f"{charge} > {MAX_CHARGE_USD}"),
            null_outside(
                "invalid_satisfaction",
                "patient_satisfaction_score",
                *SATISFACTION_SCALE,
            ),
            null_where("negative_ed_visits", ed_visits, f"{ed_visits} < 0"),
            null_where(
                "excessive_ed_visits", ed_visits, f"{ed_visits} > {MAX_ED_VISITS}"
            ),
        ],
    ]


def outcomes_step() -> Step:
    """Resolve conflicts between mortality, disposition and readmission; mortality takes precedence.

    The order matters: an invalid disposition is nulled first and so never becomes Expired.
    """
    days = "days_to_readmission"
    disposition = "discharge_disposition"
    died = "inpatient_mortality = 1"
    readmitted = "readmitted_30day = 1"
    readmission_reset = {"readmitted_30day": "0", days: "NULL"}
    expired_update = {disposition: "'Expired'"}
    return [
        {"readmission_days_missing": F.lit(0)},
        [
            null_where(
                "spurious_days", days, f"readmitted_30day = 0 AND {days} IS NOT NULL"
            ),
            null_where(
                "invalid_disposition",
                disposition,
                f"{disposition} NOT IN {DISPOSITIONS}",
            ),
            Rule("dead_readmitted", f"{died} AND {readmitted}", readmission_reset),
        ],
        [
            Rule(
                "dead_disposition",
                f"{died} AND {disposition} <> 'Expired'",
                expired_update,
            ),
            null_where(
                "days_over_30",
                days,
                f"{readmitted} AND {days} > {READMISSION_WINDOW_DAYS}",
            ),
            null_where("days_under_1", days, f"{readmitted} AND {days} < 1"),
        ],
        [
            Rule(
                "days_missing",
                f"{readmitted} AND {days} IS NULL",
                {"readmission_days_missing": "1"},
            )
        ],
    ]


def deidentification_step(id_salt: str = "") -> Step:
    """Hash the patient id into a research id and truncate the ZIP code to three digits."""
    return [
        {"research_id": research_id(id_salt), "zip_code": trim_whitespace("zip_code")},
        [
            null_where(
                "invalid_zip",
                "zip_code",
                r"(zip_code RLIKE r'\A[0-9]{0,5}\z') IS NOT TRUE",
            )
        ],
        {"zip_code": F.expr("left(lpad(zip_code, 5, '0'), 3)")},
    ]
