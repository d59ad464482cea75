"""Column names and types for the input extracts and the tables derived from them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

VITALS = (
    "bp_systolic",
    "bp_diastolic",
    "heart_rate_bpm",
    "o2_saturation_pct",
    "temperature_f",
    "bmi",
)
ROUTINE_LABS = (
    "glucose_mg_dl",
    "creatinine_mg_dl",
    "potassium_meq_l",
    "sodium_meq_l",
    "wbc_k_ul",
    "hemoglobin_g_dl",
)
# Only measured for a few diagnoses, so an extract may omit these columns entirely.
SPARSE_LABS = ("hba1c_pct", "lactate_mmol_l", "troponin_ng_ml")
LABS = ROUTINE_LABS + SPARSE_LABS
MEASUREMENT_COLUMNS = VITALS + LABS
SOCIAL_FACTOR_COLUMNS = ("has_pcp", "lives_alone", "has_transportation")
IDENTIFYING_COLUMNS = ("patient_id", "first_name", "last_name", "date_of_birth")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(f"missing required columns: {', '.join(self.names)}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if `df` lacks any of `columns`. Only inspects the schema."""
    if missing := set(columns).difference(df.columns):
        raise MissingColumnsError(missing)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class ExtractSchema:
    """Schema of the data columns in one type of input file.

    Once read, an extract also has `row_id`, a unique number that defines the row order.
    """

    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    never_null: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def numbered_columns(self) -> dict[str, str]:
        return {"row_id": "bigint", **self.columns}


# One row per raw hospital stay record. Dates and ZIP codes remain strings until cleaning.
VISITS_SCHEMA = ExtractSchema(
    columns={
        "patient_id": "string",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "string",
        "age": "int",
        "gender": "string",
        "race_ethnicity": "string",
        "state": "string",
        "zip_code": "string",
        "insurance_type": "string",
        "visit_number": "int",
        "admit_date": "string",
        "admit_time": "string",
        "discharge_date": "string",
        "length_of_stay_days": "double",
        "department": "string",
        "admit_type": "string",
        "primary_dx_code": "string",
        "primary_dx_description": "string",
        "secondary_dx_codes": "string",
        "procedure_codes": "string",
        "procedure_descriptions": "string",
        "medications": "string",
        "attending_provider_id": "string",
        **dict.fromkeys(VITALS, "double"),
        "total_charges_usd": "double",
        "readmitted_30day": "int",
        "days_to_readmission": "int",
        "discharge_disposition": "string",
        "patient_satisfaction_score": "double",
        "inpatient_mortality": "int",
        **dict.fromkeys(SOCIAL_FACTOR_COLUMNS, "boolean"),
        "ed_visits_past_6mo": "int",
        **dict.fromkeys(LABS, "double"),
    },
    optional=SPARSE_LABS,
    never_null=("patient_id",),
)

# Input to the star schema. It has no patient ID, and its numeric values arrive as doubles.
TRIMMED_VISITS_SCHEMA = ExtractSchema(
    columns={
        "batch_no": "int",
        "age": "double",
        "gender": "string",
        "race_ethnicity": "string",
        "state": "string",
        "zip_code": "double",
        "insurance_type": "string",
        "visit_number": "double",
        "admit_date": "string",
        "discharge_date": "string",
        "length_of_stay_days": "double",
        "department": "string",
        "admit_type": "string",
        "primary_dx_code": "string",
        "primary_dx_description": "string",
        "total_charges_usd": "double",
        "discharge_disposition": "string",
        "readmitted_30day": "double",
        "days_to_readmission": "double",
        "inpatient_mortality": "double",
        "secondary_dx_codes": "string",
        "procedure_codes": "string",
        "bp_systolic": "double",
        "bp_diastolic": "double",
        "o2_saturation_pct": "double",
        "bmi": "double",
        "creatinine_mg_dl": "double",
        "hba1c_pct": "double",
    },
    optional=("batch_no",),
)

CLEANED_COLUMNS = {
    **{
        name: data_type
        for name, data_type in VISITS_SCHEMA.numbered_columns.items()
        if name not in IDENTIFYING_COLUMNS
    },
    "admit_date": "date",
    "discharge_date": "date",
    "length_of_stay_days": "int",
    "birth_year": "int",
    "charge_sign_corrected": "int",
    "readmission_days_missing": "int",
    "research_id": "string",
}

ISSUE_LOG_COLUMNS = {
    "entry_id": "bigint",
    "worker_no": "int",
    "issue_type": "string",
    "row_id": "bigint",
    "details": "string",
}

# Relational warehouse tables, parent tables first. The first column of each is its primary key.
WAREHOUSE_TABLES = {
    "patients": ("research_id", "gender", "birth_year", "zip_code"),
    "encounters": (
        "encounter_id",
        "research_id",
        "admit_date",
        "discharge_date",
        "length_of_stay_days",
        "age",
        "department",
        "insurance_type",
        "total_charges_usd",
        "charge_sign_corrected",
        "discharge_disposition",
        "patient_satisfaction_score",
    ),
    "vitals": ("encounter_id", *VITALS),
    "lab_results": ("encounter_id", *LABS),
    "encounter_outcomes": (
        "encounter_id",
        "readmitted_30day",
        "days_to_readmission",
        "readmission_days_missing",
        "inpatient_mortality",
    ),
    "ed_utilization": ("encounter_id", "research_id", "ed_visits_past_6mo"),
}
