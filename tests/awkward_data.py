"""Generate a small test dataset made up mostly of edge cases.

All people, codes and corrupted lines are synthetic. The data is skewed, with a third of the visits
belonging to one patient. Ids can be negative or exceed 32 bits, and stays can overlap, end before
they start or have missing dates.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_arrow_table, format_csv_line, get_warehouse_columns
from wardline.operators.cleaning import PLAUSIBLE_RANGES
from wardline.operators.ledger import REPAIR_PREDICATES
from wardline.schema import (
    ISSUE_LOG_COLUMNS,
    TRIMMED_VISITS_SCHEMA,
    VISITS_SCHEMA,
    WAREHOUSE_TABLES,
)
from wardline.streaming.runner import INCOMING_VISIT_COLUMNS

START_DATE = date(2023, 2, 1)
CODES = ["A10", "A10.1", "A10.2", "B20", "C30.55", "D4", "É50.1"]
MALFORMED_CODES = [" A10.1", "a10.1", "A10.X", "B207", "C30", "ÉX0.1", "Z", "", "　"]
DRUGS = [
    "Quenzaformil",
    " Quenzaformil\xa0",
    "Quenzaformil XR",
    "quenzaformil",
    "β-ol",
    "",
    " ",
]
INVALID_DATES = [
    "",
    "2023",
    "2023-02-30",
    "0000-01-01",
    " 2023-05-05",
    "2023-05-05\n",
    "２023-05-05",
]
BIRTH_DATES = ["1950-6-7", "1999-12-31", "1900-01-01", "2031-01-01", "0001-01-01"]
SPECIAL_FLOATS = [math.nan, math.inf, -math.inf, -0.0]
# The first entry is the research id of patient PT000001.
RESEARCH_IDS = [
    "371bfa7915e9",
    "371BFA7915E9",
    "",
    "x" * 13,
    *(f"id{n}" for n in range(25)),
]

SCALAR_COLUMN_VALUES = {
    "first_name": ["Ada", "Ada", "Ada", "Example", 'O"Hara, Jr.', ""],
    "last_name": ["Example", "Example", "Example", "Ada", "", "back\\slash"],
    "date_of_birth": [*BIRTH_DATES, "N/A", ""],
    "age": [-3, 0, 17, 66, 81, 86, 120, 121],
    "gender": ["Male", "F", " female\t", "Non-binary", "unknown", "m", "", " "],
    "race_ethnicity": ["Group A", "", " "],
    "state": ["QA", "QA", "N/A"],
    "zip_code": [
        "27513",
        "845",
        "0000",
        "99999",
        " 27513 ",
        "123456",
        "-512",
        "٢٧٥١٣",
        " ",
        "",
    ],
    "insurance_type": [
        "Private",
        "Medicaid",
        "Uninsured",
        "medcare ",
        "MediCare",
        "",
        " ",
    ],
    "visit_number": [1, 2, 3],
    "admit_time": ["00:00", "23:59", "24:00", "7:05", "07:60", "12:30\n", ""],
    "length_of_stay_days": [0.0, 2.5, 3.0, 5.9, -1.0, *SPECIAL_FLOATS],
    "department": [
        "ICU",
        "ICU\xa0",
        "icu",
        " ER ",
        "er",
        "Cardiology",
        "\U0001f3e5",
        "Ｉ",
        " ",
        "",
    ],
    "admit_type": ["Emergency", "Trauma", "Elective", "trauma", ""],
    "primary_dx_code": CODES * 3 + MALFORMED_CODES,
    "primary_dx_description": [
        'a "late", odd form',
        "two\r\nlines",
        " padded ",
        "null",
        "#1",
        "",
    ],
    "attending_provider_id": ["AP1", "AP2", " ", ""],
    "total_charges_usd": [
        1234.56,
        -0.1,
        0.0,
        1e7,
        -1e7,
        1e7 + 0.01,
        -2.5e7,
        1e-7,
        *SPECIAL_FLOATS,
    ],
    "readmitted_30day": [0, 0, 0, 1, 1, 1, 2, -1],
    "days_to_readmission": [-1, 0, 1, 2, 3, 7, 30, 31, 2**31 - 1, -(2**31)],
    "discharge_disposition": [
        "Home",
        "Expired",
        "Long-term Acute Care",
        "home",
        "Home ",
        "",
    ],
    "patient_satisfaction_score": [0.0, 1.0, 7.5, 10.0, 10.1, *SPECIAL_FLOATS],
    "inpatient_mortality": [0] * 8 + [1, 1, 2],
    "has_pcp": [True, False],
    "lives_alone": [True, False],
    "has_transportation": [True, False],
    "ed_visits_past_6mo": [-1, 0, 3, 20, 21],
    **{
        name: [
            low,
            high,
            (low + high) / 2,
            low + 0.25,
            low - 0.01,
            high + 0.01,
            math.nan,
        ]
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    },
}
LIST_COLUMN_VALUES = {
    "secondary_dx_codes": CODES * 3 + MALFORMED_CODES,
    "procedure_codes": ["00100", "00200", " 00100", "100", ""],
    "procedure_descriptions": ["Scan", "Panel, full", "scan", " "],
    "medications": DRUGS,
}


def write_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    visits = [_generate_visit(rng, row_id) for row_id in _generate_ids(rng, 600)]
    tables = {
        "visits_raw": create_arrow_table(
            _add_duplicates(rng, visits), INCOMING_VISIT_COLUMNS
        ),
        "visit_csv_lines": _generate_csv_lines(rng),
        "visits_trimmed": _generate_trimmed_visits(rng),
        "issue_ledger": _generate_ledger(rng, [record["row_id"] for record in visits]),
        "dx_catalog": _build_dx_catalog(),
        "procedure_catalog": pa.table(
            {
                "procedure_code": ["00100", "00200"],
                "department": ["ICU", "ICU"],
                "description": ["Scan", "Panel, full"],
                "cost_usd": [150.5, 0.0],
            }
        ),
        **{
            f"wh_{table}": _generate_warehouse_table(rng, table)
            for table in WAREHOUSE_TABLES
        },
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_ids(rng, count):
    small_ids = rng.sample(range(-count, count), count // 2)
    large_ids = rng.sample(range(2**40, 2**62), count - len(small_ids))
    return rng.sample(small_ids + large_ids, count)


def _random_choice_or_null(rng, values):
    return None if rng.random() < 0.08 else rng.choice(values)


def _format_date_randomly(rng, day):
    if rng.random() < 0.2:
        return _random_choice_or_null(
            rng, INVALID_DATES + [f"pending {rng.random()}"] * 7
        )
    return rng.choice([str(day), str(day), f"{day.year}-{day.month}-{day.day}"])


def _generate_visit(rng, row_id):
    patient_id = rng.choice(
        ["PT000001", f"PT{rng.randrange(12)}", f"pt{rng.randrange(90)}"]
    )
    admit_date = START_DATE + timedelta(rng.choice([0, 330, 600]) + rng.randrange(110))
    discharge_date = admit_date + timedelta(
        rng.choice([0, 1, 2, 3, 5, 15, 80, -3, -5, -40])
    )
    return {
        "row_id": row_id,
        "patient_id": rng.choice([patient_id] * 30 + ["", " PT1"]),
        "admit_date": _format_date_randomly(rng, admit_date),
        "discharge_date": _format_date_randomly(rng, discharge_date),
        "received_at": datetime(2023, 3, 1, tzinfo=UTC)
        + timedelta(hours=rng.randrange(2000)),
        **{
            name: _random_choice_or_null(rng, values)
            for name, values in SCALAR_COLUMN_VALUES.items()
        },
        **{
            name: _random_choice_or_null(
                rng, ["|".join(rng.choices(items, k=rng.randrange(7)))]
            )
            for name, items in LIST_COLUMN_VALUES.items()
        },
    }


def _add_duplicates(rng, visits):
    """Append exact and modified duplicates, with both lower and higher row ids."""
    overrides = [
        {},
        {},
        {"bmi": 30.0},
        {"bmi": None},
        {"admit_type": ""},
        {"admit_type": None},
    ]
    return visits + [
        {
            **rng.choice(visits[:40]),
            **rng.choice(overrides),
            "row_id": sign * (1000 + n),
        }
        for n in range(50)
        for sign in (1, -1)
    ]


def _generate_csv_lines(rng):
    column_names = list(VISITS_SCHEMA.columns)
    headers = {
        "plain.csv": column_names,
        "shuffled, with extras.csv": rng.sample(
            [*column_names, "note", "note", "age"], len(column_names) + 3
        ),
        "quoted_no_labs.csv": [f'"{name}"' for name in VISITS_SCHEMA.required],
        "misnamed.csv": [
            "ZIP_Code" if name == "zip_code" else name for name in column_names[:-5]
        ],
    }
    numeric_strings = ["65.0", "2.5", "1e2", "+7", ".5", "5.", " 65", "3e9"]
    numeric_strings += ["1d", "0x10", "Infinity", "nan"]
    lines = [("only_header.csv", ",".join(column_names))]
    for file_name, header in headers.items():
        lines.append((file_name, ",".join(header)))
        for _ in range(60):
            record = _generate_visit(rng, 0) | {
                "patient_id": rng.choice(["PT1", "PT2", " PT1", "NULL", ""]),
                "age": rng.choice(numeric_strings),
                "bmi": rng.choice(numeric_strings),
                "has_pcp": rng.choice(["TRUE", "false", "yes", "1", " true"]),
                "state": rng.choice(["#N/A N/A", "<NA>", "Null", '"']),
            }
            line = " ".join(
                format_csv_line(
                    record, [name.strip('"') for name in header]
                ).splitlines()
            )
            malformed_lines = [
                "",
                line + ",",
                line[:40],
                f'"{line}',
                f'x"{line}',
                f'"x"{line}',
            ]
            lines.append((file_name, rng.choice([line] * 20 + malformed_lines)))
    rows = [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, (file_name, line) in zip(
            sorted(_generate_ids(rng, len(lines))), lines, strict=True
        )
    ]
    columns = {"line_id": "bigint", "file_name": "string", "line": "string"}
    return create_arrow_table(rng.sample(rows, len(rows)), columns)


def _generate_trimmed_visits(rng):
    numeric_values = {
        "age": [65.0, 65.0, 65.7, 3e9, math.nan],
        "zip_code": [845.0, 845.0, 845.5, -5.0, 123456.0, math.inf],
        "visit_number": [1.0, 2.0, math.nan],
        "readmitted_30day": [0.0, 1.0, 1.9, -0.5, math.nan, 1e10],
        "bp_systolic": [120.75, -6.25, 2147483647.5, 2147483648.0, math.nan],
    }
    rows = [
        _generate_visit(rng, row_id)
        | {
            name: _random_choice_or_null(rng, values)
            for name, values in numeric_values.items()
        }
        | {
            name: _random_choice_or_null(rng, ["A", "", " "])
            for name in ("gender", "insurance_type")
        }
        | {"batch_no": rng.choice([2, 10])}
        for row_id in _generate_ids(rng, 300)
    ]
    return create_arrow_table(
        _add_duplicates(rng, rows), TRIMMED_VISITS_SCHEMA.numbered_columns
    )


def _generate_ledger(rng, row_ids):
    issue_types = [*list(REPAIR_PREDICATES)[1:], "Typo", "typo", "\U0001f3e5", "Ｉ"]
    rows = [
        {
            "entry_id": entry_id,
            "worker_no": rng.randrange(-1, 3),
            "issue_type": rng.choice(
                issue_types * 6 + [f"rare_{n}" for n in range(12)]
            ),
            "row_id": _random_choice_or_null(rng, [*row_ids[:60], 5000, 5001]),
            "details": _random_choice_or_null(rng, ["", "two\nlines", "100%s"]),
        }
        for entry_id in _generate_ids(rng, 300)
    ]
    entry_without_row_id = {"entry_id": 9000, "worker_no": 1, "issue_type": "no_row"}
    return create_arrow_table([*rows, entry_without_row_id], ISSUE_LOG_COLUMNS)


def _build_dx_catalog():
    comorbidities = [
        {"dx_code": "B20", "probability": 0.2},
        {"dx_code": "B20", "probability": 0.4},
        {"dx_code": None, "probability": 0.1},
        {"dx_code": "Z", "probability": None},
    ]
    return pa.table(
        {
            "dx_code": [*CODES, "N99"],
            "description": [f"Condition {n}" for n in range(8)],
            "departments": [["ICU"], ["Emergency", None], [], ["Cardiology", "ICU"]]
            * 2,
            "severity": [
                "low",
                "medium",
                "high",
                "critical",
                "critical",
                "high",
                "grave",
                "low",
            ],
            "seasonal": [True, True, True, False] * 2,
            "peak_months": [[12], [1, None], None, [6]] * 2,
            "high_risk": [True, False] * 4,
            "comorbidities": [comorbidities, None, [], comorbidities[:1]] * 2,
            "medications": [["Quenzaformil"], None, ["β-ol", None, "β-ol"], []] * 2,
        }
    )


def _generate_warehouse_table(rng, table_name):
    columns = get_warehouse_columns(table_name)
    values = {
        "encounter_id": [7] * 10 + list(range(2**33, 2**33 + 90)),
        "research_id": RESEARCH_IDS,
        "department": ["Cardiology", "é" * 50] * 3 + ["x" * 51],
        "insurance_type": ["Medicaid", "medicaid", ""] * 3 + ["x" * 51],
        "date": [START_DATE + timedelta(n) for n in range(56, 62)],
        "string": ["Male", "Female", " "],
        "int": [0, 1, 1950],
        "double": [0.5, 99.0],
    }
    rows = [
        {
            name: _random_choice_or_null(rng, values.get(name) or values[dtype])
            for name, dtype in columns.items()
        }
        for _ in range(30 if table_name == "patients" else 90)
    ]
    if table_name == "encounters":
        rows += [{**row, "research_id": RESEARCH_IDS[0]} for row in rows[:15]]
    return create_arrow_table(rows + rng.choices(rows[:10], k=12), columns)
