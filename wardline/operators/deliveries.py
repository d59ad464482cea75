"""Parse delivered CSV files whose headers differ from file to file.

Spark's CSV reader applies one column order to a whole directory and does not report why it
rejected a line. This module represents files as a table of lines (`line_id`, `file_name`, `line`),
where each file's lowest `line_id` is its header. Lines are parsed without grouping them by file,
so a large file is processed by many tasks in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.skew import lookup_join, repartition_if_underparallelized
from wardline.schema import VISITS_SCHEMA, ExtractSchema
from wardline.sources.scratch import materialize

# Missing-value markers written by spreadsheets and statistics packages.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_WHOLE_QUOTED_FIELD = f'(?<![^,])"{_QUOTED_TEXT}"(?![^,])'
_WELL_QUOTED_LINE = rf'\A[^"]*+(?:{_WHOLE_QUOTED_FIELD}[^"]*+)*+\z'
_TEXT_AFTER_COMMA = f',"?+((?<="){_QUOTED_TEXT}|[^,]*+)'
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


@dataclass(frozen=True)
class Delivery:
    """Parsed files, materialized for reuse across outputs.

    `headers` has one row per file, as returned by `read_headers`. `lines` has every data line with
    its typed columns or, if invalid, its raw text and rejection `reason`.
    """

    headers: DataFrame
    lines: DataFrame

    def usable_rows(self) -> DataFrame:
        return self.lines.where("reason IS NULL").drop("line", "reason")

    def unusable_lines(self) -> DataFrame:
        rejected = self.lines.where("reason IS NOT NULL")
        return rejected.select("file_name", "line_id", "line", "reason")

    def rejected_files(self) -> DataFrame:
        rejected = self.headers.where("NOT accepted")
        reason = _incomplete_header_message().alias("reason")
        return rejected.select("file_name", "missing_columns", "data_lines", reason)


def read_headers(lines: DataFrame, schema: ExtractSchema = VISITS_SCHEMA) -> DataFrame:
    """Return one row per file with its column `names`, validation results and `accepted` flag.

    Headers are identified by line id alone, so the text of data lines is never sorted or retained.
    """
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_id").alias("line_id"), (F.count("*") - 1).alias("data_lines")
    )
    header_lines = lookup_join(
        lines,
        materialize(file_stats, "files"),
        ["file_name", "line_id"],
        "inner",
        ["line_id"],
    )
    return _validate_headers(
        header_lines.withColumnRenamed("line_id", "header_id"), schema
    )


def parse_lines(lines: DataFrame, schema: ExtractSchema = VISITS_SCHEMA) -> Delivery:
    """Parse files from a table of numbered lines."""
    headers = materialize(read_headers(lines, schema), "headers")
    typed = _parse_typed_columns(
        repartition_if_underparallelized(lines, "line_id"), headers, schema
    ).where("line_id <> header_id")
    return Delivery(headers, materialize(typed.drop("header_id"), "lines"))


def parse_files(
    lines: DataFrame, schema: ExtractSchema = VISITS_SCHEMA, after: int = 0
) -> Delivery:
    """Parse the lines of a text scan and number them from `after` + 1 by file name and position.

    A task reads each split in order, so only the splits need sorting, and there are only about as
    many splits as tasks. A second scan may produce different splits, so only the ids from the scan
    that is parsed and materialized are kept.
    """
    line_id = F.monotonically_increasing_id()
    is_first_split = F.col("split_start") == 0
    # One task reads a file's first split, in order. The header's hash can be aggregated without
    # sorting any text, and still identifies the header in a scan with different splits.
    hashed = lines.where(is_first_split).withColumn("header_id", F.xxhash64("line"))
    by_file = hashed.withColumn("line_id", line_id).groupBy("file_name")
    header_hashes = by_file.agg(F.min_by("header_id", "line_id").alias("header_id"))
    header_lines = lookup_join(
        hashed,
        materialize(header_hashes, "files"),
        ["file_name", "header_id"],
        "left_semi",
        ["line"],
    )
    validated = _validate_headers(header_lines.drop("split_start").distinct(), schema)
    headers = materialize(validated, "headers")
    typed = _parse_typed_columns(
        lines.select(line_id.alias("line_id"), "*"), headers, schema
    )
    parsed = materialize(typed.drop("header_id"), "lines")

    split_keys = ["file_name", "split_start"]
    split_stats = parsed.groupBy(*split_keys).agg(
        F.min("line_id").alias("first"), F.count("*").alias("size")
    )
    line_offset = F.sum("size").over(Window.orderBy(*split_keys)) - F.col("size")
    splits = materialize(split_stats.withColumn("earlier", line_offset), "splits")
    numbered = (
        lookup_join(parsed, splits, split_keys, "inner", ["line_id"])
        .where(~is_first_split | (F.col("line_id") > F.col("first")))
        .withColumn("line_id", F.expr(f"line_id - first + earlier + {after + 1}"))
        .selectExpr(*parsed.drop("split_start").columns)
    )
    line_counts = splits.groupBy("file_name").agg(
        (F.sum("size") - 1).alias("data_lines")
    )
    return Delivery(headers.drop("header_id").join(line_counts, "file_name"), numbered)


def _validate_headers(header_lines: DataFrame, schema: ExtractSchema) -> DataFrame:
    names = F.transform(
        F.split("line", ","),
        lambda name: F.regexp_replace(name, r'(?s)\A"(.*)"\z', "$1"),
    )
    headers = header_lines.withColumn("names", names).drop("line")
    missing = F.array_except(_string_array_literal(schema.required), "names")
    unknown = F.array_except("names", _string_array_literal(schema.columns))
    return headers.withColumns(
        {
            "missing_columns": F.array_join(F.sort_array(missing), ","),
            "unknown_columns": F.array_join(F.sort_array(unknown), ","),
            "optional_columns": F.size(
                F.array_intersect("names", _string_array_literal(schema.optional))
            ),
            "accepted": F.size(missing) == 0,
        }
    )


def _parse_typed_columns(
    lines: DataFrame, headers: DataFrame, schema: ExtractSchema
) -> DataFrame:
    """Parse all lines, including headers, into typed columns; only invalid lines keep raw text."""
    positions = F.transform(
        _string_array_literal(schema.columns),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    layouts = headers.select(
        "file_name",
        "header_id",
        "missing_columns",
        F.size("names").alias("width"),
        positions.alias("positions"),
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "line"), F.lit(_TEXT_AFTER_COMMA), 1
    )
    cast_exprs = (
        f"{_cast_field_sql(f'get(fields, positions[{index}])', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(schema.columns.items())
    )
    typed = (
        lookup_join(lines, layouts, ["file_name"], "inner", ["line_id"])
        .withColumn("fields", fields)
        .withColumn("reason", _malformed_line_reason())
        .selectExpr(*lines.columns, "header_id", "reason", *cast_exprs)
    )
    null_errors = (F.when(F.isnull(name), f"no {name}") for name in schema.never_null)
    validated = typed.withColumn("reason", F.coalesce("reason", *null_errors))
    return validated.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def _string_array_literal(names) -> Column:
    return F.expr(f"CAST(array({', '.join(map(repr, names))}) AS ARRAY<STRING>)")


def _incomplete_header_message() -> Column:
    return F.concat(F.lit("header lacks "), "missing_columns")


def _malformed_line_reason() -> Column:
    return (
        F.when(F.col("missing_columns") != "", _incomplete_header_message())
        .when(F.col("line") == "", "empty line")
        .when(~F.col("line").rlike(_WELL_QUOTED_LINE), "broken quoting")
        .when(F.size("fields") != F.col("width"), "wrong number of fields")
    )


def _cast_field_sql(field: str, data_type: str) -> str:
    """Build SQL that casts a text field to `data_type`, yielding null if missing or invalid."""
    is_number = f"{field} RLIKE r'{_DECIMAL}'"
    as_double = f"try_cast({field} AS DOUBLE)"
    is_valid, value = {
        "string": (f"{field} NOT IN {NULL_TOKENS}", f"replace({field}, '\"\"', '\"')"),
        "double": (is_number, as_double),
        "int": (
            f"{is_number} AND {as_double} % 1 = 0",
            f"try_cast({as_double} AS INT)",
        ),
        "boolean": (
            f"lower({field}) IN ('true', 'false')",
            f"try_cast({field} AS BOOLEAN)",
        ),
    }[data_type]
    return f"IF({is_valid}, {value}, NULL)"
