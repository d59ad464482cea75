"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline import plans
from wardline.jobs import (
    cleaning,
    publishing,
    reports,
    star,
    study,
    training,
    warehouse,
)
from wardline.jobs.database import append_missing, load_extract, load_tables
from wardline.operators import injection, models
from wardline.operators.cleaning import clean
from wardline.schema import TRIMMED_VISITS_SCHEMA
from wardline.session import create_session_builder, apply_tuning_defaults
from wardline.sources import files
from wardline.sources.database import Database
from wardline.sources.extracts import INPUT_FORMATS, read_extract, read_warehouse
from wardline.sources.parquet_files import write_parquet
from wardline.sources.store import TableStore
from wardline.streaming import ingest, monitors, runner, visits

log = logging.getLogger("wardline")

# The salt is a secret, so read it from the environment: CLI arguments are visible to other users.
ID_SALT_ENV_VAR = "WARDLINE_ID_SALT"
MAX_DISPLAY_ROWS = 50
HIDDEN_FILES_CHECK_SECONDS = 600

_PATH_ARGUMENT_HELP = {
    "input": "the extract, a file or a folder",
    "output": "where to write; earlier output there is replaced",
    "target": "the folder of the table store",
    "store": "the folder of the table store to read",
    "tables": "a table store, or a data folder with the wh_ tables",
    "ledger": "the issue ledger, in Parquet",
    "report": "the report file to write",
    "catalog": "the diagnosis catalog, in Parquet",
    "model": "the folder of the model; training needs a new one",
    "landing": "the folder in which files arrive",
    "data": "a folder of Parquet tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(
            apply_tuning_defaults(create_session_builder().getOrCreate()), args
        )
    except (ValueError, OSError) as error:
        log.error("%s", error)
        return 1
    return 0


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean an extract into CSV, or a preview of it, and optionally load the six tables."""
    if args.load == "" or (args.database and args.load is None):
        raise ValueError("loading needs the folder of the table store: --load TARGET")
    database = Database.from_environment() if args.database else None
    if database:
        database.check_connection(spark)
    for folder in (cleaning.CLEANED_FOLDER, cleaning.CATEGORIES_FOLDER):
        files.require_non_overlapping_paths(
            spark, args.input, f"{args.output}/{folder}"
        )
    raw_df = read_extract(
        spark, args.input, f"{args.output}/quarantine", args.input_format
    )
    if args.preview:
        cleaning.export_preview(raw_df, args.output, _get_id_salt())
    elif database:
        _show(load_extract(raw_df, args.output, args.load, database, _get_id_salt()))
    elif args.load:
        store = warehouse.load_extract(raw_df, args.output, args.load, _get_id_salt())
        cleaning.write_categories(store.read("encounters"), args.output)
    else:
        cleaning.export_cleaned(raw_df, args.output, _get_id_salt())
        cleaning.write_categories(clean(raw_df), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Validate a raw extract and write it as CSV or Parquet."""
    raw_df = _read_extract_checked(
        spark, args, publishing.resolve_output_path(args.output, args.format)
    )
    publishing.publish_extract(raw_df, args.output, args.format)


def _inject(spark: SparkSession, args: Namespace) -> None:
    """Write a test extract with injected defects, its issue ledger and a data quality report."""
    settings = injection.Settings(args.seed, dict(args.rate))
    target_path = publishing.resolve_output_path(args.output, args.format)
    raw_df = _read_extract_checked(spark, args, target_path, args.ledger, args.report)
    _show(
        publishing.publish_test_extract(
            raw_df, target_path, args.ledger, args.report, args.format, settings
        )
    )


def _quality_report(spark: SparkSession, args: Namespace) -> None:
    """Write the text report on an issue ledger."""
    ledger_df = _read_parquet_checked(spark, args.ledger, args.report)
    publishing.publish_quality_report(ledger_df, args.report)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Validate a raw extract's columns and profile its size, nulls, categories and outliers."""
    raw_df = _read_extract_checked(spark, args, args.output)
    for report_df in reports.profile_extract(raw_df, args.output).values():
        _show(report_df)


def _study(spark: SparkSession, args: Namespace) -> None:
    """Derive 30-day readmissions, validate them and report rates by risk factor."""
    raw_df = _read_extract_checked(spark, args, args.output)
    _show(study.run_study(raw_df, args.output, _get_id_salt())["validation"])


def _readmission_reports(spark: SparkSession, args: Namespace) -> None:
    """Report readmission rates by diagnosis, payer, social factors, age, department and time."""
    catalog_df = _read_parquet_checked(spark, args.catalog, args.output)
    raw_df = _read_extract_checked(spark, args, args.output)
    written_reports = reports.report_readmissions(raw_df, catalog_df, args.output)
    log.info("wrote %s under %s", ", ".join(written_reports), args.output)


def _star_load(spark: SparkSession, args: Namespace) -> None:
    """Append a trimmed extract to the star schema."""
    if args.by_batch:
        store = TableStore(spark, args.target)
        extract_df = read_extract(
            spark,
            args.input,
            store.quarantine_folder(),
            args.input_format,
            TRIMMED_VISITS_SCHEMA,
        )
        log.info("newly loaded batches: %s", star.append_batches(store, extract_df))
    else:
        _show(star.load_files(spark, args.input, args.target, args.input_format))


def _star_to_database(spark: SparkSession, args: Namespace) -> None:
    """Append new star schema rows to the SQL database configured in the environment."""
    database = Database.from_environment()
    store = TableStore(spark, args.store)
    tables = {table: store.read(table) for table in star.STAR_TABLES}
    _show(append_missing(tables, star.STAR_TABLES, database))


def _check_constraints(spark: SparkSession, args: Namespace) -> None:
    """Count constraint violations in the six warehouse tables."""
    _show(warehouse.report_violations(read_warehouse(spark, args.tables), args.report))


def _enforce_constraints(spark: SparkSession, args: Namespace) -> None:
    """Store the warehouse rows that satisfy the constraints, and quarantine the rest."""
    _show(
        warehouse.enforce_constraints(read_warehouse(spark, args.tables), args.target)
    )


def _arrange(spark: SparkSession, args: Namespace) -> None:
    """Write encounters and outcomes in a layout for fast lookups."""
    files.require_non_overlapping_paths(spark, args.tables, args.output)
    warehouse.arrange_for_lookups(read_warehouse(spark, args.tables), args.output)


def _database_load(spark: SparkSession, args: Namespace) -> None:
    """Copy the six warehouse tables into the SQL database configured in the environment."""
    database = Database.from_environment()
    _show(load_tables(read_warehouse(spark, args.tables), database, args.append))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Import existing warehouse tables unchanged into a table store so extracts can be merged."""
    warehouse.adopt_tables(read_warehouse(spark, args.tables), args.target)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a new extract into the stored tables, keeping their encounter ids."""
    store = TableStore(spark, args.target)
    raw_df = read_extract(
        spark, args.input, store.quarantine_folder(), args.input_format
    )
    for table, merged_df in warehouse.merge_extract(
        store, clean(raw_df, _get_id_salt())
    ).items():
        log.info("%s: %s", table, dict(merged_df.groupBy("action").count().collect()))


def _describe_store(spark: SparkSession, args: Namespace) -> None:
    """List a store's tables and unused directories."""
    files.require_path_exists(spark, args.store)
    store = TableStore(spark, args.store)
    for name, table in sorted(store.tables.items()):
        print(
            f"table {name}: {store.row_count(name)} rows in {len(table.parts)} part(s)"
        )
    for folder in store.unused_folders():
        print(f"unused {folder}")


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save an outcome model, and log its metrics on a time-based holdout set."""
    catalog_df = _read_parquet_checked(spark, args.catalog, args.model)
    cleaned_df = clean(_read_extract_checked(spark, args, args.model))
    training.train_and_score(
        cleaned_df, catalog_df, args.outcome, args.model, args.test_from
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score each visit in an extract with a saved model and write the probabilities as Parquet."""
    files.require_path_exists(spark, args.model)
    files.require_non_overlapping_paths(spark, args.model, args.output)
    catalog_df = _read_parquet_checked(spark, args.catalog, args.output)
    cleaned_df = clean(_read_extract_checked(spark, args, args.output), _get_id_salt())
    write_parquet(training.score(cleaned_df, catalog_df, args.model), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table from files in a landing directory."""
    read_source, start_job = _get_streaming_jobs()[args.job]
    trigger = (
        {"processingTime": args.every} if args.every else runner.AVAILABLE_NOW_TRIGGER
    )
    stream_df = read_source(spark, args.landing, args.batch_files)
    files.require_non_overlapping_paths(spark, args.landing, args.target)
    query = start_job(stream_df, args.target, trigger=trigger)
    while not query.awaitTermination(HIDDEN_FILES_CHECK_SECONDS):
        runner.warn_about_hidden_files(spark, args.landing)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write all of them."""
    result_df = plans.named_queries()[args.name](spark, args.data)
    if _get_id_salt() and "research_id" in result_df.columns:
        raise ValueError(
            f"named queries do not salt research ids, but {ID_SALT_ENV_VAR} is set:"
            " use the job's own command, or unset it"
        )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Jobs on hospital visit data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, **kwargs
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **kwargs
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARGUMENT_HELP[path_arg]
            )
        if "input" in path_args:
            subparser.add_argument(
                "--input-format",
                choices=INPUT_FORMATS,
                default="delivery",
                help="delivered CSV (the default), CSV that a job here wrote, or Parquet",
            )
        return subparser

    clean_parser = add_command("clean", _clean, "input", "output")
    mode_group = clean_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--preview", action="store_true", help="write only the first 1,000 visits"
    )
    mode_group.add_argument(
        "--load", metavar="TARGET", help="also replace the six tables in this store"
    )
    clean_parser.add_argument(
        "--database", action="store_true", help="then copy them to the database"
    )

    inject_parser = add_command(
        "inject", _inject, "input", "output", "ledger", "report"
    )
    inject_parser.add_argument("--seed", type=int, default=injection.Settings.seed)
    inject_parser.add_argument(
        "--rate", type=_parse_rate, action="append", default=[], metavar="KIND=SHARE"
    )
    for command_parser in (
        inject_parser,
        add_command("publish", _publish, "input", "output"),
    ):
        command_parser.add_argument(
            "--format", choices=publishing.FILE_FORMATS, default="csv"
        )

    add_command("quality-report", _quality_report, "ledger", "report")
    add_command("profile", _profile, "input", "output")
    add_command("study", _study, "input", "output")
    add_command(
        "readmission-reports", _readmission_reports, "input", "catalog", "output"
    )
    add_command("star-load", _star_load, "input", "target").add_argument(
        "--by-batch",
        action="store_true",
        help="load each batch_no once, as a load of its own",
    )
    add_command("star-to-database", _star_to_database, "store")
    add_command("check-constraints", _check_constraints, "tables", "report")
    add_command("enforce-constraints", _enforce_constraints, "tables", "target")
    add_command("arrange", _arrange, "tables", "output")
    add_command("database-load", _database_load, "tables").add_argument(
        "--append",
        action="store_true",
        help="add to the database's tables instead of replacing",
    )
    add_command("adopt", _adopt, "tables", "target")
    add_command("merge", _merge, "input", "target")
    add_command("describe-store", _describe_store, "store")

    train_parser = add_command("train", _train, "input", "catalog", "model")
    train_parser.add_argument(
        "--outcome", choices=models.OUTCOME_FEATURES, required=True
    )
    train_parser.add_argument(
        "--test-from", type=date.fromisoformat, default=models.TEST_PERIOD_START
    )
    add_command("score", _score, "input", "catalog", "model", "output")

    stream_parser = add_command("stream", _stream, "landing", "target")
    stream_parser.add_argument("job", choices=_get_streaming_jobs())
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--batch-files", type=int, help="the most files to read in one batch"
    )

    queries = plans.named_queries()
    summaries = (
        f"{name}: {inspect.getdoc(queries[name]).splitlines()[0]}" for name in queries
    )
    formatter = argparse.RawDescriptionHelpFormatter
    query_parser = add_command(
        "query", _query, "data", epilog="\n".join(summaries), formatter_class=formatter
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, in Parquet"
    )
    return parser


def _get_streaming_jobs() -> dict[str, tuple[Callable, Callable]]:
    """Map each streaming job name to its source reader and start function."""
    salt_kwargs = {"id_salt": _get_id_salt()}
    return {
        "ingest": (runner.line_stream, ingest.keep_raw_visits),
        "clean": (
            runner.visit_stream,
            partial(visits.keep_cleaned_visits, **salt_kwargs),
        ),
        "alerts": (
            runner.visit_stream,
            partial(visits.keep_readmission_alerts, **salt_kwargs),
        ),
        "rolling-rates": (
            runner.visit_stream,
            partial(visits.keep_rolling_rates, **salt_kwargs),
        ),
        "quality": (runner.visit_stream, monitors.keep_daily_quality),
        "top-issues": (runner.ledger_stream, monitors.keep_top_issues),
    }


def _read_extract_checked(
    spark: SparkSession, args: Namespace, *output_paths: str
) -> DataFrame:
    """Read the extract after checking that no output path overlaps the input.

    Rejected lines are quarantined next to the first output path.
    """
    for output_path in output_paths:
        files.require_non_overlapping_paths(spark, args.input, output_path)
    quarantine_path = f"{output_paths[0].rstrip('/')}_quarantine"
    return read_extract(spark, args.input, quarantine_path, args.input_format)


def _read_parquet_checked(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    files.require_path_exists(spark, input_path)
    files.require_non_overlapping_paths(spark, input_path, output_path)
    return spark.read.parquet(input_path)


def _parse_rate(text: str) -> tuple[str, float]:
    defect_type, _, rate = text.partition("=")
    return defect_type, float(rate)


def _get_id_salt() -> str:
    return os.environ.get(ID_SALT_ENV_VAR, "")


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
