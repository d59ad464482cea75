"""Append-only tables that a stream can update without rewriting stored rows.

Rows are deleted by recording them in a separate tombstone table. A row is identified by its
`row_id` and the store version it was added in. Both tables are partitioned by `PERIOD_COLUMN`, so a
micro-batch reads only the partitions it can affect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.store import TableStore

ADDED_IN_COLUMN = "added_in"
PERIOD_COLUMN = "period"
ROW_KEY_COLUMNS = ("row_id", ADDED_IN_COLUMN, PERIOD_COLUMN)


def add(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Append `rows` to `table` and return the written rows. Requires an integer `PERIOD_COLUMN`."""
    version = F.lit(store.version + 1).cast("bigint")
    return _append(store, table, rows.withColumn(ADDED_IN_COLUMN, version))


def withdraw(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Write and return tombstones for previously added `rows`. Requires only `ROW_KEY_COLUMNS`."""
    return _append(store, _get_tombstone_table_name(table), rows)


def read_active_rows(
    store: TableStore,
    table: str,
    keys_df: DataFrame | None = None,
    period_filter: Callable[[int], bool] | None = None,
) -> DataFrame:
    """Read the rows without a tombstone, optionally filtered by `keys_df` and `period_filter`.

    The key semi-join runs first, so for a small batch the partitions are scanned but not shuffled.
    """
    df = store.read(table, period_filter)
    if keys_df is not None:
        df = df.join(keys_df, keys_df.columns, "left_semi")
    if _get_tombstone_table_name(table) in store:
        df = _exclude_rows(
            df, store.read(_get_tombstone_table_name(table), period_filter)
        )
    return df


def compact(store: TableStore, table: str) -> None:
    """If `table` has too many parts, merge the small ones, applying and dropping their tombstones."""
    if (
        _get_tombstone_table_name(table) not in store
        or (small_parts_df := store.take_small_parts(table)) is None
    ):
        return
    tombstones_df = store.take(_get_tombstone_table_name(table))
    _append(store, table, _exclude_rows(small_parts_df, tombstones_df))
    withdraw(store, table, _exclude_rows(tombstones_df, small_parts_df))


def _append(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    return store.append(table, rows.hint("rebalance", PERIOD_COLUMN), [PERIOD_COLUMN])


def _exclude_rows(rows: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return rows.join(excluded_df, list(ROW_KEY_COLUMNS), "left_anti")


def _get_tombstone_table_name(table: str) -> str:
    return f"withdrawn_{table}"
