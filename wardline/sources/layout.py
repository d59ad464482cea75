"""Parquet layouts that use partition pruning and data skipping in place of secondary indexes."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.parquet_files import write_parquet


@dataclass(frozen=True)
class TableLayout:
    """Physical table layout that lets lookups skip most of the data.

    `folders` defines derived columns for partition pruning, `sorted_by` enables page skipping via
    min/max statistics, and `bloom_filters` enables row group skipping for unclustered IDs.
    """

    folders: Mapping[str, str]
    sorted_by: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()
    many_folders: bool = False

    def __str__(self) -> str:
        features = {
            "folders by": self.folders,
            "sorted by": self.sorted_by,
            "Bloom filters on": self.bloom_filters,
        }
        return "; ".join(
            f"{label} {', '.join(columns)}"
            for label, columns in features.items()
            if columns
        )

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write `df` with this layout, overwriting previous output, and return the written table.

        With `many_folders`, a rebalance hint keeps every task from writing a small file to every
        partition. Small partitions get one file each and large ones are split across tasks.
        """
        partitioned_df = df.withColumns(
            {name: F.expr(sql) for name, sql in self.folders.items()}
        )
        if self.many_folders:
            partitioned_df = partitioned_df.hint("rebalance", *self.folders)
        sorted_df = partitioned_df.sortWithinPartitions(*self.folders, *self.sorted_by)
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self.bloom_filters
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        return write_parquet(sorted_df, path, list(self.folders), **options)


TABLE_LAYOUTS = {
    "encounters": TableLayout(
        folders={"admit_quarter": "year(admit_date) * 10 + quarter(admit_date)"},
        sorted_by=("department", "insurance_type", "admit_date"),
        bloom_filters=("research_id",),
        many_folders=True,
    ),
    "encounter_outcomes": TableLayout(
        folders={"readmitted": "IF(readmitted_30day = 1, 1, 0)"},
        sorted_by=("encounter_id",),
    ),
}


def filter_by_admit_date(
    encounters_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter partitioned encounters to an inclusive date range, pruning on `admit_quarter`."""
    quarter_bounds = (
        day.year * 10 + (day.month + 2) // 3 for day in (start_date, end_date)
    )
    return encounters_df.where(
        F.col("admit_quarter").between(*quarter_bounds)
        & F.col("admit_date").between(start_date, end_date)
    )


def readmitted(outcomes_df: DataFrame) -> DataFrame:
    """Filter partitioned outcomes to readmissions, scanning only that partition."""
    return outcomes_df.where("readmitted = 1")
