"""Write DataFrames as Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.sources import files


def write_parquet(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write `df` as Parquet, overwriting previous output, and return the written table."""
    spark = df.sparkSession
    files.require_safe_to_overwrite(spark, output_dir)
    df.write.options(**options).partitionBy(*partition_by).parquet(
        output_dir, "overwrite"
    )
    return spark.read.schema(df.schema).parquet(output_dir)
