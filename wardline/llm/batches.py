"""Run NumPy code on executors in bounded slices, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardline.llm.ragged import run_start_mask

MAX_SLICE_SIZE = 1 << 19
MAX_SLICE_ROWS = 1 << 12


def split_into_slices(
    column: pa.Array | pa.ChunkedArray, max_size: int = MAX_SLICE_SIZE
) -> list[slice]:
    """Split a string or list column into contiguous slices.

    Each slice has at most `MAX_SLICE_ROWS` rows and, excluding its first row, at most `max_size`
    bytes or elements. Rows are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    weights = length_fn(column).fill_null(0).to_numpy() + max_size // MAX_SLICE_ROWS
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(weights, dtype=np.int64) // max_size)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    ]


def add_computed_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    output_ddl: str,
    compute: Callable[..., Sequence],
    slice_size: int = MAX_SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, replacing existing columns with the same names.

    `compute` receives a slice of each of `input_columns`, sized by the first column, and returns
    one array per output column. No other columns are sent to Python.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_into_slices(batch.field(0), slice_size):
                results = zip(compute(*batch[row_slice].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
                pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each reference.
    compute_udf = F.arrow_udf(evaluate, schema).asNondeterministic()
    result_column = make_temp_column_name("computed")
    return (
        df.withColumn(result_column, compute_udf(F.struct(*input_columns)))
        .withColumns({name: F.col(result_column)[name] for name in schema.names})
        .drop(result_column)
    )


def make_temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"_{prefix}_{uuid4().hex[:8]}"
