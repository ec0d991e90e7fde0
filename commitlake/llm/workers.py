"""Helpers for applying Python functions to Arrow batches on the executors."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from commitlake.sources.shipping import ship_library

# Spark sizes batches by row count, so slice them to roughly this many bytes before processing.
SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def derive(
    df: DataFrame, input_cols: list[str], func: Callable[..., tuple], output_ddl: str
) -> DataFrame:
    """Replace `input_cols` with the columns declared in `output_ddl`, computed by `func`.

    `func` takes one row's input values and returns a tuple. Other columns pass through.
    """
    derived_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*df.drop(*input_cols).schema, *derived_schema])
    derived_type = to_arrow_type(derived_schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            values = map(func, *(_to_python_values(batch[name]) for name in input_cols))
            columns = (
                batch.drop_columns(input_cols).columns
                + pa.array(values, derived_type).flatten()
            )
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(df, process_batches, schema)


def stream(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Stream each partition's rows, in order, through a generator of tuples matching `output_ddl`.

    Output is flushed once the generator has consumed another slice, which limits buffering of both
    input and output.
    """
    input_cols, schema = df.columns, StructType.fromDDL(output_ddl)
    row_type = to_arrow_type(schema)

    def process_batches(batches: Batches) -> Batches:
        slices_read = 0

        def iter_rows() -> Iterator[dict]:
            nonlocal slices_read
            for batch in slice_batches(batches):
                yield from (
                    dict(zip(input_cols, row))
                    for row in zip(*map(_to_python_values, batch.columns))
                )
                slices_read += 1

        buffer, slices_flushed = [], 0
        for result in func(iter_rows()):
            buffer.append(result)
            if slices_read > slices_flushed:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, slices_flushed = [], slices_read
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_batches(df, process_batches, schema)


def slice_batches(batches: Batches) -> Batches:
    """Split batches into slices of roughly `SLICE_BYTES`."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _to_python_values(column: pa.Array) -> Iterable:
    """Convert an Arrow column to Python objects, using NumPy arrays for lists of primitives."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return (
            v.values.to_numpy(zero_copy_only=False) if v.is_valid else None
            for v in column
        )
    return column.to_pylist()
