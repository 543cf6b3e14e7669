"""Python UDF helpers that process Arrow batches with memory bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
SMALL_BATCH_BYTES = 16 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_GET_NBYTES = attrgetter("nbytes")


def slices(
    batch, max_bytes: int = SLICE_BYTES, weigh: Callable = _GET_NBYTES
) -> Iterator:
    """Split an Arrow array or batch into consecutive slices, each at most ``max_bytes`` or a single row."""
    if len(batch) <= 1 or weigh(batch) <= max_bytes:
        yield batch
    else:
        yield from slices(batch.slice(0, len(batch) // 2), max_bytes, weigh)
        yield from slices(batch.slice(len(batch) // 2), max_bytes, weigh)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``SMALL_BATCH_BYTES``, unless the session already configures a limit.

    Python workers are reused across tasks and retain much of their peak batch memory, outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def map_values(column: Column | str, func: Callable, result_type: str) -> Column:
    """Apply ``func`` to each value of a column using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(func, chunk.to_pylist()), arrow_type)
                for chunk in slices(values)
            ]
        )

    return F.arrow_udf(apply, spark_type)(column)


def map_pairs(
    left: Column | str, right: Column | str, func: Callable, result_type: str
) -> Column:
    """Apply ``func(left, right)`` to each row. A column shared with other Python UDFs is sent only once."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        chunks = (
            chunk.to_pydict()
            for chunk in slices(
                pa.record_batch({"one": left_values, "other": right_values})
            )
        )
        return pa.concat_arrays(
            [
                pa.array(map(func, chunk["one"], chunk["other"]), arrow_type)
                for chunk in chunks
            ]
        )

    return F.arrow_udf(apply, spark_type)(left, right)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func(*row)`` on each row and flatten the resulting tuples into a DataFrame."""
    return flat_map_slices(
        df, lambda *columns: chain.from_iterable(map(func, *columns)), schema
    )


def flat_map_slices(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    weigh: Callable = _GET_NBYTES,
) -> DataFrame:
    """Call ``func(*columns)`` on each batch slice, passing one list per column, and flatten the resulting tuples."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in slices(batch, max_bytes, weigh)
        ):
            output_rows = list(func(*(column.to_pylist() for column in chunk.columns)))
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(apply, schema)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def pack(text: str) -> bytes:
    """Compress text with Zstandard for a shuffle; about a third smaller than with Spark's default codec."""
    return zstandard.compress(text.encode(), 1)


def unpack(packed: bytes) -> str:
    """Decompress text compressed by :func:`pack`."""
    return zstandard.decompress(packed).decode()
