"""Helpers for processing Arrow batches in Python workers with bounded memory."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

# Texts are converted to Python objects in slices of about this size.
SLICE_BYTES = 1 << 20
_BYTES_PER_OBJECT = 64
_RESULT_BATCH_SIZE = 128


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes``, excluding each slice's last text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = find_run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def iter_text_batches(
    batches: Iterable[pa.Array], slice_bytes: int
) -> Iterator[list[str]]:
    """Rebatch texts into lists of about ``slice_bytes``, preserving their order."""
    buffer, buffered_bytes = [], 0
    for texts in (batch[rows] for batch in batches for rows in iter_text_slices(batch)):
        for text, length in zip(texts.to_pylist(), pc.binary_length(texts).to_pylist()):
            buffer.append(text)
            buffered_bytes += length + _BYTES_PER_OBJECT
            if buffered_bytes >= slice_bytes:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def map_texts(
    column: str,
    func: Callable[[list[str]], Iterable],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to batches of whole texts, giving one ``return_type`` (DDL) value per text."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in map(iter, map(func, iter_text_batches(batches, slice_bytes))):
            while result_batch := list(islice(results, _RESULT_BATCH_SIZE)):
                yield pa.array(result_batch, arrow_type)
        release_unused_memory()

    return arrow_udf(process_batches, data_type)(sanitize_text(column))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a known size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func(batch, bounds)`` to batches of complete groups, each sorted by ``order_by``.

    Group ``i`` is rows ``bounds[i]:bounds[i + 1]``. Unlike a grouped UDF, this processes many small
    groups in one call. Keys must be integers, and the caller must limit the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = find_run_starts(*(column_to_numpy(batch, key) for key in keys))
            if len(bounds) > 1:
                yield func(batch[: bounds[-1]], bounds)
            pending = [batch[bounds[-1] :]]
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))
        release_unused_memory()

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(process_partition, schema)


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def binary_to_matrix(batch: pa.RecordBatch, column: str, dtype: str) -> np.ndarray:
    """Unpack a column of equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(b"".join(batch[column].to_pylist()), dtype).reshape(
        len(batch), -1
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value. Inverse of :func:`binary_to_matrix`."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge dicts of arrays into batches of at least ``min_rows`` rows; the last may be smaller."""

    def to_record_batch(buffer: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        columns = {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in buffer[0]
        }
        return pa.record_batch(
            {n: matrix_to_binary(c) if c.ndim > 1 else c for n, c in columns.items()}
        )

    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += len(next(iter(chunk.values())))
        if buffered_rows >= min_rows:
            yield to_record_batch(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield to_record_batch(buffer)


def concat_bytes(values: pa.BinaryArray) -> bytes:
    """Concatenate all values. The array must not be a slice of another array."""
    return (
        values.buffers()[2][: values.total_values_length].to_pybytes()
        if len(values)
        else b""
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def release_unused_memory() -> None:
    """Return free memory to the OS so reused workers don't retain earlier peak allocations."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
