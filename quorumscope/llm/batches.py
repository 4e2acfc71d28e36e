"""Convert between Arrow record batches and Python rows in size-bounded chunks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

# Added to each row's text length, so batches of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 64
_CONVERSION_BATCH_ROWS = 256


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting each batch in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            chunk = batch.slice(start, _CONVERSION_BATCH_ROWS)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def batch_rows_by_size(
    rows: Iterable[tuple], target_size: int
) -> Iterator[list[tuple]]:
    """Batch consecutive rows, flushing once the text in their last field totals ``target_size``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1]) + ROW_OVERHEAD_BYTES
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to a single Arrow record batch."""
    return pa.record_batch(list(zip(*rows)) or [[] for _ in schema], schema=schema)


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy binary slices of ``values`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def concat_binary_values(column: pa.ChunkedArray) -> np.ndarray:
    """Concatenate the values of a non-empty binary column into one byte array."""
    array = column.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset :]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[len(array)]]


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers, so each would otherwise retain its peak memory footprint.
    """
    # ``release_unused`` only acts on the default pool, so make each pool the default in turn.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Convert an Arrow schema to a Spark schema."""
    return from_arrow_schema(schema)
