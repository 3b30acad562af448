"""Utilities for running vectorized Python on executors in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2 * 2**20


def blocks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], limit: int = BLOCK_BYTES
) -> Iterator[Rows]:
    """Yield slices of at most `limit` bytes, preserving row order. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > limit:
            middle = len(batch) // 2
            yield from blocks([batch.slice(0, middle), batch.slice(middle)], limit)
        elif len(batch):
            yield batch
            # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` into blocks of about `limit` bytes, never splitting a key across blocks."""
    buffered, buffered_bytes = [], 0
    for batch in blocks(batches, limit // 4):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if buffered_bytes + batch.nbytes > limit and (
            last_key_start or buffered and buffered[-1][key][-1].as_py() != keys[0]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_key_start)])
            buffered = []
            buffered_bytes = 0
            batch = batch.slice(last_key_start)
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    limit: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to each block as an Arrow UDF. It must return an equal-length array of type `return_type`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, blocks(batches, limit))

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded model with its class definition, which a plain broadcast would pickle by reference."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


class _PickleByValueWrapper:
    """Serializes a value with cloudpickle and unpickles directly to that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of `strings_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
