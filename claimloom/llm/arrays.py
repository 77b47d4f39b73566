"""Moving between Arrow batches and flat numpy arrays inside a task."""

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
# What a row counts besides its text, so that a batch of empty texts is bounded too.
ROW_BYTES = 256
# By their number, the mask of the first bytes of a little-endian word.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all binary values in a row, and the offsets between which each lies."""
    _, offset_buffer, data_buffer = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the items between each two offsets as one binary value, without copying them."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * items.itemsize)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(items)]
    )
    return values.cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid in a row, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after another."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    shifts += np.arange(len(shifts))
    return shifts


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first one does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """For each place in the bytes, the 64-bit word that starts there; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), f"{byte_order}u8", padded, strides=(1,))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``size`` bytes of ``text``. The cuts depend only on the order of the rows."""
    held, room = [], size
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while (stop := np.searchsorted(offsets, offsets[start] + room)) <= len(batch):
            yield (
                pa.concat_batches([*held, batch[start:stop]])
                if held
                else batch[start:stop]
            )
            held, room, start = [], size, stop
        if start < len(batch):
            held.append(batch.take(np.arange(start, len(batch))))
            room -= offsets[-1] - offsets[start]
    if held:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by a key so that no group spans two batches. The groups must be bounded."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        last_group = find_runs(rows[key].to_numpy())[0][-1]
        held = [rows[last_group:]]
        if last_group:
            yield rows[:last_group]
    yield from held


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would otherwise keep what it once used."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
