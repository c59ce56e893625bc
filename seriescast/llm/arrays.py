"""NumPy helpers for ragged arrays, stored as a flat array of values and the start offset of each sequence."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriescast.operators.grouped import register_pickle_by_value

#: Text is processed in slices of about this size to bound the memory used by a task's temporary arrays.
SLICE_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Unsigned sums wrap around on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column. Nulls are treated as empty."""
    offsets = lists.offsets.to_numpy()
    return lists.values[offsets[0] : offsets[-1]].to_numpy(
        zero_copy_only=False
    ), offsets - np.int64(offsets[0])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_group_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    boundaries = [*np.flatnonzero(group_start_mask(*columns)).tolist(), len(columns[0])]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def slices_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices that each hold fewer than ``max_bytes`` bytes, excluding their last row."""
    return iter_group_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // max_bytes
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["text"], max_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows sorted by numeric ``keys`` so no group spans two batches. Yield each batch and its group slices."""
    carryover = None
    for batch in batches:
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch])
        *complete_groups, last_group = iter_group_slices(
            *(batch[key].to_numpy() for key in keys)
        )
        if complete_groups:
            yield batch[: last_group.start], complete_groups
        carryover = batch[last_group]
    if carryover is not None:
        yield carryover, [slice(0, carryover.num_rows)]


register_pickle_by_value(__name__)
