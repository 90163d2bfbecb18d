"""NumPy building blocks for work inside tasks.

Many short sequences are kept as one flat array, with `offsets` that say where each begins and the last one ends.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`range(start, start + size)` for each pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value opens a run of equal values."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def run_offsets(values: np.ndarray, borders: np.ndarray | None = None) -> np.ndarray:
    """The offsets of the runs of equal values. No run crosses one of the `borders`."""
    opens = np.append(run_start_mask(values), True)
    if borders is not None:
        opens[borders] = True
    return np.flatnonzero(opens)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans that overlap or touch within a sequence. Gives their sequences, starts and ends, in order."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    owners = np.searchsorted(offsets, starts, "right") - 1
    opens = run_start_mask(owners)
    opens[1:] |= starts[1:] > reach[:-1]
    return owners[opens], starts[opens], reach[np.roll(opens, -1)]


def outside_spans_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in none of the ordered, disjoint spans."""
    borders = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(borders) - 1) % 2 == 0, np.diff(borders))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`. A larger item has a slice to itself."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every bit of the result depends on every bit given."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, variant: int = 0
) -> np.ndarray:
    """One hash of the `width` hashes from each start. Each `variant`, from 0 to 2, is a hash function of its own."""
    combined = np.zeros(len(starts), np.uint64)
    for step in range(width):
        combined *= HASH_MULTIPLIERS[variant]
        combined += hashes[step:][starts]
    return mix64(combined)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Each sequence as the bytes of its values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a binary column without nulls."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)[
        column.offset :
    ].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_lists(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """The result of `merge_spans` as a list of (`start`, `end`) for each sequence, counted from its own start."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[owners], ends - offsets[owners]], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(owners, np.arange(len(offsets))))
