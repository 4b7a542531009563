"""NumPy helpers for Spark tasks: ragged arrays, 64-bit hashing, and array serialization to binary columns.

A ragged array is stored as a flat array plus offsets, ``bounds``: list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from typing import ClassVar, Self

import numpy as np
import pandas as pd
import pyarrow as pa

# Parquet options for multi-megabyte rows. Small row groups limit how many rows a reader holds in memory.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(4 * 2**20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty], axis=0)
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Hash each span as ``sum(tokens[start + i] * base**i) mod 2**64``. ``base`` must be odd.

    Each hash is computed from the difference of two prefix sums, so its cost is independent of span length.
    """

    def powers(factor: int) -> np.ndarray:
        factors = np.full(len(tokens), factor, np.uint64)
        factors[:1] = 1
        return np.cumprod(factors, out=factors)

    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers(base), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers(pow(base, -1, 2**64))[
        starts
    ]


def hash_with_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its row index, so that equal ``(hash, row)`` pairs get equal hashes."""
    return hashes + row_indices.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def is_duplicate(values: np.ndarray) -> np.ndarray:
    return pd.Series(values, copy=False).duplicated().to_numpy()


def pack_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each list as one binary value. Spark copies binary values in bulk, but arrays element by element."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack_lists` into a flat array and its bounds."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an ``array<struct<...>>`` column from one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)


class ArrayRow:
    """Flat arrays serialized as a single row, with one binary column per array. ``FIELDS`` maps names to dtypes.

    Columns are byte-shuffled for better compression: the first byte of every value, then the second, and so on.
    """

    FIELDS: ClassVar[dict[str, type]]

    def __init__(self, **arrays: np.ndarray):
        for name, dtype in self.FIELDS.items():
            setattr(self, name, np.asarray(arrays[name], dtype).ravel())

    @classmethod
    def schema(cls) -> str:
        return ", ".join(f"{name} binary" for name in cls.FIELDS)

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table) -> Iterator[Self]:
        def decode_array(byte_planes: pa.Scalar, dtype: type) -> np.ndarray:
            byte_planes = np.frombuffer(byte_planes.as_buffer(), np.uint8).reshape(
                np.dtype(dtype).itemsize, -1
            )
            return np.stack(byte_planes, axis=1).view(dtype)

        for row in range(batch.num_rows):
            yield cls(
                **{
                    name: decode_array(batch[name][row], dtype)
                    for name, dtype in cls.FIELDS.items()
                }
            )

    def as_row(self, **scalars: int) -> pa.RecordBatch:
        """Serialize to a single-row batch, with a leading ``long`` column for each of ``scalars``."""
        scalar_columns = {
            name: pa.array([value], pa.int64()) for name, value in scalars.items()
        }
        binary_columns = {
            name: [getattr(self, name)[:, None].view(np.uint8).T.copy().tobytes()]
            for name in self.FIELDS
        }
        return pa.record_batch(scalar_columns | binary_columns)
