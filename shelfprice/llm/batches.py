"""Helpers for running NumPy code over Arrow batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Small enough that the intermediate arrays for one chunk of text fit in CPU cache.
SLICE_BYTES = 1 << 20


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of about ``slice_bytes``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return make_nondeterministic_udf(process_batch, return_type)(sanitize_text())


def make_nondeterministic_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so the optimizer can't copy it into filters."""
    return arrow_udf(func, return_type).asNondeterministic()


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices, each summing to less than ``limit`` plus its first entry's size."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by the integer columns in ``keys``."""

    def iter_key_chunks() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            split_points = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for _, group in groupby(iter_key_chunks(), itemgetter(0)):
        first, *rest = (chunk for _, chunk in group)
        yield pa.concat_batches([first, *rest]) if rest else first


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment ``values[offsets[i]:offsets[i + 1]]``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])
