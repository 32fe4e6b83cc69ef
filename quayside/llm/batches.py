"""Helpers for applying vectorized Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from quayside.workers import ship_package

_SLICE_BYTES = 4 << 20


def apply_in_batches(
    transform: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``transform`` to a string or binary column as an Arrow UDF, a few megabytes at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield transform(batch[batch_slice])

    ship_package(SparkSession.active())
    return arrow_udf(apply, return_type)(column)


def slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of a string or binary array, each covering at most 4 MiB plus one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    return iter_run_slices(slice_ids)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert each string to UTF-8 bytes. Nulls become empty bytes."""
    return values.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_string_list(values: pa.Array) -> list[str]:
    """Decode each value to a string. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [value.decode(errors="replace") for value in to_bytes_list(values)]


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list and ``width`` columns."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct_array(**fields: Sequence | np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
