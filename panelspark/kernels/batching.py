"""Running a NumPy kernel over Arrow batches: as a Spark column function, or on groups of sorted rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Kernel = Callable[..., dict[str, np.ndarray]]

# List cells that a kernel gets at once, which it multiplies by its candidates and columns. Long series
# may take more, so that each step of a recursion still works on many of them.
CHUNK_CELLS = 8192
MAX_CHUNK_CELLS = 32_768
MIN_CHUNK_ROWS = 64


def _list_lengths(array: pa.Array) -> np.ndarray:
    return array.value_lengths().fill_null(0).to_numpy()


def _to_numpy(array: pa.Array) -> np.ndarray:
    """Nested lists become a rectangular array, padded at the end with NaN."""
    if not hasattr(array, "value_lengths"):
        return array.to_numpy(zero_copy_only=False)
    lengths = _list_lengths(array)
    values = _to_numpy(array.flatten())
    padded = np.full((len(array), lengths.max(initial=0), *values.shape[1:]), np.nan)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded


def _to_arrow(values: np.ndarray) -> pa.Array:
    """Further axes become nested lists, and non-finite numbers become nulls."""
    if values.ndim == 1:
        return pa.array(values, mask=~np.isfinite(values))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, _to_arrow(values.reshape(offsets[-1], *values.shape[2:]))
    )


def chunk_rows(length: int) -> int:
    """How many series of a length to work on at once."""
    length = max(1, length)
    return max(1, CHUNK_CELLS // length, min(MIN_CHUNK_ROWS, MAX_CHUNK_CELLS // length))


def _chunk_by_length(lengths: np.ndarray, pooled: int) -> Iterator[np.ndarray]:
    """Row numbers in groups of similar length, so that padding and memory stay small."""
    longest_first = np.argsort(-lengths, kind="stable")
    while len(longest_first):
        size = pooled * chunk_rows(lengths[longest_first[0]])
        yield longest_first[:size]
        longest_first = longest_first[size:]


def apply_kernel(
    kernel: Kernel, fields: str, *inputs: Column | str, pooled: int = 1, **options
) -> Column:
    """Call ``kernel(*inputs, **options)`` on batches of rows. Its results form a struct of ``fields``.

    The first input must be an array column. A kernel that divides its work by ``chunk_rows`` itself may ask for
    several chunks ``pooled`` in one call.
    """

    def run(*arrays: pa.Array) -> pa.Array:
        chunks = list(_chunk_by_length(_list_lengths(arrays[0]), pooled))
        results = []
        for rows in chunks:
            with np.errstate(all="ignore"):
                result = kernel(
                    *[_to_numpy(array.take(rows)) for array in arrays], **options
                )
            results.append(
                pa.StructArray.from_arrays(
                    [_to_arrow(v) for v in result.values()], list(result)
                )
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(chunks)))

    run.__name__ = kernel.__name__
    # The kernels are deterministic. Marking them otherwise keeps Spark from running one twice to push a filter.
    return F.arrow_udf(run, fields).asNondeterministic()(*inputs)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Recut batches that are sorted by ``keys`` into tables of whole groups, each with the slices of its groups.

    A table is either a single group or a part of one batch.
    """
    held, last = [], None
    for batch in batches:
        # Keys are compared as text, by which NaN equals itself, as it does in Spark.
        found = [last, *map(repr, zip(*(batch[key].to_pylist() for key in keys)))]
        starts, last = [
            row for row, (before, key) in enumerate(pairwise(found)) if before != key
        ], found[-1]
        if starts and held:
            yield pa.Table.from_batches([*held, batch[: starts[0]]]), [slice(0, None)]
        if len(starts) > 1:
            groups = [
                slice(start - starts[0], stop - starts[0])
                for start, stop in pairwise(starts)
            ]
            yield pa.Table.from_batches([batch[starts[0] : starts[-1]]]), groups
        if len(batch):
            held = [batch[starts[-1] :]] if starts else [*held, batch]
    if held:
        yield pa.Table.from_batches(held), [slice(0, None)]
