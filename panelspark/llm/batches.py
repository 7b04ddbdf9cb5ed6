"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def encode_binary_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the rows of ``values`` between consecutive offsets as binary, which Spark transfers faster than arrays."""
    byte_offsets = pa.array(offsets * values[:1].nbytes).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def decode_binary_arrays(
    encoded: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``encode_binary_arrays``, returning the flattened values and the offsets that delimit each array."""
    data, offsets = texts_to_bytes(encoded)
    return data.view(dtype), offsets // dtype.itemsize


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row sizes, excluding each slice's last row, sum to less than ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]).to_numpy(), limit)
