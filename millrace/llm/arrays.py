"""Ragged arrays: the rows of an Arrow batch as one flat NumPy array and a length per row."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text that a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row's elements, returning 0 for an empty row."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(lengths), dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert flat values to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    if len(keys):
        splits = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(keys)])
        )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size may exceed ``limit``, but by less than their last row."""
    return runs(lengths_to_offsets(sizes)[:-1] // limit)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield non-null texts in order, in chunks of about ``limit`` bytes, without splitting any."""
    return (texts[rows] for rows in slices(pc.binary_length(texts).to_numpy(), limit))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's byte length."""
    joined = pc.binary_join(to_list_array(texts.cast(pa.binary()), [len(texts)]), b"")
    return (
        np.frombuffer(joined[0].as_buffer(), np.uint8),
        pc.binary_length(texts).to_numpy(),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of non-null texts and the count per text."""
    utf32_bytes = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(texts).to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
