"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# Text is handled in portions whose work arrays stay in the processor's cache.
_CHUNK_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 512


class EncodedSegments(NamedTuple):
    """The words or lines of several texts, in order, as ``ids`` into their ``distinct`` values."""

    owners: np.ndarray
    ids: np.ndarray
    distinct: pa.Array


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices that cover ``texts``, each small unless one text alone is large."""
    sizes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    firsts = np.flatnonzero(np.diff(sizes // _CHUNK_BYTES, prepend=-1))
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> EncodedSegments:
    """The runs of characters other than ASCII white space."""
    split = pc.ascii_split_whitespace(texts)
    return _encode_segments(split, pc.not_equal(split.flatten(), ""))


def lines_of(texts: pa.Array) -> EncodedSegments:
    """The lines that hold a word."""
    split = pc.split_pattern(texts, "\n")
    return _encode_segments(
        split, pc.not_equal(pc.ascii_trim_whitespace(split.flatten()), "")
    )


def _encode_segments(split: pa.Array, wanted: pa.Array) -> EncodedSegments:
    encoded = split.flatten().filter(wanted).dictionary_encode()
    owners = pc.list_parent_indices(split).filter(wanted)
    return EncodedSegments(
        owners.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs starts if they lie end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """:func:`scramble` for the low 64 bits of a plain integer."""
    value %= 2**64
    value = (value ^ value >> 30) * _FIRST_MULTIPLIER % 2**64
    value = (value ^ value >> 27) * _SECOND_MULTIPLIER % 2**64
    return value ^ value >> 31


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive 64-bit hashes."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + values[shift : shift + count])
    return hashes
