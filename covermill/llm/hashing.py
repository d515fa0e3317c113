"""Vectorized 64-bit hashing of words and word spans.

Words are delimited by ASCII whitespace. Only A-Z are lowercased before hashing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from covermill.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    row_numbers,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_INVERSE_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def find_word_boundaries(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in concatenated UTF-8 texts."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the bounds of each text within it."""
    data, bounds = from_binary(pc.ascii_lower(texts))
    starts, ends = find_word_boundaries(data, bounds)

    # Read words in 8-byte chunks and hash each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) // 8
    word_indices = row_numbers(chunk_counts)
    positions = starts[word_indices] + 8 * concat_ranges(
        np.zeros_like(starts), chunk_counts
    )
    remaining_bytes = ends[word_indices] - positions
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    chunks = chunk_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    chunk_hashes = mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(
        chunk_hashes, lengths_to_bounds(chunk_counts)[:-1]
    ), np.searchsorted(starts, bounds)


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash each span ``hashes[start : start + length]`` in time independent of its length.

    Uses a polynomial rolling hash, computed as the difference of two prefix sums.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE_GAMMA))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
