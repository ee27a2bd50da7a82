"""Vectorised word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import xxhash

from labourtide.llm.batches import sizes_to_bounds

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class WordOffsets(NamedTuple):
    """Byte offsets of words. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_8grams(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between characters ``low`` and ``high``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def find_word_offsets(data: np.ndarray, text_bounds: np.ndarray) -> WordOffsets:
    """Find the word offsets in a buffer of concatenated texts."""
    is_word_byte = np.concatenate([[False], ~is_space(data), [False]])
    prev_in_word = is_word_byte[:-1]
    next_in_word = is_word_byte[1:]
    is_boundary = ~(prev_in_word & next_in_word)
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(next_in_word & is_boundary)
    return WordOffsets(
        starts,
        np.flatnonzero(prev_in_word & is_boundary),
        np.searchsorted(starts, text_bounds),
    )


def hash_words(data: np.ndarray, words: WordOffsets) -> np.ndarray:
    """Compute a 64-bit hash of each word over all of its bytes."""
    grams = byte_8grams(data)
    lengths = words.ends - words.starts
    hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
    hashes = mix64(hashes ^ (grams[words.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        active_idx = np.flatnonzero(lengths > offset)
        chunks = (
            grams[words.starts[active_idx] + offset]
            & _BYTE_MASKS[np.minimum(lengths[active_idx] - offset, 8)]
        )
        hashes[active_idx] = mix64(hashes[active_idx] ^ chunks)
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[words.starts[word_idx] : words.ends[word_idx]]
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
