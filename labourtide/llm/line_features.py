"""Vectorized extraction of line features and per-text counts for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labourtide.llm.batches import sizes_to_bounds, flatten_text_bytes, sum_segments
from labourtide.llm.words import (
    HASH_MULTIPLIER,
    find_word_offsets,
    hash_windows,
    hash_words,
    in_range,
    is_space,
    concat_ranges,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
TEXT_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Weight of each line feature before training. Features range from 0 to 1, and positive weights indicate content.
PRIOR_WEIGHTS = {
    "constant": 0.0,
    "length": 3.0,
    "few_words": -1.0,
    "ends_sentence": 1.5,
    "symbols": -5.0,
    "exclamations": -3.0,
    "capitals": -4.0,
    "digits": -3.0,
    "capitalised_words": -1.0,
    "short_words": 1.0,
    "stutter": -5.0,
    "repeated_words": -1.0,
    "repeated_line": -3.0,
}


class LineFeatures(NamedTuple):
    """Features of lines with at least one word. The lines of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    numbers: np.ndarray
    chars: np.ndarray
    features: np.ndarray
    text_counts: dict[str, np.ndarray]


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute each line's index in its text, non-whitespace character count and features, plus per-text counts."""
    data, text_bounds = flatten_text_bytes(texts)
    words = find_word_offsets(data, text_bounds)
    hashes = hash_words(data, words)

    lines = pc.split_pattern(texts, b"\n")
    text_indices = lines.value_parent_indices().to_numpy()
    line_starts = (
        flatten_text_bytes(lines.values)[1][:-1]
        + np.arange(len(text_indices))
        - text_indices
    )
    first_words = np.searchsorted(words.starts, line_starts)
    non_blank = np.flatnonzero(np.diff(first_words, append=len(hashes)))
    byte_bounds = np.append(line_starts[non_blank], len(data))
    word_bounds = np.append(first_words[non_blank], len(hashes))
    text_indices = text_indices[non_blank]

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_bounds))

    n_words = np.diff(word_bounds)
    n_chars = np.diff(byte_bounds) - count_bytes(
        is_space(data) | in_range(data, "\x80", "\xbf")
    )
    n_symbols = count_bytes(_is_one_of(data, SYMBOLS))
    n_repeated_words = sum_segments(
        _in_repeated_window(hashes, words.bounds), word_bounds
    )
    is_duplicate = _is_duplicate_line(lines.values.take(non_blank), text_indices)
    is_uppercase = in_range(data, "A", "Z")
    repeats_previous_word = hashes == np.roll(hashes, 1)
    repeats_previous_word[word_bounds[:-1]] = False
    features = {
        "constant": np.ones(len(non_blank)),
        "length": np.log2(n_words) / 5,
        "few_words": n_words < 4,
        "ends_sentence": _is_one_of(data[words.ends[word_bounds[1:] - 1] - 1], b'.?!"'),
        "symbols": 10 * n_symbols / np.maximum(n_chars, 1),
        "exclamations": count_bytes(data == ord("!")) / n_words,
        "capitals": count_bytes(is_uppercase) / np.maximum(n_chars, 1),
        "digits": count_bytes(in_range(data, "0", "9")) / np.maximum(n_chars, 1),
        "capitalised_words": sum_segments(is_uppercase[words.starts], word_bounds)
        / n_words,
        "short_words": sum_segments(
            np.isin(words.ends - words.starts, (2, 3)), word_bounds
        )
        / n_words,
        "stutter": sum_segments(repeats_previous_word, word_bounds) / n_words,
        "repeated_words": n_repeated_words / n_words,
        "repeated_line": is_duplicate,
    }

    bounds = sizes_to_bounds(np.bincount(text_indices, minlength=len(texts)))
    per_line_counts = (n_words, n_chars, n_symbols, is_duplicate, n_repeated_words)
    return LineFeatures(
        bounds,
        non_blank - lines.offsets.to_numpy()[text_indices],
        n_chars,
        np.minimum(np.column_stack([features[name] for name in PRIOR_WEIGHTS]), 1),
        {
            name: sum_segments(values, bounds)
            for name, values in zip(TEXT_COUNTS, per_line_counts)
        },
    )


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _is_duplicate_line(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of lines that duplicate an earlier line in the same text."""
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(hashes: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram of length ``REPEAT_WINDOW`` that repeats within the same text."""
    n_windows = np.maximum(np.diff(word_bounds) - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(word_bounds[:-1], n_windows)
    text_salts = np.repeat(
        np.arange(len(n_windows), dtype=np.uint64) * HASH_MULTIPLIER, n_windows
    )
    ngram_ids = (
        pa.array(hash_windows(hashes, REPEAT_WINDOW)[starts] + text_salts)
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
