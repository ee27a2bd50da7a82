"""Vectorized GPT-2 pre-tokenization over the UTF-8 bytes of a batch of texts."""

from collections.abc import Iterable

import numpy as np
import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A character's class is the index of the capture group that matches it, or 0 if none does.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})")
_WHITESPACE_CLASS = 1


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def pre_token_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte boundaries of the ``SPLIT_PATTERN`` matches in concatenated, valid UTF-8 texts."""
    char_classes = _classify_bytes(data)
    is_text_bound = np.zeros(len(data) + 1, bool)
    is_text_bound[text_bounds] = True
    is_token_bound = is_text_bound.copy()
    is_token_bound[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run unless it ends the text. A plain space joins the next token.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITESPACE_CLASS) & is_token_bound[1:] & ~is_text_bound[1:]
    )
    is_token_bound[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := ~is_char_start(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_token_bound[last_whitespace] = True

    apostrophes = np.flatnonzero(is_token_bound[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_bound[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_token_bound[matches + 1], is_token_bound[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_token_bound)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = _classify_code_points(range(256)).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = _classify_code_points(distinct_code_points.tolist())
    char_classes[non_ascii] = lookup[code_points][
        np.cumsum(is_char_start(data[non_ascii])) - 1
    ]
    return char_classes


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    return np.array(
        [
            match.lastindex if (match := _CHAR_CLASS_PATTERN.match(chr(cp))) else 0
            for cp in code_points
        ],
        np.uint8,
    )
