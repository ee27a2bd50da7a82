"""Minimizer-based suffix sampling for sparse suffix arrays (Grabowski and Raniszewski, 2015).

Each window of ``length`` bytes selects one suffix starting within it, its *anchor*, based only on its content.
Identical windows therefore have anchors with the same prefix, or *head*, so the sparse array misses no long match.
Consecutive windows usually select the same anchor. Together they form that anchor's *span*.

Periodic text, such as padding or a line of dashes, would produce an anchor per period, or even per byte. Only the
first span in a run of identical spans is therefore sampled, and the whole run is recorded as one periodic entry.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from labourtide.llm.batches import flatten_text_bytes, run_bounds
from labourtide.llm.words import HASH_MULTIPLIER, byte_8grams

_BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = 24
_GRAM_BYTES = 8


def head_bytes(length: int) -> int:
    """Validate the match length and return the number of leading suffix bytes to use as the sort key."""
    if not _GRAM_BYTES <= length < (1 << _POSITION_BITS) - _BLOCK_WINDOWS:
        raise ValueError(
            f"A match must have at least {_GRAM_BYTES} bytes, and under 16 million"
        )
    return min(32, max(_GRAM_BYTES, length // 2))


def sample_suffixes(
    keys: pa.Array, texts: pa.Array, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of anchors with their ``head``, span ``digest``, document ``key`` and span offsets.

    Every window is covered by a span or a periodic run (see ``is_periodic``). Long texts are processed in blocks.
    """
    data, bounds = flatten_text_bytes(texts)
    head_size = head_bytes(length)
    view = memoryview(data)
    for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        anchors = _find_anchors(
            data[block_start : block_start + _BLOCK_WINDOWS + length - 1],
            length,
            head_size,
        )
        # Also split spans where windows start or stop crossing a text boundary.
        splits = np.concatenate(
            [run_bounds(anchors) + block_start, bounds, bounds - length + 1]
        )
        splits = np.unique(
            splits[(splits >= block_start) & (splits <= block_start + len(anchors))]
        )
        starts, ends = splits[:-1], splits[1:] + length - 1
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = ends <= bounds[text_idx + 1]
        starts, ends, text_idx = starts[in_bounds], ends[in_bounds], text_idx[in_bounds]
        digests = [
            xxhash.xxh3_64_intdigest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        digests = np.array(digests, np.uint64).view(np.int64)

        run_offsets = run_bounds(np.rec.fromarrays([text_idx, digests]))
        sampled = run_offsets[:-1]
        periodic = np.flatnonzero(np.diff(run_offsets) > 1)
        heads = sliding_window_view(data, head_size)[
            anchors[starts[sampled] - block_start] + block_start
        ]
        heads = pa.Array.from_buffers(
            pa.binary(head_size), len(heads), [None, pa.py_buffer(heads.tobytes())]
        )
        first_idx = np.append(sampled, run_offsets[periodic])
        last_idx = np.append(sampled, run_offsets[periodic + 1] - 1)
        text_idx = text_idx[first_idx]
        yield pa.record_batch(
            {
                "head": pa.concat_arrays(
                    [heads.cast(pa.binary()), pa.repeat(b"", len(periodic))]
                ),
                "digest": digests[first_idx],
                "key": keys.take(text_idx),
                "start": (starts[first_idx] - bounds[text_idx]).astype(np.int32),
                "end": (ends[last_idx] - bounds[text_idx]).astype(np.int32),
            }
        )


def is_periodic(heads: pa.Array) -> np.ndarray:
    """Return a mask of entries for runs of identical spans. These need no comparison, so their head is empty."""
    return pc.binary_length(heads).to_numpy() == 0


def _find_anchors(data: np.ndarray, length: int, head_size: int) -> np.ndarray:
    """Return each window's minimizer: the leftmost minimum-hash position among those where a full head fits."""
    n_positions = len(data) - head_size + 1
    n_candidates = length - head_size + 1
    min_hashes = byte_8grams(data)[:n_positions] * HASH_MULTIPLIER
    min_hashes &= ~np.uint64((1 << _POSITION_BITS) - 1)
    min_hashes |= np.arange(n_positions, dtype=np.uint64)
    buffer, n_covered = np.empty_like(min_hashes), 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_hashes, buffer = (
            np.minimum(
                min_hashes[:-step],
                min_hashes[step:],
                out=buffer[: len(min_hashes) - step],
            ),
            min_hashes,
        )
        n_covered += step
    return min_hashes.view(np.int64) & ((1 << _POSITION_BITS) - 1)
