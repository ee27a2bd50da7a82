"""Executor-side byte-level BPE vocabulary: pre-tokenization, byte pair merging and decoding."""

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from labourtide.llm.batches import sizes_to_bounds, flatten_text_bytes, to_list_array
from labourtide.llm.pre_tokens import SPLIT_PATTERN, pre_token_bounds
from labourtide.llm.words import HASH_MULTIPLIER

_NO_MERGE = np.iinfo(np.int32).max
_SHORT_PIECE_BYTES = 48
_SLOT_BITS = 20


class BytePairVocabulary:
    """A BPE vocabulary in which each token's rank is also its id.

    Special tokens (``specials``) get the ids after the highest rank and are never produced by a merge.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        specials: Sequence[str] = (),
    ) -> None:
        self.pattern = regex.compile(pattern)
        self._ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [
                *map(id_to_token.get, range(max(id_to_token) + 1)),
                *map(str.encode, specials),
            ],
            pa.binary(),
        )
        merges = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (-1, _NO_MERGE)]).T.copy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_merges = self._merge_of(self._byte_ids[:, None], self._byte_ids)

    def split(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token byte offsets for concatenated texts produced by ``flatten_text_bytes``."""
        if self.pattern.pattern == SPLIT_PATTERN:
            return pre_token_bounds(data, text_offsets)
        texts = (
            data[start:end].tobytes().decode() for start, end in pairwise(text_offsets)
        )
        return sizes_to_bounds(
            [
                len(piece.encode())
                for text in texts
                for piece in self.pattern.findall(text)
                if piece
            ]
        )

    def encode(self, pre_tokens: Iterable[list[str]]) -> pa.ListArray:
        """Encode one or more pre-tokenized texts to token ids. Each distinct pre-token is encoded only once."""
        texts = [pa.array(pieces, pa.string()) for pieces in pre_tokens]
        return self._encode_pieces(
            pa.concat_arrays(texts), sizes_to_bounds(list(map(len, texts)))
        )

    def encode_bytes(
        self, data: np.ndarray, text_offsets: np.ndarray, piece_offsets: np.ndarray
    ) -> pa.ListArray:
        """Like ``encode``, but for concatenated texts with the pre-token offsets returned by ``split``."""
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        return self._encode_pieces(pieces, np.searchsorted(piece_offsets, text_offsets))

    def _encode_pieces(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        ids = self._encode_distinct(dict_array.dictionary).take(dict_array.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_text_bytes(pieces)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        lengths = np.diff(offsets) * (vocab_ids < 0)
        in_vocab_indices = np.flatnonzero(vocab_ids >= 0)
        encoded_groups = [
            (in_vocab_indices, vocab_ids[in_vocab_indices, None]),
            *self._merge_short(data, offsets, lengths),
        ]
        for index in np.flatnonzero(lengths > _SHORT_PIECE_BYTES):
            encoded_groups.append(
                (
                    [index],
                    np.array(
                        [_merge_long_piece(pieces[index].as_py(), self._ranks)],
                        np.int32,
                    ),
                )
            )
        piece_indices, id_matrices = zip(*encoded_groups)
        sizes = np.concatenate([np.full(*matrix.shape) for matrix in id_matrices])
        ids = to_list_array(
            np.concatenate([matrix.ravel() for matrix in id_matrices]),
            sizes_to_bounds(sizes),
        )
        return ids.take(np.argsort(np.concatenate(piece_indices)))

    def _merge_short(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Apply vectorized BPE merges to all short pieces, yielding the indices and token ids of finished pieces.

        Pieces with the same token count form the rows of a matrix. Each iteration merges the lowest-rank pair in
        every row (leftmost on ties), then appends the pieces that are one byte shorter to the matrix.
        """
        max_width = min(lengths.max(initial=1), _SHORT_PIECE_BYTES)
        piece_indices = np.empty(0, int)
        ids = np.empty((0, max_width), np.int32)
        pair_ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_bytes = data[offsets[new_indices, None] + np.arange(width)]
            piece_indices = np.append(piece_indices, new_indices)
            ids = np.vstack([ids, self._byte_ids[new_bytes]])
            pair_ranks = np.vstack(
                [pair_ranks, self._byte_merges[new_bytes[:, :-1], new_bytes[:, 1:]]]
            )

            rows = np.arange(len(piece_indices))
            merge_pos = pair_ranks.argmin(axis=1)
            min_ranks = pair_ranks[rows, merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield piece_indices[~can_merge], ids[~can_merge]
            ids[rows, merge_pos + 1] = min_ranks
            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            piece_indices = piece_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = rows[: can_merge.sum()]
            ids = ids[keep_mask].reshape(-1, width - 1)
            pair_ranks = pair_ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            for pair_pos in (merge_pos - 1, merge_pos):
                valid_rows = rows[(pair_pos >= 0) & (pair_pos < width - 2)]
                pair_ranks[valid_rows, pair_pos[valid_rows]] = self._merge_of(
                    ids[valid_rows, pair_pos[valid_rows]],
                    ids[valid_rows, pair_pos[valid_rows] + 1],
                )
        yield piece_indices, ids

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._slots[_hash_to_slots(pairs)]
        has_collision = indices < 0
        indices[has_collision] = np.searchsorted(self._pairs[:-1], pairs[has_collision])
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE
        ).astype(np.int32)

    @cached_property
    def _slots(self) -> np.ndarray:
        """Hash table mapping a pair's slot to its only candidate index in ``_pairs``, or -1 on a collision."""
        pair_slots = _hash_to_slots(self._pairs[:-1])
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        slots[pair_slots] = np.where(
            np.bincount(pair_slots)[pair_slots] > 1, -1, np.arange(len(pair_slots))
        )
        return slots


def concatenate(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Return the concatenated token bytes for each list of ids."""
    return pc.binary_join(
        pa.ListArray.from_arrays(
            ids.offsets, tokens.take(ids.values), mask=ids.is_null()
        ),
        b"",
    )


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * HASH_MULTIPLIER >> (64 - _SLOT_BITS)).view(np.int64)


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece, using a min-heap of candidates to avoid quadratic time on very long inputs."""
    size, get_rank = len(piece), ranks.get
    token_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    merge_heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = token_end[start]
        if not middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(piece[start : token_end[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, token_end[end]))
    return [
        ranks[piece[start:end]] for start, end in enumerate(token_end[:size]) if end
    ]
