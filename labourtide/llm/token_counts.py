"""Token counting for a unigram tokenizer (Kudo, 2018) without materializing the tokens.

The best segmentation of a prefix doesn't depend on the rest of the word. Each task therefore inserts its
distinct words into a trie and computes each node's Viterbi forward score once for all words sharing that prefix.
"""

from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from labourtide.llm.batches import (
    BatchTransform,
    sum_segments,
    make_stateful_batch_udf,
    text_or_empty,
)

WORD_START = "▁"
# Costs are stored as integer millionths of a nat so that ties compare exactly.
_COST_UNITS = 1_000_000
# An out-of-vocabulary character costs this many nats more than the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10
_NO_PIECE_COST = 1 << 60
_CODE_POINT_BITS = 21
# Longer prefixes are rarely shared, so their scores aren't cached.
_MAX_TRIE_DEPTH = 256


def build_suffix_costs(scores: Mapping[str, float]) -> dict[str, int]:
    """Map pieces to their costs, and their other suffixes to ``_NO_PIECE_COST`` so a backward scan can stop early."""
    suffix_costs = {
        piece[start:]: _NO_PIECE_COST
        for piece in scores
        for start in range(1, len(piece))
    }
    return suffix_costs | {
        piece: round(-score * _COST_UNITS) for piece, score in scores.items()
    }


class PrefixTrie:
    """A trie of pre-tokens. Each node caches the cost and token count of its prefix's best segmentation."""

    def __init__(self, suffix_costs: Mapping[str, int], max_nodes: int) -> None:
        self._endings = suffix_costs
        self._max_nodes = max_nodes
        max_piece_cost = max(
            (cost for cost in suffix_costs.values() if cost != _NO_PIECE_COST),
            default=0,
        )
        self._unknown_cost = max_piece_cost + _UNKNOWN_PENALTY * _COST_UNITS
        self._clear()

    def __len__(self) -> int:
        return len(self._costs)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._costs, self._counts = array("q", [0]), array("q", [0])

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its token count. The trie is cleared first if it exceeds ``max_nodes``."""
        if len(self._costs) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token[:_MAX_TRIE_DEPTH]:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return (
            self._counts[node]
            if len(pre_token) <= _MAX_TRIE_DEPTH
            else self._count_on(pre_token, array("q", path))
        )

    def _count_on(self, pre_token: str, path: array) -> int:
        """Return the token count of a pre-token longer than ``_MAX_TRIE_DEPTH``, using temporary nodes for the rest."""
        original_size = len(self._costs)
        while len(path) <= len(pre_token):
            path.append(self._add_node(pre_token, path))
        count = self._counts[-1]
        del self._costs[original_size:], self._counts[original_size:]
        return count

    def _add_node(self, pre_token: str, path: Sequence[int]) -> int:
        """Run one Viterbi step and return the new node's index.

        Among pieces ending here, choose the one minimising its cost plus that of the ancestor where it starts.
        """
        costs = self._costs
        counts = self._counts
        suffix_costs = self._endings
        end = len(path)
        best_cost = costs[path[-1]] + self._unknown_cost
        best_count = counts[path[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            cost = suffix_costs.get(pre_token[start:end])
            if cost is None:
                break
            ancestor = path[start]
            cost += costs[ancestor]
            if cost < best_cost or cost == best_cost and counts[ancestor] < best_count:
                best_cost, best_count = cost, counts[ancestor] + 1
        costs.append(best_cost)
        counts.append(best_count)
        return len(costs) - 1


def _count_batch(texts: pa.Array, trie: PrefixTrie) -> pa.StructArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.cast(pa.binary()).dictionary_encode()
    distinct_words = (
        word.decode(errors="replace") for word in words.dictionary.to_pylist()
    )
    terminal_counts = np.array(
        [trie.insert(WORD_START + word) if word else 0 for word in distinct_words],
        np.int64,
    )
    counts = terminal_counts[words.indices.to_numpy()]
    bounds = word_lists.offsets.to_numpy()
    totals = [sum_segments(counts > 0, bounds), sum_segments(counts, bounds)]
    return pa.StructArray.from_arrays(totals, ["n_words", "n_tokens"])


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], max_nodes: int = 700_000
) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` for each row's full ``text``, given pieces and their log probabilities.

    Pre-tokens are words split on ASCII whitespace and prefixed with the word-start marker. Each word uses its
    most probable segmentation, with ties broken by fewest tokens. An out-of-vocabulary character counts as one
    token per UTF-8 byte. No shuffle is needed. ``max_nodes`` bounds per-task memory and does not affect results.

    Null and empty texts count as 0. Rows are processed independently, including duplicates. Existing ``n_words``
    and ``n_tokens`` columns are overwritten; all other columns pass through.
    """
    suffix_costs_bc = docs.sparkSession.sparkContext.broadcast(
        build_suffix_costs(scores)
    )

    def init_task() -> BatchTransform:
        trie = PrefixTrie(suffix_costs_bc.value, max_nodes)
        return lambda texts: _count_batch(texts, trie)

    counts = make_stateful_batch_udf(
        docs.sparkSession, init_task, "n_words bigint, n_tokens bigint"
    )(text_or_empty())
    return docs.withColumns(
        {"n_words": counts["n_words"], "n_tokens": counts["n_tokens"]}
    )
