"""Word shingle sets and corpus-wide shingle frequencies.

A corpus has about as many shingles as words, far too many for one row each, so they are counted in *shards* (the
``lane`` column). Shingles are hash-partitioned, and each task emits one packed block per shard, at eight bytes per
occurrence.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.llm.batches import (
    sizes_to_bounds,
    batch_by_size,
    flatten_text_bytes,
    to_list_array,
    run_bounds,
    sum_segments,
    split_text_blocks,
)
from labourtide.llm.identity import KEY_TYPE
from labourtide.llm.storage import Materializer
from labourtide.llm.words import (
    find_word_offsets,
    hash_windows,
    hash_words,
    in_range,
    concat_ranges,
    mix64,
)

# The number of occurrences a task handles at once, whether counting a shard or buffering blocks to emit.
_LANE_SIZE = 1 << 20
# An entry has 24 bits for its shard id. Beyond this limit, shards grow in size instead of number.
_MAX_SHARDS = 1 << 24
# A hot shingle has at least this many occurrences and 1 / _MAX_HOT_SHINGLES of the total, which bounds their number.
_MIN_HOT_COUNT = 256
_MAX_HOT_SHINGLES = 1 << 20
_LOW_32_BITS_MASK = 0xFFFFFFFF
_COUNT_RESULT_DTYPE = np.dtype([("owner", "<u4"), ("times", "<u4"), ("entry", "<u8")])


class ShardPlan(NamedTuple):
    """The shard count, plus the hot shingles that would skew a shard and their frequency levels."""

    count: int
    hot: np.ndarray
    hot_levels: np.ndarray


def count_to_level(count: np.ndarray | int) -> np.ndarray:
    """Quantize a count to a log-scale level that fits in a byte. Level 0 means the shingle occurs in only one text."""
    return np.minimum(np.ceil(6 * np.log2(count)), 255).astype(np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, lowercasing ASCII letters.

    A text with fewer than ``width`` words has a single shingle of all its words. A text without words has none.
    """
    for block in split_text_blocks(texts):
        data, text_bounds = flatten_text_bytes(texts[block])
        data = data + in_range(data, "A", "Z") * np.uint8(32)
        words = find_word_offsets(data, text_bounds)
        n_words = np.diff(words.bounds)
        padded_bounds = sizes_to_bounds(n_words + width - 1)
        padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
        padded_hashes[concat_ranges(padded_bounds[:-1], n_words)] = hash_words(
            data, words
        )
        shingles = mix64(hash_windows(padded_hashes, width))
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        for start, size in zip(padded_bounds.tolist(), n_shingles.tolist()):
            sorted_shingles = np.sort(shingles[start : start + size])
            yield sorted_shingles[run_bounds(sorted_shingles)[:-1]]


def profile_shingle_sets(
    texts: DataFrame, width: int, materialize: Materializer
) -> tuple[DataFrame, ShardPlan]:
    """Given rows of ``key`` and ``text``, return each shingle set's ``size`` and 128-bit ``digest``, and a shard plan."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            shingles, counts = np.unique(
                np.concatenate(list(dict(zip(digests, sets)).values())),
                return_counts=True,
            )
            set_stats = pa.table(
                {"key": batch["key"], "size": list(map(len, sets)), "digest": digests}
            )
            frequent_shingles = pa.table(
                {
                    "shingle": shingles[counts > 2].view(np.int64),
                    "count": counts[counts > 2],
                }
            )
            yield from pa.concat_tables(
                [set_stats, frequent_shingles], promote_options="default"
            ).to_batches()

    profile = materialize(
        texts.mapInArrow(
            profile_batches,
            f"key {KEY_TYPE}, size bigint, digest binary, shingle bigint, count bigint",
        )
    )
    total = profile.agg(F.sum("size")).first()[0] or 0
    counts = (
        profile.filter("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    hot_counts = counts.filter(
        F.col("count") >= max(_MIN_HOT_COUNT, total / _MAX_HOT_SHINGLES)
    ).toArrow()
    hot_shingles = hot_counts["shingle"].to_numpy().view(np.uint64)
    levels = count_to_level(hot_counts["count"].to_numpy())
    set_stats = profile.filter("size is not null").select("key", "size", "digest")
    return set_stats, ShardPlan(
        min(total // _LANE_SIZE + 1, _MAX_SHARDS),
        np.sort(hot_shingles),
        levels[np.argsort(hot_shingles)],
    )


def find_shared_shingles(
    texts: DataFrame, sets: DataFrame, width: int, shard_plan: ShardPlan
) -> DataFrame:
    """Count all shingles and find those that each row of ``sets`` (``key``, ``size``) shares with another text.

    Sets with shared shingles get ``n_shared``, and ``entries`` for ``lookup_shingle_levels``. Counts are joined to
    sets on ``owner``, the low 32 bits of the text hash. Both are co-partitioned by that key, so the counts need no
    further shuffle. Hashes are truncated, but collisions can only increase a count, and do so equally for all
    texts, so a shared shingle is never reported as unshared.
    """

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in batch_by_size(_iter_occurrences(batches, width), _LANE_SIZE):
            shingles, owners = np.concatenate(occurrences).T
            # Hot shingles need no counting. Salt them across shards as shingle 0, so they only contribute to n_shared.
            is_hot = _find_sorted_indices(shard_plan.hot, shingles) >= 0
            shingles[is_hot] = mix64(shingles[is_hot] ^ owners[is_hot]) << 32
            yield _pack_by_shard(
                shingles << 32 | owners, (shingles >> 32) % shard_plan.count
            )

    def count_shingles(blocks: pa.Table) -> pa.Table:
        occurrences = np.sort(_unpack_blocks(blocks, np.uint64))
        counts = np.diff(run_bounds(occurrences >> 32))
        counts = np.repeat(counts, counts) + (occurrences <= _LOW_32_BITS_MASK)
        occurrences = occurrences[counts > 1]
        counts = counts[counts > 1]
        bounds = run_bounds(occurrences)
        occurrences = occurrences[bounds[:-1]]
        counts = counts[bounds[:-1]]
        entries = (
            blocks["lane"][0].as_py() << 32 | occurrences >> 32
        ) << 8 | count_to_level(counts)
        results = np.rec.fromarrays(
            [occurrences & _LOW_32_BITS_MASK, np.diff(bounds), entries],
            _COUNT_RESULT_DTYPE,
        )
        return pa.table(_pack_by_shard(results, results["owner"] % shard_plan.count))

    def join_counts(blocks: pa.Table, shard_sets: pa.Table) -> pa.Table:
        results = _unpack_blocks(blocks, _COUNT_RESULT_DTYPE)
        results = results[np.argsort(results["owner"])]
        bounds = run_bounds(results["owner"])
        indices = _find_sorted_indices(
            results["owner"][bounds[:-1]], shard_sets["owner"].to_numpy()
        )
        matched_sets = shard_sets.select(["key", "size"]).filter(indices >= 0)
        matched_indices = indices[indices >= 0]
        n_shared = sum_segments(results["times"], bounds)
        entries = to_list_array(results["entry"].view("<i8"), bounds)
        matched_sets = matched_sets.append_column(
            "n_shared", pa.array(n_shared[matched_indices])
        )
        return matched_sets.append_column("entries", entries.take(matched_indices))

    block_schema = "lane bigint, block binary"
    count_blocks = (
        texts.mapInArrow(partition_occurrences, block_schema)
        .groupBy("lane")
        .applyInArrow(count_shingles, block_schema)
    )
    owner = F.col("key.text_hash").bitwiseAND(_LOW_32_BITS_MASK)
    sharded_sets = sets.select(
        "key", "size", owner.alias("owner"), (owner % shard_plan.count).alias("lane")
    )
    output_schema = (
        f"key {KEY_TYPE}, size bigint, n_shared bigint, entries array<bigint>"
    )
    return (
        count_blocks.groupBy("lane")
        .cogroup(sharded_sets.groupBy("lane"))
        .applyInArrow(join_counts, output_schema)
    )


def lookup_shingle_levels(
    shingles: np.ndarray, entries: np.ndarray, shard_plan: ShardPlan
) -> np.ndarray:
    """Return the frequency level of each shingle in a text, given its ``entries`` from ``find_shared_shingles``."""
    entries = np.sort(entries.view(np.uint64))
    entry_indices = _find_sorted_indices(
        entries >> 8,
        (shingles >> 32) % shard_plan.count << 32 | shingles & _LOW_32_BITS_MASK,
    )
    hot_indices = _find_sorted_indices(shard_plan.hot, shingles)
    levels = np.zeros(len(shingles), np.uint8)
    levels[entry_indices >= 0] = entries[entry_indices[entry_indices >= 0]] & 255
    levels[hot_indices >= 0] = shard_plan.hot_levels[hot_indices[hot_indices >= 0]]
    return levels


def _iter_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Yield each text's (shingle, owner) pairs, deduplicating texts by hash within the task."""
    seen = set()
    for batch in batches:
        for text_hash, shingles in zip(
            batch["key"].field("text_hash").to_pylist(),
            shingle_sets(batch["text"], width),
        ):
            if text_hash not in seen:
                seen.add(text_hash)
                yield np.column_stack(
                    [shingles, np.full_like(shingles, text_hash & _LOW_32_BITS_MASK)]
                )


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array[:-1], values)
    return np.where(sorted_array[indices] == values, indices, -1)


def _pack_by_shard(items: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty shard, with its items packed into a binary block."""
    sort_keys = np.sort(
        shard_ids.astype(np.uint64) << 32 | np.arange(len(items), dtype=np.uint64)
    )
    items, shard_ids = np.asarray(items)[sort_keys & _LOW_32_BITS_MASK], (
        sort_keys >> 32
    ).astype(np.int64)
    bounds = run_bounds(shard_ids)
    blocks = pa.array(
        [items[start:end].tobytes() for start, end in pairwise(bounds.tolist())],
        pa.binary(),
    )
    return pa.record_batch({"lane": shard_ids[bounds[:-1]], "block": blocks})


def _unpack_blocks(blocks: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks["block"].to_pylist()), dtype)
