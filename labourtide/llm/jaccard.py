"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count shingle frequencies (``shingles``) and prune sets with too many unique shingles to match any other set.
3. Index the remaining sets by prefix (``prefix_signatures``). Sets that share a signature form a bucket.
   Near-duplicates share many buckets, so buckets with identical members are deduplicated.
4. Verify each set against the leader (most typical set) of each of its buckets. This resolves a near-duplicate
   cluster in linear time. If a large cluster's buckets were led by a set outside it, pick new leaders within it.
5. Filter each bucket's still unconnected pairs by size, position and sketch, then verify them.

Steps 4 and 5 find just enough links to build the clusters. ``similarity_join`` returns every link and skips step 4.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.llm.batches import (
    sizes_to_bounds,
    limit_arrow_batch_size,
    to_list_array,
    to_utf8_bytes,
)
from labourtide.llm.identity import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    join_sparse_annotations,
    document_key,
    split_by_key_filter,
)
from labourtide.llm.prefix_signatures import signature_arrays
from labourtide.llm.shingles import (
    ShardPlan,
    count_to_level,
    lookup_shingle_levels,
    find_shared_shingles,
    shingle_sets,
    profile_shingle_sets,
)
from labourtide.llm.storage import Materializer, scratch_tables, store
from labourtide.operators.components import connected_components
from labourtide.operators.joins import join_lookup, join_lookups, unique_column_name

_SKETCH_WORDS = 4
# Large buckets are compared in blocks of about this many sets, one task per block.
_BLOCK_SETS = 256
# Keep picking new leaders while each round leaves less than this fraction of the minority postings in skewed buckets.
_MAX_MINORITY_RATIO = 0.75


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``class_limits`` are the frequency thresholds above which shingles are indexed in pairs, triples and so on. They
    affect performance only, never the result.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (32, 4096)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")


class SimilarityJoinResult(NamedTuple):
    """The result of ``similarity_join``. Documents with identical shingle sets are represented by their smallest id.

    Attributes:
        pairs: One row per linked pair of representatives: ``id_a``, the larger ``id_b``, their shared shingle count
            ``n_common`` and their ``jaccard`` similarity.
        members: One row per input row: ``doc_id``, ``n_shingles``, ``representative_id`` and ``n_links``, the number
            of other rows it links to, including its exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


class _IndexedCorpus(NamedTuple):
    """Materialized tables with one row per document, per distinct shingle set and per candidate set, respectively."""

    members: DataFrame
    distinct: DataFrame
    sets: DataFrame


def similarity_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return all similar pairs of distinct shingle sets with their scores, and each document's representative.

    Exact duplicates are never expanded into pairs, but groups of near-duplicates are, so prefer
    ``cluster_near_duplicates`` for deduplication. Its notes on tokenization, nulls, duplicate rows and empty tables
    also apply here.
    """
    percent = config.percent
    with scratch_tables(docs.sparkSession) as materialize:
        members, distinct_sets, sets = _prepare_corpus(docs, config, materialize)
        postings = _filter_by_overlap_bound(
            _postings_with_leaders(sets, materialize), percent
        ).selectExpr("signature", "a", "a.rank AS label")
        links = _verify_candidate_pairs(
            _unconnected_pairs(_find_mixed_buckets(postings, materialize), percent),
            sets,
            percent,
            materialize,
        )
        pairs = links.select(
            _extract_doc_id(F.least("a.key", "b.key")).alias("id_a"),
            _extract_doc_id(F.greatest("a.key", "b.key")).alias("id_b"),
            "n_common",
            F.expr("n_common / (both_sizes - n_common)").alias("jaccard"),
        )
        member_stats = join_lookup(
            members, materialize(_count_links(distinct_sets, links)), ["digest"], "left"
        ).select(
            _extract_doc_id(F.col("key")).alias("doc_id"),
            F.col("size").alias("n_shingles"),
            _extract_doc_id(_root_or_key()).alias("representative_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return SimilarityJoinResult(store(pairs), store(member_stats))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width yields one
    shingle. Null or blank text yields none and matches nothing. Shingles are compared by 64-bit hash.

    Duplicate rows are treated like any other exact duplicates. ``component_id`` is null only if every id in the
    cluster is null. Other columns are ignored, and an empty table returns no rows.
    """
    clusters = _assign_clusters(docs, config)
    doc_id = _extract_doc_id(F.col("key"))
    component_id = _extract_doc_id(F.col("root"))
    return clusters.select(
        doc_id.alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns.

    Among rows with the same id and text, keep the one whose JSON representation sorts first.
    """
    decisions = (
        _assign_clusters(docs, config)
        .groupBy("key", "root")
        .count()
        .filter("key != root or count > 1")
    )
    decisions = store(decisions.selectExpr("key", "key = root AS stays"))
    keep_col = unique_column_name("stays", docs)
    annotated = join_sparse_annotations(docs, decisions, keep_col)
    unique_docs = annotated.filter(F.col(keep_col).isNull()).drop(keep_col)
    if decisions.filter("stays").isEmpty():
        return unique_docs
    tied_docs = (
        annotated.filter(keep_col)
        .drop(keep_col)
        .select(document_key().alias("key"), F.struct("*").alias("row"))
    )
    return unique_docs.union(
        tied_docs.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _prepare_corpus(
    docs: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> _IndexedCorpus:
    """Deduplicate shingle sets, count shingle frequencies and index the candidate sets."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), to_utf8_bytes().alias("text"))
    members, shard_plan = profile_shingle_sets(texts, config.width, materialize)
    grouped_sets = members.filter("size > 0").groupBy("digest", "size")
    distinct_sets = materialize(
        grouped_sets.agg(F.min("key").alias("key"), F.count("*").alias("n_copies"))
    )
    shared = find_shared_shingles(
        _drop_exact_duplicates(texts, members, distinct_sets, materialize),
        distinct_sets,
        config.width,
        shard_plan,
    )
    candidates = materialize(
        shared.filter(f"100 * n_shared >= {config.percent} * size").select(
            "key", "entries"
        )
    )
    return _IndexedCorpus(
        members,
        distinct_sets,
        materialize(_build_signature_index(texts, candidates, config, shard_plan)),
    )


def _drop_exact_duplicates(
    texts: DataFrame,
    members: DataFrame,
    distinct_sets: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Drop texts represented by another document. Counting a duplicate would make all its shingles appear shared."""
    duplicated_sets = distinct_sets.filter("n_copies > 1").selectExpr(
        "digest", "key AS root"
    )
    duplicate_keys = materialize(
        join_lookup(members, duplicated_sets, ["digest"])
        .filter("key != root")
        .select("key")
    )
    if duplicate_keys.isEmpty():
        return texts
    candidates, unmatched = split_by_key_filter(texts, F.col("key"), duplicate_keys)
    return unmatched.union(candidates.join(duplicate_keys, "key", "left_anti"))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize each row's ``key``, shingle set ``size`` and ``root``, the smallest key in its cluster."""
    with scratch_tables(docs.sparkSession) as materialize:
        members, distinct_sets, sets = _prepare_corpus(docs, config, materialize)
        roots = _find_cluster_roots(sets, config.percent, materialize)
        clusters = distinct_sets.join(roots, F.col("key") == F.col("node"), "left")
        assignments = join_lookup(
            members, clusters.select("digest", _root_or_key()), ["digest"], "left"
        )
        return store(assignments.select("key", "size", _root_or_key()))


def _count_links(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``digest``, its representative as ``root``, and its per-document link count as ``n_links``."""
    directed_edges = links.selectExpr(
        "stack(2, a.key, b.key, b.key, a.key) AS (own, key)"
    )
    neighbours = join_lookup(
        directed_edges, distinct_sets.select("key", "n_copies"), ["key"]
    ).groupBy(F.col("own").alias("key"))
    link_counts = distinct_sets.join(
        neighbours.agg(F.sum("n_copies").alias("n_near")), "key", "left"
    )
    return link_counts.selectExpr(
        "digest", "key AS root", "n_copies - 1 + zeroifnull(n_near) AS n_links"
    )


def _root_or_key() -> Column:
    return F.coalesce("root", "key").alias("root")


def _extract_doc_id(key: Column) -> Column:
    return F.nullif(key["doc_id"], F.lit(NULL_ID_SENTINEL))


def _build_signature_index(
    texts: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    shard_plan: ShardPlan,
) -> DataFrame:
    """Compute each candidate's ``shared`` shingles, their ``sketch``, its ``signatures`` and their ``reaches``.

    ``typicality`` is the mean frequency level of its shingles. Among near-duplicates, it is highest for the original.
    """
    width = config.width
    percent = config.percent
    level_limits = count_to_level(np.array(config.class_limits))

    def index_set(shingles: np.ndarray, entries: pa.ListScalar) -> tuple:
        levels = lookup_shingle_levels(shingles, entries.values.to_numpy(), shard_plan)
        rarest_first = np.argsort(levels, kind="stable")[
            np.count_nonzero(levels == 0) :
        ]
        shared = shingles[rarest_first]
        arities = 1 + np.searchsorted(level_limits, levels[rarest_first])
        signature_data = signature_arrays(
            shared, arities, len(shingles) - len(shared), percent
        )
        parities = (
            np.bincount(
                (shared % (64 * _SKETCH_WORDS)).astype(int),
                minlength=64 * _SKETCH_WORDS,
            )
            % 2
        )
        return (
            len(shingles),
            levels.mean(),
            shared.view(np.int64),
            np.packbits(parities).view(np.int64),
            *signature_data,
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, typicality, *arrays = zip(
                *map(index_set, shingle_sets(batch["text"], width), batch["entries"])
            )
            columns = [
                to_list_array(
                    np.concatenate(parts), sizes_to_bounds(list(map(len, parts)))
                )
                for parts in arrays
            ]
            yield pa.record_batch(
                [batch["key"], pa.array(sizes), pa.array(typicality), *columns],
                names=names,
            )

    names = ["key", "size", "typicality", "shared", "sketch", "signatures", "reaches"]
    schema = f"key {KEY_TYPE}, size bigint, typicality double, " + ", ".join(
        f"{n} array<bigint>" for n in names[3:]
    )
    prefiltered, _ = split_by_key_filter(texts, F.col("key"), candidates)
    # Using the key's fields instead of the whole struct lets dropDuplicates reuse the join's shuffle.
    join_keys = ["doc_id", "text_hash"]
    matched = join_lookup(
        prefiltered.select("key.*", "text"),
        candidates.select("key.*", "entries"),
        join_keys,
    )
    deduplicated = matched.dropDuplicates(join_keys).select(
        F.struct(*join_keys).alias("key"), "text", "entries"
    )
    return deduplicated.mapInArrow(index_batches, schema).withColumn(
        "n_shared", F.size("shared")
    )


def _deduplicate_buckets(postings: DataFrame) -> DataFrame:
    """Keep one ``signature`` per group of buckets with the same two or more members, compared by key hash.

    For merged buckets, ``widest`` is the maximum reach across the group, so that no candidate pair is lost.
    """
    key_hash = F.xxhash64("key")
    fingerprint_aggs = {
        "n": F.count("*"),
        "lowest": F.min(key_hash),
        "parity": F.bit_xor(key_hash),
    }
    buckets = postings.groupBy("signature").agg(
        F.max("reach").alias("reach"),
        *(column.alias(name) for name, column in fingerprint_aggs.items()),
    )
    max_reach = F.when(F.count("*") > 1, F.max("reach"))
    merged = (
        buckets.filter("n > 1")
        .groupBy(*fingerprint_aggs)
        .agg(F.min("signature").alias("signature"), max_reach.alias("widest"))
    )
    return merged.select("signature", "widest")


def _postings_with_leaders(sets: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each set ``a`` in a multi-member bucket, with the bucket's leader ``b`` and minimum set size ``least``."""
    posting = F.inline(F.arrays_zip("signatures", "reaches")).alias(
        "signature", "reach"
    )
    postings = sets.select("key", "typicality", "size", "n_shared", "sketch", posting)
    distinct_buckets = materialize(_deduplicate_buckets(postings))
    prefiltered, _ = split_by_key_filter(postings, F.col("signature"), distinct_buckets)
    reach = F.least(F.coalesce("widest", "reach"), "n_shared").alias("reach")
    member = F.struct(
        F.struct("typicality", "key").alias("rank"), "size", "n_shared", "sketch", reach
    )
    postings = materialize(
        join_lookup(prefiltered, distinct_buckets, ["signature"]).select(
            "signature", member.alias("a")
        )
    )
    buckets = postings.groupBy("signature").agg(
        F.max("a").alias("b"), F.min("a.size").alias("least")
    )
    return materialize(join_lookup(postings, buckets, ["signature"]))


def _filter_by_overlap_bound(postings: DataFrame, percent: int) -> DataFrame:
    """Keep postings whose overlap upper bound meets the threshold against the smallest set in their bucket."""
    return postings.filter(
        _meets_jaccard_threshold(
            F.col("a.reach"), F.col("a.size") + F.col("least"), percent
        )
    )


def _find_cluster_roots(
    sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Map each linked set's key (``node``) to the smallest key in its cluster (``root``). Roots have no row."""

    def link_to_leaders(leader_pairs: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(
            leader_pairs.filter(
                F.expr("a.rank != b.rank") & _passes_bitmap_filter(percent)
            ),
            sets,
            percent,
            materialize,
        )

    leader_pairs = _postings_with_leaders(sets, materialize)
    roots = connected_components(_links_to_edges(link_to_leaders(leader_pairs)))
    postings = _filter_by_overlap_bound(leader_pairs, percent)
    skew_limit = math.inf
    while True:
        mixed = _find_mixed_buckets(
            materialize(_with_component_labels(postings, roots)), materialize
        )
        skewed_postings = mixed.filter(
            f"label != commonest and n_strays > {_BLOCK_SETS}"
        )
        n_skewed = skewed_postings.count()
        if not 0 < n_skewed < skew_limit:
            return _merge_components(
                roots,
                _verify_candidate_pairs(
                    _unconnected_pairs(mixed, percent), sets, percent, materialize
                ),
            )
        # A randomly sampled minority posting most likely belongs to the bucket's largest minority cluster.
        sampling_key = F.xxhash64("a.rank", F.lit(n_skewed))
        leaders = skewed_postings.groupBy("signature").agg(
            F.max_by("a", sampling_key).alias("b")
        )
        roots = _merge_components(
            roots, link_to_leaders(join_lookup(skewed_postings, leaders, ["signature"]))
        )
        postings = mixed
        skew_limit = n_skewed * _MAX_MINORITY_RATIO


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("a.key AS a", "b.key AS b")


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    return (
        roots
        if links.isEmpty()
        else connected_components(roots.union(_links_to_edges(links)))
    )


def _with_component_labels(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``label`` that identifies each posting's current connected component."""
    joined = postings.join(roots, F.col("a.rank.key") == F.col("node"), "left")
    return joined.select(
        "signature", "a", F.coalesce("root", "a.rank.key").alias("label")
    )


def _find_mixed_buckets(postings: DataFrame, materialize: Materializer) -> DataFrame:
    """Return postings in buckets with multiple labels. *Minority* postings are those without the ``commonest`` label."""
    label_counts = postings.groupBy("signature", "label").count()
    buckets = label_counts.groupBy("signature").agg(
        F.max(F.struct("count", "label"))["label"].alias("commonest"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
        F.ceil(F.sum("count") / _BLOCK_SETS).cast("int").alias("blocks"),
    )
    return materialize(
        join_lookup(postings, buckets.filter("n_strays > 0"), ["signature"])
    )


def _unconnected_pairs(mixed: DataFrame, percent: int) -> DataFrame:
    """Generate the candidate pairs in each bucket that have different labels and pass all filters.

    Sets with a bucket's most common label are never compared with each other, and the filters run as part of the join.
    """
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    minority_postings = mixed.filter("label != commonest").select(
        "signature", all_blocks.alias("block"), "a", "label"
    )
    block_id = F.pmod(F.hash("a.rank"), "blocks")
    salted_postings = mixed.withColumn("block", block_id).selectExpr(
        "signature",
        "block",
        "a AS b",
        "label AS other",
        "label = commonest AS is_settled",
    )
    passes_overlap_bound = _meets_jaccard_threshold(
        F.least("a.reach", "b.reach"), F.expr("a.size + b.size"), percent
    )
    pairs = minority_postings.join(salted_postings, ["signature", "block"])
    return pairs.filter(
        passes_overlap_bound
        & F.expr("is_settled or label < other")
        & _passes_bitmap_filter(percent)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return ranks ``a`` and ``b``, ``n_common`` and ``both_sizes`` for pairs whose exact similarity meets the threshold."""
    distinct_pairs = materialize(
        pairs.select(F.col("a.rank").alias("a"), F.col("b.rank").alias("b")).distinct()
    )
    shingles_by_rank = sets.select(F.struct("typicality", "key"), "size", "shared")
    lookups = [
        (shingles_by_rank.toDF(side, f"size_{side}", f"shared_{side}"), [side])
        for side in "ab"
    ]
    # Wrapping the expression in a generator blocks filter pushdown, which would compute the intersection twice.
    n_common = F.explode(
        F.array(F.size(F.array_intersect("shared_a", "shared_b")).cast("long"))
    ).alias("n_common")
    size_sum = F.expr("size_a + size_b AS both_sizes")
    overlaps = join_lookups(distinct_pairs, lookups, "inner").select(
        "a", "b", n_common, size_sum
    )
    return materialize(
        overlaps.filter(
            _meets_jaccard_threshold(F.col("n_common"), F.col("both_sizes"), percent)
        )
    )


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return overlap.cast("long") * (100 + percent) >= size_sum * percent


def _passes_bitmap_filter(percent: int) -> Column:
    """Check the sketch overlap bound: each differing bit implies a shingle in only one set (Sandes et al., 2020)."""
    hamming_sql = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    return _meets_jaccard_threshold(
        F.expr(f"(a.n_shared + b.n_shared - ({hamming_sql})) div 2"),
        F.expr("a.size + b.size"),
        percent,
    )
