import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourtide.llm import jaccard, jobs, shingles
from labourtide.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    similarity_join,
)
from labourtide.llm.prefix_signatures import signature_arrays, signatures
from labourtide.llm.storage import scratch_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_documents_df,
    split_words,
)
from tests.support import configured


def shingle_set(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_clusters(texts, width, percent):
    sets = [shingle_set(text, width) for text in texts]
    roots = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        min_size, max_size = sorted((len(sets[i]), len(sets[j])))
        is_candidate = roots[i] != roots[j] and 100 * min_size >= percent * max_size
        if is_candidate and are_similar(sets[i], sets[j], percent):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(map(len, sets), roots))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 1)] = rng.choices(
            ["x", "y", f"new{rng.random()}"], k=rng.randint(0, 1)
        )
    return " ".join(words)


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
def test_similar_sets_share_a_signature_with_valid_overlap_bound(percent):
    rng = random.Random(percent)
    for _ in range(3000):
        universe = [rng.getrandbits(64) for _ in range(rng.choice([2, 5, 12, 40, 150]))]
        arity = dict(
            zip(
                universe,
                sorted(rng.choices([1, 2, 3], [rng.random(), 5, 5], k=len(universe))),
            )
        )
        sets = [
            [token for token in universe if rng.random() < (percent + 100) / 200]
            for _ in range(2)
        ]
        if are_similar(*map(set, sets), percent):
            left, right = (
                signatures(tokens, [arity[token] for token in tokens], 0, percent)
                for tokens in sets
            )
            assert max(
                min(left[key], right[key]) for key in left.keys() & right
            ) >= len(set(sets[0]) & set(sets[1]))


def test_signature_arrays_match_scalar_implementation():
    rng = random.Random(0)
    for size in range(300):
        tokens = [rng.getrandbits(64) for _ in range(size % 60)]
        n_unshared = rng.randint(1, 12)
        arities = sorted(rng.choices([1, 2, 3], [rng.random(), 1, 1], k=len(tokens)))
        actual = signature_arrays(
            np.array(tokens, np.uint64), np.array(arities), n_unshared, 80
        )
        assert list(zip(*actual)) == list(
            signatures(tokens, arities, n_unshared, 80).items()
        )


def test_frequent_tokens_are_indexed_only_in_combinations():
    rng = random.Random(0)
    tokens = [rng.getrandbits(60) for _ in range(5000)]
    assert list(signatures(tokens, [1] * 5000, 0, 80)) == tokens[:1001]
    pair_signatures = signatures(tokens, [2] * 5000, 0, 80)
    assert not pair_signatures.keys() & tokens and len(pair_signatures) < 5000


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(2, 60, class_limits=(2, 8))],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(shingles, "_LANE_SIZE", 5000)
    rng = random.Random(similarity.width)
    texts = [*EDGE_CASE_TEXTS, "ONE", "É", "é", "a b", "b a", "x" * 4999 + "y"]
    texts += [
        random_text(0, 30_000),
        apply_random_edits(rng, random_text(0, 30_000), 99),
    ]
    texts += [
        apply_random_edits(rng, random_text(1, 120), rng.randint(1, 4))
        for _ in range(400)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(100)]
    for seed in range(2, 30):
        texts.append(random_text(seed, rng.randint(20, 200)))
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(0, 4)))
    rng.shuffle(texts)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_by_doc_id(
            cluster_near_duplicates(documents(spark, texts), similarity),
            "n_shingles",
            "component_id",
        )
    assert actual == brute_force_clusters(texts, similarity.width, similarity.percent)


def test_join_pairs_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *(
            apply_random_edits(rng, random_text(1, 100), rng.randint(0, 5))
            for _ in range(80)
        ),
    ]
    for seed in range(2, 12):
        texts.append(random_text(seed, rng.randint(20, 200)))
        texts += [
            apply_random_edits(rng, texts[-1], rng.randint(0, 4)) for _ in range(4)
        ]
    rng.shuffle(texts)
    sets = [shingle_set(text, 3) for text in texts]
    representative_ids = [
        sets.index(doc_set) if doc_set else doc_id
        for doc_id, doc_set in enumerate(sets)
    ]

    result = similarity_join(
        documents(spark, texts), SimilarityConfig(3, 80, class_limits=(2, 20))
    )
    assert sorted(map(tuple, result.pairs.collect())) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(representative_ids)), 2)
        if are_similar(sets[a], sets[b], 80)
    ]
    assert collect_by_doc_id(
        result.members, "n_shingles", "representative_id", "n_links"
    ) == [
        (
            len(doc_set),
            representative_id,
            sum(
                are_similar(doc_set, other, 80)
                for other in sets
                if other is not doc_set
            ),
        )
        for doc_set, representative_id in zip(sets, representative_ids)
    ]


def test_join_counts_duplicate_rows_and_null_ids_as_documents(spark):
    text = random_text(1, 104)
    result = similarity_join(
        make_documents_df(
            spark, [(4, text), (4, text), (None, text + " more"), (9, None)]
        )
    )
    assert [tuple(row) for row in result.pairs.collect()] == [(4, None, 100, 100 / 101)]
    assert collect_by_doc_id(result.members, "representative_id", "n_links") == [
        (4, 2),
        (4, 2),
        (9, 0),
        (None, 2),
    ]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    first = random_text(1, 100)
    second = random_text(2, 100)
    third = random_text(3, 100)
    rows = [
        (5, first),
        (3, first + " more"),
        (None, first),
        *[(3, second)] * 2,
        (None, third),
        (7, None),
        (8, ""),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(1) for name in ("key", "_stays", "row", "a.b")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, first + " more"), (3, second), (7, None), (8, ""), (None, third)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_exact_duplicates_across_partitions_are_not_indexed(spark):
    texts = [random_text(seed, 60) for seed in range(10)]
    docs_df = documents(spark, texts).union(
        make_documents_df(spark, enumerate([*texts, texts[0] + " more"], 10))
    )
    with scratch_tables(spark) as materialize:
        sets_df = jaccard._prepare_corpus(docs_df, SimilarityConfig(), materialize).sets
        assert sorted(row.key.doc_id for row in sets_df.collect()) == [0, 20]


def test_dissimilar_document_in_bucket_does_not_trigger_large_cluster_self_join(
    spark, monkeypatch
):
    def count_exploded_rows(plan):
        n_rows = (
            plan.metrics().apply("numOutputRows").value()
            if plan.nodeName() == "Generate"
            else 0
        )
        return n_rows + sum(
            count_exploded_rows(plan.children().apply(n))
            for n in range(plan.children().size())
        )

    def spy_unconnected_pairs(*args):
        pairs_df = unconnected_pairs(*args)
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            count_df = pairs_df.groupBy().count()
            count_df.collect()
            exploded_counts.append(
                count_exploded_rows(count_df._jdf.queryExecution().executedPlan())
            )
        return pairs_df

    unconnected_pairs = jaccard._unconnected_pairs
    exploded_counts = []
    monkeypatch.setattr(jaccard, "_unconnected_pairs", spy_unconnected_pairs)
    first = random_text(1, 100)
    second = random_text(2, 100)
    footer = random_text(3, 60)
    texts = [f"{text} copy{i}" for text in (first, second) for i in range(300)]
    texts += [
        " ".join(first.split()[:70]),
        f"{second} {footer}",
        *(f"{footer} copy{n}" for n in range(1500)),
    ]
    actual = collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "component_id"
    )
    assert actual == [0] * 300 + [300] * 300 + [600, 601] + [602] * 1500
    assert sum(exploded_counts) < 1000


def test_long_near_duplicates_share_a_single_bucket(spark):
    texts = [
        f"{random_text(seed, 2000)} copy{i}" for seed in range(4) for i in range(3)
    ]
    with scratch_tables(spark) as materialize:
        postings_df = jaccard._postings_with_leaders(
            jaccard._prepare_corpus(
                documents(spark, texts), SimilarityConfig(4, 85), materialize
            ).sets,
            materialize,
        )
        assert sorted(row.a.rank.key.doc_id for row in postings_df.collect()) == list(
            range(12)
        )


def test_disjoint_texts_form_separate_clusters(spark):
    assert collect_by_doc_id(
        cluster_near_duplicates(documents(spark, ["a b", "c d"])), "component_id"
    ) == [0, 1]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert [df.collect() for df in similarity_join(documents(spark, []))] == [[], []]


def test_job_assigns_a_cluster_to_every_document(spark, data_dir, shared_texts):
    actual = collect_by_doc_id(
        jobs.near_duplicate_classes(spark, data_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force_clusters(
        [text for _, text in sorted(shared_texts.items())], 4, 85
    )
