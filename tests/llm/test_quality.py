from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourtide.llm import jobs, quality
from labourtide.llm.crf import LinearChainCRF, fit_crf, viterbi
from labourtide.llm.line_features import TEXT_COUNTS
from labourtide.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_documents_df,
    split_words,
)

# Synthetic web page boilerplate.
BOILERPLATE_TEXT = "Home | News | About | Contact\nSIGN UP NOW!! FREE!!\n>> Next <<"


def plain_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return *counts, len(words) < 10 or 100 * n_repeated_words > 20 * len(words)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return quality.train_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force_decoding(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))

    def brute_force_decode(sequence):
        def score(labels):
            return sequence @ crf.weights @ labels + sum(
                crf.transitions[transition] for transition in pairwise(labels)
            )

        return max(product((0, 1), repeat=len(sequence)), key=score)

    bounds = np.array([0, 1, 1, 8, 12])
    expected = [
        label
        for start, end in pairwise(bounds)
        for label in brute_force_decode(features[start:end])
    ]
    assert viterbi(crf, features, bounds).tolist() == expected


def test_crf_training_learns_label_transitions():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((200, 30)) < 0.08, axis=1) % 2
    features = (2 * labels - 1 + rng.normal(0, 1.3, labels.shape))[..., None]
    crf = fit_crf(
        list(zip(features[:100], labels[:100])),
        LinearChainCRF(np.zeros(1), np.zeros((2, 2))),
    )
    test_features = features[100:].reshape(-1, 1)
    test_labels = labels[100:].ravel()
    assert np.mean((test_features[:, 0] > 0) == test_labels) < 0.8
    assert (
        np.mean(viterbi(crf, test_features, np.arange(0, 3001, 30)) == test_labels)
        > 0.87
    )


def test_predictions_match_labels_on_held_out_documents(tables, model):
    docs_df, labels_df = tables
    predictions = (
        quality.assess_document_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in predictions]) > 0.93
    assert all(row.kept for row in predictions if row.quality and not row.base_failed)
    assert any(not row.kept and not row.base_failed for row in predictions)


@pytest.mark.parametrize("trained", [False, True])
def test_flags_boilerplate_lines_and_filters_by_content_share(spark, model, trained):
    article = f"{random_text(1, 60)}\nYes.\n\n{random_text(2, 50)}"
    texts = [
        f"{BOILERPLATE_TEXT}\n{article}\n*** Share | Print ***",
        f"{BOILERPLATE_TEXT}\n{random_text(3, 4)}",
    ]
    assessed_df = quality.assess_document_quality(
        documents(spark, texts), model if trained else quality.PRIOR_LINE_MODEL
    )
    article_row, stub_row = collect_by_doc_id(
        assessed_df.withColumn("rest", quality.content_text()),
        "kept",
        "base_failed",
        "rest",
    )
    assert article_row == (True, False, article)
    assert stub_row[:2] == (False, False)


def test_counts_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e a b c d e f\n \n \nx #\nx #\nx # ",
        "a " * 6,
        random_text(1, 150_000),
        "\n",
        "b c d e",
    ]
    assessed_df = quality.assess_document_quality(documents(spark, texts).coalesce(1))
    assert collect_by_doc_id(assessed_df, *TEXT_COUNTS, "base_failed") == list(
        map(plain_counts, texts)
    )
    assert (
        collect_by_doc_id(
            quality.assess_document_quality(documents(spark, [None, ""])),
            "kept",
            "content_share",
        )
        == [(False, 0)] * 2
    )


def test_duplicate_rows_column_collisions_and_empty_tables(spark):
    docs_df = make_documents_df(
        spark, [(1, random_text(1, 40)), (1, random_text(1, 40)), (None, None)]
    )
    docs_df = docs_df.withColumns({"kept": F.lit("old"), "quality": F.lit("mine")})
    labels_df = create_small_dataframe(
        spark, [(1, 1), (1, 0), (None, 1), (2, None)], "doc_id bigint, quality int"
    )
    assert quality.train_line_model(docs_df, labels_df) is quality.PRIOR_LINE_MODEL
    assert collect_by_doc_id(
        quality.assess_document_quality(docs_df), "kept", "quality"
    ) == [(True, "mine"), (True, "mine"), (False, "mine")]
    assert quality.assess_document_quality(documents(spark, [])).collect() == []


def test_job_computes_metrics_for_every_document(spark, data_dir, shared_texts):
    actual = collect_by_doc_id(
        jobs.quality_verdicts(spark, data_dir), *TEXT_COUNTS, "base_failed"
    )
    assert actual == [plain_counts(text) for _, text in sorted(shared_texts.items())]
