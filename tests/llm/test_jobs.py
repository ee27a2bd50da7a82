"""Test each job on edge-case tables against a plain Python reference. All texts and vectors are synthetic."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labourtide.llm import jobs
from tests.llm.support import EDGE_CASE_TEXTS, random_text, split_words
from tests.llm.test_jaccard import shingle_set
from tests.llm.test_repeats import brute_force_remove_repeats

LONG_TEXTS = [
    "a" * 300_000,
    "1" * 300_000,
    "a b\n" * 75_000,
    " " * 300_000,
    "@" * 300_000,
    random_text(0, 40_000),
]
EMAIL_ADDRESS = "kim@example.org"
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS]),
    *[(50, random_text(1, 80))] * 2,
    (50, f"{random_text(2, 80)} {EMAIL_ADDRESS}"),
    (None, random_text(3, 80)),
    (None, None),
    (-1, random_text(3, 80)),
]
VECTORS = {
    0: [1, 0],
    100: [0, 0],
    200: None,
    -300: [1, 0],
    1: [1, 0],
    2: [4, 4],
    3: [None, 1],
    4: [np.inf, 1],
}
# Column names that the operators use internally.
COLLIDING_COLUMNS = "key row value size count start end kind leaf epoch domain n_words n_tokens kept spans rank score".split()


def write_table(path, columns):
    n_rows = len(next(iter(columns.values())))
    pq.write_table(
        pa.table(columns | dict.fromkeys(COLLIDING_COLUMNS, ["mine"] * n_rows)), path
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("awkward")
    ids, texts = zip(*ROWS)
    categories = [[None, "", "en"][i % 3] for i in range(len(ROWS))]
    write_table(
        root / "documents.parquet",
        {"doc_id": ids, "text": texts, "lang": categories, "source": categories[::-1]},
    )
    write_table(
        root / "labels.parquet",
        {"doc_id": [None, 0, 50, 50, 8, -1], "quality": [1, 0, 0, 1, 0, None]},
    )
    embeddings = pa.array(VECTORS.values(), pa.list_(pa.float32()))
    write_table(
        root / "embeddings.parquet", {"vec_id": list(VECTORS), "embedding": embeddings}
    )
    return str(root)


def assert_each_row(result_df, columns, expected_fn):
    expected = [(doc_id, *expected_fn(text or "")) for doc_id, text in ROWS]
    assert sorted(
        map(tuple, result_df.select("doc_id", *columns).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_token_counts(spark, folder):
    assert_each_row(
        jobs.document_token_counts(spark, folder),
        ["n_words"],
        lambda text: [len(split_words(text))],
    )


def test_pii_detection(spark, folder):
    def expected_spans(text):
        return [
            (
                f"email:{text.index(EMAIL_ADDRESS)}:{len(text)}"
                if EMAIL_ADDRESS in text
                else ""
            )
        ]

    assert_each_row(jobs.personal_data_report(spark, folder), ["spans"], expected_spans)


def test_repeated_passages(spark, folder):
    texts = [text or "" for _, text in ROWS]
    expected = [
        (len(spans), sha256(deduplicated).hexdigest())
        for spans, deduplicated in brute_force_remove_repeats(texts, 200)
    ]
    assert_each_row(
        jobs.repeated_passage_report(spark, folder),
        ["n_spans", "kept_sha256"],
        dict(zip(texts, expected)).get,
    )


def test_training_mixture(spark, folder):
    samples = jobs.training_mixture(spark, folder).collect()
    token_counts = [(doc_id, len(split_words(text))) for doc_id, text in ROWS]
    assert {(sample.doc_id, sample.n_tokens) for sample in samples} <= set(token_counts)
    assert sum(sample.n_tokens for sample in samples) >= sum(
        n_tokens for _, n_tokens in token_counts
    )


def test_near_duplicates(spark, folder):
    clusters_df = jobs.near_duplicate_classes(spark, folder)
    assert_each_row(
        clusters_df, ["n_shingles"], lambda text: [len(shingle_set(text, 4))]
    )
    duplicates = {
        row.doc_id: row.component_id
        for row in clusters_df.collect()
        if row.doc_id != row.component_id
    }
    assert duplicates == {4: 3, None: -1}


def test_quality_filter(spark, folder):
    def expected_metrics(text):
        return (
            len(split_words(text)),
            len("".join(split_words(text))),
            len(set(split_words(text))) > 10,
        )

    assert_each_row(
        jobs.quality_verdicts(spark, folder),
        ["n_words", "word_chars", "kept"],
        expected_metrics,
    )


def test_token_round_trip(spark, folder, library_encoder):
    def expected_digests(text):
        ids = np.array(library_encoder.encode_ordinary(text), "<u4")
        return sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    assert_each_row(
        jobs.token_round_trip(spark, folder),
        ["ids_sha256", "decoded_sha256"],
        expected_digests,
    )


def test_nearest_neighbours(spark, folder):
    actual = sorted(map(tuple, jobs.nearest_neighbours(spark, folder).collect()))
    assert actual == [
        (-300, 1, 0, 0),
        (-300, 2, 1, 0),
        (-300, 3, 2, 5),
        (0, 1, -300, 0),
        (0, 2, 1, 0),
        (0, 3, 2, 5),
    ]
