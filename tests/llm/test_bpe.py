import random
import struct
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labourtide.llm import bpe, jobs
from labourtide.llm.batches import flatten_text_bytes
from labourtide.llm.byte_pairs import SPLIT_PATTERN, BytePairVocabulary
from labourtide.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_documents_df,
)
from tests.support import executed_plan

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "re",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "!",
    "12",
    "é",
    "梦",
    "🙂",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return BytePairVocabulary(ranks)


def test_bpe_merges_match_tiktoken(vocabulary, library_encoder):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, "a", "aa", "ing"], k=size % 40))
        for size in range(3000)
    ]
    texts += ["".join(rng.choices("aeinst", k=size)) for size in range(200)] + [
        "=" * size for size in range(200)
    ]
    actual = vocabulary.encode(map(vocabulary.pattern.findall, texts))
    assert actual.to_pylist() == list(map(library_encoder.encode_ordinary, texts))


@pytest.mark.parametrize("chunk_chars, overlap", [(8, 6), (40, 24), (32_768, 256)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, vocabulary, library_encoder, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        random_text(1, 12_000),
        f"{random_text(2, 30)}{' ' * 300}{random_text(3, 30)}",
        "z" * 70_000,
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size)) for size in range(150)]
    encoded_df = bpe.encode(
        documents(spark, texts), vocabulary, chunk_chars, overlap, and_decode=True
    )
    expected = [
        (library_encoder.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert collect_by_doc_id(encoded_df, "token_ids", "decoded") == expected


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}+"])
def test_batch_split_matches_per_text_regex_split(ranks, pattern):
    rng = random.Random(0)
    vocabulary = BytePairVocabulary(ranks, pattern)
    fragments = [*EDGE_CASE_FRAGMENTS, *"'''strevmldS\t\u2028\u3000\u0301½\x00"]
    texts = ["".join(rng.choices(fragments, k=size % 12)) for size in range(30_000)]
    texts.append(
        "a".join(
            chr(code_point)
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    byte_lengths = (
        len(piece.encode())
        for text in texts
        for piece in vocabulary.pattern.findall(text)
    )
    assert vocabulary.split(*flatten_text_bytes(pa.array(texts))).tolist() == [
        0,
        *accumulate(byte_lengths),
    ]
    assert vocabulary.split(*flatten_text_bytes(pa.array(["", ""]))).tolist() == [0]


def test_packed_ids_are_little_endian_uint32(spark, vocabulary, library_encoder):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200)]
    encoded_df = bpe.encode(
        documents(spark, texts), vocabulary, chunk_chars=64, overlap=32, packed=True
    )
    expected = [library_encoder.encode_ordinary(text or "") for text in texts]
    assert collect_by_doc_id(encoded_df, "token_ids") == [
        struct.pack(f"<{len(ids)}I", *ids) for ids in expected
    ]


def test_short_text_plan_has_one_python_udf_and_no_shuffle(spark, tmp_path):
    documents(spark, [random_text(1, 20)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    short_text_plan, _, _ = executed_plan(
        jobs.token_round_trip(spark, str(tmp_path))
    ).partition("FileScan")
    assert (
        short_text_plan.count("ArrowEvalPython") == 1
        and "Exchange" not in short_text_plan
    )


def test_encodes_batch_of_empty_texts(vocabulary):
    assert vocabulary.encode([[], []]).to_pylist() == [[], []]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, vocabulary, library_encoder
):
    rows = [
        (1, random_text(1, 40)),
        (1, random_text(1, 40)),
        (None, random_text(2, 40)),
    ]
    colliding_columns = {
        name: F.lit("mine") for name in ("token_ids", "_row", "row", "chunk", "_ids")
    }
    encoded_df = bpe.encode(
        make_documents_df(spark, rows).withColumns(colliding_columns),
        vocabulary,
        chunk_chars=64,
        overlap=32,
    )
    expected = [
        (library_encoder.encode_ordinary(text), "mine", "mine") for _, text in rows
    ]
    assert collect_by_doc_id(encoded_df, "token_ids", "_row", "chunk") == expected
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_preserves_raw_bytes_and_nulls(spark, ranks, vocabulary):
    rows = enumerate([[ranks[b"\xc3"]], None, [], [ranks[b"a"], None]])
    decoded_df = bpe.decode(
        create_small_dataframe(spark, rows, "doc_id bigint, token_ids array<int>"),
        vocabulary,
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [b"\xc3", None, b"", None]


def test_round_trip_job_digests_match_reference(
    spark, data_dir, shared_texts, library_encoder
):
    def expected_row(text):
        ids = library_encoder.encode_ordinary(text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_doc_id(
        jobs.token_round_trip(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [expected_row(text) for _, text in sorted(shared_texts.items())]
