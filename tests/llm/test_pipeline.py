"""Tests for the corpus pipeline. All documents and personal data are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from labourtide.session import create_small_dataframe
from tests.llm.support import random_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def tables(spark, input_dir, texts):
    rows = [
        (doc_id, text, "en", "src0", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    create_small_dataframe(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, library_encoder):
    clean = [
        f"{random_text(seed, 100)} Mail kim{seed}@example.org" for seed in range(20)
    ]
    duplicates = [clean[0], clean[1].replace("Mail", "Post")]
    low_quality = [
        None,
        "",
        "buy now " * 50,
        " | ".join(random_text(99, 60).upper().split()),
    ]
    result = corpus_pipeline.run(
        spark, tables(spark, tmp_path, clean + duplicates + low_quality)
    ).collect()
    # The 20 clean documents have equal length, so an 80% token budget selects 16 of them.
    assert len({row.doc_id for row in result}) == len(result) == 16
    for row in result:
        assert row.token_ids == library_encoder.encode_ordinary(
            f"{random_text(row.doc_id, 100)} Mail [EMAIL]"
        )
        assert row.doc_id < 20 and row.round_trip and row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stage_preserves_columns_for_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        *[(1, f"{random_text(1, 40)} 1.2.3.4", None, None, 5)] * 2,
        (None, None, "en", "s", None),
        (2, "", "en", "s", 0),
    ]
    colliding_columns = [
        "row",
        "kept",
        "n_words",
        "pii_spans",
        "epoch",
        "domain",
        "key",
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    assert result_df.dtypes == docs_df.dtypes
    result_rows = result_df.collect()
    assert {row[5:] for row in result_rows} == {("mine",) * len(colliding_columns)}
    if name == "personal_data":
        redacted = f"{random_text(1, 40)} [IP]"
        assert {(row.text, row.n_chars) for row in result_rows} == {
            (redacted, len(redacted)),
            (None, None),
            ("", 0),
        }


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).collect() == []
