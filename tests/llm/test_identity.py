from pyspark.sql import functions as F

from labourtide.llm import identity


def screened_ids(spark, keys_df):
    return (
        {row.id for row in df.collect()}
        for df in identity.split_by_key_filter(spark.range(5000), F.col("id"), keys_df)
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids, rejected_ids = screened_ids(spark, spark.range(0, 5000, 10))
    assert candidate_ids >= set(range(0, 5000, 10))
    assert rejected_ids == set(range(5000)) - candidate_ids
    assert len(candidate_ids) < 500 + 4500 / 16


def test_saturated_key_filter_passes_all_rows(spark, monkeypatch):
    monkeypatch.setattr(identity, "_MAX_FILTER_WORDS", 1)
    candidate_ids, rejected_ids = screened_ids(spark, spark.range(0, 5000, 2))
    assert (candidate_ids, rejected_ids) == (set(range(5000)), set())


def test_empty_key_filter_rejects_all_rows(spark):
    candidate_ids, rejected_ids = screened_ids(spark, spark.range(0))
    assert (candidate_ids, rejected_ids) == (set(), set(range(5000)))
