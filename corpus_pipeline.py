"""Training corpus pipeline: quality filtering, near-deduplication, PII redaction, source mixing and tokenization.

Every stage takes the session, the previous stage's output and the table directory. All but the last return
the columns of ``documents``. The first stage drops null and empty texts and the second drops duplicate rows, but
each stage also handles such input when run on its own, as documented by its operator.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.llm import bpe, jaccard, mixing, personal_data, quality
from labourtide.llm.batches import to_utf8_bytes
from labourtide.llm.byte_pairs import BytePairVocabulary
from labourtide.llm.jobs import TRAINING_MIX, load_byte_ranks, build_line_model
from labourtide.llm.storage import scratch_tables, store
from labourtide.sources.warehouse import Warehouse

# Sample most of the corpus for a single epoch, so that mixing does not reintroduce duplicates.
SINGLE_PASS_MIX = replace(TRAINING_MIX, corpus_share=0.8, max_epochs=1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. The line model is trained on ``labels``."""
    return (
        quality.assess_document_quality(
            _pack_row(docs, "text"), build_line_model(docs, sf_dir)
        )
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the redacted texts."""
    pii_df = personal_data.find_personal_data(_pack_row(docs, "doc_id", "text"))
    redacted_df = pii_df.select("row", personal_data.redacted_text().alias("text"))
    return redacted_df.select(_row_with_updated_text(docs).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights as closely as possible."""
    return mixing.build_mixture(
        _pack_row(docs, "doc_id", "text", "lang", "source"), SINGLE_PASS_MIX
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and ``n_tokens``, and whether the ids decode to the original text."""
    text_df = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode(
        text_df, BytePairVocabulary(load_byte_ranks()), and_decode=True
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == to_utf8_bytes()).alias("round_trip"),
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = Warehouse(spark, sf_dir).read("documents")
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def _pack_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns plus the full record as a ``row`` struct its outputs can't overwrite."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


def _row_with_updated_text(docs: DataFrame) -> Column:
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" not in docs.columns:
        return row
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return row.withField("n_chars", n_chars)
