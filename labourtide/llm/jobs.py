"""Jobs that run the operators on a directory of Parquet tables with production settings.

Each job returns a compact report, with digests in place of large outputs, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.llm import (
    bpe,
    jaccard,
    mixing,
    personal_data,
    quality,
    repeats,
    token_counts,
)
from labourtide.llm.batches import to_utf8_bytes
from labourtide.llm.byte_pairs import BytePairVocabulary
from labourtide.llm.crf import LinearChainCRF
from labourtide.llm.identifier_rules import RULES
from labourtide.llm.line_features import TEXT_COUNTS
from labourtide.llm.neighbours import PermutationIndex
from labourtide.llm.vocabularies import (
    read_piece_scores,
    read_merge_ranks,
    tokenizer_file,
)
from labourtide.sources import files
from labourtide.sources.warehouse import Warehouse

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Upweight curated sources and lower-resource languages relative to their share of the corpus.
TRAINING_MIX = mixing.MixtureConfig(
    weights={
        "domain": {"web": 5, "books": 3, "encyclopedia": 2},
        "lang": {"en": 10, "de": 4, "fr": 4, "es": 3},
    },
    domains={
        f"src{number}": "books" if number < 16 else "encyclopedia"
        for number in range(10, 20)
    },
    max_epochs=3,
)


def load_byte_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the byte-level BPE merge ranks used for training from ``tokenizer_dir``, defaulting to ``TOKENIZER_DIR``."""
    return read_merge_ranks(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))


def build_line_model(docs: DataFrame, source: str) -> LinearChainCRF:
    """Train the line model on the ``labels`` table in ``source``, or return the prior model if that table is missing."""
    warehouse = Warehouse(docs.sparkSession, source)
    if not files.exists(warehouse.spark, warehouse.path("labels")):
        return quality.PRIOR_LINE_MODEL
    return quality.train_line_model(docs, warehouse.read("labels"))


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and unigram tokens in each document, for sizing a training run."""
    scores = read_piece_scores(tokenizer_file(PIECE_VOCABULARY, tokenizer_dir))
    counts = token_counts.count_tokens(
        Warehouse(spark, source).read("documents"), scores
    )
    return counts.select("doc_id", "n_words", "n_tokens")


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII counts by kind, a digest of the rule-based spans, and a list of all spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    rule_spans = F.filter(
        "pii_spans", lambda span: span["kind"] != personal_data.DISCOVERED_KIND
    )
    return personal_data.find_personal_data(
        Warehouse(spark, source).read("documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is in duplicate passages of at least 200 bytes, with a digest of the rest."""
    return repeats.remove_repeats(
        Warehouse(spark, source).read("documents"), length=200
    ).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        (F.length(to_utf8_bytes()) - F.length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def training_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample a corpus-sized mixture weighted by ``TRAINING_MIX``, with one row per document occurrence."""
    docs = (
        Warehouse(spark, source)
        .read("documents")
        .withColumn("n_tokens", mixing.word_count().cast("long"))
    )
    return mixing.build_mixture(docs, TRAINING_MIX, F.col("n_tokens")).select(
        "doc_id", "epoch", *mixing.LEVELS, "n_tokens"
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    docs = Warehouse(spark, source).read("documents")
    return jaccard.cluster_near_duplicates(
        docs, jaccard.SimilarityConfig(width=4, percent=85)
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept, using a line model trained on ``labels``."""
    docs = Warehouse(spark, source).read("documents")
    scored_docs = quality.assess_document_quality(docs, build_line_model(docs, source))
    return scored_docs.select(
        "doc_id", *TEXT_COUNTS, "base_failed", "kept", "content_share"
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = BytePairVocabulary(load_byte_ranks(tokenizer_dir))
    docs = Warehouse(spark, source).read("documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary, and_decode=True, packed=True).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours in ``embeddings`` for every hundredth vector, to spot-check the embeddings."""
    vectors = Warehouse(spark, source).read("embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )
