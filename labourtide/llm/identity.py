"""Document keys and join helpers for tables where ``doc_id`` may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.llm.batches import text_or_empty
from labourtide.operators.joins import join_lookup, unique_column_name

# Replaces a null id and sorts after every real id.
NULL_ID_SENTINEL = 2**63 - 1
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_BITS_PER_KEY = 32
_MAX_FILTER_WORDS = 1 << 21


def document_key() -> Column:
    """Build a composite key from the document id and text hash. Rows share a key only if both match."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left-join the (document key, value) rows of ``annotations`` as ``output_col``. Unmatched documents get null."""
    key_col = unique_column_name("document", docs)
    keyed_docs = docs.drop(output_col).withColumn(key_col, document_key())
    return join_lookup(
        keyed_docs, annotations.toDF(key_col, output_col), [key_col], "left"
    ).drop(key_col)


def join_sparse_annotations(
    docs: DataFrame, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Run ``join_annotations`` for materialized annotations on few documents. Most other documents skip the shuffle."""
    candidates, unmatched = split_by_key_filter(docs, document_key(), annotations)
    return join_annotations(candidates, annotations, output_col).union(
        unmatched.drop(output_col).withColumn(output_col, F.lit(None))
    )


def split_by_key_filter(
    rows: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the first column of ``lookup`` and those whose key is not.

    ``lookup`` should be materialized. A bitmap of its key hashes (at most 16 MB) is broadcast to avoid shuffling
    ``rows``. The false positive rate is about 1 in 32 and rises as the bitmap saturates. There are no false negatives.
    """
    n_words = min(lookup.count() * _BITS_PER_KEY // 64 + 1, _MAX_FILTER_WORDS)
    word_col = unique_column_name("word", rows)
    bits_col = unique_column_name("bits", rows)

    def hash_to_bit(value: Column) -> tuple[Column, Column]:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(value), F.lit(64))
        )
        return F.pmod(F.xxhash64(value), F.lit(n_words)), bit_mask

    word_index, bit_mask = hash_to_bit(lookup[0])
    bitmap = F.broadcast(
        lookup.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    word_index, bit_mask = hash_to_bit(key)
    is_set = (F.col(word_col) == word_index) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )
