"""Byte-level BPE encoding and decoding for texts of any length.

Each text is split into overlapping chunks, which tasks pre-tokenize independently. A chunk may start inside a
pre-token, so its first boundaries can be wrong. However, the split pattern has no lookbehind, so from the first
boundary a chunk shares with the previous chunk, its pre-tokens match those of the full text. Chunks are aligned
at that boundary, and their pre-tokens are then encoded.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourtide.llm.batches import (
    make_batch_udf,
    sizes_to_bounds,
    flatten_text_bytes,
    text_or_empty,
)
from labourtide.llm.byte_pairs import BytePairVocabulary, concatenate
from labourtide.llm.pre_tokens import is_char_start
from labourtide.llm.storage import store
from labourtide.operators.joins import unique_column_name

# A boundary within this many characters of a chunk's end may shift depending on the text that follows.
_LOOKAHEAD = 4
_SPLIT_SCHEMA = "sizes array<int>, head array<int>, tail array<int>"


def encode(
    docs_df: DataFrame,
    vocabulary: BytePairVocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    and_decode: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each full ``text``, matching tiktoken's ``encode_ordinary``.

    The split pattern's matches must cover any input, and it must not use lookbehind. Texts that fit in one chunk
    need no alignment and are encoded without a shuffle. Chunks of longer texts are repartitioned across the
    cluster. If adjacent chunks share no boundary because a pre-token is longer than ``overlap``, the rest of that
    text is pre-tokenized as one segment. Neither ``chunk_chars`` nor ``overlap`` affects the output.

    ``and_decode`` adds the same column as ``decode`` without needing a second Python worker per task. ``packed``
    returns the ids in binary token file format, four little-endian bytes each, which Spark transfers much faster
    than an array.

    Null and empty texts produce no ids, and invalid UTF-8 is read as U+FFFD. Each row is encoded independently,
    including duplicates. An existing ``token_ids`` column is overwritten, and other columns pass through.
    """
    if not _LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(f"overlap must be over {_LOOKAHEAD} and at most chunk_chars")
    spark = docs_df.sparkSession
    text = F.make_valid_utf8(text_or_empty())
    encode_udf = make_batch_udf(
        spark, partial(_encode_segments, vocabulary), "array<int>"
    )
    pre_tokenize_udf = make_batch_udf(
        spark, partial(_split, vocabulary, chunk_chars, overlap), _SPLIT_SCHEMA
    )

    full_text_segment = F.struct(
        text.alias("text"), F.lit(None).cast("array<int>").alias("sizes")
    )
    # Check the byte length first: it is cheap, and short-circuits the character count for most texts.
    is_long = (F.octet_length(text_or_empty()) > chunk_chars) & (
        F.length(text) > chunk_chars
    )
    short_df = docs_df.filter(~is_long)

    row_id_col = unique_column_name("row", docs_df)
    ids_col = unique_column_name("ids", docs_df)
    long_df = store(
        docs_df.filter(is_long).withColumn(row_id_col, F.monotonically_increasing_id())
    )
    chunks = _split_into_chunks(
        long_df.select(F.col(row_id_col).alias("row"), text.alias("text")),
        chunk_chars,
        overlap,
    )
    segments_df = _align_chunk_boundaries(
        _repartition_chunks(chunks).withColumn("split", pre_tokenize_udf("text")),
        chunk_chars,
    )
    encoded_df = _repartition_chunks(segments_df).select(
        "row", "chunk", encode_udf(F.struct("text", "sizes")).alias("ids")
    )
    doc_tokens_df = encoded_df.groupBy(F.col("row").alias(row_id_col)).agg(
        F.flatten(_collect_in_chunk_order("ids")).alias(ids_col)
    )
    long_df = (
        long_df.join(doc_tokens_df, row_id_col)
        .withColumn("token_ids", F.col(ids_col))
        .drop(row_id_col, ids_col)
    )

    if not (and_decode or packed):
        return short_df.withColumn(
            "token_ids", encode_udf(full_text_segment)
        ).unionByName(long_df)
    output_types = {"token_ids": "binary" if packed else "array<int>"} | (
        {"decoded": "binary"} if and_decode else {}
    )
    schema = ", ".join(map(" ".join, output_types.items()))
    build_output = partial(_build_output_batch, vocabulary, and_decode, packed)
    short_output = make_batch_udf(
        spark,
        lambda segments: build_output(_encode_segments(vocabulary, segments)),
        schema,
    )(full_text_segment)
    long_output = make_batch_udf(spark, build_output, schema)("token_ids")
    short_df = short_df.withColumns({name: short_output[name] for name in output_types})
    return short_df.unionByName(
        long_df.withColumns({name: long_output[name] for name in output_types})
    )


def decode(encoded_df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of the tokens in ``token_ids``.

    The output is binary because a token sequence may end mid-character. A null array or null element gives null,
    and an out-of-vocabulary id raises an error. An existing ``decoded`` column is overwritten, and other columns
    pass through.
    """
    decode_udf = make_batch_udf(
        encoded_df.sparkSession,
        partial(concatenate, tokens=vocabulary.tokens),
        "binary",
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Explode texts into chunks of ``chunk_chars`` characters, each extended by ``overlap`` characters of the next."""
    base_chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    next_chunks = F.slice("own", 2, F.size("own"))
    chunks = F.zip_with(
        "own",
        next_chunks,
        lambda chunk, next_chunk: F.concat_ws(
            "", chunk, F.left(next_chunk, F.lit(overlap))
        ),
    )
    return texts_df.select("row", base_chunks.alias("own")).select(
        "row", F.posexplode(chunks).alias("chunk", "text")
    )


def _repartition_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.repartition("row", "chunk")


def _collect_in_chunk_order(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("chunk", column)))[column]


def _split(
    vocabulary: BytePairVocabulary, chunk_chars: int, overlap: int, chunks: pa.Array
) -> pa.Array:
    """Pre-tokenize each chunk, returning the pre-token ``sizes`` and the boundaries within its two overlaps.

    ``head`` holds the leading boundaries. ``tail`` holds the trailing ones, relative to the next chunk's start.
    """

    def build_split_fields(
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.diff(offsets),
            offsets[offsets <= overlap - _LOOKAHEAD],
            offsets[offsets >= chunk_chars] - chunk_chars,
        )

    data, text_offsets = flatten_text_bytes(chunks)
    byte_offsets = vocabulary.split(data, text_offsets)
    char_offsets = sizes_to_bounds(is_char_start(data))[byte_offsets]
    boundary_indices = np.searchsorted(byte_offsets, text_offsets)
    offsets_per_chunk = (
        (char_offsets[first : last + 1] - char_offsets[first]).astype(np.int32)
        for first, last in pairwise(boundary_indices)
    )
    split_type = pa.struct(
        {name: pa.list_(pa.int32()) for name in ("sizes", "head", "tail")}
    )
    return pa.array(map(build_split_fields, offsets_per_chunk), split_type)


def _align_chunk_boundaries(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Trim each chunk's ``text`` and pre-token ``sizes`` to the boundaries it shares with adjacent chunks.

    If a chunk shares no boundary with the next, it is merged with all later chunks of the same text into one
    segment with null ``sizes``.
    """
    chunk_window = Window.partitionBy("row").orderBy("chunk")
    head = F.col("split.head")
    tail = F.col("split.tail")
    sizes = F.col("split.sizes")
    next_head = F.lead(head).over(chunk_window)
    boundaries_df = chunks.withColumns(
        {
            "is_last": next_head.isNull(),
            "seam": F.array_min(F.array_intersect(tail, next_head)),
        }
    )
    is_last = F.col("is_last")
    shared_boundary = F.col("seam")
    start = F.col("start")
    boundaries_df = boundaries_df.withColumns(
        {
            "start": F.lag(shared_boundary, 1, 0).over(chunk_window),
            "fused_into": F.min(
                F.when(shared_boundary.isNull() & ~is_last, F.col("chunk"))
            ).over(chunk_window),
        }
    )

    is_aligned = F.col("fused_into").isNull()
    first_char = F.when(F.col("chunk") > F.col("fused_into"), 0).otherwise(start)
    end_char = F.when(is_aligned & ~is_last, shared_boundary).otherwise(0) + chunk_chars
    first_pre_token = F.array_position(head, start) - 1
    end_pre_token = F.size(sizes) - F.when(is_last, 0).otherwise(
        F.size(tail) - F.array_position(tail, shared_boundary)
    )
    trimmed_df = boundaries_df.select(
        "row",
        "chunk",
        F.coalesce("fused_into", "chunk").alias("segment"),
        F.substring("text", first_char + 1, end_char - first_char).alias("text"),
        F.when(
            is_aligned,
            F.slice(sizes, first_pre_token + 1, end_pre_token - first_pre_token),
        ).alias("sizes"),
    )
    segments_df = trimmed_df.groupBy("row", "segment").agg(
        F.array_join(_collect_in_chunk_order("text"), "").alias("text"),
        F.first("sizes").alias("sizes"),
    )
    return segments_df.withColumnRenamed("segment", "chunk")


def _encode_segments(
    vocabulary: BytePairVocabulary, segments: pa.StructArray
) -> pa.Array:
    """Encode each segment's ``text`` using its pre-token ``sizes``, or pre-tokenize it first if they are null."""
    sizes = segments.field("sizes")
    sort_indices = np.argsort(
        sizes.is_null().to_numpy(zero_copy_only=False), kind="stable"
    )
    data, text_offsets = flatten_text_bytes(segments.field("text").take(sort_indices))
    unsplit_offsets = text_offsets[len(sizes) - sizes.null_count :]
    known_offsets = np.flatnonzero(is_char_start(data[: unsplit_offsets[0]]))[
        sizes_to_bounds(sizes.flatten().to_numpy())[:-1]
    ]
    computed_offsets = unsplit_offsets[0] + vocabulary.split(
        data[unsplit_offsets[0] :], unsplit_offsets - unsplit_offsets[0]
    )
    return vocabulary.encode_bytes(
        data, text_offsets, np.append(known_offsets, computed_offsets)
    ).take(np.argsort(sort_indices))


def _build_output_batch(
    vocabulary: BytePairVocabulary, and_decode: bool, packed: bool, ids: pa.ListArray
) -> pa.StructArray:
    outputs = {"token_ids": _pack_token_ids(ids) if packed else ids}
    if and_decode:
        outputs["decoded"] = concatenate(ids, vocabulary.tokens)
    return pa.StructArray.from_arrays(list(outputs.values()), list(outputs))


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    byte_offsets = 4 * ids.offsets.to_numpy().astype(np.int64)
    values = ids.values.to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())
