"""Format conversations as training sequences, with a loss mask over the assistant's messages.

Each turn is rendered as ``<turn>role<says>text</turn>`` followed by a newline. The three markers are special tokens,
so no token crosses a message boundary. Roles and texts are escaped to prevent turn injection: backslashes are
doubled, and a backslash is inserted after the ``<`` of any literal marker.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labourtide.llm.batches import (
    make_batch_udf,
    sizes_to_bounds,
    batch_by_size,
    flatten_text_bytes,
    to_list_array,
    text_or_empty,
)
from labourtide.llm.byte_pairs import BytePairVocabulary, concatenate

OPEN, SAYS, CLOSE = MARKERS = ("<turn>", "<says>", "</turn>")

_MARKER = re.compile(f"({'|'.join(MARKERS)})")
_TURN = re.compile(f"{OPEN}(.*?){SAYS}(.*?){CLOSE}\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_SEQUENCE_SCHEMA = (
    "text string, token_ids array<int>, token_ends array<int>, loss_mask array<boolean>"
)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_LAST_PART = 2**63 - 1


def escape(text: str) -> str:
    """Escape backslashes and markers so that the result contains no marker."""
    return _MARKER.sub(lambda match: "<\\" + match[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(
    turns: DataFrame,
    ranks: Mapping[bytes, int],
    trained: Collection[str] = ("assistant",),
    part_turns: int = 4096,
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` by conversation and tokenize each as one sequence.

    Each output row has the formatted ``text``, its ``token_ids``, their end byte offsets in ``token_ends``, and a
    ``loss_mask`` that is true for the message tokens of ``trained`` roles. To bound task memory, conversations are
    split at turn numbers that are multiples of ``part_turns``, with one row per ``part``. Concatenating the parts
    gives the text, ids and mask of the full conversation. ``is_whole`` is true when part 0 is the conversation's
    only part.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as duplicate turns. Null
    roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    turn_number = F.col("turn").cast("long")
    message_cols = (
        F.make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    turn = F.struct(turn_number.isNull(), turn_number, *message_cols)
    part = F.coalesce(F.floor(turn_number / part_turns), F.lit(_LAST_PART))
    turns_with_part = turns.select("conv_id", part.alias("part"), turn.alias("turn"))
    # A sentinel row with a null turn in part 0 signals that other parts exist. These rows are counted before the shuffle.
    sentinel_rows = turns_with_part.where("part != 0").select(
        "conv_id", F.lit(0).alias("part")
    )
    grouped = turns_with_part.unionByName(
        sentinel_rows, allowMissingColumns=True
    ).groupBy("conv_id", "part")
    is_whole = F.expr("part = 0 and count(turn) = count(*)").alias("is_whole")
    parts = grouped.agg(
        is_whole, F.sort_array(F.collect_list("turn")).alias("turns")
    ).where("size(turns) > 0")

    format_batch = partial(
        _format_batch, BytePairVocabulary(ranks, specials=MARKERS), frozenset(trained)
    )
    messages = F.struct(
        F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")
    )
    sequence = make_batch_udf(turns.sparkSession, format_batch, _SEQUENCE_SCHEMA)(
        messages
    )
    return parts.withColumn("sequence", sequence).select(
        "conv_id", "part", "is_whole", "sequence.*"
    )


def audit_conversations(formatted: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Audit ``format_conversations`` output using only its token ids and masks, returning one row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask. Rows marked ``is_whole`` are hashed before the shuffle. Token
    ids are shuffled only for the remaining conversations, whose parts are then streamed.
    """
    tokens = BytePairVocabulary(ranks, specials=MARKERS).tokens
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_sequences(sequences: pa.StructArray) -> pa.Array:
        return pa.array(
            [
                _compute_digests([texts])
                for texts in _decode_sequences(sequences, tokens)
            ],
            pa.struct(list(row_type)[1:]),
        )

    def iter_audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = chain.from_iterable(
            zip(
                batch["conv_id"].to_pylist(),
                batch["digests"].to_pylist(),
                _decode_sequences(batch["sequence"], tokens),
            )
            for batch in batches
        )
        for (conv_id, precomputed), group in groupby(parts, itemgetter(0, 1)):
            yield conv_id, *(
                precomputed.values()
                if precomputed
                else _compute_digests(map(itemgetter(2), group))
            )

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(iter_audit_rows(batches), 30_000):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    is_whole = F.col("is_whole")
    digests = F.when(
        is_whole,
        make_batch_udf(formatted.sparkSession, digest_sequences, _DIGEST_SCHEMA)(
            _sequence_or_empty(is_whole)
        ),
    )
    parts = formatted.select(
        "conv_id",
        "part",
        digests.alias("digests"),
        _sequence_or_empty(~is_whole).alias("sequence"),
    )
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, schema)
    )


def _format_batch(
    vocabulary: BytePairVocabulary,
    trained: Collection[str],
    conversations: pa.StructArray,
) -> pa.StructArray:
    """Render and tokenize conversations. Byte offsets span the whole batch, so one search locates all loss spans."""
    texts, loss_boundaries, byte_offset = [], [], 0
    for conversation in conversations.to_pylist():
        rendered = []
        for role, text in zip(conversation["roles"], conversation["texts"]):
            segments = [f"{OPEN}{escape(role)}{SAYS}", escape(text), f"{CLOSE}\n"]
            prefix_len, body_len, suffix_len = (
                len(segment.encode()) for segment in segments
            )
            if role in trained:
                loss_boundaries += [
                    byte_offset + prefix_len,
                    byte_offset + prefix_len + body_len,
                ]
            rendered += segments
            byte_offset += prefix_len + body_len + suffix_len
        texts.append("".join(rendered))

    token_ids = vocabulary.encode(_pre_tokenize(text, vocabulary) for text in texts)
    bounds = token_ids.offsets.to_numpy()
    offsets = flatten_text_bytes(vocabulary.tokens.take(token_ids.values))[1]
    # Span starts and ends alternate, so a token is inside a span if an odd number of boundaries precede it.
    boundary_indices = np.searchsorted(offsets, loss_boundaries)
    mask = (
        np.cumsum(np.bincount(boundary_indices, minlength=len(offsets)))[:-1] % 2 == 1
    )
    token_ends = (
        offsets[1:] - np.repeat(offsets[bounds[:-1]], np.diff(bounds))
    ).astype(np.int32)
    fields = [
        pa.array(texts),
        token_ids,
        to_list_array(token_ends, bounds),
        to_list_array(mask, bounds),
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "token_ids", "token_ends", "loss_mask"]
    )


def _pre_tokenize(text: str, vocabulary: BytePairVocabulary) -> list[str]:
    split = vocabulary.pattern.findall
    return [
        piece
        for segment in _MARKER.split(text)
        for piece in ([segment] if segment in MARKERS else split(segment))
    ]


def _sequence_or_empty(condition: Column) -> Column:
    """Return a struct of the token ids and loss mask where ``condition`` is true, and of empty arrays otherwise."""
    names = ("token_ids", "loss_mask")
    return F.struct(
        *(
            F.when(condition, F.col(name)).otherwise(F.array()).alias(name)
            for name in names
        )
    )


def _decode_sequences(
    sequences: pa.StructArray, tokens: pa.Array
) -> Iterator[tuple[str, str]]:
    """Decode each sequence into its full text and the text selected by its loss mask."""
    token_ids = sequences.field("token_ids")
    mask = sequences.field("loss_mask").values.to_numpy(zero_copy_only=False)
    loss_ids = to_list_array(
        pc.filter(token_ids.values, mask),
        sizes_to_bounds(mask)[token_ids.offsets.to_numpy()],
    )
    return zip(
        *(
            concatenate(ids, tokens).cast(pa.string()).to_pylist()
            for ids in (token_ids, loss_ids)
        )
    )


def _compute_digests(
    parts: Iterable[tuple[str, str]],
) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for full_text, escaped_loss_text in parts:
        turns, loss_text = parse_conversation(full_text), unescape(escaped_loss_text)
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(full_text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
