"""Exact substring deduplication: remove long passages that occur more than once in a corpus (Lee et al., 2022).

The suffix index finds sampled suffixes that share their leading bytes, or *head*, with another. Each has a
surrounding text *segment*. In suffix order, adjacent identical segments are full matches. Where segments with the
same head differ, a match may end inside them, so only those are extracted and compared window by window. A hot
head with too many segments for one task, such as the start of a common line, is first subdivided by its context.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.llm.batches import (
    make_batch_udf,
    sizes_to_bounds,
    batch_by_size,
    to_list_array,
    to_utf8_bytes,
)
from labourtide.llm.identity import KEY_TYPE, join_annotations, document_key
from labourtide.llm.storage import Materializer, scratch_tables, store
from labourtide.llm.suffix_index import SuffixIndex, is_run_start
from labourtide.llm.suffix_sampling import is_periodic
from labourtide.operators.joins import join_lookup
from labourtide.session import estimated_bytes
from labourtide.sources.files import scratch_folder

# A head with more distinct segments than this is a hot key, flagged as ``crowded``.
_HOT_HEAD_THRESHOLD = 256
_BUCKET_BYTES = 32 << 20
_KEY_ARROW_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SPAN_SCHEMA = pa.schema(
    {"key": _KEY_ARROW_TYPE, "start": pa.int32(), "end": pa.int32()}
)


def remove_repeats(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Index the documents in ``batches`` parts, then add ``removed_spans`` and ``kept_bytes``.

    A UTF-8 byte is removed if it lies in a window of ``length`` bytes that also occurs elsewhere, in the same text
    or another. Duplicates are detected on the original input, all occurrences are removed, and matches never cross
    text boundaries. ``batches`` limits the shuffle size and does not affect the result.

    Null texts are treated as empty. Each row is a separate document, so duplicate rows match each other, and ids may
    be null or duplicated. Other columns pass through; existing columns with the same names as the outputs are replaced.
    """
    spark = docs.sparkSession
    n_buckets = min(
        estimated_bytes(docs) // _BUCKET_BYTES + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with scratch_tables(spark) as materialize:
        with scratch_folder(spark) as index_dir:
            index = SuffixIndex(spark, index_dir, length, n_buckets)
            for batch in range(batches):
                index.add(
                    docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
                )
            segments = materialize(_mark_adjacent_duplicates(index.matches()))
        return remove_spans(docs, _resolve_spans(segments, docs, length, materialize))


def find_repeated_spans(index: SuffixIndex, docs: DataFrame) -> DataFrame:
    """Materialize and return the ``key`` and ``spans`` of each document that has repeated spans.

    ``docs`` must be the full set of indexed documents. Each span is packed into one integer, with its start byte
    offset in the high 32 bits and its end in the low 32 bits. Spans may overlap.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        return _resolve_spans(
            materialize(_mark_adjacent_duplicates(index.matches())),
            docs,
            index.length,
            materialize,
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the merged spans from ``find_repeated_spans`` as ``removed_spans``, and the remaining text as ``kept_bytes``."""
    result_schema = (
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    )
    udf_input = F.struct(
        to_utf8_bytes().alias("text"),
        F.coalesce("removed_spans", F.array()).alias("spans"),
    )
    result = make_batch_udf(docs.sparkSession, _remove_spans_batch, result_schema)(
        udf_input
    )
    outputs = {name: result[name] for name in ("removed_spans", "kept_bytes")}
    return join_annotations(docs, spans, "removed_spans").withColumns(outputs)


def _remove_spans_batch(rows: pa.StructArray) -> pa.StructArray:
    merged_spans, kept_bytes = [], []
    for text, spans in zip(rows.field("text").to_pylist(), rows.field("spans")):
        starts, ends = np.divmod(np.sort(spans.values.to_numpy()), 1 << 32)
        ends = np.maximum.accumulate(ends)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        endpoints = np.sort(
            np.concatenate([starts[:1], ends[gaps], starts[gaps + 1], ends[-1:]])
        )
        bounds = [0, *endpoints.tolist(), len(text)]
        kept_bytes.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        merged_spans.append(endpoints.reshape(-1, 2))
    flat_spans = pa.StructArray.from_arrays(
        np.vstack(merged_spans).T.astype(np.int32), ["start", "end"]
    )
    fields = [
        to_list_array(flat_spans, sizes_to_bounds(list(map(len, merged_spans)))),
        pa.array(kept_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["removed_spans", "kept_bytes"])


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _mark_adjacent_duplicates(segments: DataFrame) -> DataFrame:
    """Flag fully repeated segments as ``whole``, and one copy of each distinct segment of a head as ``compare``.

    Range partitioning splits up heads of any size, so the first or last head in a batch may continue in another
    batch. These are always flagged as ``crowded``, which avoids the need for a global count.
    """

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_new_head = is_run_start(batch["head"])
            is_new_segment = is_new_head | is_run_start(batch["digest"])
            head_ids = np.cumsum(is_new_head) - 1
            segment_ids = np.cumsum(is_new_segment) - 1
            n_variants = np.bincount(head_ids[is_new_segment])[head_ids]
            is_hot = (
                (n_variants > _HOT_HEAD_THRESHOLD)
                | (head_ids == 0)
                | (head_ids == head_ids[-1])
            )
            periodic = is_periodic(batch["head"])
            is_full_match = periodic | (np.bincount(segment_ids)[segment_ids] > 1)
            needs_comparison = ~periodic & is_new_segment & (is_hot | (n_variants > 1))
            names = [*batch.schema.names, "whole", "compare", "crowded"]
            yield pa.record_batch(
                [*batch.columns, is_full_match, needs_comparison, is_hot], names=names
            ).filter(is_full_match | needs_comparison)

    output_schema = (
        f"{segments.schema.toDDL()}, whole boolean, compare boolean, crowded boolean"
    )
    sorted_segments = segments.repartitionByRange(
        "head", "digest", "key", "start"
    ).sortWithinPartitions("head", "digest")
    return sorted_segments.mapInArrow(mark_batches, output_schema)


def _resolve_spans(
    segments: DataFrame, docs: DataFrame, length: int, materialize: Materializer
) -> DataFrame:
    """Materialize each document's spans: its fully repeated segments, plus the repeated windows in the others."""
    to_compare = F.collect_set(F.struct("head", "digest", "start", "end", "crowded"))
    to_compare = (
        segments.filter("compare").groupBy("key").agg(to_compare.alias("wanted"))
    )
    texts = join_lookup(
        docs.select(document_key().alias("key"), to_utf8_bytes().alias("text")),
        to_compare,
        ["key"],
    )
    segments_with_bytes = F.transform(
        "wanted",
        lambda segment: segment.withField(
            "bytes", F.substring("text", segment.start + 1, segment.end - segment.start)
        ),
    )
    # The anchor is always the head's first occurrence in the segment. Latin-1 maps each byte to one character.
    anchor = F.expr(
        "start + instr(decode(bytes, 'ISO-8859-1'), decode(head, 'ISO-8859-1')) - 1"
    )
    candidates = materialize(
        texts.select("key", F.inline(segments_with_bytes)).withColumn("anchor", anchor)
    )

    full_matches = [segments.filter("whole")]
    non_hot_segments = []
    for width in sorted(
        {max(length // divisor, 1) for divisor in (3, 24, length)}, reverse=True
    ):
        non_hot_segments.append(candidates.filter("not crowded"))
        hot_segments = candidates.filter("crowded").drop("crowded")
        subsegments = hot_segments.mapInArrow(
            partial(_subdivide_segments, length=length, width=width),
            hot_segments.schema,
        )
        # Materialize first, since range partitioning reads its input an extra time to sample it.
        subsegments = materialize(_mark_adjacent_duplicates(materialize(subsegments)))
        full_matches.append(subsegments.filter("whole"))
        candidates = subsegments.filter("compare").select(candidates.columns)

    by_head = reduce(DataFrame.union, [*non_hot_segments, candidates]).select(
        "head", "key", "start", "bytes"
    )
    by_head = by_head.repartition("head").sortWithinPartitions("head")
    window_matches = by_head.mapInArrow(
        partial(_compare_by_head, length=length), f"key {KEY_TYPE}, start int, end int"
    )
    spans = reduce(
        DataFrame.union,
        (df.select(window_matches.columns) for df in (window_matches, *full_matches)),
    )
    return store(
        spans.groupBy("key").agg(
            F.expr("collect_set(shiftleft(bigint(start), 32) + end) AS spans")
        )
    )


def _subdivide_segments(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into runs of ``width`` windows, using a digest of the windows' overlap as each run's head.

    Runs are aligned to the anchor, so identical windows still get the same head. Fewer windows have a longer
    overlap, which fewer distinct segments share. With a single window, all segments of a head are identical.
    """

    def split_segment(segment: dict) -> list[dict]:
        data, subsegments = segment["bytes"], []
        for offset in range(
            -((segment["start"] - segment["anchor"]) % width),
            len(data) - length + 1,
            width,
        ):
            start = segment["start"] + max(offset, 0)
            chunk = data[max(offset, 0) : offset + width - 1 + length]
            head = xxhash.xxh3_128_digest(data[offset + width - 1 : offset + length])
            digest = xxhash.xxh3_64_intdigest(chunk) - (1 << 63)
            subsegments.append(
                dict(
                    segment,
                    head=head,
                    digest=digest,
                    start=start,
                    end=start + len(chunk),
                    bytes=chunk,
                )
            )
        return subsegments

    for batch in batches:
        for output_batch in batch_by_size(
            map(split_segment, batch.to_pylist()), 10_000
        ):
            yield pa.RecordBatch.from_pylist(
                [row for subsegments in output_batch for row in subsegments],
                batch.schema,
            )


def _compare_by_head(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that occur more than once among a head's segments, compared byte for byte."""

    def find_duplicate_spans(segments: list[dict]) -> list[dict]:
        windows = [
            [data[offset : offset + length] for offset in range(len(data) - length + 1)]
            for data in map(get_bytes, segments)
        ]
        counts = Counter(
            window for segment_windows in windows for window in segment_windows
        )
        spans = []
        for segment, segment_windows in zip(segments, windows):
            repeated = (
                (offset, offset + length)
                for offset, window in enumerate(segment_windows, segment["start"])
                if counts[window] > 1
            )
            spans += [
                {"key": segment["key"], "start": start, "end": end}
                for start, end in _merged(repeated)
            ]
        return spans

    get_bytes = itemgetter("bytes")
    by_head = groupby(
        (segment for batch in batches for segment in batch.to_pylist()),
        itemgetter("head"),
    )
    for output_batch in batch_by_size(
        (find_duplicate_spans(list(segments)) for _, segments in by_head), 10_000
    ):
        yield pa.RecordBatch.from_pylist(
            [span for spans in output_batch for span in spans], _SPAN_SCHEMA
        )
