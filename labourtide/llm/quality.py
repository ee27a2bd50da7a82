"""Document quality assessment based on the share of non-boilerplate content.

A conditional random field (CRF) labels each line as content or boilerplate, using the line's features and its
neighbours' labels. A document is kept if it passes two base rules and meets a minimum content share.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.llm.batches import (
    make_batch_udf,
    sizes_to_bounds,
    to_list_array,
    sum_segments,
    split_text_blocks,
    text_or_empty,
    to_utf8_bytes,
)
from labourtide.llm.crf import LinearChainCRF, fit_crf, viterbi
from labourtide.llm.line_features import (
    PRIOR_WEIGHTS,
    TEXT_COUNTS,
    extract_line_features,
)

PRIOR_LINE_MODEL = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Document-level labels are weak supervision for individual lines, so training is regularized towards the prior.
_PRIOR_STDDEV = 0.3
_RUNS_PER_SEQUENCE = 4
_LINE_LABELS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in (*TEXT_COUNTS, "content_chars"))
    + ", boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def assess_document_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and filter flags for each document's full ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in a 5-gram that occurs more than once in the text, compared by 64-bit hash.
    - ``boilerplate_lines``: zero-based indices of the lines that Viterbi decoding labels as boilerplate.
    - ``content_share``: the fraction of ``word_chars`` in content lines.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the text passes the base rules and meets the minimum content share.

    Null and empty texts have metrics of 0 and are not kept. Rows are assessed independently, including duplicates.
    Other columns pass through; existing columns with the same names as the outputs are replaced.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_label_lines(texts[block], model) for block in split_text_blocks(texts)]
        )

    metrics = make_batch_udf(docs.sparkSession, label_batch, _LINE_LABELS_SCHEMA)(
        to_utf8_bytes()
    )
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    content_share = metrics["content_chars"] / F.greatest(
        metrics["word_chars"], F.lit(1)
    )
    quality_columns = {
        "content_share": content_share,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
    }
    return docs.withColumns(
        {name: metrics[name] for name in (*TEXT_COUNTS, "boilerplate_lines")}
        | quality_columns
    )


def content_text() -> Column:
    """Return the text without the boilerplate lines identified by ``assess_document_quality``."""
    lines = F.filter(
        F.split(text_or_empty(), "\n"),
        lambda _, i: ~F.array_contains("boilerplate_lines", i),
    )
    return F.array_join(lines, "\n")


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2000, max_lines: int = 6
) -> LinearChainCRF:
    """Fit the line model to documents whose ``quality`` in ``labels`` is 1 (content) or 0 (boilerplate).

    Document-level labels have no transitions between lines, so runs of lines from different documents are
    concatenated into sequences that do. The sample is limited to ``max_documents`` labelled ids, selected by hash,
    and at most ``max_lines`` consecutive lines from each. Null and conflicting labels are ignored. Returns
    ``PRIOR_LINE_MODEL`` if there are no labelled documents.
    """
    labels_by_doc = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(
        F.min("quality").alias("quality"), F.max("quality").alias("best")
    ).filter("quality = best")
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )

    def extract_line_runs(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        runs = [
            _take_middle_rows(lines.features[start:end], max_lines).ravel()
            for start, end in pairwise(lines.bounds)
        ]
        return pa.array(runs, pa.list_(pa.float64()))

    run = make_batch_udf(docs.sparkSession, extract_line_runs, "array<double>")(
        to_utf8_bytes()
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.select(
        F.xxhash64("doc_id").alias("place"), run.alias("run"), "quality"
    )
    rows = [
        row
        for row in sample.orderBy("place", "run").limit(max_documents).collect()
        if row.run
    ]
    runs = [np.reshape(row.run, (-1, len(PRIOR_WEIGHTS))) for row in rows]
    line_labels = [np.full(len(lines), row.quality) for lines, row in zip(runs, rows)]
    chunks = [
        slice(start, start + _RUNS_PER_SEQUENCE)
        for start in range(0, len(rows), _RUNS_PER_SEQUENCE)
    ]
    sequences = [
        (np.concatenate(runs[chunk]), np.concatenate(line_labels[chunk]))
        for chunk in chunks
    ]
    return fit_crf(sequences, PRIOR_LINE_MODEL, _PRIOR_STDDEV)


def _take_middle_rows(rows: np.ndarray, count: int) -> np.ndarray:
    start = max(len(rows) - count, 0) // 2
    return rows[start : start + count]


def _label_lines(texts: pa.Array, model: LinearChainCRF) -> pa.StructArray:
    lines = extract_line_features(texts)
    is_content = viterbi(model, lines.features, lines.bounds)
    boilerplate = to_list_array(
        lines.numbers[~is_content].astype(np.int32),
        sizes_to_bounds(sum_segments(~is_content, lines.bounds)),
    )
    fields = [
        *lines.text_counts.values(),
        sum_segments(lines.chars * is_content, lines.bounds),
        boilerplate,
    ]
    return pa.StructArray.from_arrays(
        fields, [*TEXT_COUNTS, "content_chars", "boilerplate_lines"]
    )
