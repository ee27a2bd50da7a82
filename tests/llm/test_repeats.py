import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labourtide.llm import jobs, repeats, suffix_index
from labourtide.llm.suffix_index import IndexLevel, SuffixIndex
from labourtide.llm.suffix_sampling import sample_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_documents_df,
)
from tests.support import Stopped, executed_plan, disable_partition_coalescing, stopping


def brute_force_remove_repeats(texts, length):
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[offset : offset + length])
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        keep_mask = bytearray(b"\x01" * len(data))
        for offset in range(len(data) - length + 1):
            if window_counts[hash(data[offset : offset + length])] > 1:
                keep_mask[offset : offset + length] = bytes(length)
        results.append(
            (
                [match.span() for match in re.finditer(b"\x00+", keep_mask)],
                bytes(compress(data, keep_mask)),
            )
        )
    return results


def collect_removals(df):
    return [
        (list(map(tuple, spans)), kept_bytes)
        for spans, kept_bytes in collect_by_doc_id(df, "removed_spans", "kept_bytes")
    ]


@pytest.mark.parametrize("length, batches", [(200, 4), (12, 1)])
def test_removes_exactly_the_repeated_windows(spark, length, batches):
    rng = random.Random(length)
    source = random_text(0, 30_000)
    digits = "".join(rng.choices("0123456789", k=3 * length))
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        "ab" * length,
        "q" * length,
        "r" * (length + 1),
        f"{random_text(1, 60)} | {random_text(1, 60)}",
    ]
    texts += [
        f"{delimiter}{digits[:length]}{delimiter}{digits[length : 2 * length - 1]}{delimiter}"
        for delimiter in "AB"
    ]
    texts += [digits[2 * length : -5], digits[-5:], digits[2 * length :]]
    texts += [
        f"{seed} {source[500:800]} {random_text(seed, 20)}" for seed in range(2, 400)
    ]
    for seed in range(400, 500):
        start = rng.randrange(len(source))
        texts.append(
            random_text(seed, 30)
            + source[start : start + rng.randint(length // 2, 2 * length)]
            + random_text(-seed, 9)
        )
    with disable_partition_coalescing(spark):
        actual = collect_removals(
            repeats.remove_repeats(documents(spark, texts), length, batches)
        )
    assert actual == brute_force_remove_repeats(texts, length)


def test_removes_periodic_passages_within_and_across_documents(spark):
    rng, texts = random.Random(0), ["-" * 200_000]
    for seed in range(150):
        unit = "".join(rng.choices("abc é", k=rng.choice([1, 2, 3, 7, 40, 160, 250])))
        periodic_text = unit * (1000 // len(unit))
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(unit))
            texts.append(
                random_text(rng.random(), 5)
                + periodic_text[start : start + rng.randint(170, 500)]
                + random_text(seed, 5)
            )
    with disable_partition_coalescing(spark):
        actual = collect_removals(
            repeats.remove_repeats(documents(spark, texts), batches=3)
        )
    assert actual == brute_force_remove_repeats(texts, 200)


@pytest.mark.parametrize("unit", [b" ", b"ab", b"buy now "])
def test_periodic_text_produces_few_index_entries(unit):
    assert (
        sum(map(len, sample_suffixes(pa.array([0]), pa.array([unit * 250_000]), 200)))
        < 200
    )


def test_index_updates_incrementally_and_merges_equal_size_levels(spark, tmp_path):
    texts = [
        f"{random_text(seed, 40)} {random_text(100 + seed % 7, 60)} {random_text(200 + seed // 2, 50)}"
        for seed in range(15)
    ]
    docs_df = documents(spark, texts)
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), buckets=3)
        batch_df = docs_df.filter(f"doc_id div 3 = {batch}")
        if batch == 1:
            with stopping(SuffixIndex, "_write"), pytest.raises(Stopped):
                index.add(batch_df)
        index.add(batch_df)

    assert index.levels() == [IndexLevel(first=0, size=4), IndexLevel(first=4, size=1)]
    assert index.matches().count() == index.matches().distinct().count()
    assert collect_removals(
        repeats.remove_spans(docs_df, repeats.find_repeated_spans(index, docs_df))
    ) == brute_force_remove_repeats(texts, 200)
    older_df, newer_df = map(index._array, index.levels())
    plan = executed_plan(suffix_index._merge_scan(newer_df, [older_df]))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="was made with"):
        SuffixIndex(spark, str(tmp_path), length=100)


def test_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, random_text(1, 80)),
        (1, random_text(1, 80)),
        (2, random_text(2, 80)),
        (3, random_text(3, 80)),
        (None, random_text(3, 80) + " end"),
    ]
    rows.insert(0, (0, "only here " + "=" * 201))
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["key", "removed_spans", "_document"], F.lit(7))
    )
    cleaned_df = repeats.remove_repeats(docs_df, batches=1)
    assert collect_removals(cleaned_df) == brute_force_remove_repeats(
        [text for _, text in rows], 200
    )
    assert collect_by_doc_id(cleaned_df, "key", "_document") == [(7, 7)] * 6


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, []), batches=2).collect() == []


def test_job_reports_every_document(spark, data_dir, shared_texts):
    texts = [text for _, text in sorted(shared_texts.items())]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 200)
        )
    ]
    report_df = jobs.repeated_passage_report(spark, data_dir)
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
