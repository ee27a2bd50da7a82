"""Native column expressions for finding and replacing text spans. Offsets are in code points, with exclusive ends."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not recompute it per mapped array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate, such as a sum or maximum, by doubling: O(n log n), versus O(n^2) for appending."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has a ``start``, ``end`` and ``value``, plus the text ``before`` and ``after`` it, up to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Spans must be sorted by ``start``.

    A span that overlaps an earlier one is merged into it. The text is sliced as fixed-width UTF-32 to avoid
    scanning from the start for each offset.
    """

    def rewrite(spans: Column, utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_units = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), code_units), "UTF-32")

        def render_gap_and_replacement(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        trailing_text = slice_text(
            F.element_at(max_ends, -1), (F.length(utf32_text) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_replacement), ""),
            trailing_text,
        )

    def rewrite_if_needed(spans: Column) -> Column:
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            prefix_scan(spans["end"], F.greatest).alias("reached"),
        )
        return F.when(
            F.size(spans) > 0,
            let(inputs, lambda args: rewrite(spans, args.wide, args.reached)),
        ).otherwise(text)

    return let(spans, rewrite_if_needed)
