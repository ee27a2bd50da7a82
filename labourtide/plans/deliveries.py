"""Parsing and auditing of delivered files: landed rows, rejected lines and changes between releases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourtide.functions.labels import region_name
from labourtide.functions.numbers import uniform_hash
from labourtide.operators.reshape import union_by_name
from labourtide.plans import staging
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources import archive, delimited
from labourtide.sources.delimited import DUMP_LAYOUT, EXPORT_LAYOUT
from labourtide.sources.schemas import FEEDS, Feed, RawFeeds

FILE_KEY = ["file_id", "feed", "release_date"]
_FIGURE_KEY = ["feed", *staging.PANEL_KEY, "category_label"]
_SERIES_KEY = ["feed", "region", "category_label"]


def union_feeds(feeds: RawFeeds) -> DataFrame:
    """Union the three raw tables into a common schema, filling missing columns with null."""
    combined_df = union_by_name(
        raw_df.withColumn("feed", F.lit(feed.name))
        for feed, raw_df in zip(FEEDS, feeds)
    )
    return _with_category(combined_df).select(
        "feed",
        "unit",
        "year_text",
        "region_label",
        "labour_status",
        "category_label",
        "thousands",
        "note",
    )


def _with_category(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "category_label",
        F.coalesce(*(feed.category for feed in FEEDS if feed.category)),
    )


def parse_landed_rows(
    chunks_df: DataFrame, feed: Feed, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse one feed's export chunks into raw rows, tagged with their source file and release."""
    lines_df = archive.explode_chunk_lines(chunks_df.filter(F.col("feed") == feed.name))
    parsed_df = delimited.parse_lines(
        lines_df.filter(F.col("line_no") > EXPORT_LAYOUT.heading_lines), [feed]
    )
    return parsed_df.filter(EXPORT_LAYOUT.is_data(settings)).select(
        *FILE_KEY, *feed.columns
    )


def landing_totals(files_df: DataFrame, landed_dfs: Sequence[DataFrame]) -> DataFrame:
    """Count files, rows and persons per release and feed, from one row per file and ``parse_landed_rows`` outputs."""
    parsed_dfs = (
        staging.parse_raw_rows(raw_df).withColumn("is_row", F.lit(True))
        for raw_df in landed_dfs
    )
    return (
        union_by_name([files_df.withColumn("is_file", F.lit(True)), *parsed_dfs])
        .groupBy("release_date", "feed")
        .agg(
            F.count("is_file").alias("n_files"),
            F.count("is_row").alias("n_rows"),
            F.try_sum("persons").alias("persons"),
        )
    )


def classify_lines(chunks_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse every line of the export chunks and assign a ``verdict``: heading, blank, landed or rejected."""
    verdict = (
        F.when(F.col("line_no") <= EXPORT_LAYOUT.heading_lines, "heading")
        .when(F.col("line") == "", "blank")
        .when(EXPORT_LAYOUT.is_data(settings), "landed")
        .when(F.col("line").isNotNull(), "rejected")
    )
    return delimited.parse_lines(
        archive.explode_chunk_lines(chunks_df), FEEDS
    ).withColumn("verdict", verdict)


def summarize_lines(lines_df: DataFrame) -> DataFrame:
    """Count classified lines per file and verdict, keeping each rejected line as a row with its number and text.

    The result is small enough to persist, so the audit and the quarantine share a single scan of the files.
    """
    is_rejected = F.col("verdict") == "rejected"
    rejected_cols = [
        F.when(is_rejected, F.col(name)).alias(name) for name in ("line_no", "line")
    ]
    return lines_df.groupBy(*FILE_KEY, "n_deliveries", "verdict", *rejected_cols).agg(
        F.count("verdict").alias("n_lines"),
        F.count_if(F.col("thousands").isNull()).alias("n_null_figures"),
    )


def rejected_lines(summary_df: DataFrame) -> DataFrame:
    """Return the lines dropped during loading, including footer notes, with their file and line number."""
    return summary_df.filter(F.col("verdict") == "rejected").select(
        *FILE_KEY, "line_no", "line"
    )


def file_audit(summary_df: DataFrame) -> DataFrame:
    """Return one row per file with its total line count and counts by verdict."""

    def sum_for_verdict(column: str, verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col(column)).otherwise(0))

    return summary_df.groupBy(*FILE_KEY, "n_deliveries").agg(
        F.sum("n_lines").alias("n_lines"),
        *(
            sum_for_verdict("n_lines", verdict).alias(f"n_{verdict}")
            for verdict in ("blank", "landed", "rejected")
        ),
        sum_for_verdict("n_null_figures", "landed").alias("n_null_figures"),
    )


def header_audit(exports_df: DataFrame, dumps_df: DataFrame) -> DataFrame:
    """Compare each archived file's header with its feed's expected header. Only the headers are shuffled.

    Empty and spreadsheet-generated ``Unnamed:`` fields do not count as column names, but still shift later columns.
    """
    headers_df = union_by_name(
        archive.filter_known_feeds(files_df).select(
            F.lit(origin).alias("origin"),
            F.col(id_col).alias("file_id"),
            "feed",
            delimited.header_fields(F.col("content"), layout).alias("fields"),
        )
        for files_df, origin, id_col, layout in (
            (exports_df, "export", "file_id", EXPORT_LAYOUT),
            (dumps_df, "dump", "dump_id", DUMP_LAYOUT),
        )
    )
    expected = F.coalesce(
        *(F.when(F.col("feed") == feed.name, F.lit(feed.header)) for feed in FEEDS)
    )
    actual = F.filter(
        "fields", lambda field: (field != "") & ~field.startswith("Unnamed:")
    )
    n_present = F.size(F.array_intersect(expected, actual))
    n_in_position = F.size(
        F.filter(expected, lambda name, index: name == F.get("fields", index))
    )
    mismatch_counts = {
        "n_missing": F.size(expected) - n_present,
        "n_moved": n_present - n_in_position,
        "n_extra": F.size(actual) - n_present,
    }
    audit_df = headers_df.distinct().withColumns(
        {"header_names": actual, **mismatch_counts}
    )
    return audit_df.drop("fields").withColumn(
        "passed", F.greatest(*mismatch_counts) == 0
    )


def diff_releases(
    lines_df: DataFrame, releases: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the values added, removed or revised in each of the ordered ``releases`` versus the previous one.

    Names and labels are much larger than the values, so all years of a series are packed into one row and
    only exploded after consecutive releases have been paired.
    """
    landed_df = staging.conform(
        _with_category(lines_df.filter(F.col("verdict") == "landed")), settings
    )
    pairs_df = _pair_with_previous_release(
        _aggregate_series(landed_df.dropna(subset=["region"]), settings), releases
    )
    year = F.col("year")
    old, new = (F.try_element_at(side, year) for side in ("old", "new"))
    in_old, in_new = (
        F.map_contains_key(side, year).eqNullSafe(True) for side in ("old", "new")
    )
    change_kind = (
        F.when(in_new & ~in_old, "added")
        .when(in_old & ~in_new, "removed")
        .when(~old.eqNullSafe(new), "revised")
    )
    change_cols = [
        change_kind.alias("change_kind"),
        old.alias("old_persons"),
        new.alias("new_persons"),
    ]
    return (
        pairs_df.withColumn("year", F.explode(F.lit(settings.years)))
        .select("release_date", *_FIGURE_KEY, *change_cols)
        .dropna(subset=["change_kind"])
    )


def _aggregate_series(landed_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate to one row per release and series, with ``figures`` mapping each reported year to its person count.

    Partial aggregation reduces a skewed series to one row per task before the shuffle.
    """

    def build_map_entry(year: int) -> Column:
        in_year = F.col("year") == year
        return F.when(
            F.bool_or(in_year),
            F.struct(F.lit(year), F.try_sum(F.when(in_year, F.col("persons")))),
        )

    persons_by_year = F.map_from_entries(
        F.array_compact(F.array(*map(build_map_entry, settings.years)))
    )
    return landed_df.groupBy("release_date", *_SERIES_KEY).agg(
        persons_by_year.alias("figures")
    )


def _pair_with_previous_release(
    series_df: DataFrame, releases: Sequence[date]
) -> DataFrame:
    """Pair a series' ``new`` values with the previous release's ``old`` values, for every release after the first.

    Either side is null if the series is missing from that release.
    """
    dates = F.lit(list(releases)).cast("array<date>")
    position = F.col("place")
    figures = F.col("figures")
    window = Window.partitionBy(*_SERIES_KEY).orderBy(position)
    lag_lead_cols = {
        "old": F.when(
            F.lag(position).over(window) == position - 1, F.lag(figures).over(window)
        ),
        "goes_on": F.lead(position).over(window).eqNullSafe(position + 1),
    }
    current = F.struct(position, "old", figures.alias("new"))
    # A series removed in the next release has no row there, so emit a tombstone from the current row.
    tombstone = F.struct(
        (position + 1).alias("place"), figures.alias("old"), F.lit(None).alias("new")
    )
    return (
        series_df.withColumn("place", F.array_position(dates, F.col("release_date")))
        .filter(position > 0)
        .withColumns(lag_lead_cols)
        .select(
            *_SERIES_KEY,
            F.inline(F.array(current, F.when(~F.col("goes_on"), tombstone))),
        )
        .filter(position.between(2, len(releases)))
        .select(
            F.element_at(dates, position.cast("int")).alias("release_date"),
            *_SERIES_KEY,
            "old",
            "new",
        )
    )


def sample_regions(feeds: RawFeeds, fraction: float, seed: int) -> RawFeeds:
    """Sample a fraction of the regions and return all of their raw rows.

    Sampling hashes the region name, so it is consistent across feeds without a join and independent of row order.
    """
    is_sampled = F.col("region").isNotNull() & (
        uniform_hash(str(seed), "region") < fraction
    )
    keyed_dfs = (
        raw_df.withColumn("region", region_name("region_label")) for raw_df in feeds
    )
    return RawFeeds(*(df.filter(is_sampled).drop("region") for df in keyed_dfs))


def rows_per_region(feeds: RawFeeds) -> DataFrame:
    """Count the raw rows per region in each feed."""
    counts = [
        F.count_if(F.col("feed") == feed.name).alias(f"{feed.name}_rows")
        for feed in FEEDS
    ]
    return (
        union_feeds(feeds)
        .groupBy(region_name("region_label").alias("region"))
        .agg(*counts)
    )
