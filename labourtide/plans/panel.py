"""The region-by-year panel of employment, sector shares and old-age dependency."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.functions.numbers import null_safe_sort_key
from labourtide.operators.joins import join_lookup
from labourtide.operators.ranking import add_row_number
from labourtide.plans import staging
from labourtide.plans.rules import SCHEDULED_RULES, TransformRules
from labourtide.plans.staging import AGE_COUNTS, PANEL_KEY, SECTOR_COUNTS
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import RawFeeds

DEPENDENCY = "old_age_dependency_ratio"
SHARES = ["manufacturing_share", "healthcare_share"]
RATIOS = [DEPENDENCY, *SHARES]
COUNTS = ["total_employed", *SECTOR_COUNTS.values(), *AGE_COUNTS.values()]
MEASURES = [
    "total_employed",
    *SECTOR_COUNTS.values(),
    *SHARES,
    *AGE_COUNTS.values(),
    DEPENDENCY,
]
COLUMNS = [*PANEL_KEY, *MEASURES]
_BREAKDOWN_PARTS = [
    *SECTOR_COUNTS.values(),
    *AGE_COUNTS.values(),
    "in_sector",
    "in_age",
]


def with_ratios(
    counts_df: DataFrame, rules: TransformRules = SCHEDULED_RULES
) -> DataFrame:
    """Add both sector shares and the old-age dependency ratio (older population per 100 of working age)."""
    return counts_df.withColumns(
        {
            "manufacturing_share": rules.percent(
                "manufacturing_employed", "total_employed"
            ),
            "healthcare_share": rules.percent("healthcare_employed", "total_employed"),
            DEPENDENCY: rules.percent("pop_over_65", "pop_working_age"),
        }
    )


def _filter_non_null_regions(
    feeds: RawFeeds, rules: TransformRules
) -> tuple[RawFeeds, TransformRules]:
    """Return the rows with a region label, and rules that let Spark infer that the region is non-nullable.

    The label filter is pushed down to the Parquet scan, whereas filtering on the name would extract each name twice.
    """
    filtered_feeds = RawFeeds(
        *(raw_df.filter("region_label IS NOT NULL") for raw_df in feeds)
    )
    return filtered_feeds, replace(
        rules, region=lambda label: rules.region(f"coalesce({label}, '')")
    )


def _filter_in_both_feeds(df: DataFrame) -> DataFrame:
    return df.filter("in_sector AND in_age").drop("in_sector", "in_age")


def build_breakdowns(
    feeds: RawFeeds,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
    by_region: bool = False,
) -> DataFrame:
    """Build sector and age counts for the region-years present in both feeds.

    With ``by_region``, return one row per region instead, holding all years and flags for each feed's coverage.
    """
    feeds, rules = _filter_non_null_regions(feeds, rules)
    contributions = staging.sector_contributions(
        feeds.sector, settings, rules
    ), staging.age_contributions(feeds.age, settings, rules)
    if not by_region:
        return _filter_in_both_feeds(staging.aggregate_contributions(*contributions))
    if not rules.covered_years_only:
        raise ValueError("by_region needs rules that keep only the covered years")
    return staging.aggregate_contributions(*contributions, years=settings.years)


def build_labour_panel(
    feeds: RawFeeds,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
    by_region: bool = False,
) -> DataFrame:
    """Build the panel of region-years present in all three feeds, without deduplicating multiple totals.

    ``by_region`` returns the same rows using region as the only join key, so a later grouping by region needs no
    shuffle unless a key was skewed. The lookup then holds every count per year, so this suits callers that use few.
    """
    totals_df = staging.stage_total(feeds.total, settings, rules)
    lookup_df = build_breakdowns(feeds, settings, rules, by_region)
    joined_df = join_lookup(
        totals_df, lookup_df, ["region"] if by_region else PANEL_KEY
    )
    if by_region:
        row_year_cols = {
            name: staging.value_for_row_year(name, settings.years)
            for name in _BREAKDOWN_PARTS
        }
        joined_df = _filter_in_both_feeds(joined_df.withColumns(row_year_cols))
    return with_ratios(joined_df, rules).select(*COLUMNS)


def all_region_years(
    feeds: RawFeeds,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Aggregate the three feeds for every region-year present in any of them, excluding null regions."""
    feeds, rules = _filter_non_null_regions(feeds, rules)
    return staging.aggregate_contributions(
        staging.total_contributions(feeds.total, settings, rules),
        staging.sector_contributions(feeds.sector, settings, rules),
        staging.age_contributions(feeds.age, settings, rules),
    )


def build_deduplicated_panel(
    feeds: RawFeeds,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Build the panel with the largest total per region-year and the original row count in ``n_copies``.

    Equivalent to ``deduplicate(build_labour_panel(...))``, but with a single shuffle.
    """
    region_years_df = all_region_years(feeds, settings, rules).filter(
        "n_copies > 0 AND in_sector AND in_age"
    )
    return with_ratios(region_years_df, rules).select(*COLUMNS, "n_copies")


def deduplicate(panel_df: DataFrame) -> DataFrame:
    """Deduplicate a stored panel by region-year, keeping the row with the largest total and adding ``n_copies``."""
    sort_key = null_safe_sort_key("total_employed")
    return panel_df.groupBy(*PANEL_KEY).agg(
        *(F.max_by(name, sort_key).alias(name) for name in MEASURES),
        F.count("*").alias("n_copies"),
    )


def snapshot(panel_df: DataFrame, year: int, measures: Sequence[str]) -> DataFrame:
    """Return one year's cross-section of the given measures."""
    return panel_df.filter(F.col("year") == year).select("region", *measures)


def with_export_row_number(panel_df: DataFrame) -> DataFrame:
    """Add a ``row_no`` ordered by region, year and descending total."""
    return add_row_number(
        panel_df, ["region", "year", F.desc_nulls_last("total_employed")], "row_no"
    )


def preview(export_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first rows of stored ``with_export_row_number`` output; the filter skips all but the first file."""
    return export_df.filter(F.col("row_no") <= n_rows).orderBy("row_no").limit(n_rows)
