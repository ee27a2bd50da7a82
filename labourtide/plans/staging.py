"""Stage raw feeds as counts per year and region. All functions except ``sector_classes`` also support streaming."""

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.functions.labels import parse_year, is_year_in
from labourtide.operators.reshape import union_by_name
from labourtide.plans.rules import SCHEDULED_RULES, TransformRules
from labourtide.session import materialize
from labourtide.settings import DEFAULTS, Settings

PANEL_KEY = ["year", "region"]

# Map each feed category to the column that holds its sum.
SECTOR_COUNTS = {
    "manufacturing": "manufacturing_employed",
    "healthcare": "healthcare_employed",
}
AGE_COUNTS = {
    "under_15": "pop_under_15",
    "working_age": "pop_working_age",
    "over_65": "pop_over_65",
}

# Per-column aggregates for `aggregate_contributions`. Other columns are summed, giving null on 64-bit overflow.
_MERGE_AGGREGATES = {
    "total_employed": "max",
    "in_sector": "bool_or",
    "in_age": "bool_or",
}


def parse_raw_rows(
    raw: DataFrame, rules: TransformRules = SCHEDULED_RULES
) -> DataFrame:
    """Add ``year``, ``region`` and ``persons`` to raw rows; unparseable values become null."""
    return raw.withColumns(
        {
            "year": parse_year("year_text"),
            "region": rules.region("region_label"),
            "persons": rules.whole("thousands * 1000"),
        }
    )


def conform(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Parse raw rows and keep those with a valid year."""
    has_valid_year = (
        is_year_in(settings.years)
        if rules.covered_years_only
        else F.col("year").isNotNull()
    )
    # The year is never null here. Marking it non-nullable stops downstream joins from re-parsing it for a null check.
    return (
        parse_raw_rows(raw, rules)
        .filter(has_valid_year)
        .withColumn("year", F.expr("coalesce(year, 0)"))
    )


def stage_total(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Stage the valid rows of the total feed, keeping duplicates."""
    return conform(raw, settings, rules).select(
        *PANEL_KEY, F.col("persons").alias("total_employed")
    )


def stage_sector(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Sum manufacturing and healthcare employment per year and region; categories without data are null."""
    return aggregate_contributions(
        sector_contributions(raw, settings, rules).drop("in_sector")
    )


def stage_age(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Sum the child, working-age and older populations per year and region; categories without data are null."""
    return aggregate_contributions(
        age_contributions(raw, settings, rules).drop("in_age")
    )


def total_contributions(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Convert the total feed to row-level inputs for ``aggregate_contributions``."""
    return stage_total(raw, settings, rules).withColumn("n_copies", F.lit(1))


def sector_contributions(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Convert the sector feed to row-level inputs for ``aggregate_contributions``."""
    classified = rules.sectors.classify(
        conform(raw, settings, rules), "sector_label", "category"
    )
    return _pivot_counts(classified, SECTOR_COUNTS, "in_sector")


def age_contributions(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Convert the age feed to row-level inputs for ``aggregate_contributions``."""
    classified = rules.ages.classify(
        conform(raw, settings, rules), "age_label", "category"
    )
    return _pivot_counts(classified, AGE_COUNTS, "in_age")


def _pivot_counts(
    df: DataFrame, count_cols: dict[str, str], flag_col: str
) -> DataFrame:
    count_exprs = (
        f"if(category = '{name}', persons, NULL) AS {column}"
        for name, column in count_cols.items()
    )
    return df.selectExpr(*PANEL_KEY, *count_exprs, f"true AS {flag_col}")


def aggregate_contributions(
    *contributions: DataFrame, years: Sequence[int] = ()
) -> DataFrame:
    """Aggregate feed contributions into one row per year and region; a feed's columns are null for keys it lacks.

    Unioning the feeds aligns them with one shuffle and no join, and partial aggregation reduces a skewed
    region to one row per year before the shuffle.

    If the contributions' ``years`` are given, pivot to one row per region with a set of columns per year,
    for use with ``value_for_row_year``.
    """
    unioned = union_by_name(contributions)
    aggs = {
        name: f"{_MERGE_AGGREGATES.get(name, 'try_sum')}({name})"
        for name in unioned.columns
        if name not in PANEL_KEY
    }
    keys = PANEL_KEY
    if years:
        keys = ["region"]
        aggs = {
            f"{name}_{year}": f"{aggs[name]} FILTER (WHERE year = {year})"
            for name in aggs
            for year in years
        }
    return unioned.groupBy(*keys).agg(
        *(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in aggs.items())
    )


def value_for_row_year(name: str, years: Sequence[int]) -> Column:
    """Select the value of ``name`` for the row's ``year`` from the columns pivoted by ``aggregate_contributions``."""
    return F.expr(
        f"CASE year {' '.join(f'WHEN {year} THEN {name}_{year}' for year in years)} END"
    )


def sector_classes(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Sum employment per year and labelled region, with one column per sector class present in the data.

    The aggregation also tracks which classes occur, as ``pivot`` would scan the feed a second time to find them.
    """
    classes = rules.sectors.classes
    df = rules.sectors.classify(
        conform(raw, settings, rules), "sector_label", "category"
    )
    sums = (
        f"try_sum(if(category = '{name}', persons, NULL)) AS {name}_employed"
        for name in classes
    )
    presence_flags = (f"bool_or(category = '{name}') AS {name}" for name in classes)
    pivoted = materialize(
        df.filter("region_label IS NOT NULL")
        .groupBy(*PANEL_KEY)
        .agg(*map(F.expr, [*sums, *presence_flags]))
    )
    class_presence = pivoted.agg(*map(F.bool_or, classes)).first()
    return pivoted.select(
        *PANEL_KEY, *(f"{name}_employed" for name in compress(classes, class_presence))
    )
