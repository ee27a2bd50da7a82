"""Audits of rows that are dropped, split or interpreted differently between the feeds and the panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.functions.labels import region_code, region_name
from labourtide.operators.components import connected_components
from labourtide.operators.joins import join_lookup
from labourtide.operators.reshape import union_by_name
from labourtide.plans import panel, staging
from labourtide.plans.quality import listed
from labourtide.plans.rules import SCHEDULED_RULES, SCRIPT_RULES
from labourtide.plans.staging import PANEL_KEY
from labourtide.session import materialize
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import AGE, FEEDS, SECTOR, RawFeeds

# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error below 1%.
_HLL_PRECISION_BITS = 14


def audit_label_classes(sector_df: DataFrame, age_df: DataFrame) -> DataFrame:
    """Return each sector and age label with its row count and its class under each rule set."""
    audit_dfs = []
    for feed, raw_df, scheduled_classifier, script_classifier in (
        (SECTOR, sector_df, SCHEDULED_RULES.sectors, SCRIPT_RULES.sectors),
        (AGE, age_df, SCHEDULED_RULES.ages, SCRIPT_RULES.ages),
    ):
        grouped = raw_df.groupBy(
            F.lit(feed.name).alias("feed"), F.col(feed.category).alias("category_label")
        )
        counts_df = grouped.agg(F.count("*").alias("n_rows"))
        classified_df = scheduled_classifier.classify(
            counts_df, "category_label", "scheduled_class"
        )
        audit_dfs.append(
            script_classifier.classify(classified_df, "category_label", "script_class")
        )
    classes_match = F.col("scheduled_class") == F.col("script_class")
    return union_by_name(audit_dfs).withColumn("agree", classes_match)


def find_unmatched_region_years(
    feeds: RawFeeds, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the region-years dropped from the panel because one or two feeds lack them, ignoring null regions."""
    region_years_df = panel.all_region_years(feeds, settings).select(
        *PANEL_KEY,
        F.col("n_copies").isNotNull().alias("in_total"),
        F.col("in_sector").isNotNull().alias("in_sector"),
        F.col("in_age").isNotNull().alias("in_age"),
        F.col("total_employed").alias("lost_employed"),
    )
    return region_years_df.filter("NOT (in_total AND in_sector AND in_age)")


def diff_panels(scheduled_df: DataFrame, script_df: DataFrame) -> DataFrame:
    """Return the values that differ between two deduplicated panels, and the region-years present in only one."""

    def pack_measures(panel_df: DataFrame, alias: str) -> DataFrame:
        values = F.array(*(F.col(measure).cast("double") for measure in panel.MEASURES))
        return panel_df.select(*PANEL_KEY, values.alias(alias))

    left, right = F.col("scheduled"), F.col("script")
    measures = (
        F.when(right.isNull(), F.lit(["only_scheduled"]))
        .when(left.isNull(), F.lit(["only_script"]))
        .otherwise(F.lit(panel.MEASURES))
    )
    in_both = left.isNotNull() & right.isNotNull()
    index = F.col("index")
    return (
        pack_measures(scheduled_df, "scheduled")
        .join(pack_measures(script_df, "script"), PANEL_KEY, "full")
        .filter(~left.eqNullSafe(right))
        .select("*", F.posexplode(measures).alias("index", "measure"))
        .filter(~in_both | ~left[index].eqNullSafe(right[index]))
        .select(
            *PANEL_KEY,
            "measure",
            F.when(in_both, left[index]).alias("scheduled_value"),
            F.when(in_both, right[index]).alias("script_value"),
        )
    )


def region_coverage(
    panel_df: DataFrame, known_regions_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status, year range and missing years of each region in the panel or the reference list."""
    reported_df = panel_df.groupBy("region").agg(F.collect_set("year").alias("years"))
    years = F.coalesce("years", F.array())
    status = (
        F.when(F.col("years").isNull(), "absent")
        .when(F.col("is_listed"), "listed")
        .otherwise("unknown")
    )
    missing_years = F.array_except(F.lit(settings.years), years).cast("array<string>")
    return reported_df.join(listed(known_regions_df), "region", "full").select(
        "region",
        status.alias("standing"),
        F.array_min(years).alias("first_year"),
        F.array_max(years).alias("last_year"),
        F.size(years).alias("n_years"),
        F.array_join(missing_years, ",").alias("missing_years"),
    )


def find_outlier_totals(deduplicated_df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return positive totals at least ``factor`` times above or below the median, in regions with three or more.

    A misplaced decimal point passes every row-level check, but dominates the region's scores and skews its forecast.
    """
    total = F.col("total_employed")
    median_total = F.col("typical_employed")
    # The panel is deduplicated, so each group collects at most one row per year.
    regions_df = (
        deduplicated_df.filter(total > 0)
        .groupBy("region")
        .agg(
            F.median(total).alias("typical_employed"),
            F.collect_list(F.struct("year", total)).alias("totals"),
        )
    )
    return (
        regions_df.filter(F.size("totals") >= 3)
        .select("region", F.inline("totals"), median_total)
        .filter((total >= median_total * factor) | (total * factor <= median_total))
        .withColumn("ratio", total / median_total)
    )


def feed_coverage(feeds: RawFeeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Count rows and approximate distinct regions per feed and year, plus a per-feed rollup with a null year."""
    # HLL sketches ignore empty strings, but an empty name counts as a region, so hash the names first.
    region_hash = F.when(F.col("region").isNotNull(), F.xxhash64("region"))
    yearly_dfs = [
        staging.conform(raw_df, settings)
        .groupBy(F.lit(feed.name).alias("feed"), "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(region_hash, _HLL_PRECISION_BITS).alias("sketch"),
        )
        for feed, raw_df in zip(FEEDS, feeds)
    ]
    return (
        union_by_name(yearly_dfs)
        .groupingSets([["feed", "year"], ["feed"]], "feed", "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_regions"),
        )
    )


def resolve_region_lineages(raw_df: DataFrame) -> DataFrame:
    """Map each region name to the first name, in sort order, of those transitively linked to it by shared codes."""
    parsed_df = raw_df.select(
        region_name("region_label").alias("region"),
        region_code("region_label").alias("code"),
    )
    name_codes_df = materialize(parsed_df.filter(F.col("region") != "").distinct())

    # Linking each name to its code's first name (the owner) gives the same components as linking all pairs.
    # Each code has exactly one owner, so a lineage's code count is the sum of the codes owned by its names.
    owners_df = (
        name_codes_df.dropna().groupBy("code").agg(F.min("region").alias("owner"))
    )
    edges_df = materialize(
        join_lookup(name_codes_df, owners_df, ["code"], "left").select(
            "region", "owner"
        )
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "region")
    names_df = materialize(
        edges_df.groupBy("region")
        .agg(F.count_if(F.col("region") == F.col("owner")).alias("n_owned"))
        .join(roots_df, "region", "left")
        .withColumn("lineage", F.coalesce("root", "region"))
    )
    counts_df = names_df.groupBy("lineage").agg(
        F.count("*").alias("n_names"), F.sum("n_owned").alias("n_codes")
    )
    return join_lookup(names_df, counts_df, ["lineage"]).select(
        "region", "lineage", "n_names", "n_codes"
    )
