"""Revisions to individual totals: validation, latest-version selection and derived outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.operators.joins import join_lookups
from labourtide.operators.ranking import running_total
from labourtide.operators.straight_trend import fit_line, prediction, single_points
from labourtide.plans import panel, scores, staging
from labourtide.plans.quality import listed
from labourtide.plans.staging import PANEL_KEY, SECTOR_COUNTS
from labourtide.settings import DEFAULTS, Settings

LATE_AFTER_HOURS = 24


def parse_revisions(revisions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``year`` (null outside the panel's range), ``region`` and ``total_employed`` (null if withdrawn)."""
    year = F.col("year")
    return staging.parse_raw_rows(revisions).withColumns(
        {
            "year": F.when(year.isin(settings.years), year),
            "total_employed": F.when(~F.col("withdrawn"), F.col("persons")),
        }
    )


def _has_valid_key() -> Column:
    return F.col("year").isNotNull() & F.col("region").isNotNull()


def valid_revisions(revisions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the revisions with a valid panel key, keeping duplicates."""
    valid = parse_revisions(revisions, settings).filter(_has_valid_key())
    return valid.select(
        *PANEL_KEY, "revision_id", "published_at", "withdrawn", "total_employed"
    )


def rejected_revisions(
    revisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct revisions with an invalid key, with their original columns and a ``reason``."""
    reason = F.when(F.col("year").isNull(), "bad_year").otherwise("no_region")
    rejected = parse_revisions(revisions, settings).filter(~_has_valid_key())
    return rejected.select(*revisions.columns, reason.alias("reason")).distinct()


def get_latest_revisions(
    revisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest revision per panel key, breaking ties by the highest id.

    Aggregating with ``max`` makes the result independent of row order and duplicates.
    """
    version = F.struct("published_at", "revision_id", "withdrawn", "total_employed")
    latest = (
        valid_revisions(revisions, settings)
        .groupBy(*PANEL_KEY)
        .agg(F.max(version).alias("latest"))
    )
    return latest.select(
        *PANEL_KEY,
        "latest.revision_id",
        "latest.published_at",
        "latest.withdrawn",
        "latest.total_employed",
    )


def base_totals(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the feed's maximum total per year and non-null region, in the ``get_latest_revisions`` schema."""
    totals = staging.aggregate_contributions(
        staging.stage_total(raw, settings).dropna(subset=["region"])
    )
    return totals.select(
        *PANEL_KEY,
        F.lit(None).cast("long").alias("revision_id"),
        F.lit(None).cast("timestamp").alias("published_at"),
        F.lit(False).alias("withdrawn"),
        "total_employed",
    )


def filter_newer_revisions(candidates: DataFrame, totals: DataFrame) -> DataFrame:
    """Keep the candidates that are newer than the revision stored in ``totals``, or whose key has none."""
    version = F.struct("published_at", "revision_id")
    stored_versions = totals.dropna(subset=["revision_id"]).select(
        *PANEL_KEY, version.alias("held")
    )
    is_newer = F.col("held").isNull() | (version > F.col("held"))
    return (
        candidates.join(stored_versions, PANEL_KEY, "left")
        .filter(is_newer)
        .drop("held")
    )


def active_totals(totals: DataFrame) -> DataFrame:
    """Filter out withdrawn totals, which are stored only as tombstones to block older revisions."""
    return totals.filter(~F.col("withdrawn")).select(
        *PANEL_KEY, "total_employed", "revision_id"
    )


def revised_scores(
    totals: DataFrame, breakdown: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recovery scores from the stored totals, flagging regions with any revision as ``revised``."""
    joined = totals.join(
        breakdown.withColumn("has_breakdown", F.lit(True)), PANEL_KEY, "left"
    )
    # A row outside the panel can still flag its region as revised, so null its counts instead of dropping it.
    in_panel = F.col("has_breakdown") & ~F.col("withdrawn")
    counts = joined.withColumns(
        {name: F.when(in_panel, F.col(name)) for name in panel.COUNTS}
    )
    flag_aggs = [
        F.bool_or(in_panel).alias("in_panel"),
        F.count("revision_id").alias("n_revised"),
    ]
    scored = scores.recovery_scores(
        panel.with_ratios(counts), settings, also=flag_aggs
    ).filter("in_panel")
    return scored.withColumn("revised", F.col("n_revised") > 0).drop(
        "in_panel", "n_revised"
    )


def revised_forecast(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute a linear trend forecast from the stored totals for regions with at least two observations."""
    n_observations = F.col("line.n")
    return (
        active_totals(totals)
        .groupBy("region")
        .agg(fit_line(single_points("total_employed")).alias("line"))
        .filter(n_observations >= 2)
        .withColumn("year", F.explode(F.lit(settings.forecast_years)))
        .select(
            "region",
            "year",
            n_observations.cast("int").alias("n_observations"),
            *prediction("line"),
        )
    )


def build_revision_history(
    revisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the SCD Type 2 history of each revised panel key, with version numbers and validity intervals."""
    deduped = valid_revisions(revisions, settings).distinct()
    order_by = ["published_at", "revision_id"]
    return running_total(
        deduped, PANEL_KEY, order_by, F.lit(1), "version_no", lead="published_at"
    ).select(
        "revision_id",
        *PANEL_KEY,
        "version_no",
        "total_employed",
        "withdrawn",
        F.col("published_at").alias("valid_from"),
        F.col("next_published_at").alias("valid_to"),
        F.col("next_published_at").isNull().alias("is_current"),
    )


def sector_floors(raw_sector: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the larger sector count per panel key, which is a lower bound for a valid total."""
    floor = F.greatest(*SECTOR_COUNTS.values())
    return (
        staging.stage_sector(raw_sector, settings)
        .select(*PANEL_KEY, floor.alias("sector_floor"))
        .dropna()
    )


def build_alerts(
    parsed_revisions: DataFrame, known_regions: DataFrame, floors: DataFrame
) -> DataFrame:
    """Return the stored revised totals that fail validation, with the first failed check as ``reason``."""
    total = F.col("total_employed")
    reason = (
        F.when(~_has_valid_key(), "bad_key")
        .when(F.col("is_listed").isNull(), "unknown_region")
        .when(total.isNull() | (total <= 0), "not_positive")
        .when(total < F.col("sector_floor"), "below_sector")
    )
    enriched = join_lookups(
        parsed_revisions,
        [(listed(known_regions), ["region"]), (floors, PANEL_KEY)],
        "left",
    )
    return enriched.select(
        "revision_id", *PANEL_KEY, total, reason.alias("reason")
    ).dropna(subset=["reason"])


def revision_activity(revisions: DataFrame) -> DataFrame:
    """Return each record's revision id, UTC publication date, and withdrawal and late-arrival flags."""
    delay_sql = "unix_micros(received_at) - unix_micros(published_at)"
    return revisions.selectExpr(
        "revision_id",
        # Derive the date from epoch days so it doesn't depend on the session time zone.
        "date_from_unix_date(int(floor(unix_seconds(published_at) / (24 * 3600)))) AS published_on",
        "withdrawn",
        f"{delay_sql} > {LATE_AFTER_HOURS * 3600 * 10**6} AS is_late",
    )


def daily_counts(distinct_activity: DataFrame) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per publication date."""
    return distinct_activity.groupBy("published_on").agg(
        F.count("*").alias("n_revisions"),
        F.count_if("withdrawn").alias("n_withdrawn"),
        F.count_if("is_late").alias("n_late"),
    )
