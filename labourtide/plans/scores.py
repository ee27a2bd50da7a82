"""Shock magnitude, recovery scores and recovery speed per region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourtide.functions.labels import is_year_in
from labourtide.functions.numbers import (
    difference_sql,
    mean_percent,
    null_safe_sort_key,
)
from labourtide.operators.joins import join_lookup
from labourtide.operators.ranking import rank_descending
from labourtide.plans.panel import RATIOS
from labourtide.plans.rules import SCHEDULED_RULES, TransformRules
from labourtide.session import materialize
from labourtide.settings import DEFAULTS, Settings


def percent_change(
    end_col: str, start_col: str, base_col: str, rules: TransformRules = SCHEDULED_RULES
) -> Column:
    """Return ``end_col - start_col`` as a percentage of ``base_col``, to two decimal places."""
    return rules.percent(difference_sql(end_col, start_col), base_col)


def level_score(settings: Settings = DEFAULTS) -> Column:
    """Return the percent change in employment from the baseline to the recovery year, using the milestone columns."""
    baseline, _, recovery = settings.milestones.values()
    return percent_change(recovery, baseline, baseline)


def _total_for_year(year: int) -> Column:
    return F.expr(f"max(if(year = {year}, total_employed, NULL))")


def _milestone_totals(settings: Settings) -> list[Column]:
    return [
        _total_for_year(year).alias(name) for year, name in settings.milestones.items()
    ]


def recovery_scores(
    panel: DataFrame, settings: Settings = DEFAULTS, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute each region's shock magnitude and recovery-year level, both relative to the baseline.

    A positive ``recovery_score`` means that employment exceeds its pre-shock level. The ratios are averaged
    over all years. Regions missing a milestone year are kept with a null score. ``also`` specifies additional
    per-region aggregates.
    """
    regions = panel.groupBy("region").agg(
        *_milestone_totals(settings),
        *(mean_percent(name).alias(name) for name in RATIOS),
        *also,
    )
    baseline, shock, _ = settings.milestones.values()
    return regions.withColumns(
        {
            "shock_magnitude": percent_change(shock, baseline, baseline),
            "recovery_score": level_score(settings),
        }
    )


def rebound_scores(
    panel: DataFrame,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Compute the shock magnitude and the gain from the shock to the recovery year, as percentages of the baseline.

    A region can have a positive score and still be below its baseline. The ratios come from the baseline year.
    Only regions with a row for all three milestone years are scored; duplicates resolve to the largest total.
    """
    year = F.col("year")
    baseline_sort_key = F.when(
        year == settings.baseline_year, null_safe_sort_key("total_employed")
    )
    regions = (
        panel.filter(is_year_in(settings.milestones))
        .groupBy("region")
        .agg(
            *_milestone_totals(settings),
            *(F.max_by(name, baseline_sort_key).alias(name) for name in RATIOS),
            F.least(
                *(F.bool_or(year == milestone) for milestone in settings.milestones)
            ).alias("complete"),
        )
    )
    baseline, shock, recovery = settings.milestones.values()
    scores = {
        "shock_magnitude": percent_change(shock, baseline, baseline, rules),
        "recovery_score": percent_change(recovery, shock, baseline, rules),
    }
    return regions.filter("complete").drop("complete").withColumns(scores)


def flag_adverse_scores(scores: DataFrame) -> DataFrame:
    """Flag negative shock magnitudes and non-positive or null recovery scores as adverse."""
    return scores.select(
        "region",
        "shock_magnitude",
        "recovery_score",
        (F.col("shock_magnitude") < 0).eqNullSafe(True).alias("shock_adverse"),
        (~(F.col("recovery_score") > 0).eqNullSafe(True)).alias("recovery_adverse"),
    )


def compare_definitions(
    rebounds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and rank each region under both recovery definitions, flagging those positive under only one."""
    scores = rebounds.select(
        "region",
        level_score(settings).alias("level_score"),
        F.col("recovery_score").alias("rebound_score"),
    )
    rank_cols = {"level_score": "level_rank", "rebound_score": "rebound_rank"}
    sign_differs = (F.col("level_score") > 0) != (F.col("rebound_score") > 0)
    ranked = rank_descending(materialize(scores.dropna()), rank_cols)
    return ranked.select(
        "region", *rank_cols, *rank_cols.values(), sign_differs.alias("flipped")
    )


def milestone_sweep(
    deduped_panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute shock and recovery scores for every possible baseline year, using the configured milestone spacing."""
    shock_offset = settings.shock_year - settings.baseline_year
    recovery_offset = settings.recovery_year - settings.baseline_year
    # The panel is deduplicated, so each window partition has one row per year.
    window = Window.partitionBy("region").orderBy("year")
    offsets = {"baseline": 0, "shock": shock_offset, "recovery": recovery_offset}
    totals = {
        name: F.max("total_employed").over(window.rangeBetween(offset, offset))
        for name, offset in offsets.items()
    }
    return (
        deduped_panel.withColumns(totals)
        .filter(F.col("year") <= settings.last_year - recovery_offset)
        .select(
            "region",
            F.col("year").alias("baseline_year"),
            percent_change("shock", "baseline", "baseline").alias("shock_magnitude"),
            percent_change("recovery", "baseline", "baseline").alias("recovery_score"),
        )
    )


def recovery_speed(
    deduped_panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the year each region regained its baseline employment, and its trough up to that year."""
    year = F.col("year")
    total = F.col("total_employed")
    baseline = F.col("baseline")
    shock = F.col("shock")
    recovered_year = F.col("recovered_year")
    has_declined = shock < baseline
    # The panel is deduplicated, so each window partition has one row per year.
    window = Window.partitionBy("region")
    is_recovered = has_declined & (year > settings.shock_year) & (total >= baseline)
    downturn = (
        deduped_panel.filter(total.isNotNull() & (year >= settings.baseline_year))
        .withColumn("baseline", _total_for_year(settings.baseline_year).over(window))
        .withColumn("shock", _total_for_year(settings.shock_year).over(window))
        .withColumn("recovered_year", F.min(F.when(is_recovered, year)).over(window))
        .filter((baseline > 0) & shock.isNotNull())
        .filter(year.between(settings.shock_year, F.coalesce(recovered_year, year)))
    )
    outcome = (
        F.when(~has_declined, "not_hit")
        .when(recovered_year.isNull(), "not_recovered")
        .otherwise("recovered")
    )
    return (
        downturn.groupBy("region", outcome.alias("outcome"), "recovered_year")
        .agg(F.min(F.when(has_declined, F.struct(total, year))).alias("trough"))
        .select(
            "region",
            "outcome",
            F.col("trough.year").alias("trough_year"),
            F.col("trough.total_employed").alias("trough_employed"),
            recovered_year,
            (recovered_year - settings.shock_year).alias("years_needed"),
        )
    )


def lineage_scores(
    panel: DataFrame,
    lineages: DataFrame,
    known_regions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute recovery scores from a stored panel, merging renamed regions and adding their ``lineage``.

    The score is assigned to each of a lineage's names in ``known_regions``, or to its most recently used
    name if none is listed there.
    """
    renamed = materialize(
        lineages.filter(F.col("n_names") > 1).select("region", "lineage")
    )
    joined = join_lookup(panel, renamed, ["region"], "left").withColumn(
        "region", F.coalesce("lineage", "region")
    )
    scored = recovery_scores(joined, settings)

    last_years = panel.groupBy("region").agg(F.max("year").alias("last"))
    listed_regions = known_regions.select("region", F.lit(True).alias("is_listed"))
    names = renamed.join(last_years, "region", "left").join(
        listed_regions, "region", "left"
    )
    latest_name = F.min_by(
        "region", F.struct(F.isnull("last"), -F.col("last"), "region")
    )
    fallback_names = (
        names.groupBy("lineage")
        .agg(F.when(F.count("is_listed") == 0, latest_name).alias("name"))
        .dropna()
    )
    labels = fallback_names.union(names.filter("is_listed").select("lineage", "region"))
    labelled = scored.withColumn("lineage", F.col("region")).join(
        labels, "lineage", "left"
    )
    return labelled.withColumn("region", F.coalesce("name", "region")).select(
        *scored.columns, "lineage"
    )
