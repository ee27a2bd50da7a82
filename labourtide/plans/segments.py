"""Learned groupings of regions: by their structure, and by their risk of not recovering."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.operators.clustering import refine_clusters
from labourtide.operators.quantiles import quantiles
from labourtide.plans.panel import RATIOS
from labourtide.plans.scores import level_score
from labourtide.plans.study import SECTOR_TYPES
from labourtide.session import materialize
from labourtide.settings import DEFAULTS, Settings

RISK_FEATURES = ["shock_magnitude", *RATIOS]
HOLDOUT_MODULUS = 5

# Features are clipped to these quantiles, or the few figures that are ten times off would set the weights.
_CLIP_QUANTILES = [0.02, 0.98]


def cluster_regions(typed: DataFrame) -> DataFrame:
    """Four groups of regions that are alike in age structure and sector mix, grown from the sector types."""
    start = F.array_position(F.lit(SECTOR_TYPES), F.col("sector_type")) - 1
    points = typed.dropna(subset=RATIOS).select(
        "region", *RATIOS, start.cast("int").alias("cluster_id")
    )
    return refine_clusters(materialize(points), RATIOS, "cluster_id")


def predict_non_recovery_risk(
    rebounds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each region's probability of not passing its baseline, from what was known in the shock year.

    A fifth of the regions, chosen by a checksum of the name, is held out from training to test it on.
    """
    cases = materialize(
        rebounds.dropna().select(
            "region",
            (F.crc32(F.col("region").cast("binary")) % HOLDOUT_MODULUS == 0).alias(
                "held_out"
            ),
            (level_score(settings) <= 0).alias("not_recovered"),
            *RISK_FEATURES,
        )
    )
    risk = _fit_risk_model(cases.filter(~F.col("held_out")))
    return cases.select("region", "held_out", "not_recovered", risk.alias("risk"))


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return it as a native expression."""
    n_cases, n_positive = training.agg(
        F.count("*"), F.count_if("not_recovered")
    ).first()
    if n_positive in (0, n_cases):
        # One class alone teaches nothing but a smoothed base rate.
        return F.lit((n_positive + 1) / (n_cases + 2))

    limits = sorted(quantiles(training, RISK_FEATURES, _CLIP_QUANTILES).items())
    features = [
        F.greatest(F.lit(low), F.least(F.col(name), F.lit(high)))
        for name, (low, high) in limits
    ]
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("not_recovered").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3).fit(examples)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        feature * weight for feature, weight in zip(features, weights)
    )
    return 1 / (1 + F.exp(-log_odds))
