"""The two rule sets for transforming raw feeds into a panel.

The scheduled refresh uses one and the analysts' manual transformation uses the other. Their small differences
affect published figures, so both are kept; ``plans.audits`` reports the discrepancies.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from labourtide.functions.labels import (
    LabelClassifier,
    region_name,
    stripped_region_name,
)
from labourtide.functions.numbers import (
    exact_percent,
    float_percent,
    round_whole,
    truncate_whole,
)


@dataclass(frozen=True)
class TransformRules:
    """Rules for parsing labels and rounding values.

    Attributes:
        region: Extracts the region name from a label.
        whole: Converts a fractional person count to an integer.
        percent: Computes one count as a percentage of another, to two decimal places.
        sectors: Classifier for sector labels.
        ages: Classifier for age bands.
        covered_years_only: Whether years outside the panel's range are dropped.
    """

    region: Callable[[str], Column]
    whole: Callable[[str], Column]
    percent: Callable[[str, str], Column]
    sectors: LabelClassifier
    ages: LabelClassifier
    covered_years_only: bool


SCHEDULED_RULES = TransformRules(
    region=region_name,
    whole=round_whole,
    percent=exact_percent,
    # Match sectors by keyword, and the youngest and oldest age bands by their full labels.
    sectors=LabelClassifier(
        (("MANUFACTUR", "manufacturing"), ("HEALTH", "healthcare")), "other", F.upper
    ),
    ages=LabelClassifier(
        (("Under 15 years", "under_15"), ("65 years and older", "over_65")),
        "working_age",
    ),
    covered_years_only=True,
)

SCRIPT_RULES = TransformRules(
    region=stripped_region_name,
    whole=truncate_whole,
    percent=float_percent,
    # Match sectors and the youngest and oldest age bands by keyword.
    sectors=LabelClassifier(
        (("MANUFACTURING", "manufacturing"), ("HEALTH", "healthcare")), "other", F.upper
    ),
    ages=LabelClassifier(
        (("under 15", "under_15"), ("65", "over_65")), "working_age", F.lower
    ),
    covered_years_only=False,
)
