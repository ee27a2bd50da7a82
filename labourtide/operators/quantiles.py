"""Exact order statistics computed without collecting a column's values on a single node.

Spark's built-in ``percentile`` merges all distinct values in a single task. This module counts them, runs a
distributed sort, and selects each quantile by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from labourtide.operators.ranking import value_counts
from labourtide.session import create_small_dataframe


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with count, mean, sample standard deviation, min, max and exact quartiles."""
    statistics = _group_by_measure(df, columns).agg(
        F.expr(
            "sqrt(try_divide(sum(n * power(value - mean_value, 2)), n_values - 1)) AS std_dev"
        ),
        F.min("value").alias("min_value"),
        *(_quantile(percent / 100).alias(f"q{percent}") for percent in (25, 50, 75)),
        F.max("value").alias("max_value"),
    )
    measures = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "measure string"
    )
    return measures.join(statistics, "measure", "left").fillna(0, ["n_values"])


def quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column that has non-null values."""
    quantiles_df = _group_by_measure(df, columns).agg(
        F.array(*map(_quantile, fractions)).alias("quantiles")
    )
    return dict(quantiles_df.select("measure", "quantiles").collect())


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or ``None`` if it has no non-null values."""
    medians = quantiles(df, columns, [0.5])
    return {name: medians[name][0] if name in medians else None for name in columns}


def _group_by_measure(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group the output of ``value_counts`` by ``measure`` and its ``n_values`` and ``mean_value``."""
    counts = value_counts(df, columns)
    mean = F.expr("sum(n * value) / sum(n)")
    totals = counts.groupBy("measure").agg(
        F.sum("n").alias("n_values"), mean.alias("mean_value")
    )
    # `totals` has one row per requested column, so it is safe to broadcast.
    return counts.join(F.broadcast(totals), "measure").groupBy(*totals.columns)


def _quantile(fraction: float) -> Column:
    """Return an aggregate for the linearly interpolated value at position ``fraction * (n_values - 1)``."""
    position = f"(n_values - 1) * {fraction}D"
    lower, upper = (
        f"max(if(n_through - n <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
