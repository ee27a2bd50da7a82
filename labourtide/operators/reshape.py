"""Helpers for unioning DataFrames and unpivoting aggregates into rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_rows(
    df: DataFrame, row_aggs: Iterable[Iterable[Column]], by: Iterable[str] = ()
) -> DataFrame:
    """Compute several rows of identically named aggregates per group, in one pass and without exploding the input.

    With no grouping columns, the rows are returned even if the input is empty.
    """
    row_structs = F.array(*(F.struct(*aggs) for aggs in row_aggs))
    return (
        df.groupBy(*by)
        .agg(row_structs.alias("_rows"))
        .select("*", F.inline("_rows"))
        .drop("_rows")
    )
