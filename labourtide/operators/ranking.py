"""Row numbers, running totals and ranks over groups of any size.

A window function processes an entire group in one task. These operators instead run a distributed sort, compute
within each range partition, and then add an offset for the preceding partitions. The offset table has at most
two rows per partition, so it can be broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourtide.operators.joins import join_lookups
from labourtide.session import materialize, create_small_dataframe

Order = Sequence[Column | str]


def _range_partition_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows and add a partition id, ``_slice``, and a ``_row`` id that is consecutive within each partition.

    Partition boundaries are sampled and could change on recomputation, so the result is materialized. Using the
    source partition id as the final sort key lets a large run of ties span multiple partitions.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def add_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Prepend a column with the global 1-based row number in the given order."""
    partitioned_df = _range_partition_rows(df, order_by)
    offsets, rows_before = [], 0
    for partition_id, first_id, n_rows in sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    ):
        offsets.append((partition_id, rows_before + 1 - first_id))
        rows_before += n_rows
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_slice int, _shift bigint"
    )
    joined = partitioned_df.join(F.broadcast(offsets_df), "_slice")
    return joined.select(
        (F.col("_row") + F.col("_shift")).alias(output_col), *df.columns
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
    lead: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    If ``lead`` is set, also add that column's value from the group's next row as ``next_<lead>``. The columns in
    ``group_cols`` must not contain nulls.
    """
    lead_expr = F.col(lead) if lead else F.lit(0)
    partitioned_df = _range_partition_rows(
        df.withColumns({"_weight": weight, "_led": lead_expr}), [*group_cols, *order_by]
    )

    partition_totals = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.sum("_weight").alias("_weight"), F.min_by("_led", "_row").alias("_led")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets_df = partition_totals.select(
        *group_cols,
        "_slice",
        F.sum("_weight")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
        F.lead("_led").over(group_window).alias("_after"),
    )
    # Only a partition's first and last groups can cross its boundaries, so at most two rows per partition remain.
    offsets_df = offsets_df.filter(
        F.col("_before").isNotNull() | F.col("_after").isNotNull()
    )

    local_window = Window.partitionBy(*group_cols, "_slice").orderBy("_row")
    local_total = F.sum("_weight").over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = [(local_total + F.coalesce("_before", F.lit(0))).alias(output_col)]
    if lead:
        is_last_row = F.lead("_row").over(local_window).isNull()
        next_value = F.when(is_last_row, F.col("_after")).otherwise(
            F.lead("_led").over(local_window)
        )
        new_cols.append(next_value.alias(f"next_{lead}"))
    return partitioned_df.join(
        F.broadcast(offsets_df), [*group_cols, "_slice"], "left"
    ).select(*df.columns, *new_cols)


def value_counts(
    df: DataFrame, columns: Sequence[str], order_by: Column | str = "value"
) -> DataFrame:
    """Count each distinct non-null value per column, returning ``measure``, ``value``, ``n`` and ``n_through``.

    ``n_through`` is the cumulative sum of the count ``n`` in the given order, including the current value.
    """
    values = df.select(*(F.col(name).cast("double") for name in columns))
    counts = (
        values.unpivot([], list(columns), "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count("*").alias("n"))
    )
    return running_total(counts, ["measure"], [order_by], F.col("n"), "n_through")


def rank_descending(
    df: DataFrame, rank_cols: Mapping[str, str], average_ties: bool = False
) -> DataFrame:
    """Add a descending rank for each ``column: name`` pair: 1 plus the number of rows with a strictly higher value.

    With ``average_ties``, tied values get the average of the ranks they span. ``df`` must be materialized.
    """
    counts = materialize(value_counts(df, list(rank_cols), F.desc("value")))
    rank = F.expr("n_through - (n - 1) / 2" if average_ties else "n_through - (n - 1)")
    lookups = [
        (
            counts.filter(F.col("measure") == column).select(
                F.col("value").alias(column), rank.alias(name)
            ),
            [column],
        )
        for column, name in rank_cols.items()
    ]
    return join_lookups(df, lookups, "left").select(*df.columns, *rank_cols.values())


def top_n_rows(
    df: DataFrame, order_by: Order, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows in the given order, overall or per group.

    In both cases Spark keeps at most ``n`` rows per task and group before the shuffle.
    """
    if not group_cols:
        return df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )
