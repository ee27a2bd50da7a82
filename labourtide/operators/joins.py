"""Skew-resistant joins for data with hot keys.

Adaptive query execution (AQE) alone is not enough. It detects skew by compressed size, so it misses hot keys with
duplicate rows, and it cannot split a join when one side was just aggregated on the join keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.session import estimated_bytes, create_small_dataframe

_SAMPLE_FRACTION = 0.02
# Sample counts below this are too small to estimate a key's frequency.
_MIN_SAMPLE_COUNT = 5


def join_lookup(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``facts``, which may have hot keys, to ``lookup``, which has few rows per key.

    The lookup is broadcast if its size is known to be within Spark's broadcast threshold. Otherwise each hot key
    is salted across tasks in proportion to its row count, and only its lookup rows are replicated per salt value.
    Without hot keys this is a plain join. ``facts`` must derive from materialized data with no intervening shuffle:
    it is read twice, and a retried task must assign the same salts.
    """
    return join_lookups(facts, [(lookup, join_keys)], how)


def join_lookups(
    facts: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]], how: str
) -> DataFrame:
    """Join ``facts`` to each ``(lookup, join_keys)`` pair in order, as in ``join_lookup``."""
    dfs = [facts, *(lookup for lookup, _ in lookups)]
    row_hash_col, salt_col, hot_key_col, n_salts_col = (
        unique_column_name(name, *dfs) for name in ("deal", "salt", "hot_key", "pieces")
    )
    joined = facts.withColumn(row_hash_col, F.hash(F.monotonically_increasing_id()))
    hot_keys_per_lookup = [
        None if _is_broadcastable(lookup) else _find_hot_keys(facts, join_keys)
        for lookup, join_keys in lookups
    ]
    if not any(hot_keys_per_lookup):
        joined = facts
    for (lookup, join_keys), hot_keys in zip(lookups, hot_keys_per_lookup):
        if hot_keys is None:
            lookup = F.broadcast(lookup)
        elif hot_keys:
            salt_counts = F.broadcast(
                create_small_dataframe(
                    facts.sparkSession,
                    hot_keys,
                    f"{hot_key_col} bigint, {n_salts_col} int",
                )
            )
            is_hot = F.xxhash64(*join_keys) == F.col(hot_key_col)
            n_salts = F.coalesce(n_salts_col, F.lit(1))
            joined = joined.join(salt_counts, is_hot, "left").withColumn(
                salt_col, F.pmod(row_hash_col, n_salts)
            )
            lookup = lookup.join(salt_counts, is_hot, "left").withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            # Force a sort-merge join: duplicate rows compress so well that Spark might broadcast the fact table.
            joined, lookup = joined.drop(hot_key_col, n_salts_col), lookup.drop(
                hot_key_col, n_salts_col
            ).hint("merge")
            join_keys = [*join_keys, salt_col]
        joined = joined.join(lookup, list(join_keys), how).drop(salt_col)
    return joined.drop(row_hash_col)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose join key occurs in ``batch``.

    If the batch is read from files, Spark knows its size. It then broadcasts the keys of a small batch, which
    avoids shuffling the table, and uses a regular join for a large one.
    """
    return table.join(batch.select(*join_keys).distinct(), list(join_keys), "left_semi")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    while name in existing_cols:
        name += "_"
    return name


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def _find_hot_keys(facts: DataFrame, join_keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hash and number of salt values for each hot key.

    A key is hot if it has more than half the rows of an average partition, so there are fewer than
    ``2 * n_partitions`` hot keys. Sampling affects only the query plan, never the join result.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        facts.select(*join_keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*join_keys).alias("key"))
    )
    counts = sample.rollup("key").count().filter(F.col("count") > _MIN_SAMPLE_COUNT)
    top_counts = dict(counts.orderBy(F.desc("count")).take(2 * n_partitions + 1))
    rows_per_salt = max(top_counts.pop(None, 0) / (2 * n_partitions), _MIN_SAMPLE_COUNT)
    return [
        (key, math.ceil(count / rows_per_salt))
        for key, count in top_counts.items()
        if count > rows_per_salt
    ]
