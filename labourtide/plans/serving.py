"""Responses for the three read endpoints: region list, region forecast and region recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.operators.joins import join_lookup
from labourtide.operators.ranking import top_n_rows, add_row_number
from labourtide.plans import forecasts
from labourtide.plans.panel import RATIOS

# Status codes and error message that callers expect.
HTTP_OK = 200
HTTP_NOT_FOUND = 404
NOT_FOUND_DETAIL = "Region '%s' not found."


def as_json(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def leaderboard(scores: DataFrame) -> DataFrame:
    """Rank all regions by descending recovery score, with nulls first so missing scores are noticed."""
    entries = scores.select("region", "recovery_score", "shock_magnitude", *RATIOS)
    return add_row_number(
        entries, [F.desc_nulls_first("recovery_score"), "region"], "place"
    )


def with_name_key(df: DataFrame, name_col: str) -> DataFrame:
    """Add ``name_key``, a case-insensitive join key. Whitespace and accents are preserved."""
    return df.withColumn("name_key", F.lower(name_col))


def filter_by_region_name(df: DataFrame, region_name: str) -> DataFrame:
    """Filter to one region, using the same case-insensitive matching as requests."""
    return df.filter(F.lower("region") == F.lower(F.lit(region_name)))


def _resolve_requests(
    requests: DataFrame, endpoint: str, lookup: DataFrame
) -> DataFrame:
    endpoint_requests = with_name_key(
        requests.filter(F.col("endpoint") == endpoint), "region_name"
    )
    status = F.when(F.col("region").isNull(), HTTP_NOT_FOUND).otherwise(HTTP_OK)
    return join_lookup(endpoint_requests, lookup, ["name_key"], "left").withColumn(
        "status_code", status
    )


def recovery_index(scores: DataFrame) -> DataFrame:
    """Deduplicate scores by ``name_key``. If names differ only in case, keep the first in sort order."""
    return top_n_rows(with_name_key(scores, "region"), ["region"], 1, ["name_key"])


def recovery_answers(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Join each recovery request to its ``recovery_index`` record and add a ``status_code``."""
    record_cols = [name for name in index.columns if name != "name_key"]
    return _resolve_requests(requests, "recovery", index).select(
        "request_id", "requested_at", "region_name", "status_code", *record_cols
    )


def lookup_forecasts(requests: DataFrame, forecast: DataFrame) -> DataFrame:
    """Join each forecast request to all matching forecast rows; unmatched requests get one row with nulls."""
    section = F.when(F.col("is_forecast"), "forecast").otherwise("historical")
    lookup = with_name_key(forecast, "region").withColumn("section", section)
    return _resolve_requests(requests, "forecast", lookup).select(
        "request_id",
        "region_name",
        "status_code",
        "section",
        "region",
        "year",
        *forecasts.PREDICTED
    )


def _collect_forecast_sections(
    forecast: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Collect the rows of each ``key`` into historical and forecast arrays, sorted by year and region.

    Each key has one row per region spelling and year.
    """

    def collect_where(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct(*forecasts.COLUMNS)))
        )

    is_forecast = F.col("is_forecast")
    return (
        forecasts.in_whole_persons(forecast)
        .groupBy(key)
        .agg(
            collect_where(~is_forecast).alias("historical"),
            collect_where(is_forecast).alias("forecast"),
            *extra_aggs
        )
    )


def _with_response_body(
    resolved_requests: DataFrame, success_body: Column
) -> DataFrame:
    error_body = as_json(
        F.format_string(NOT_FOUND_DETAIL, F.coalesce("region_name", F.lit(""))).alias(
            "detail"
        )
    )
    body = F.when(F.col("status_code") == HTTP_OK, success_body).otherwise(error_body)
    return resolved_requests.select(
        "request_id", "region_name", "status_code", "region", body.alias("body")
    )


def forecast_responses(requests: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build a JSON ``body`` per forecast request, with the name as requested and the rows of all matching regions.

    The ``region`` column is the first matching region in sort order.
    """
    sections = _collect_forecast_sections(
        with_name_key(forecast, "region"), "name_key", F.min("region").alias("region")
    )
    success_body = as_json(
        F.col("region_name").alias("region"), "historical", "forecast"
    )
    return _with_response_body(
        _resolve_requests(requests, "forecast", sections), success_body
    )


def recovery_responses(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Build a JSON ``body`` per recovery request from the matching score record, with the region name as stored."""
    return _with_response_body(
        recovery_answers(requests, recovery_index(scores)), as_json(*scores.columns)
    )


def documents(scores: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build two JSON documents per region: its score record, and its historical and forecast series."""
    return scores.join(_collect_forecast_sections(forecast, "region"), "region").select(
        "region",
        F.size("historical").alias("n_historical"),
        F.size("forecast").alias("n_forecast"),
        as_json(*scores.columns).alias("recovery_json"),
        as_json("region", "historical", "forecast").alias("forecast_json"),
    )
