"""Serve recovery score lookups from a stream of requests."""

from pyspark.sql import DataFrame, SparkSession

from labourtide.jobs.marts import publish_marts
from labourtide.operators.joins import filter_by_batch_keys
from labourtide.plans import serving
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import REQUESTS, SCORES
from labourtide.sources.warehouse import Warehouse
from labourtide.streaming.runner import run_stream

RECOVERY_INDEX = "recovery_index"
RECOVERY_RESPONSES = "recovery_answers"
_RESPONSE_SCHEMA = (
    "request_id bigint, requested_at timestamp, region_name string, status_code int, region string, "
    "shock_magnitude double, recovery_score double"
)


def serve_recovery_requests(
    inputs: Warehouse, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pipeline step: serve the recovery requests arriving in ``inputs`` from a startup snapshot of the scores."""
    scores_df = warehouse.read(SCORES).select(
        "region", "shock_magnitude", "recovery_score"
    )
    index_df = warehouse.store(RECOVERY_INDEX, serving.recovery_index(scores_df))

    def write_responses(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = warehouse.hold_batch(RECOVERY_RESPONSES, batch_df)
        lookup_df = filter_by_batch_keys(
            index_df, serving.with_name_key(requests_df, "region_name"), ["name_key"]
        )
        warehouse.append_once(
            RECOVERY_RESPONSES,
            serving.recovery_answers(requests_df, lookup_df),
            batch_id,
        )

    run_stream(
        inputs.stream(REQUESTS, settings.files_per_batch),
        warehouse,
        RECOVERY_RESPONSES,
        write_responses,
        settings,
    )
    return warehouse.read_appended(RECOVERY_RESPONSES, _RESPONSE_SCHEMA)


def stream_recovery_lookups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the marts, then serve each incoming recovery request from the scores exactly once."""
    inputs = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    publish_marts(inputs, warehouse, settings)
    return serve_recovery_requests(inputs, warehouse, settings)
