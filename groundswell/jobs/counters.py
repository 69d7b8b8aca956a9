"""Counter table maintenance jobs. Each job writes a new table and leaves its input unchanged."""

from pyspark.sql import DataFrame, SparkSession

from groundswell import schemas
from groundswell.operators.counters import (
    apply_increments,
    get_last_update_epoch,
    reconcile,
    aggregate_counters,
    filter_unexpired,
)
from groundswell.operators.messages import validate_deliveries
from groundswell.operators.payloads import filter_valid_messages
from groundswell.settings import WINDOW_SECONDS
from groundswell.sources.ledger import merge_idempotently, rewrite_table
from groundswell.sources.storage import require_disjoint_paths
from groundswell.sources.stores import read_counters
from groundswell.sources.tables import read_deliveries


def apply_deliveries(
    spark: SparkSession,
    counters_path: str,
    deliveries_path: str,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Increment the counters from delivered messages, skipping deliveries that were already applied."""
    require_disjoint_paths(spark, deliveries_path, output)

    def increment_counters(new_deliveries: DataFrame) -> DataFrame:
        messages = filter_valid_messages(
            validate_deliveries(new_deliveries, window_seconds)
        )
        return apply_increments(
            read_counters(spark, counters_path),
            aggregate_counters(messages, "received_at"),
        )

    return merge_idempotently(
        read_deliveries(spark, deliveries_path),
        "delivery_id",
        increment_counters,
        counters_path,
        output,
    )


def compact_counters(
    spark: SparkSession, counters_path: str, output: str, as_of: int | None = None
) -> DataFrame:
    """Drop counters that have expired by epoch time ``as_of``, which defaults to the last update."""
    counters = read_counters(spark, counters_path)
    return rewrite_table(
        filter_unexpired(
            counters, get_last_update_epoch(counters) if as_of is None else as_of
        ),
        counters_path,
        output,
    )


def correct_counters(
    spark: SparkSession,
    counters_path: str,
    event_log_path: str,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Reconcile the counters against an event log, for the windows that the log fully covers."""
    require_disjoint_paths(spark, event_log_path, output)
    events = spark.read.schema(schemas.LIVE_EVENTS).parquet(event_log_path)
    return rewrite_table(
        reconcile(read_counters(spark, counters_path), events, window_seconds),
        counters_path,
        output,
    )
