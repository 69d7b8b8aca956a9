"""Queries on the message batches that the queue delivers."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.analysis import transport
from groundswell.jobs.counters import apply_deliveries
from groundswell.jobs.ingest import quarantine_messages
from groundswell.operators.messages import validate_deliveries, summarise_deliveries
from groundswell.operators.payloads import filter_valid_messages
from groundswell.sources.storage import join_path
from groundswell.sources.stores import counter_table
from groundswell.sources.tables import (
    load_table,
    read_deliveries,
    stream_table,
    table_path,
)
from groundswell.sources.workspace import scratch_folder
from groundswell.streaming.counting import start_delivery_counts
from groundswell.streaming.runner import run_until_termination


def decode_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message with its subreddit, event time and window."""
    return filter_valid_messages(
        validate_deliveries(_load_deliveries(spark, data_dir))
    ).select(
        "delivery_id",
        "record_no",
        "subreddit",
        "event_epoch",
        "window_start",
        "key_defaulted",
        "time_defaulted",
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    output_path = scratch_folder(spark, "rejected")
    return quarantine_messages(spark, table_path(data_dir, "deliveries"), output_path)


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed and failed message counts for each delivery, including empty deliveries."""
    deliveries = _load_deliveries(spark, data_dir)
    return summarise_deliveries(validate_deliveries(deliveries, keep_empty=True))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-window health metrics for monitoring the live layer."""
    return transport.compute_delivery_health(_load_deliveries(spark, data_dir))


def count_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries into an empty counter store and return the resulting table."""
    output_path = scratch_folder(spark, "counters")
    quarantine_path = scratch_folder(spark, "rejected")
    deliveries = stream_table(spark, data_dir, "deliveries", spread_by="delivery_id")
    run_until_termination(
        start_delivery_counts(deliveries, output_path, quarantine_path)
    )
    return counter_table(spark, output_path).read()


def upsert_counter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counters after upserting the counts from all deliveries."""
    counters_path = table_path(data_dir, "window_counters")
    deliveries_path = table_path(data_dir, "deliveries")
    output_path = join_path(scratch_folder(spark, "merge"), "counters")
    return apply_deliveries(spark, counters_path, deliveries_path, output_path)


def message_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the queue load per partition key."""
    return transport.compute_key_load(load_table(spark, data_dir, "deliveries"))


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overcount caused by redelivered messages for each affected counter."""
    return transport.find_inflated_counters(_load_deliveries(spark, data_dir))


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(data_dir, "deliveries"))
