"""Aggregate streams into a counter table that the serving layer can read while windows are still open."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    sha2,
    struct,
    timestamp_seconds,
    to_json,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.clock import clamp_epoch
from groundswell.operators import counters
from groundswell.operators.messages import validate_deliveries, rejected
from groundswell.operators.payloads import filter_valid_messages, validate_payloads
from groundswell.schemas import WINDOW_KEY, EVENT_FIELDS
from groundswell.settings import RETENTION_SECONDS, WINDOW_SECONDS
from groundswell.sources.hourly_log import HourlyLog, with_partition_columns
from groundswell.sources.storage import join_path, exists
from groundswell.sources.stores import counter_table
from groundswell.sources.tables import single_row
from groundswell.sources.versioned import VersionedTable, append_batch
from groundswell.sources.workspace import cached
from groundswell.streaming.runner import PROGRESS_FOLDER, start_batch_sink

log = logging.getLogger(__name__)

LATENESS_SECONDS = 3600

_DEDUP_STATE_SCHEMA = "fingerprint BINARY, subreddit STRING, window_start BIGINT"


def start_counting(
    df: DataFrame,
    arrival_col: str,
    table: VersionedTable,
    open_seconds: int | None,
    output: str,
    every: float | None,
    after_batch: Callable[[int], None] = lambda _: None,
) -> StreamingQuery:
    """Maintain counters for a stream with ``subreddit``, ``window_start`` and an arrival time in ``arrival_col``.

    If ``open_seconds`` is None, each batch increments the stored counts, so late rows are never dropped
    and the query is stateless. Otherwise see :func:`_watermarked_counters`.
    """

    def upsert_changes(changes: DataFrame, batch_id: int) -> None:
        table.upsert(changes, batch_id)
        after_batch(batch_id)

    def increment_counters(batch: DataFrame, batch_id: int) -> None:
        with cached(counters.aggregate_counters(batch, arrival_col)) as increments:
            stored_counters = counters.filter_by_window_range(
                table.read(before=batch_id),
                increments.agg(*counters.window_range_aggregates()).first(),
            )
            upsert_changes(
                counters.get_updated_counters(stored_counters, increments), batch_id
            )

    if open_seconds is None:
        return start_batch_sink(
            df.select(*WINDOW_KEY, arrival_col), increment_counters, output, every
        )
    return start_batch_sink(
        _watermarked_counters(df, arrival_col, open_seconds),
        upsert_changes,
        output,
        every,
    )


def window_open_seconds(
    window_seconds: int, lateness_seconds: int | None
) -> int | None:
    """Return how long a window accepts rows after its start, or None if lateness is unbounded."""
    return None if lateness_seconds is None else window_seconds + lateness_seconds


def start_event_counts(
    events: DataFrame,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = LATENESS_SECONDS,
    every: float | None = None,
) -> StreamingQuery:
    """Count decoded events. Closed windows keep their counts in the table."""
    windowed_events = counters.assign_windows(events, window_seconds)
    table = counter_table(events.sparkSession, output)
    return start_counting(
        windowed_events,
        "arrived_at",
        table,
        window_open_seconds(window_seconds, lateness_seconds),
        output,
        every,
    )


def start_distinct_counts(
    events: DataFrame,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    every: float | None = None,
) -> StreamingQuery:
    """Count events deduplicated on all seven fields, regardless of how far apart duplicates arrive.

    This handles both queue redeliveries and producer retries. Each comment's fingerprint is logged
    under ``output``, and the counters affected by a batch are recomputed from that log.
    """
    table = counter_table(events.sparkSession, output)
    dedup_log = HourlyLog(
        events.sparkSession,
        join_path(output, "_comments", "seen"),
        _DEDUP_STATE_SCHEMA,
        "fingerprint",
    )

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            comments = dedup_log.read(folders=dedup_log.add(batch))
            distinct_counts = comments.groupBy(*WINDOW_KEY).agg(
                count("*").alias("comment_count")
            )
            affected_counters = counters.aggregate_counters(batch, "arrived_at").drop(
                "comment_count"
            )
            table.upsert(
                distinct_counts.join(affected_counters, list(WINDOW_KEY)), batch_id
            )

    fingerprint = unhex(sha2(to_json(struct(*EVENT_FIELDS)), 256)).alias("fingerprint")
    windowed_events = counters.assign_windows(events, window_seconds).select(
        fingerprint, *WINDOW_KEY, "arrived_at"
    )
    return start_batch_sink(
        with_partition_columns(windowed_events, clamp_epoch(col("window_start"))),
        count_batch,
        output,
        every,
    )


def start_message_counts(
    messages: DataFrame,
    table: VersionedTable,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = None,
    every: float | None = None,
) -> StreamingQuery:
    """Count keyed JSON messages. Each batch reports ``processed`` and ``failed`` as observed metrics."""
    validated_messages = validate_payloads(
        messages, col("value"), col("timestamp"), window_seconds
    )
    observed_messages = validated_messages.select(
        *WINDOW_KEY, "timestamp", "reason"
    ).observe("counter", *_message_counts())
    open_seconds = window_open_seconds(window_seconds, lateness_seconds)
    return start_counting(
        filter_valid_messages(observed_messages),
        "timestamp",
        table,
        open_seconds,
        table.path,
        every,
    )


def start_delivery_counts(
    deliveries: DataFrame,
    output: str,
    quarantine: str,
    window_seconds: int = WINDOW_SECONDS,
    every: float | None = None,
) -> StreamingQuery:
    """Count the valid messages in each delivery and write invalid ones to ``quarantine``.

    Each batch increments the stored counts, so late messages are never dropped and
    the query is stateless.
    """
    spark = deliveries.sparkSession
    if exists(spark, join_path(quarantine, "batch_id=0")) and not exists(
        spark, join_path(output, PROGRESS_FOLDER)
    ):
        raise ValueError(
            f"{quarantine} belongs to another stream; its batches would be taken for this one's"
        )
    table = counter_table(spark, output)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        rejected_payload = when(col("reason").isNotNull(), col("data")).alias("data")
        messages = validate_deliveries(batch, window_seconds).select(
            "delivery_id",
            "record_no",
            "received_at",
            *WINDOW_KEY,
            "reason",
            rejected_payload,
        )
        with cached(messages):
            batch_stats = messages.agg(
                *_message_counts(), *counters.window_range_aggregates()
            ).first()
            append_batch(rejected(messages).hint("rebalance"), quarantine, batch_id)
            stored_counters = counters.filter_by_window_range(
                table.read(before=batch_id), batch_stats
            )
            increments = counters.aggregate_counters(
                filter_valid_messages(messages), "received_at"
            )
            table.upsert(
                counters.get_updated_counters(stored_counters, increments), batch_id
            )
        log.info(
            "batch %d: %d messages processed, %d failed",
            batch_id,
            batch_stats.processed,
            batch_stats.failed,
        )

    return start_batch_sink(deliveries, count_batch, output, every)


def start_expiring_counts(
    events: DataFrame,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    retention_seconds: int = RETENTION_SECONDS,
    every: float | None = None,
) -> StreamingQuery:
    """Maintain counters that expire ``retention_seconds`` after their last update.

    Expiry is based on ``arrived_at``. Rows may be unordered within a batch, but out-of-order batches are rejected.
    Only unexpired counters are stored, so the retention period bounds the table size.
    """
    spark = events.sparkSession
    table = counter_table(spark, output)
    clock_table = VersionedTable(spark, join_path(output, "_clock"), "clock BIGINT", [])

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        min_arrival, max_arrival = batch.agg(
            unix_seconds(F.min("arrived_at")), unix_seconds(F.max("arrived_at"))
        ).first()
        if max_arrival is None:
            return
        if (
            not clock_table.read(before=batch_id)
            .filter(col("clock") > min_arrival)
            .isEmpty()
        ):
            raise ValueError(
                f"events that arrived at {min_arrival} came after later ones; start over with a new output"
            )
        updated_counters = counters.count_with_expiry(
            table.read(before=batch_id), batch, window_seconds, retention_seconds
        )
        table.replace(
            counters.filter_unexpired(updated_counters, max_arrival), batch_id
        )
        clock_table.replace(single_row(spark, clock=max_arrival), batch_id)

    projected_events = events.select("subreddit", "ingested_epoch", "arrived_at")
    return start_batch_sink(projected_events, count_batch, output, every)


def _watermarked_counters(
    df: DataFrame, arrival_col: str, open_seconds: int
) -> DataFrame:
    """Aggregate counters with a watermark that evicts window state and drops late rows after ``open_seconds``.

    Event time is the window start capped at the arrival time, so a future-dated row cannot close windows
    early. Watermarks only apply after epoch 0 and up to the last supported calendar date.
    """

    def to_clamped_timestamp(epoch: Column) -> Column:
        return timestamp_seconds(clamp_epoch(epoch))

    timestamped_df = df.withColumn(
        "reached",
        to_clamped_timestamp(least("window_start", unix_seconds(arrival_col))),
    )
    timestamped_df = timestamped_df.withWatermark("reached", f"{open_seconds} seconds")
    # Copy the event-time metadata so that Spark compares the watermark with each window's start.
    opens_at = to_clamped_timestamp(col("window_start")).alias(
        "opens_at", metadata=timestamped_df.schema["reached"].metadata
    )
    window_groups = timestamped_df.select(*WINDOW_KEY, arrival_col, opens_at).groupBy(
        *WINDOW_KEY, "opens_at"
    )
    return window_groups.agg(*counters.counter_aggregates(arrival_col)).drop("opens_at")


def _message_counts() -> list[Column]:
    return [
        count_if(col("reason").isNull()).alias("processed"),
        count("reason").alias("failed"),
    ]
