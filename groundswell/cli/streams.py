"""Streaming commands that watch a directory. Each resumes from its checkpoint when rerun with the same output."""

import math
import time
from json import loads

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell import schemas
from groundswell.jobs.ingest import publish_first, read_csv_comments
from groundswell.jobs.live import LiveDashboard
from groundswell.operators.landing import extract_field_columns, with_ordinal
from groundswell.settings import (
    MIN_SUPPORT,
    REFRESH_SECONDS,
    TREND_THRESHOLD,
    WINDOW_SECONDS,
    TrendRule,
)
from groundswell.sources.csv_files import stream_records
from groundswell.sources.envelopes import stream_envelopes
from groundswell.sources.queue import MessageQueue
from groundswell.sources.storage import require_disjoint_paths
from groundswell.sources.stores import counter_table
from groundswell.sources.tables import MAX_FILES_PER_BATCH, stream_parquet
from groundswell.streaming import activity, counting, producer, trends
from groundswell.streaming.archive import start_archiving
from groundswell.streaming.counting import LATENESS_SECONDS
from groundswell.streaming.runner import run_until_termination


def publish(
    spark: SparkSession,
    comments: str,
    messages: str,
    csv: bool = False,
    format: str = "parquet",
    options: str = "{}",
    sent_at: str | None = None,
    limit: int | None = None,
    order_by: str = "row_no",
    max_files: int = MAX_FILES_PER_BATCH,
    every: float | None = None,
) -> None:
    """Publish raw comments as keyed JSON messages."""
    require_disjoint_paths(spark, comments, messages)
    queue = MessageQueue(messages, format, loads(options))
    send_time = col(sent_at) if sent_at else None
    if not limit:
        stream = _read_comment_stream(spark, comments, csv, max_files)
        print(
            dict(
                run_until_termination(
                    producer.start_publishing(stream, queue, send_time, every=every)
                )
            )
        )
    elif csv:
        records = with_ordinal(read_csv_comments(spark, comments), "file_name")
        print(publish_first(records, queue, limit, "ordinal", send_time))
    else:
        print(
            publish_first(
                spark.read.parquet(comments), queue, limit, order_by, send_time
            )
        )


def intake(
    spark: SparkSession,
    folder: str,
    events: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
    every: float | None = None,
) -> None:
    """Convert CSV exports to events as they land in a directory."""
    records = stream_records(spark, folder, max_files, max_bytes)
    print(dict(run_until_termination(producer.start_intake(records, events, every))))


def count_messages(
    spark: SparkSession,
    messages: str,
    counters: str,
    format: str = "parquet",
    options: str = "{}",
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = -1,
    every: float | None = None,
) -> None:
    """Aggregate published messages into a counter table."""
    stream = MessageQueue(messages, format, loads(options)).stream(spark)
    table = counter_table(spark, counters)
    query = counting.start_message_counts(
        stream, table, window_seconds, _parse_allowed_lateness(lateness_seconds), every
    )
    print(dict(run_until_termination(query)))


def count_deliveries(
    spark: SparkSession,
    deliveries: str,
    counters: str,
    quarantine: str,
    json: bool = False,
    window_seconds: int = WINDOW_SECONDS,
    every: float | None = None,
) -> None:
    """Aggregate delivered message batches into a counter table."""
    stream = (
        stream_envelopes(spark, deliveries)
        if json
        else stream_parquet(spark, deliveries, schemas.DELIVERIES)
    )
    run_until_termination(
        counting.start_delivery_counts(
            stream, counters, quarantine, window_seconds, every
        )
    )


def count_events(
    spark: SparkSession,
    events: str,
    counters: str,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    every: float | None = None,
) -> None:
    """Aggregate decoded events into a counter table."""
    stream = _read_event_stream(spark, events)
    allowed_lateness = _parse_allowed_lateness(lateness_seconds)
    run_until_termination(
        counting.start_event_counts(
            stream, counters, window_seconds, allowed_lateness, every
        )
    )


def count_distinct(
    spark: SparkSession,
    events: str,
    counters: str,
    window_seconds: int = WINDOW_SECONDS,
    every: float | None = None,
) -> None:
    """Aggregate decoded events into a counter table, deduplicating by comment."""
    run_until_termination(
        counting.start_distinct_counts(
            _read_event_stream(spark, events), counters, window_seconds, every
        )
    )


def count_expiring(
    spark: SparkSession,
    events: str,
    counters: str,
    window_seconds: int = WINDOW_SECONDS,
    every: float | None = None,
) -> None:
    """Aggregate decoded events into counters that expire one hour after their last update."""
    run_until_termination(
        counting.start_expiring_counts(
            _read_backlog_as_one_batch(spark, events),
            counters,
            window_seconds,
            every=every,
        )
    )


def score(
    spark: SparkSession,
    events: str,
    baseline: str,
    scores: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    min_support: int = MIN_SUPPORT,
    threshold: float = TREND_THRESHOLD,
    lateness_seconds: int = -1,
    every: float | None = None,
) -> None:
    """Update a table of trend scores as events arrive."""
    stream = _read_event_stream(spark, events)
    rule = TrendRule(window_seconds, min_support, threshold)
    allowed_lateness = _parse_allowed_lateness(lateness_seconds)
    run_until_termination(
        trends.start_scoring(
            stream, baseline, scores, rule, allowed_lateness, slide_seconds, every=every
        )
    )


def alert(
    spark: SparkSession,
    events: str,
    baseline: str,
    alerts: str,
    window_seconds: int = WINDOW_SECONDS,
    min_support: int = MIN_SUPPORT,
    threshold: float = TREND_THRESHOLD,
    every: float | None = None,
) -> None:
    """Append an alert whenever a subreddit starts trending in a window."""
    rule = TrendRule(window_seconds, min_support, threshold)
    run_until_termination(
        trends.start_alerts(
            _read_backlog_as_one_batch(spark, events), baseline, alerts, rule, every
        )
    )


def archive(
    spark: SparkSession, events: str, table: str, every: float | None = None
) -> None:
    """Append events to the archive table, partitioned by date and hour."""
    run_until_termination(
        start_archiving(_read_event_stream(spark, events), table, every)
    )


def sessions(
    spark: SparkSession,
    events: str,
    table: str,
    gap_seconds: int = WINDOW_SECONDS,
    every: float | None = None,
) -> None:
    """Group each subreddit's events into session windows."""
    run_until_termination(
        activity.start_sessions(
            _read_event_stream(spark, events), table, gap_seconds, every
        )
    )


def busiest(
    spark: SparkSession, events: str, summary: str, every: float | None = None
) -> None:
    """Track heavy hitters (subreddits with at least one percent of events) in bounded memory."""
    run_until_termination(
        activity.start_busiest(_read_event_stream(spark, events), summary, every=every)
    )
    activity.read_busiest(spark, summary).orderBy(
        "estimated_comments", ascending=False
    ).show(125)


def live(
    spark: SparkSession,
    comments: str,
    baseline: str,
    work_dir: str,
    snapshot: str,
    csv: bool = False,
    max_files: int = MAX_FILES_PER_BATCH,
    window_seconds: int = WINDOW_SECONDS,
    min_support: int = MIN_SUPPORT,
    threshold: float = TREND_THRESHOLD,
    refresh_seconds: float = REFRESH_SECONDS,
    run_seconds: float | None = None,
) -> None:
    """Publish, count and serve using wall-clock time, refreshing the snapshot periodically."""
    deadline = time.monotonic() + (math.inf if run_seconds is None else run_seconds)
    stream = _read_comment_stream(spark, comments, csv, max_files)
    rule = TrendRule(window_seconds, min_support, threshold)
    with LiveDashboard(stream, baseline, work_dir, snapshot, rule) as dashboard:
        dashboard.keep_refreshing(
            refresh_seconds, until=lambda _: time.monotonic() >= deadline
        )


COMMANDS = (
    live,
    publish,
    intake,
    count_messages,
    count_deliveries,
    count_events,
    count_distinct,
    count_expiring,
    score,
    alert,
    archive,
    sessions,
    busiest,
)


def _read_comment_stream(
    spark: SparkSession, path: str, csv: bool, max_files: int
) -> DataFrame:
    if csv:
        return extract_field_columns(stream_records(spark, path, max_files))
    return stream_parquet(spark, path, spark.read.parquet(path).schema, max_files)


def _read_event_stream(spark: SparkSession, path: str) -> DataFrame:
    return stream_parquet(spark, path, schemas.LIVE_EVENTS)


def _read_backlog_as_one_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read all pending files in one micro-batch, so file order does not affect order-sensitive jobs."""
    return stream_parquet(spark, path, schemas.LIVE_EVENTS, max_files=None)


def _parse_allowed_lateness(seconds: int) -> int | None:
    return None if seconds < 0 else seconds
