"""Queries that replay the live event log through a streaming job and return its output table.

Jobs whose results do not depend on arrival order read the log files in place. The others
receive ordered batches. Windows are never closed, so the results are exact, except in queries
that exercise late-data handling.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from groundswell.jobs.baseline import rebuild_from_archive
from groundswell.operators.scoring import is_trending
from groundswell.plans.baselines import history_baseline
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import TrendRule
from groundswell.sources.replay import (
    ReplaySource,
    split_at_time_midpoint,
    split_into_ordered_batches,
)
from groundswell.sources.stores import counter_table, write_baseline
from groundswell.sources.tables import load_table, stream_table, table_path
from groundswell.sources.workspace import scratch_folder
from groundswell.streaming import activity, archive, counting, trends
from groundswell.streaming.runner import replay, run_until_termination


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the stream halfway through the log and return window counts at the stop and after resuming."""
    event_log, source = _prepare_replay(spark, data_dir)
    table = counter_table(spark, scratch_folder(spark, "counters"))
    start_query = partial(
        counting.start_event_counts, output=table.path, lateness_seconds=None
    )
    first_half, second_half = split_at_time_midpoint(event_log, "arrived_at")

    replay([first_half], source, start_query)
    counts_at_stop = table.read().select(
        *WINDOW_KEY, col("comment_count").alias("count_at_stop")
    )
    replay([second_half], source, start_query)
    joined = table.read().join(counts_at_stop, list(WINDOW_KEY), "left")
    return joined.select(
        *WINDOW_KEY, zeroifnull("count_at_stop").alias("count_at_stop"), "comment_count"
    )


def stream_counts_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming window counts with one hour of allowed lateness after each window ends."""
    event_log, source = _prepare_replay(spark, data_dir)
    table = counter_table(spark, scratch_folder(spark, "counters"))
    start_query = partial(counting.start_event_counts, output=table.path)
    replay(
        split_into_ordered_batches(event_log, "seq_no", count=3), source, start_query
    )
    return table.read().drop("expiry_time")


def stream_counter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpired counters at the end of a stream with a one-hour idle TTL."""
    event_log, source = _prepare_replay(spark, data_dir)
    table = counter_table(spark, scratch_folder(spark, "counters"))
    start_query = partial(counting.start_expiring_counts, output=table.path)
    replay(
        split_into_ordered_batches(event_log, "arrived_at", count=2),
        source,
        start_query,
    )
    return table.read()


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per window after deduplicating redeliveries and retries."""
    events = stream_table(spark, data_dir, "live_events")
    output_path = scratch_folder(spark, "counters")
    run_until_termination(counting.start_distinct_counts(events, output_path))
    return counter_table(spark, output_path).read().drop("expiry_time")


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subreddit's events, starting a new session after a gap of over five minutes."""
    events = stream_table(spark, data_dir, "live_events")
    output_path = scratch_folder(spark, "sessions")
    run_until_termination(activity.start_sessions(events, output_path))
    return activity.read_sessions(spark, output_path)


def approx_busiest_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (subreddits with at least 1% of events) using a fixed-size sketch."""
    events = stream_table(spark, data_dir, "live_events")
    output_path = scratch_folder(spark, "busiest")
    run_until_termination(activity.start_busiest(events, output_path))
    return activity.read_busiest(spark, output_path)


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events by date and hour and return the archive with redeliveries deduplicated."""
    events = stream_table(spark, data_dir, "live_events")
    output_path = scratch_folder(spark, "archive")
    run_until_termination(archive.start_archiving(events, output_path))
    return archive.read_archive(spark, output_path)


def baseline_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event stream and rebuild the baseline from that archive."""
    events = stream_table(spark, data_dir, "live_events")
    archive_path = scratch_folder(spark, "archive")
    run_until_termination(archive.start_archiving(events, archive_path))
    return rebuild_from_archive(spark, archive_path, scratch_folder(spark, "baseline"))


def stream_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score per window for each subreddit that meets the minimum support."""
    events = stream_table(spark, data_dir, "live_events")
    output_path = scratch_folder(spark, "scores")
    baseline_path = table_path(data_dir, "stored_baseline")
    run_until_termination(trends.start_scoring(events, baseline_path, output_path))
    scores = trends.get_score_table(spark, output_path).read()
    return scores.withColumnRenamed("comment_count", "current_5min").drop(
        "baseline_version"
    )


def stream_sliding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trends in five-minute sliding windows with a one-minute slide."""
    events = stream_table(spark, data_dir, "live_events")
    output_path = scratch_folder(spark, "scores")
    baseline_path = table_path(data_dir, "stored_baseline")
    run_until_termination(
        trends.start_scoring(events, baseline_path, output_path, slide_seconds=60)
    )
    return (
        trends.get_score_table(spark, output_path)
        .read()
        .filter(is_trending())
        .select(*WINDOW_KEY, "comment_count", "ratio")
    )


def stream_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per trending subreddit and window, triggered by the event that reaches the threshold."""
    event_log, source = _prepare_replay(spark, data_dir)
    baseline_path = table_path(data_dir, "stored_baseline")
    output_path = scratch_folder(spark, "alerts")
    start_query = partial(
        trends.start_alerts, baseline_path=baseline_path, output=output_path
    )
    replay(
        split_into_ordered_batches(event_log, "seq_no", count=2), source, start_query
    )
    return trends.read_alerts(spark, output_path)


def stream_baseline_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream whose baseline is replaced halfway through without restarting the query.

    The first half uses the export's historical baseline and the second half uses the stored baseline.
    """
    event_log, source = _prepare_replay(spark, data_dir)
    baseline_path = scratch_folder(spark, "baseline")
    output_path = scratch_folder(spark, "scores")
    baselines = history_baseline(spark, data_dir), load_table(
        spark, data_dir, "stored_baseline"
    )

    rule = TrendRule(min_support=0)
    query = trends.start_scoring(
        source.stream, baseline_path, output_path, rule, keep_unsupported=True, every=0
    )
    try:
        for baseline, events in zip(
            baselines, split_at_time_midpoint(event_log, "arrived_at")
        ):
            write_baseline(baseline, baseline_path, versioned=True)
            source.deliver(events)
            query.processAllAvailable()
    finally:
        query.stop()
    scores = trends.get_score_table(spark, output_path).read()
    return scores.select(
        *WINDOW_KEY, "comment_count", "baseline_version", "baseline_per_hour", "ratio"
    )


def _prepare_replay(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ReplaySource]:
    """Return the event log with only the columns needed for counting, and an empty replay source."""
    events = load_table(spark, data_dir, "live_events")
    event_log = events.select("seq_no", "arrived_at", "subreddit", "ingested_epoch")
    return event_log, ReplaySource(
        spark, scratch_folder(spark, "feed"), event_log.schema
    )
