"""Activity count queries that do not require a baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from groundswell.analysis import activity, transport
from groundswell.functions.clock import MICROS_PER_SECOND
from groundswell.jobs.counters import compact_counters, correct_counters
from groundswell.operators.counters import counters_as_of
from groundswell.sources.storage import join_path
from groundswell.sources.tables import load_table, table_path
from groundswell.sources.workspace import scratch_folder


def window_counts_as_of(
    spark: SparkSession, data_dir: str, seconds_ago: int = 1800
) -> DataFrame:
    """Return the open window's counters as of ``seconds_ago`` seconds before the latest arrival."""
    events = load_table(spark, data_dir, "live_events")
    as_of_micros = unix_micros(F.max("arrived_at")) - seconds_ago * MICROS_PER_SECOND
    return counters_as_of(
        events, timestamp_micros(lit(events.agg(as_of_micros).first()[0]).cast("long"))
    )


def expire_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the counter store, dropping counters that had expired as of its last update."""
    output_path = join_path(scratch_folder(spark, "expire"), "counters")
    return compact_counters(spark, table_path(data_dir, "window_counters"), output_path)


def reconcile_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a faulty consumer's counters against the event log and report each counter's outcome."""
    counters_path = table_path(data_dir, "drifted_counters")
    log_path = table_path(data_dir, "event_log")
    return correct_counters(
        spark,
        counters_path,
        log_path,
        join_path(scratch_folder(spark, "reconcile"), "counters"),
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up comments, votes and authors by window, hour and day, per subreddit and site-wide."""
    return activity.rollup_activity(load_table(spark, data_dir, "live_events"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors in each subreddit, per day and overall."""
    return activity.estimate_distinct_authors(
        load_table(spark, data_dir, "raw_comments")
    )


def clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window counts by ingestion time with those by comment creation time."""
    return transport.compare_clocks(load_table(spark, data_dir, "live_events"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival lag per window to help tune allowed lateness and retention."""
    return transport.compute_lag_profile(load_table(spark, data_dir, "live_events"))
