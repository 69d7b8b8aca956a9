"""Queries that build, read and refine baseline rates."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.analysis import hourly
from groundswell.jobs.baseline import merge_events, rebuild_baseline
from groundswell.operators.baseline import (
    busiest,
    build_comment_baseline,
    filter_by_min_support,
)
from groundswell.operators.split import split_ordered
from groundswell.sources.storage import join_path
from groundswell.sources.stores import register_baseline
from groundswell.sources.tables import load_table, table_path
from groundswell.sources.workspace import scratch_folder


def batch_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the uploaded CSV files and return the baseline table it writes."""
    uploads_path = table_path(data_dir, "comment_files")
    output_path = scratch_folder(spark, "baseline")
    return rebuild_baseline(
        spark, uploads_path, output_path, uploads_table=True, allow_empty=True
    )


def history_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline from the export's history split."""
    history, _ = split_ordered(load_table(spark, data_dir, "raw_comments"), "row_no")
    return build_comment_baseline(history)


def top_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's top subreddits by comment volume, with their baseline metrics."""
    return busiest(build_comment_baseline(load_table(spark, data_dir, "raw_comments")))


def supported_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored rates that meet the minimum support from the baseline's SQL view."""
    view = register_baseline(spark, table_path(data_dir, "stored_baseline"))
    return filter_by_min_support(view).select(
        "subreddit", "total_comments", "avg_comments_per_hour"
    )


def merge_live_into_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored baseline merged with the live events."""
    baseline_path = table_path(data_dir, "stored_baseline")
    events_path = table_path(data_dir, "live_events")
    return merge_events(
        spark,
        baseline_path,
        events_path,
        join_path(scratch_folder(spark, "merge"), "baseline"),
    )


def hour_of_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline rate for each subreddit and hour of day."""
    return hourly.compute_hour_of_day_rates(load_table(spark, data_dir, "raw_comments"))


def seasonal_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against the same hour on earlier days, so daily peaks are not flagged as trends."""
    return hourly.compute_seasonal_scores(load_table(spark, data_dir, "raw_comments"))


def rolling_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against a trailing 24-hour baseline."""
    return hourly.compute_rolling_scores(load_table(spark, data_dir, "raw_comments"))


def surge_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline rates that exclude past surges."""
    return hourly.compute_surge_free_rates(load_table(spark, data_dir, "raw_comments"))
