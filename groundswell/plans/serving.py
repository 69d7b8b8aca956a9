"""Queries for current trends: the serving-layer merge, its snapshot and the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.jobs.end_to_end import run_end_to_end
from groundswell.jobs.live import LiveDashboard
from groundswell.jobs.serving import load_dashboard, load_serving_view, serve_trends
from groundswell.operators import dashboard
from groundswell.operators.keyed import detect_trends
from groundswell.operators.scoring import rank_trends
from groundswell.operators.serving import ServingView, merge_batch_and_live_totals
from groundswell.settings import DAY, WINDOW_SECONDS, TrendRule
from groundswell.sources.snapshot import read_snapshot
from groundswell.sources.storage import join_path
from groundswell.sources.tables import load_table, stream_table, table_path
from groundswell.sources.workspace import materialize, scratch_folder

# An export is a sample of the traffic, so few of its subreddits would reach the default minimum support.
SAMPLED_EXPORT_RULE = TrendRule(min_support=10)

# Individual users generate far fewer events than subreddits, so they are scored in daily windows.
USER_ACTIVITY_RULE = TrendRule(window_seconds=DAY, min_support=50)


def trends_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the ranked trends for the export's last window."""
    export_path = table_path(data_dir, "raw_comments")
    work_dir = scratch_folder(spark, "run")
    result = run_end_to_end(
        spark, export_path, work_dir, _snapshot_path(spark), rule=SAMPLED_EXPORT_RULE
    )
    return rank_trends(result.scores)


def serving_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job and return the ranked scores it publishes for the open window."""
    return rank_trends(
        serve_trends(spark, *_store_paths(data_dir), _snapshot_path(spark)).scores
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job and return its JSON snapshot as a single row."""
    snapshot_path = _snapshot_path(spark)
    serve_trends(spark, *_store_paths(data_dir), snapshot_path)
    return read_snapshot(spark, snapshot_path)


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot and load it as dashboard data, one row per result."""
    snapshot_path = _snapshot_path(spark)
    serve_trends(spark, *_store_paths(data_dir), snapshot_path)
    return load_dashboard(spark, snapshot_path)


def live_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard data for each wall-clock window in which the live job ingested the export.

    Comments are sent without throttling, so the rates reflect backlog processing throughput.
    """
    comments = stream_table(spark, data_dir, "raw_comments", spread_by="row_no")
    snapshot_path = _snapshot_path(spark)
    baseline_path = table_path(data_dir, "stored_baseline")
    work_dir = scratch_folder(spark, "live")
    with LiveDashboard(
        comments, baseline_path, work_dir, snapshot_path, batch_seconds=0
    ) as live_dashboard:
        live_dashboard.catch_up()
        results = materialize(load_dashboard(spark, snapshot_path))
        for window_start in live_dashboard.counted_windows()[:-1]:
            live_dashboard.refresh(window_start + WINDOW_SECONDS - 1)
            results = results.union(materialize(load_dashboard(spark, snapshot_path)))
    return results


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics of a serving run."""
    return _open_serving_view(spark, data_dir).summary().drop("generated_at")


def trending_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently trending subreddits, highest ratio first."""
    return dashboard.trending_panel(_open_serving_view(spark, data_dir).scores())


def top_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top subreddits by ratio in the open window."""
    return dashboard.ratio_panel(_open_serving_view(spark, data_dir).scores())


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and baseline rates for the top subreddits by ratio."""
    return dashboard.comparison_panel(_open_serving_view(spark, data_dir).scores())


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of scored subreddits by status (trending or normal)."""
    return dashboard.status_panel(_open_serving_view(spark, data_dir).scores())


def open_window_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate scores from the elapsed portion of the open window."""
    return _open_serving_view(spark, data_dir).projection()


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends that started, continued or ended in the last closed window."""
    return _open_serving_view(spark, data_dir).transitions()


def unified_comment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch and live views into an up-to-date comment total per subreddit."""
    baseline = load_table(spark, data_dir, "stored_baseline")
    return merge_batch_and_live_totals(
        baseline, load_table(spark, data_dir, "window_counters")
    )


def keyed_event_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run trend detection on user events to flag unusually active users on the last day."""
    events = spark.read.parquet(table_path(data_dir, "events"))
    return detect_trends(events, "user_id", "ts", ["event_id"], USER_ACTIVITY_RULE)


def _store_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "stored_baseline"), table_path(
        data_dir, "window_counters"
    )


def _open_serving_view(spark: SparkSession, data_dir: str) -> ServingView:
    return load_serving_view(spark, *_store_paths(data_dir))


def _snapshot_path(spark: SparkSession) -> str:
    return join_path(scratch_folder(spark, "dashboard"), "snapshot.json")
