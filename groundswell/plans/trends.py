"""Queries that compare the live event log with the stored baseline."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.analysis import bursts, coverage, evidence, retrospect, series, spread
from groundswell.sources.tables import load_table, repartition_if_small


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the dashboard's summary metrics for every historical window."""
    return retrospect.backtest(*_load_events_and_baseline(spark, data_dir))


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive trending windows into episodes, each with its start, end and peak."""
    return retrospect.find_episodes(*_load_events_and_baseline(spark, data_dir))


def trend_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trends detected for each combination of window length, minimum support and threshold."""
    return retrospect.sweep_parameters(*_load_events_and_baseline(spark, data_dir))


def window_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top subreddits by ratio, with their rank and status in the previous window."""
    return retrospect.build_leaderboard(*_load_events_and_baseline(spark, data_dir))


def late_trend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores changed by late events, flagging trends missed because of the delay."""
    return retrospect.find_late_corrections(*_load_events_and_baseline(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments dropped and trends missed for each allowed-lateness setting."""
    return retrospect.compute_lateness_costs(
        *_load_events_and_baseline(spark, data_dir)
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ratio quantiles by subreddit size, for threshold tuning."""
    return retrospect.estimate_ratio_quantiles(
        *_load_events_and_baseline(spark, data_dir)
    )


def unscored_live_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active subreddits that have no usable baseline for scoring."""
    return coverage.find_unscored_subreddits(
        *_load_events_and_baseline(spark, data_dir)
    )


def silent_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subreddits that meet the minimum support but have no comments in the last hour."""
    return coverage.silent(*_load_events_and_baseline(spark, data_dir))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each subreddit's stored baseline and its long-run live rate."""
    return coverage.drift(*_load_events_and_baseline(spark, data_dir))


def surge_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each trend for statistical significance to distinguish it from low-count noise."""
    return evidence.compute_significance(*_load_events_and_baseline(spark, data_dir))


def trend_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure author concentration to identify trends that depend on a single author."""
    return evidence.compute_author_concentration(
        *_load_events_and_baseline(spark, data_dir)
    )


def trend_top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring comments in each trending window."""
    return evidence.get_top_comments(*_load_events_and_baseline(spark, data_dir))


def trend_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that distinguish each subreddit's trending windows from its other windows."""
    events, baseline = _load_events_and_baseline(spark, data_dir)
    return evidence.find_distinctive_terms(
        repartition_if_small(events, "seq_no"), baseline
    )


def dense_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled window counts for charting each subreddit that meets the minimum support."""
    return series.build_dense_series(*_load_events_and_baseline(spark, data_dir))


def smoothed_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score windows against an exponentially smoothed baseline that adapts to recent traffic."""
    return series.compute_smoothed_scores(*_load_events_and_baseline(spark, data_dir))


def burst_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a subreddit's rate was most likely twice its baseline."""
    return bursts.find_bursts(*_load_events_and_baseline(spark, data_dir))


def surge_spread_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trending windows that are linked across subreddits by shared authors."""
    return spread.find_spread_groups(*_load_events_and_baseline(spark, data_dir))


def _load_events_and_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = load_table(spark, data_dir, "live_events")
    return events, load_table(spark, data_dir, "stored_baseline")
