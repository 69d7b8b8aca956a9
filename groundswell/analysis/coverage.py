"""Reports on issues the serving merge does not surface: unscored subreddits and stale baselines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    try_subtract,
    unix_seconds,
    when,
    zeroifnull,
)

from groundswell.functions.aggregates import argmax
from groundswell.functions.rates import is_usable_rate
from groundswell.operators.counters import window_counts
from groundswell.operators.scoring import get_baseline_rates
from groundswell.settings import DEFAULT_RULE, HOUR, TrendRule
from groundswell.sources.workspace import materialize


def find_unscored_subreddits(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Return active subreddits that can never trend, with the ``reason`` and their activity metrics."""
    activity = (
        window_counts(events, rule.window_seconds)
        .groupBy("subreddit")
        .agg(
            F.sum("comment_count").alias("live_comments"),
            F.max("comment_count").alias("peak_5min"),
            argmax("window_start", "comment_count").alias("peak_window"),
        )
    )
    history_count = col("total_comments")
    reason = (
        when(history_count.isNull(), "no_baseline")
        .when(history_count < rule.min_support, "low_support")
        .when(~is_usable_rate(col("avg_comments_per_hour")), "no_rate")
    )
    classified = activity.join(baseline, "subreddit", "left").select(
        "subreddit",
        reason.alias("reason"),
        history_count.alias("history_comments"),
        "live_comments",
        "peak_5min",
        "peak_window",
    )
    return classified.filter(col("reason").isNotNull())


def silent(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    idle_seconds: int = HOUR,
) -> DataFrame:
    """Return supported subreddits with no events ingested in the ``idle_seconds`` before the latest arrival."""
    latest_arrival = lit(events.agg(unix_seconds(F.max("arrived_at"))).first()[0]).cast(
        "long"
    )
    last_seen = events.groupBy("subreddit").agg(
        F.max("ingested_epoch").alias("last_seen")
    )
    return (
        get_baseline_rates(baseline, rule.min_support)
        .join(last_seen, "subreddit", "left")
        .filter(
            col("last_seen").isNull()
            | (col("last_seen") <= latest_arrival - idle_seconds)
        )
        .withColumn("silent_seconds", try_subtract(latest_arrival, "last_seen"))
    )


def drift(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each supported subreddit's mean and median live rate and its mean-to-baseline ratio.

    Both statistics cover only windows in which some subreddit was active, so feed outages do not
    lower them. A high median indicates a sustained shift; a high mean alone indicates a short spike.
    """
    cells = materialize(window_counts(events, rule.window_seconds))
    num_windows = cells.select("window_start").distinct().count()

    # Empty windows have no row. They would rank last and contribute zero to either middle value.
    count = col("comment_count")
    rank = row_number().over(Window.partitionBy("subreddit").orderBy(count.desc()))
    lower, upper = (
        F.sum(when(col("place") == median_rank, count).otherwise(0))
        for median_rank in ((num_windows + 1) // 2, num_windows // 2 + 1)
    )
    activity = (
        cells.withColumn("place", rank)
        .groupBy("subreddit")
        .agg(F.sum(count).alias("comments"), ((lower + upper) / 2).alias("median"))
    )

    live_count = zeroifnull("comments")
    baseline_rate = col("baseline_per_hour")
    live_rate = live_count * rule.windows_per_hour / max(num_windows, 1)
    joined = get_baseline_rates(baseline, rule.min_support).join(
        activity, "subreddit", "left"
    )
    return joined.select(
        "subreddit",
        live_count.alias("live_comments"),
        live_rate.alias("live_per_hour"),
        (zeroifnull("median") * rule.windows_per_hour).alias("median_per_hour"),
        baseline_rate,
        when(is_usable_rate(baseline_rate), live_rate / baseline_rate).alias("drift"),
    )
