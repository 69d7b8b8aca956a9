"""Score live counts against the baseline.

Events are aggregated before the join, so a high-volume subreddit does not cause skew: it has as many
rows as any other subreddit active in the same windows. The baseline grows with the data, so it has
no broadcast hint; Spark broadcasts it only while it fits under the broadcast threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from groundswell.functions.rates import count_ratio, trend_status
from groundswell.operators.baseline import filter_by_min_support
from groundswell.operators.counters import window_counts
from groundswell.operators.ordering import with_rank
from groundswell.settings import DEFAULT_RULE, TRENDING, TrendRule


def get_baseline_rates(
    baseline: DataFrame, min_support: int, key: str = "subreddit"
) -> DataFrame:
    """Return ``baseline_per_hour`` for each key that meets ``min_support``."""
    rate = col("avg_comments_per_hour").alias("baseline_per_hour")
    return filter_by_min_support(baseline, min_support).select(key, rate)


def score_counts(
    counts: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    key: str = "subreddit",
    keep_unsupported: bool = False,
) -> DataFrame:
    """Add current and baseline hourly rates, ``ratio`` and ``status`` to each non-zero ``comment_count``.

    Keys without a baseline that meets the minimum support are dropped, or get a ratio of 0 if
    ``keep_unsupported`` is set.
    """
    count = col("comment_count")
    baseline_rate = col("baseline_per_hour")
    rates = get_baseline_rates(baseline, rule.min_support, key)
    joined = counts.filter(count != 0).join(
        rates, key, "left" if keep_unsupported else "inner"
    )
    scored = joined.select(
        *counts.columns,
        (count * rule.windows_per_hour).alias("current_per_hour"),
        baseline_rate,
        count_ratio(count, baseline_rate, rule).alias("ratio"),
    )
    return scored.withColumn("status", trend_status(col("ratio"), rule))


def score_windows(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Score each subreddit that meets the minimum support in every window where it has events."""
    return score_counts(window_counts(events, rule.window_seconds), baseline, rule)


def is_trending() -> Column:
    """Return a predicate that matches scored rows with a trending status."""
    return col("status") == TRENDING


def trend_sort_order() -> list[Column]:
    """Return the sort order for all rankings: ratio descending, with ties broken by subreddit."""
    return [desc("ratio"), asc("subreddit")]


def rank_trends(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``ratio_rank`` to the scored subreddits."""
    return with_rank(scores, trend_sort_order(), "ratio_rank")
