"""Serving layer that merges the batch and live views at a point in time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from groundswell.functions.clock import snapshot_time
from groundswell.functions.rates import rate_ratio
from groundswell.operators.baseline import filter_by_min_support
from groundswell.operators.counters import (
    filter_current_window,
    get_last_update_epoch,
    window_start_at,
)
from groundswell.operators.scoring import score_counts
from groundswell.schemas import RESULT_FIELDS
from groundswell.settings import DEFAULT_RULE, HOUR, NORMAL, TRENDING, TrendRule


@dataclass(frozen=True)
class ServingView:
    """A view over a baseline and a counter table at the epoch timestamp ``as_of``."""

    baseline: DataFrame
    counters: DataFrame
    as_of: int | None
    rule: TrendRule = DEFAULT_RULE

    @classmethod
    def at(
        cls,
        baseline: DataFrame,
        counters: DataFrame,
        as_of: int | None = None,
        rule: TrendRule = DEFAULT_RULE,
    ) -> "ServingView":
        """Create a view at ``as_of``, which defaults to the counters' last update time."""
        return cls(
            baseline,
            counters,
            get_last_update_epoch(counters) if as_of is None else as_of,
            rule,
        )

    def scores(self) -> DataFrame:
        """Score each subreddit that is active in the current window and meets the minimum support.

        The count is scaled to an hourly rate as if the window were complete; see :meth:`projection`.
        """
        scored = score_counts(self._live(), self.baseline, self.rule)
        return scored.withColumnRenamed("comment_count", "current_5min").select(
            *RESULT_FIELDS
        )

    def summary(self) -> DataFrame:
        """Return a single row of summary metrics.

        Historical and live subreddits are counted before the join, so both counts include
        subreddits that end up unscored.
        """
        supported = filter_by_min_support(self.baseline, self.rule.min_support)
        kinds = (
            self.scores()
            .select(col("status").alias("kind"))
            .union(supported.select(lit("historical")))
            .union(self._live().select(lit("live")))
        )
        kind = col("kind")
        return kinds.agg(
            snapshot_time(lit(self.as_of).cast("long")).alias("generated_at"),
            window_start_at(self.as_of, self.rule.window_seconds).alias("window_start"),
            count_if(kind == "historical").alias("historical_subreddits"),
            count_if(kind == "live").alias("live_subreddits"),
            count_if(kind == NORMAL).alias("normal_count"),
            count_if(kind == TRENDING).alias("trending_count"),
        )

    def projection(self) -> DataFrame:
        """Return current scores with projections extrapolated from the elapsed part of the window.

        ``early_trend`` flags rows where only the projected ratio has reached the threshold.
        """
        elapsed = (
            lit(self.as_of) - window_start_at(self.as_of, self.rule.window_seconds) + 1
        )
        projected_rate = col("comment_count").cast("double") * HOUR / elapsed
        projected_ratio = rate_ratio(projected_rate, col("baseline_per_hour"))
        is_early_trend = (projected_ratio >= self.rule.threshold) & (
            col("ratio") < self.rule.threshold
        )
        return score_counts(self._live(), self.baseline, self.rule).select(
            "subreddit",
            "comment_count",
            elapsed.alias("elapsed_seconds"),
            "ratio",
            projected_rate.alias("projected_per_hour"),
            projected_ratio.alias("projected_ratio"),
            is_early_trend.alias("early_trend"),
        )

    def transitions(self) -> DataFrame:
        """Return the trends that ``started``, ``continued`` or ``ended`` in the last closed window.

        The current window is excluded because its partial counts may not show a trend yet.
        """
        window_seconds = self.rule.window_seconds
        last_closed_start = window_start_at(self.as_of, window_seconds) - window_seconds
        closed_counters = self.counters.filter(
            col("window_start").isin(
                last_closed_start, last_closed_start - window_seconds
            )
        )

        def get_window_ratio(window_start: Column) -> Column:
            return zeroifnull(
                F.max(when(col("window_start") == window_start, col("ratio")))
            )

        was_trending, is_trending = (
            col(name) >= self.rule.threshold for name in ("previous_ratio", "ratio")
        )
        change = (
            when(~was_trending, "started")
            .when(is_trending, "continued")
            .otherwise("ended")
        )
        return (
            score_counts(closed_counters, self.baseline, self.rule)
            .groupBy("subreddit")
            .agg(
                last_closed_start.alias("window_start"),
                get_window_ratio(last_closed_start - window_seconds).alias(
                    "previous_ratio"
                ),
                get_window_ratio(last_closed_start).alias("ratio"),
            )
            .filter(was_trending | is_trending)
            .withColumn("change", change)
        )

    def _live(self) -> DataFrame:
        return filter_current_window(
            self.counters, self.as_of, self.rule.window_seconds
        )


def merge_batch_and_live_totals(baseline: DataFrame, counters: DataFrame) -> DataFrame:
    """Sum each subreddit's batch total and its counts from windows that start after the batch view ends."""
    batch_end = baseline.agg(F.max("latest_ts")).first()[0]
    recent_counters = (
        counters
        if batch_end is None
        else counters.filter(col("window_start") > batch_end)
    )
    combined = baseline.select("subreddit", "total_comments").unionByName(
        recent_counters.select("subreddit", "comment_count", "window_start"),
        allowMissingColumns=True,
    )
    batch_total = zeroifnull(F.sum("total_comments"))
    live_total = zeroifnull(F.sum("comment_count"))
    return combined.groupBy("subreddit").agg(
        batch_total.alias("batch_comments"),
        live_total.alias("live_comments"),
        (batch_total + live_total).alias("all_comments"),
        F.max("window_start").alias("latest_window"),
    )
