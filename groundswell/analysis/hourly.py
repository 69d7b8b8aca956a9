"""Alternatives to the flat baseline rate: seasonal (hour of day), rolling and surge-free baselines.

All are built from counts per subreddit and clock hour, so downstream steps process at most one row
per subreddit and hour, regardless of comment volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from groundswell.functions.clock import floor_to, hour_of_day
from groundswell.functions.rates import trend_status
from groundswell.operators.baseline import extract_comment_times
from groundswell.settings import DAY, DEFAULT_RULE, HOUR, TrendRule
from groundswell.sources.workspace import materialize

HOURS_PER_DAY = DAY // HOUR


def compute_hourly_counts(comments: DataFrame) -> DataFrame:
    """Count comments with a positive timestamp per subreddit and UTC ``hour_start``."""
    # A conditional count parses each timestamp once; filtering on it would parse the string twice.
    return (
        extract_comment_times(comments)
        .groupBy("subreddit", floor_to(col("epoch"), HOUR).alias("hour_start"))
        .agg(count_if(col("epoch") > 0).alias("comment_count"))
        .filter(col("comment_count") > 0)
    )


def observed_hours(counts: DataFrame) -> DataFrame:
    """Return the hours with at least one comment. Other hours are missing data, not zero activity."""
    return counts.select("hour_start").distinct()


def sum_by_hour_of_day(value: Column) -> Column:
    """Return an aggregate expression that sums ``value`` by hour of day into a 24-element array."""
    hour = hour_of_day(col("hour_start"))
    return array(
        *(F.sum(when(hour == h, value).otherwise(0)) for h in range(HOURS_PER_DAY))
    )


def compute_hour_of_day_rates(comments: DataFrame) -> DataFrame:
    """Compute each subreddit's average comment rate for each hour of the day."""
    counts = materialize(compute_hourly_counts(comments))
    observations_by_hour = (
        observed_hours(counts).agg(sum_by_hour_of_day(lit(1))).scalar()
    )
    hourly_totals = (
        counts.groupBy("subreddit")
        .agg(sum_by_hour_of_day(col("comment_count")).alias("totals"))
        .select("subreddit", posexplode("totals").alias("hour", "total_comments"))
        .select(
            "subreddit",
            col("hour").cast("long").alias("hour_of_day"),
            "total_comments",
            get(observations_by_hour, "hour").alias("observed_hours"),
        )
    )
    rate = try_divide("total_comments", "observed_hours")
    return hourly_totals.withColumn("avg_comments_per_hour", rate)


def compute_seasonal_scores(
    comments: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Score each hour against the mean for the same hour of day over all prior observed days."""
    counts = materialize(compute_hourly_counts(comments))
    time_of_day = hour_of_day(col("hour_start"))
    day_number = row_number().over(
        Window.partitionBy(time_of_day).orderBy("hour_start")
    )
    prior_day_counts = observed_hours(counts).withColumn("peers", day_number - 1)

    same_hour_window = Window.partitionBy("subreddit", time_of_day).orderBy(
        "hour_start"
    )
    count = col("comment_count")
    prior_count = col("earlier_comments")
    scored = (
        counts.withColumn(
            "earlier_comments", F.sum(count).over(same_hour_window) - count
        )
        .filter(prior_count > 0)
        .join(prior_day_counts, "hour_start")
        .select(
            *counts.columns,
            (prior_count / col("peers")).alias("baseline_per_hour"),
            (count * col("peers") / prior_count).alias("ratio"),
        )
    )
    return scored.withColumn("status", trend_status(col("ratio"), rule))


def compute_rolling_scores(
    comments: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    lookback_hours: int = HOURS_PER_DAY,
) -> DataFrame:
    """Score each hour against the subreddit's trailing ``lookback_hours`` mean, which adapts to growth."""
    trailing_window = (
        Window.partitionBy("subreddit")
        .orderBy("hour_start")
        .rangeBetween(-lookback_hours * HOUR, -1)
    )
    count = col("comment_count")
    trailing_count = col("trailing_comments")
    return (
        compute_hourly_counts(comments)
        .withColumn("trailing_comments", zeroifnull(F.sum(count).over(trailing_window)))
        .withColumn("baseline_per_hour", trailing_count / lookback_hours)
        .withColumn(
            "ratio",
            when(trailing_count > 0, count * lookback_hours / trailing_count).otherwise(
                0.0
            ),
        )
        .withColumn("status", trend_status(col("ratio"), rule))
    )


def compute_surge_free_rates(
    comments: DataFrame, rule: TrendRule = DEFAULT_RULE, min_surge: int = 3
) -> DataFrame:
    """Compute each subreddit's mean count per observed hour, with and without its surge hours.

    Each pass removes hours whose count is at least ``min_surge`` and at least ``rule.threshold`` times
    the mean of the remaining hours; passes repeat until convergence. Hours are removed in descending
    order of count, so all passes run in a single fold over the subreddit's distinct hourly counts.
    For n comments there are fewer than sqrt(2n) distinct counts.
    """
    counts = materialize(compute_hourly_counts(comments))
    total_hours = lit(observed_hours(counts).count()).cast("long")
    histograms = (
        counts.groupBy("subreddit", "comment_count")
        .agg(F.count("*").alias("hours"))
        .groupBy("subreddit")
        .agg(
            F.sum(col("comment_count") * col("hours")).alias("comments"),
            sort_array(collect_list(struct("comment_count", "hours")), False).alias(
                "levels"
            ),
        )
    )

    def make_totals(num_comments: Column, num_hours: Column) -> Column:
        return struct(num_comments.alias("comments"), num_hours.alias("hours"))

    def make_state(passes: Column, pass_totals: Column, remaining: Column) -> Column:
        return struct(
            passes.alias("passes"),
            pass_totals.alias("measured_by"),
            remaining.alias("left"),
        )

    def remove_if_surge(state: Column, bucket: Column) -> Column:
        def is_surge(totals: Column) -> Column:
            meets_threshold = (
                bucket.comment_count * totals.hours >= rule.threshold * totals.comments
            )
            return meets_threshold & (bucket.comment_count >= min_surge)

        remaining = state.left
        trimmed = make_totals(
            remaining.comments - bucket.comment_count * bucket.hours,
            remaining.hours - bucket.hours,
        )
        same_pass = make_state(
            greatest(state.passes, lit(1)), state.measured_by, trimmed
        )
        next_pass = make_state(state.passes + 1, remaining, trimmed)
        updated_state = when(is_surge(state.measured_by), same_pass).when(
            is_surge(remaining), next_pass
        )
        return updated_state.otherwise(state)

    initial_totals = make_totals(col("comments"), total_hours)
    initial_state = make_state(lit(0).cast("long"), initial_totals, initial_totals)
    return histograms.withColumn(
        "end", aggregate("levels", initial_state, remove_if_surge)
    ).select(
        "subreddit",
        col("end.passes").alias("rounds"),
        (total_hours - col("end.left.hours")).alias("removed_hours"),
        (col("comments") / total_hours).alias("plain_per_hour"),
        (col("end.left.comments") / col("end.left.hours")).alias("calm_per_hour"),
    )
