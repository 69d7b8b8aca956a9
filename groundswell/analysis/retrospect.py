"""Backtesting and parameter sensitivity analysis for the detector over historical windows."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    get,
    inline,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_add,
    try_subtract,
    unix_seconds,
    when,
    zeroifnull,
)

from groundswell.functions.aggregates import argmax
from groundswell.functions.clock import floor_div, floor_to
from groundswell.functions.rates import (
    count_ratio,
    is_trending_count,
    is_usable_rate,
    rate_ratio,
)
from groundswell.operators.baseline import filter_by_min_support
from groundswell.operators.counters import window_counts, assign_windows
from groundswell.operators.ordering import top_n_per_group
from groundswell.operators.scoring import (
    is_trending,
    score_windows,
    trend_sort_order,
    get_baseline_rates,
)
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, HOUR, TOP_RATIO_LIMIT, TrendRule
from groundswell.sources.tables import single_row
from groundswell.sources.workspace import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def backtest(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the dashboard's summary metrics for every window with at least one event."""
    baseline_rates = get_baseline_rates(baseline, rule.min_support).withColumn(
        "is_scored", lit(True)
    )
    ratio = count_ratio(col("comment_count"), col("baseline_per_hour"), rule)
    cells = (
        window_counts(events, rule.window_seconds)
        .join(baseline_rates, "subreddit", "left")
        .withColumn("ratio", when(col("is_scored"), ratio))
    )
    return cells.groupBy("window_start").agg(
        F.sum("comment_count").alias("comments"),
        F.count("*").alias("live_subreddits"),
        F.count("ratio").alias("scored_subreddits"),
        count_if(col("ratio") >= rule.threshold).alias("trending_count"),
        argmax("subreddit", "ratio").alias("top_subreddit"),
        F.max("ratio").alias("top_ratio"),
    )


def with_episode_start(trending: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``episode_start``, the first window in each cell's run of consecutive trending windows."""
    window_spec = Window.partitionBy("subreddit").orderBy("window_start")
    window_index = floor_div(col("window_start"), window_seconds)
    is_consecutive = lag(window_index).over(window_spec).eqNullSafe(window_index - 1)
    with_starts = trending.withColumn(
        "episode_start", when(~is_consecutive, col("window_start"))
    )
    return with_starts.withColumn(
        "episode_start", F.max("episode_start").over(window_spec)
    )


def find_episodes(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Return each subreddit's runs of consecutive trending windows, with their time range and peak."""
    trending = score_windows(events, baseline, rule).filter(is_trending())
    episode_cells = with_episode_start(trending, rule.window_seconds)
    return episode_cells.groupBy("subreddit", "episode_start").agg(
        try_add(F.max("window_start"), lit(rule.window_seconds)).alias("episode_end"),
        F.count("*").alias("windows"),
        F.sum("comment_count").alias("comments"),
        F.max("ratio").alias("peak_ratio"),
        argmax("window_start", "ratio").alias("peak_window"),
    )


def sweep_parameters(
    events: DataFrame,
    baseline: DataFrame,
    window_lengths: Sequence[int] = (60, 300, 900),
    min_supports: Sequence[int] = (100, 1000, 10000),
    thresholds: Sequence[float] = (1.5, 2.0, 4.0),
) -> DataFrame:
    """Count trending cells and subreddits for each combination of window length, support and threshold.

    Events are scanned once and pre-aggregated at the GCD of the window lengths. Supports and
    thresholds are exploded only after aggregating to one row per subreddit and window length.
    """

    def explode_values(values: Sequence[float], data_type: str) -> Column:
        return explode(lit(list(values)).cast(f"array<{data_type}>"))

    base_counts = window_counts(events, math.gcd(*window_lengths))
    group_cols = [
        "subreddit",
        "total_comments",
        "avg_comments_per_hour",
        "window_seconds",
    ]
    cells = (
        base_counts.join(
            filter_by_min_support(baseline, min(min_supports)), "subreddit"
        )
        .withColumn("window_seconds", explode_values(window_lengths, "bigint"))
        .groupBy(*group_cols, floor_to(col("window_start"), col("window_seconds")))
        .agg(F.sum("comment_count").alias("comment_count"))
    )
    hourly_rate = col("comment_count") * (HOUR / col("window_seconds"))
    ratio = rate_ratio(hourly_rate, col("avg_comments_per_hour"))
    threshold_counts = [
        (lit(float(threshold)), count_if(ratio >= threshold))
        for threshold in thresholds
    ]
    results = (
        cells.groupBy(*group_cols)
        .agg(
            F.count("*").alias("scored"),
            create_map(*itertools.chain(*threshold_counts)).alias("hits"),
        )
        .select("*", explode("hits").alias("threshold", "trending"))
        .withColumn("min_support", explode_values(min_supports, "bigint"))
        .filter(col("total_comments") >= col("min_support"))
    )
    param_grid = (
        single_row(events.sparkSession)
        .select(explode_values(window_lengths, "bigint").alias("window_seconds"))
        .withColumn("min_support", explode_values(min_supports, "bigint"))
        .withColumn("threshold", explode_values(thresholds, "double"))
    )
    param_cols = param_grid.columns
    return (
        results.select(*param_cols, "scored", "trending")
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            zeroifnull(F.sum("scored")).alias("scored_cells"),
            zeroifnull(F.sum("trending")).alias("trending_cells"),
            count_if(col("trending") > 0).alias("trending_subreddits"),
        )
    )


def build_leaderboard(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    top_n: int = TOP_RATIO_LIMIT,
) -> DataFrame:
    """Return each window's ``top_n`` subreddits by ratio, with their previous-window rank and status.

    To avoid fully ranking each window, every task keeps only a local top N, and a leader's previous
    rank is computed by counting the subreddits that ranked above it.
    """
    cells = materialize(
        score_windows(events, baseline, rule).select(*WINDOW_KEY, "ratio", "status")
    )
    previous_cells = cells.toDF(
        "subreddit", "previous_window", "previous_ratio", "previous_status"
    )
    leaders = materialize(
        top_n_per_group(
            cells, ["window_start"], trend_sort_order(), top_n, "ratio_rank"
        )
        .withColumn(
            "previous_window", try_subtract("window_start", lit(rule.window_seconds))
        )
        .join(previous_cells, ["subreddit", "previous_window"], "left")
    )

    def ranks_at_or_above(leader: Column) -> Column:
        is_tied = col("previous_ratio") == leader.previous_ratio
        return (col("previous_ratio") > leader.previous_ratio) | (
            is_tied & (col("subreddit") <= leader.subreddit)
        )

    # Collect each window's leaders into one small array so that the join does not fan out the previous cells.
    leader_array = sort_array(
        collect_list(struct("ratio_rank", "subreddit", "previous_ratio"))
    ).alias("leaders")
    ranks = array(
        *(
            F.sum(when(ranks_at_or_above(get("leaders", index)), 1))
            for index in range(top_n)
        )
    )
    join_keys = ["window_start", "ratio_rank"]
    previous_ranks = (
        previous_cells.join(
            leaders.groupBy("window_start", "previous_window").agg(leader_array),
            "previous_window",
        )
        .groupBy("window_start")
        .agg(ranks.alias("ranks"))
        .select("window_start", posexplode("ranks").alias("index", "previous_rank"))
        .withColumn("ratio_rank", col("index") + 1)
    )
    return leaders.join(previous_ranks, join_keys, "left").select(
        *join_keys, "subreddit", "ratio", "status", "previous_rank", "previous_status"
    )


def find_late_corrections(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Find cells with late-arriving events and flag those where the live view missed a trend."""
    arrival_window = floor_to(unix_seconds("arrived_at"), rule.window_seconds)
    cells = (
        assign_windows(events, rule.window_seconds)
        .groupBy(*WINDOW_KEY)
        .agg(
            count_if(arrival_window <= col("window_start")).alias("on_time_count"),
            F.count("*").alias("final_count"),
        )
        .filter(col("final_count") > col("on_time_count"))
    )
    on_time_ratio = count_ratio(col("on_time_count"), col("baseline_per_hour"), rule)
    final_ratio = count_ratio(col("final_count"), col("baseline_per_hour"), rule)
    return cells.join(
        get_baseline_rates(baseline, rule.min_support), "subreddit"
    ).select(
        *cells.columns,
        on_time_ratio.alias("on_time_ratio"),
        final_ratio.alias("final_ratio"),
        ((final_ratio >= rule.threshold) & (on_time_ratio < rule.threshold)).alias(
            "missed_trend"
        ),
    )


def compute_lateness_costs(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    lateness_limits: Sequence[int] = (0, 60, 300, 900, 1800, 3600, 7200),
) -> DataFrame:
    """Count dropped comments and missed trends for each allowed lateness, in seconds after window end."""
    arrival_epoch = unix_seconds("arrived_at")
    dropped_by_limit = [
        struct(
            lit(limit).cast("long").alias("lateness_seconds"),
            count_if(
                arrival_epoch - rule.window_seconds - limit >= col("window_start")
            ).alias("dropped"),
        )
        for limit in lateness_limits
    ]
    count = col("comment_count")
    dropped = col("dropped")
    baseline_rate = col("baseline_per_hour")
    is_trend = is_trending_count(count, baseline_rate, rule)
    return (
        assign_windows(events, rule.window_seconds)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("comment_count"),
            array(*dropped_by_limit).alias("outcomes"),
        )
        .join(get_baseline_rates(baseline, rule.min_support), "subreddit", "left")
        .select(count, baseline_rate, inline("outcomes"))
        .groupBy("lateness_seconds")
        .agg(
            F.sum(dropped).alias("dropped_comments"),
            (F.sum(dropped) / F.sum(count)).alias("dropped_share"),
            count_if(dropped > 0).alias("wrong_counters"),
            count_if(is_trend).alias("trends"),
            count_if(
                is_trend & ~is_trending_count(count - dropped, baseline_rate, rule)
            ).alias("missed_trends"),
        )
    )


def estimate_ratio_quantiles(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
) -> DataFrame:
    """Compute approximate quantiles of cell ratios for small, medium and large subreddits."""
    total = col("total_comments")
    baseline_rate = col("avg_comments_per_hour")
    size_class = (
        when(total < 1000, "small").when(total < 10000, "medium").otherwise("large")
    )
    ratio = count_ratio(col("comment_count"), baseline_rate, rule)
    class_stats = (
        window_counts(events, rule.window_seconds)
        .join(baseline.filter(is_usable_rate(baseline_rate)), "subreddit")
        .groupBy(size_class.alias("size_class"))
        .agg(
            F.count("*").alias("cells"),
            percentile_approx(ratio, list(quantiles), QUANTILE_ACCURACY).alias(
                "ratios"
            ),
        )
    )
    by_quantile = explode(map_from_arrays(lit(list(quantiles)), "ratios"))
    exploded = class_stats.select(
        "size_class", "cells", by_quantile.alias("q", "ratio")
    )
    return exploded.select("size_class", "q", "cells", "ratio")
