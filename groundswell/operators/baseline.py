"""Compute each key's baseline rate from historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from groundswell.functions.numbers import plain_long
from groundswell.functions.rates import hours_between, baseline_rate
from groundswell.operators.ordering import top_n
from groundswell.settings import TOP_VOLUME_LIMIT, MIN_SUPPORT


def extract_comment_times(comments: DataFrame) -> DataFrame:
    """Return the ``subreddit`` and ``epoch`` of each raw comment with a non-empty subreddit.

    Names are not normalised. An unparseable timestamp becomes null, and the comment is still counted.
    """
    with_subreddit = comments.filter(col("subreddit") != "")
    return with_subreddit.select(
        "subreddit", plain_long(col("created_utc")).alias("epoch")
    )


def build_baseline(
    history: DataFrame, key: str = "subreddit", time_col: str = "epoch"
) -> DataFrame:
    """Compute each key's row count, time range and average rows per hour over that range."""
    return _with_rate(_aggregate_totals(history, key, col(time_col)))


def build_comment_baseline(comments: DataFrame) -> DataFrame:
    """Build a baseline from raw comments."""
    return build_baseline(extract_comment_times(comments))


def build_event_baseline(events: DataFrame) -> DataFrame:
    """Build a baseline from cleaned events, using their creation time."""
    return _with_rate(_aggregate_event_totals(events))


def filter_by_min_support(
    baseline: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return the keys with enough history to be scored."""
    return baseline.filter(col("total_comments") >= min_support)


def busiest(baseline: DataFrame, limit: int = TOP_VOLUME_LIMIT) -> DataFrame:
    """Return the subreddits with the most comments, ranked in ``volume_rank``."""
    order = [desc("total_comments"), asc("subreddit")]
    return top_n(baseline, order, limit, "volume_rank")


def fold_into_baseline(baseline: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert live events into a baseline without rereading history, counting each ``seq_no`` once.

    Rates depend only on totals and time bounds, which can be merged in any order. A subreddit
    without new events keeps its stored values. ``outcome`` records the merge result for each row.
    """
    new_totals = _aggregate_event_totals(
        events.select("seq_no", "subreddit", "created_utc").distinct()
    )
    stored_count = col("stored.total_comments")
    added_count = col("added.total_comments")
    joined = baseline.alias("stored").join(
        new_totals.alias("added"), "subreddit", "full"
    )
    merged = joined.select(
        "subreddit",
        (zeroifnull(stored_count) + zeroifnull(added_count)).alias("total_comments"),
        least("stored.earliest_ts", "added.earliest_ts").alias("earliest_ts"),
        greatest("stored.latest_ts", "added.latest_ts").alias("latest_ts"),
        struct("hours_covered", "avg_comments_per_hour").alias("as_stored"),
        merge_outcome(stored_count.isNotNull(), added_count.isNotNull()).alias(
            "outcome"
        ),
    )
    rates = [
        when(col("outcome") == "unchanged", col("as_stored")[name])
        .otherwise(col(name))
        .alias(name)
        for name in ("hours_covered", "avg_comments_per_hour")
    ]
    return _with_rate(merged).select(
        "subreddit", "total_comments", "earliest_ts", "latest_ts", *rates, "outcome"
    )


def merge_outcome(in_target: Column, in_source: Column) -> Column:
    """Classify a merged row as ``unchanged``, ``updated`` or ``inserted``."""
    return (
        when(~in_source, "unchanged").when(in_target, "updated").otherwise("inserted")
    )


def _aggregate_totals(df: DataFrame, key: str, epoch: Column) -> DataFrame:
    return df.groupBy(key).agg(
        count("*").alias("total_comments"),
        F.min(epoch).alias("earliest_ts"),
        F.max(epoch).alias("latest_ts"),
    )


def _aggregate_event_totals(events: DataFrame) -> DataFrame:
    # The producer writes 0 when a comment has no timestamp.
    return _aggregate_totals(
        events.filter(col("subreddit") != ""),
        "subreddit",
        nullif("created_utc", lit(0)),
    )


def _with_rate(totals: DataFrame) -> DataFrame:
    hours = hours_between(col("earliest_ts"), col("latest_ts"))
    rate = baseline_rate(col("total_comments"), col("hours_covered"))
    return totals.withColumn("hours_covered", hours).withColumn(
        "avg_comments_per_hour", rate
    )
