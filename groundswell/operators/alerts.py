"""Find the event that triggers a trend alert for each subreddit and window.

A single (subreddit, window) group can hold much of the stream, so its events are not ranked all at once.
They are counted per ``seq_no`` bucket, and only the bucket that crosses the threshold is examined again.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from groundswell.functions.rates import count_ratio, least_trending_count
from groundswell.operators.scoring import get_baseline_rates
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, TrendRule

OUT_OF_ORDER_MESSAGE = "events came after later ones, which could change an alert; start over with a new output"


def with_seq_bucket(windowed_events: DataFrame) -> DataFrame:
    """Add a ``stretch`` column that splits ``seq_no`` into quantile buckets, one per shuffle partition."""
    num_buckets = max(
        int(windowed_events.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2
    )
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = windowed_events.approxQuantile(
        "seq_no", quantiles, 0.25 / num_buckets
    ) or [0.0]
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    return Bucketizer(splits=splits, inputCol="seq_no", outputCol="stretch").transform(
        windowed_events
    )


def count_by_seq_bucket(events: DataFrame) -> DataFrame:
    """Return the event count and ``seq_no`` range per subreddit, window and bucket."""
    return events.groupBy(*WINDOW_KEY, "stretch").agg(
        count("*").alias("events"),
        F.min("seq_no").alias("first_new"),
        F.max("seq_no").alias("last_new"),
    )


def update_alert_state(
    stored_state: DataFrame,
    bucket_counts: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the updated ``comment_count``, ``alerted`` and ``last_seq_no`` per window key in ``bucket_counts``.

    When an alert is due, ``missing`` is the 1-based position of the triggering event among the key's new
    events. ``alerted`` limits each key to one alert, even if the baseline is replaced while its window is open.

    Batch order matters only for keys that alert, and only up to the batch that triggers the alert.
    ``last_seq_no`` stops advancing at that batch, and an event with a lower ``seq_no`` raises an error.
    """
    previous_count = zeroifnull("comment_count")
    was_alerted = col("alerted").eqNullSafe(True)
    threshold = least_trending_count(col("baseline_per_hour"), rule)
    is_due = ~was_alerted & (
        previous_count + col("events") >= col("needed")
    ).eqNullSafe(True)
    remaining = when(is_due, greatest(col("needed") - previous_count, lit(1)))
    last_seq_no = (
        when(
            (was_alerted | is_due) & (col("first_new") < col("last_seq_no")),
            raise_error(OUT_OF_ORDER_MESSAGE),
        )
        .when(was_alerted, col("last_seq_no"))
        .otherwise(greatest("last_seq_no", "last_new"))
    )
    seq_range_aggs = F.min("first_new").alias("first_new"), F.max("last_new").alias(
        "last_new"
    )
    return (
        bucket_counts.groupBy(*WINDOW_KEY)
        .agg(F.sum("events").alias("events"), *seq_range_aggs)
        .join(stored_state, list(WINDOW_KEY), "left")
        .join(
            get_baseline_rates(baseline, rule.min_support).withColumn(
                "needed", threshold
            ),
            "subreddit",
            "left",
        )
        .select(
            *WINDOW_KEY,
            (previous_count + col("events")).alias("comment_count"),
            (was_alerted | is_due).alias("alerted"),
            last_seq_no.alias("last_seq_no"),
            remaining.alias("missing"),
            (previous_count + remaining).alias("count_at_alert"),
            count_ratio(
                previous_count + remaining, col("baseline_per_hour"), rule
            ).alias("ratio_at_alert"),
        )
    )


def find_triggering_events(
    alert_state: DataFrame, bucket_counts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per due alert in the updated ``alert_state``, with its triggering event in ``seq_no`` order."""
    alert_cols = [*WINDOW_KEY, "missing", "count_at_alert", "ratio_at_alert"]
    due_alerts = alert_state.filter(col("missing").isNotNull()).select(*alert_cols)
    crossing_buckets = _find_threshold_crossing(
        bucket_counts.join(due_alerts, list(WINDOW_KEY)), "stretch"
    )
    grouped_events = events.join(crossing_buckets, [*WINDOW_KEY, "stretch"]).groupBy(
        *alert_cols, "seq_no", "arrived_at"
    )
    return _find_threshold_crossing(
        grouped_events.agg(count("*").alias("events")), "seq_no"
    ).select(
        *WINDOW_KEY,
        col("seq_no").alias("alert_seq_no"),
        col("arrived_at").alias("alerted_at"),
        "count_at_alert",
        "ratio_at_alert",
    )


def _find_threshold_crossing(counts: DataFrame, order_by: str) -> DataFrame:
    """Return the row per window key at which the running total of ``events`` reaches ``missing``.

    In the result, ``missing`` is reduced by the total of the preceding rows.
    """
    preceding_total = F.sum("events").over(
        Window.partitionBy(*WINDOW_KEY).orderBy(order_by)
    ) - col("events")
    remaining = counts.withColumn("missing", col("missing") - preceding_total)
    return remaining.filter(col("missing").between(1, col("events"))).drop("events")
