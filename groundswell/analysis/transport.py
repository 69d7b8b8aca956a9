"""Message queue metrics: load, redeliveries and latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    grouping,
    length,
    struct,
    try_subtract,
    unix_seconds,
    when,
    zeroifnull,
)

from groundswell.functions.aggregates import argmax
from groundswell.functions.clock import floor_div, floor_to
from groundswell.operators.counters import assign_windows
from groundswell.operators.messages import validate_deliveries, explode_deliveries
from groundswell.operators.payloads import filter_valid_messages
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import RETENTION_SECONDS, WINDOW_SECONDS


def compute_key_load(deliveries: DataFrame) -> DataFrame:
    """Compute the message count, traffic share, payload size and peak minute for each routing key."""
    keyed_messages = explode_deliveries(deliveries).filter(
        col("message_key").isNotNull()
    )
    minute = floor_to(unix_seconds("received_at"), 60).alias("minute")
    key_stats = (
        keyed_messages.groupBy("message_key", minute)
        .agg(count("*").alias("messages"), F.sum(length("data")).alias("data_chars"))
        .groupBy("message_key")
        .agg(
            F.sum("messages").alias("messages"),
            zeroifnull(F.sum("data_chars")).alias("data_chars"),
            F.max("messages").alias("peak_per_minute"),
            argmax("minute", "messages").alias("peak_minute"),
        )
    )
    share = (col("messages") / keyed_messages.agg(count("*")).scalar()).alias("share")
    return key_stats.select(
        "message_key", "messages", share, "data_chars", "peak_per_minute", "peak_minute"
    )


def compute_delivery_health(
    deliveries: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute delivery volume and data quality counts for each window of consumer receive time.

    ``late`` and ``early`` messages are valid but are assigned to a window other than their arrival window.
    """
    received_window = floor_to(unix_seconds("received_at"), window_seconds)
    is_valid = col("reason").isNull()
    messages = validate_deliveries(deliveries, window_seconds, keep_empty=True)
    return messages.groupBy(received_window.alias("received_window")).agg(
        count_if(zeroifnull("record_no") == 0).alias("deliveries"),
        count("record_no").alias("messages"),
        (count("record_no") - count_if(is_valid)).alias("failed"),
        count_if(is_valid & (col("key_defaulted") | col("time_defaulted"))).alias(
            "defaulted"
        ),
        count_if(is_valid & (col("window_start") < received_window)).alias("late"),
        count_if(is_valid & (col("window_start") > received_window)).alias("early"),
    )


def find_inflated_counters(
    deliveries: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the counters inflated by redelivered messages, with their deduplicated counts.

    Valid messages are deduplicated by sequence number, keeping the first delivery.
    A single aggregation computes both the first deliveries and the counter totals, so messages are
    decoded once and duplicates are partially aggregated before the shuffle.
    """
    messages = filter_valid_messages(
        validate_deliveries(deliveries, window_seconds)
    ).select(
        *WINDOW_KEY,
        "sequence_number",
        col("sequence_number").isNull().alias("is_unnumbered"),
        struct("delivery_id", "record_no", *WINDOW_KEY).alias("delivery"),
    )
    groups = messages.groupingSets(
        [["sequence_number"], list(WINDOW_KEY)], "sequence_number", *WINDOW_KEY
    ).agg(
        (grouping("sequence_number") == 1).alias("is_counter"),
        F.min("delivery").alias("earliest"),
        count("*").alias("messages"),
        count_if("is_unnumbered").alias("unnumbered"),
    )

    raw_count = F.sum(when(col("is_counter"), col("messages")))
    deduplicated_count = count("sequence_number") + F.sum(
        when(col("is_counter"), col("unnumbered"))
    )
    counters = groups.groupBy(
        *(col("earliest")[name].alias(name) for name in WINDOW_KEY)
    ).agg(
        raw_count.alias("counted"),
        (raw_count - deduplicated_count).alias("redelivered"),
        deduplicated_count.alias("true_count"),
    )
    return counters.filter(col("redelivered") > 0)


def compare_clocks(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compare counts per subreddit and window by send time (as in the live layer) and by creation time."""
    window_pair_counts = (
        assign_windows(events.filter(col("created_utc") > 0), window_seconds)
        .groupBy(
            "subreddit",
            col("window_start").alias("sent"),
            floor_to(col("created_utc"), window_seconds).alias("written"),
        )
        .agg(count("*").alias("comments"))
        .withColumn("window_start", explode(array_distinct(array("sent", "written"))))
    )

    def sum_comments_if(condition: Column) -> Column:
        return F.sum(when(condition, col("comments")).otherwise(0))

    return window_pair_counts.groupBy(*WINDOW_KEY).agg(
        sum_comments_if(col("sent") == col("window_start")).alias("sent_count"),
        sum_comments_if(col("written") == col("window_start")).alias("written_count"),
        sum_comments_if(col("sent") == col("written")).alias("both_count"),
    )


def compute_lag_profile(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    retention_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Compute exact percentiles of send-to-arrival lag, in seconds, and late event counts per window.

    Percentiles are computed from a histogram with one row per distinct lag, which avoids sorting
    the events in each window.
    """
    arrival_epoch = unix_seconds("arrived_at")
    sent_epoch = col("ingested_epoch")
    messages = (
        events.filter(sent_epoch.isNotNull())
        .select("seq_no", "arrived_at", "ingested_epoch")
        .distinct()
        .withColumn("window_start", floor_to(sent_epoch, window_seconds))
    )

    def count_late_arrivals(grace_seconds: int) -> Column:
        return count_if(
            arrival_epoch - window_seconds - grace_seconds >= col("window_start")
        )

    window_spec = Window.partitionBy("window_start")
    histogram = (
        messages.groupBy(
            "window_start", try_subtract(arrival_epoch, sent_epoch).alias("lag")
        )
        .agg(
            count("*").alias("with_lag"),
            count_late_arrivals(0).alias("after_close"),
            count_late_arrivals(retention_seconds).alias("after_retention"),
        )
        .withColumn(
            "up_to_lag",
            F.sum("with_lag").over(window_spec.orderBy(asc_nulls_last("lag"))),
        )
        .withColumn("messages", F.sum("with_lag").over(window_spec))
    )

    def lag_percentile(percent: int) -> Column:
        rank = floor_div(col("messages") * percent + 99, 100)
        return F.min(when(col("up_to_lag") >= rank, col("lag")))

    return histogram.groupBy("window_start", "messages").agg(
        lag_percentile(50).alias("lag_p50"),
        lag_percentile(99).alias("lag_p99"),
        lag_percentile(100).alias("lag_max"),
        F.sum("after_close").alias("after_close"),
        F.sum("after_retention").alias("after_retention"),
    )
