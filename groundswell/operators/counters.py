"""Aggregate, update, reconcile and expire counters per subreddit and window."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    try_subtract,
    unix_seconds,
    when,
    zeroifnull,
)

from groundswell.functions.clock import expiry_time, floor_to
from groundswell.operators.baseline import merge_outcome
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import RETENTION_SECONDS, WINDOW_SECONDS


def filter_countable_events(events: DataFrame) -> DataFrame:
    """Return the events that have a subreddit and a send time."""
    return events.filter((col("subreddit") != "") & col("ingested_epoch").isNotNull())


def assign_windows(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add ``window_start`` to countable events, dropping rows where it overflows 64 bits."""
    windowed = filter_countable_events(events).withColumn(
        "window_start", floor_to(col("ingested_epoch"), window_seconds)
    )
    return windowed.filter(col("window_start").isNotNull())


def sliding_counts(
    slices: DataFrame,
    changed_slices: DataFrame,
    window_seconds: int,
    slide_seconds: int,
) -> DataFrame:
    """Roll up counts per ``slide_seconds`` slice into the sliding windows that contain a changed slice."""
    starts = array(
        *(
            try_subtract("window_start", lit(offset))
            for offset in range(0, window_seconds, slide_seconds)
        )
    )
    combined = slices.select(*WINDOW_KEY, "comment_count").union(
        changed_slices.select(*WINDOW_KEY, lit(None))
    )
    windows = combined.withColumn(
        "window_start", explode(array_compact(starts))
    ).groupBy(*WINDOW_KEY)
    totals = windows.agg(
        F.sum("comment_count").alias("total"),
        bool_or(isnull("comment_count")).alias("changed"),
    )
    return totals.filter("changed").select(
        *WINDOW_KEY, col("total").alias("comment_count")
    )


def window_counts(events: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute ``comment_count`` per subreddit and tumbling window, for batch or streaming input.

    With partial aggregation, a hot subreddit shuffles only one row per task and window.
    """
    return (
        assign_windows(events, window_seconds)
        .groupBy(*WINDOW_KEY)
        .agg(count("*").alias("comment_count"))
    )


def counter_aggregates(
    time_col: str, retention_seconds: int = RETENTION_SECONDS
) -> list[Column]:
    """Return the count and expiry aggregates. ``time_col`` holds the time each row was counted."""
    return [
        count("*").alias("comment_count"),
        expiry_time(F.max(time_col), retention_seconds).alias("expiry_time"),
    ]


def aggregate_counters(
    df: DataFrame, time_col: str, retention_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Build counters from rows that already have a ``subreddit`` and a ``window_start``."""
    return df.groupBy(*WINDOW_KEY).agg(*counter_aggregates(time_col, retention_seconds))


def apply_increments(counters: DataFrame, increments: DataFrame) -> DataFrame:
    """Upsert increments into counters, summing the counts and taking the increment's expiry."""
    stored_count = col("stored.comment_count")
    added_count = col("added.comment_count")
    joined = counters.alias("stored").join(
        increments.alias("added"), list(WINDOW_KEY), "full"
    )
    return joined.select(
        *WINDOW_KEY,
        (zeroifnull(stored_count) + zeroifnull(added_count)).alias("comment_count"),
        coalesce("added.expiry_time", "stored.expiry_time").alias("expiry_time"),
        merge_outcome(stored_count.isNotNull(), added_count.isNotNull()).alias(
            "outcome"
        ),
    )


def get_updated_counters(counters: DataFrame, increments: DataFrame) -> DataFrame:
    """Return only the incremented counters, keeping the later expiry so that updates are order-independent."""
    joined = increments.alias("added").join(
        counters.alias("stored"), list(WINDOW_KEY), "left"
    )
    return joined.select(
        *WINDOW_KEY,
        (zeroifnull("stored.comment_count") + col("added.comment_count")).alias(
            "comment_count"
        ),
        greatest("stored.expiry_time", "added.expiry_time").alias("expiry_time"),
    )


def window_range_aggregates() -> list[Column]:
    """Return the ``first_window`` and ``last_window`` aggregates."""
    return [
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    ]


def filter_by_window_range(df: DataFrame, bounds: Row, margin: int = 0) -> DataFrame:
    """Return the rows within ``bounds``, extended by ``margin`` seconds on each side.

    ``bounds`` is a row of :func:`window_range_aggregates`. The filter can be pushed down to the scan.
    """
    if bounds.first_window is None:
        return df.limit(0)
    first = max(bounds.first_window - margin, -(2**63))
    last = min(bounds.last_window + margin, 2**63 - 1)
    return df.filter(col("window_start").between(first, last))


def reconcile(
    counters: DataFrame, event_log: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Recount the windows that lie entirely within the log's arrival time range, counting each ``seq_no`` once.

    ``outcome`` marks a stored counter as ``confirmed``, ``corrected`` or ``unchecked``; its expiry is
    preserved. A missing counter is ``inserted`` unless it would have expired by the end of the log.
    """
    arrival = unix_seconds("arrived_at")
    log_start, log_end = (
        lit(epoch).cast("long")
        for epoch in event_log.agg(F.min(arrival), F.max(arrival)).first()
    )
    is_covered = (
        col("window_start")
        .between(log_start, log_end - window_seconds)
        .eqNullSafe(True)
    )
    events = (
        assign_windows(event_log, window_seconds)
        .filter(is_covered)
        .select("seq_no", *WINDOW_KEY, "arrived_at")
        .distinct()
    )
    joined = counters.alias("stored").join(
        aggregate_counters(events, "arrived_at").alias("logged"),
        list(WINDOW_KEY),
        "full",
    )

    stored_count = col("stored.comment_count")
    logged_count = zeroifnull("logged.comment_count")
    outcome = (
        when(~is_covered, "unchecked")
        .when(stored_count.isNull(), "inserted")
        .when(stored_count == logged_count, "confirmed")
    )
    return joined.filter(
        stored_count.isNotNull() | (col("logged.expiry_time") > log_end)
    ).select(
        *WINDOW_KEY,
        stored_count.alias("stored_count"),
        when(is_covered, logged_count).otherwise(stored_count).alias("comment_count"),
        coalesce("stored.expiry_time", "logged.expiry_time").alias("expiry_time"),
        outcome.otherwise("corrected").alias("outcome"),
    )


def get_last_update_epoch(
    counters: DataFrame, retention_seconds: int = RETENTION_SECONDS
) -> int | None:
    """Return the epoch at which a counter table was last updated, or None if it is empty."""
    return counters.agg(F.max("expiry_time") - retention_seconds).first()[0]


def filter_unexpired(counters: DataFrame, as_of: int | None) -> DataFrame:
    """Return the counters that have not expired at the epoch ``as_of``."""
    return counters.filter(col("expiry_time") > lit(as_of))


def window_start_at(as_of: int | None, window_seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of the window that contains the epoch ``as_of``."""
    return floor_to(lit(as_of).cast("long"), window_seconds)


def filter_current_window(
    counters: DataFrame, as_of: int | None, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the counters for the window that contains the epoch ``as_of``."""
    return counters.filter(
        col("window_start") == window_start_at(as_of, window_seconds)
    )


def counters_as_of(
    events: DataFrame, as_of_ts: Column, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Rebuild point-in-time counters for the window open at ``as_of_ts``, from events that had arrived by then."""
    start = floor_to(unix_seconds(as_of_ts), window_seconds)
    in_window = col("ingested_epoch").between(start, start + (window_seconds - 1))
    arrived_events = events.filter(in_window & (col("arrived_at") <= as_of_ts))
    return aggregate_counters(
        assign_windows(arrived_events, window_seconds), "arrived_at"
    )


def count_with_expiry(
    counters: DataFrame,
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    retention_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Apply events to counters in arrival order, resetting any counter that expired between arrivals.

    A counter cannot expire between two arrivals in the same retention period, so events are
    pre-aggregated by period and only those few rows per counter are processed in order.
    """
    arrival = unix_seconds("arrived_at")
    new_periods = (
        assign_windows(events, window_seconds)
        .groupBy(*WINDOW_KEY, floor_to(arrival, retention_seconds).alias("period"))
        .agg(
            F.min(arrival).alias("begins"),
            *counter_aggregates("arrived_at", retention_seconds),
        )
        .drop("period")
    )
    stored_periods = counters.withColumn(
        "begins", col("expiry_time") - retention_seconds
    )

    window_spec = Window.partitionBy(*WINDOW_KEY).orderBy("begins", "expiry_time")
    previous_expiry = F.max("expiry_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored_periods.unionByName(new_periods)
        .withColumn("restart", when(col("begins") >= previous_expiry, col("begins")))
        .withColumn("restart", F.max("restart").over(Window.partitionBy(*WINDOW_KEY)))
        .filter(col("restart").isNull() | (col("begins") >= col("restart")))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("comment_count").alias("comment_count"),
            F.max("expiry_time").alias("expiry_time"),
        )
    )
