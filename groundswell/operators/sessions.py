"""Gap-based sessionization of continuous activity that fixed windows would split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from groundswell.functions.clock import floor_div
from groundswell.operators.counters import filter_countable_events


def build_partial_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate events into partial sessions by subreddit and time bucket.

    Buckets are ``gap_seconds`` wide, so all events in a bucket belong to the same session. Building
    sessions from these aggregates avoids sending all of a hot subreddit's events to a single task.
    """
    grouped = filter_countable_events(events).groupBy(
        "subreddit", floor_div(col("ingested_epoch"), gap_seconds).alias("period")
    )
    return grouped.agg(
        F.min("ingested_epoch").alias("first_epoch"),
        F.max("ingested_epoch").alias("last_epoch"),
        count("*").alias("comment_count"),
    ).drop("period")


def with_session_start(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` to each partial session. Partial sessions may overlap.

    A session continues while the next partial session starts at most ``gap_seconds`` after the
    latest end time of all preceding ones.
    """
    ordered_window = Window.partitionBy("subreddit").orderBy(
        "first_epoch", "last_epoch"
    )
    max_previous_end = F.max("last_epoch").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = col("first_epoch").cast("decimal(20,0)") - max_previous_end
    new_session_start = when(
        max_previous_end.isNull() | (idle_seconds > gap_seconds), col("first_epoch")
    )
    with_boundaries = partial_sessions.withColumn("session_start", new_session_start)
    return with_boundaries.withColumn(
        "session_start", F.max("session_start").over(ordered_window)
    )


def compute_session_updates(
    stored_sessions: DataFrame, events: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions created or updated by new events, keyed by subreddit and ``first_epoch``.

    A late event may move a session's start or merge it into another session. The old key is then
    returned with ``absorbed`` set to true.
    """
    partial_sessions = stored_sessions.withColumn("is_new", lit(False)).unionByName(
        build_partial_sessions(events, gap_seconds).withColumn("is_new", lit(True))
    )
    session_window = Window.partitionBy("subreddit", "session_start")
    sessionized = with_session_start(partial_sessions, gap_seconds).withColumns(
        {
            "last_epoch": F.max("last_epoch").over(session_window),
            "comment_count": F.sum("comment_count").over(session_window),
            "is_touched": F.max("is_new").over(session_window),
            "absorbed": col("first_epoch") != col("session_start"),
        }
    )
    updates = sessionized.filter(col("is_touched") & ~(col("absorbed") & col("is_new")))
    return updates.select(*stored_sessions.columns, "absorbed").distinct()
