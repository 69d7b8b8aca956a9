"""Streaming activity views that need no baseline: sessions and heavy-hitter subreddits."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from groundswell.operators.ordering import top_n
from groundswell.operators.sessions import compute_session_updates
from groundswell.settings import WINDOW_SECONDS
from groundswell.sources.versioned import VersionedTable
from groundswell.sources.workspace import cached
from groundswell.streaming.runner import start_batch_sink

_SESSIONS_SCHEMA = "subreddit STRING, first_epoch BIGINT, last_epoch BIGINT, comment_count BIGINT, absorbed BOOLEAN"
_SUMMARY_SCHEMA = "subreddit STRING, estimated_comments BIGINT, stream_comments BIGINT, undercount BIGINT"


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current sessions, including those still open."""
    return _drop_absorbed_sessions(_session_table(spark, path).read()).drop("absorbed")


def start_sessions(
    events: DataFrame,
    output: str,
    gap_seconds: int = WINDOW_SECONDS,
    every: float | None = None,
) -> StreamingQuery:
    """Sessionize events by subreddit, splitting on inactivity gaps longer than ``gap_seconds``.

    Spark's built-in session windows either emit a session only after the watermark closes it, or rewrite
    all sessions in every batch. This query merges each batch with only the stored sessions near its time
    range, so open sessions are visible and an arbitrarily late event can still merge two sessions.
    """
    table = _session_table(events.sparkSession, output)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        min_epoch, max_epoch = batch.agg(
            F.min("ingested_epoch"), F.max("ingested_epoch")
        ).first()
        if min_epoch is None:
            return
        candidate_sessions = table.read(before=batch_id).filter(
            (col("last_epoch") >= max(min_epoch - gap_seconds, -(2**63)))
            & (col("first_epoch") <= min(max_epoch + gap_seconds, 2**63 - 1))
        )
        table.upsert(
            compute_session_updates(
                _drop_absorbed_sessions(candidate_sessions).drop("absorbed"),
                batch,
                gap_seconds,
            ),
            batch_id,
        )

    return start_batch_sink(
        events.select("subreddit", "ingested_epoch"), merge_batch, output, every
    )


def start_busiest(
    events: DataFrame, output: str, error: float = 0.002, every: float | None = None
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of subreddit counts, with about ``1 / error`` rows.

    Each batch merges its counts into the summary, keeps the top k, and subtracts the k-th largest count
    from each (Agarwal et al., "Mergeable Summaries"). Regardless of arrival order, no count is
    underestimated by more than ``error`` times the stream length.
    """
    table = _summary_table(events.sparkSession, output)
    capacity = math.ceil(1 / error) + 1
    estimate = col("estimated_comments")

    def summarise_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy("subreddit").agg(count("*").alias("estimated_comments"))
        ) as counts:
            table.replace(merge_summary(counts, batch_id), batch_id)

    def merge_summary(counts: DataFrame, batch_id: int) -> DataFrame:
        stored_summary = table.read(before=batch_id)
        previous_total, undercount = stored_summary.select(
            "stream_comments", "undercount"
        ).first() or (0, 0)
        merged_counts = (
            counts.unionByName(stored_summary.select("subreddit", estimate))
            .groupBy("subreddit")
            .agg(F.sum(estimate).alias("estimated_comments"))
        )
        top_counts = top_n(
            merged_counts, [estimate.desc(), asc("subreddit")], capacity, "place"
        )
        kth_count = when(col("place") == capacity, estimate).otherwise(0)
        decrement = F.max(kth_count).over(Window.partitionBy())
        return top_counts.select(
            "subreddit",
            (estimate - decrement).alias("estimated_comments"),
            lit(previous_total + (counts.agg(F.sum(estimate)).first()[0] or 0)).alias(
                "stream_comments"
            ),
            (undercount + decrement).alias("undercount"),
        )

    subreddits = events.filter(col("subreddit") != "").select("subreddit")
    return start_batch_sink(subreddits, summarise_batch, output, every)


def read_busiest(spark: SparkSession, path: str, share: float = 0.01) -> DataFrame:
    """Return all subreddits with at least ``share`` of the stream; any false positives are within the error bound."""
    upper_bound = col("estimated_comments") + col("undercount")
    summary = _summary_table(spark, path).read()
    return summary.filter(upper_bound / col("stream_comments") >= share).drop(
        "undercount"
    )


def _session_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        _SESSIONS_SCHEMA,
        ["subreddit", "first_epoch"],
        prune=_drop_absorbed_sessions,
    )


def _drop_absorbed_sessions(sessions: DataFrame) -> DataFrame:
    """Filter out sessions that were merged into an earlier session."""
    return sessions.filter(~col("absorbed"))


def _summary_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _SUMMARY_SCHEMA, ["subreddit"])
