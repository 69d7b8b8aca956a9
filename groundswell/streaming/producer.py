"""Ingestion for the streaming layer: convert raw comments and uploaded files to events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, when
from pyspark.sql.streaming import StreamingQuery

from groundswell import schemas
from groundswell.operators.events import clean_fields, with_send_time
from groundswell.operators.landing import extract_field_columns
from groundswell.operators.messages import to_messages
from groundswell.sources.queue import MessageQueue
from groundswell.streaming.runner import start_file_sink, start_queue_sink

SENT, SKIPPED = "sent", "skipped"

_INTAKE_SCHEMA = f"file_name STRING, {schemas.EVENT}, outcome STRING"


def comments_to_messages(
    comments: DataFrame, sent_at: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each valid comment to a keyed JSON message, passing through the columns in ``keep``.

    The ``key`` and ``value`` columns work with any sink, including Kafka. The send time is ``sent_at``,
    which defaults to the current time. Each batch reports ``sent`` and ``skipped`` as observed metrics.
    """
    return to_messages(
        _to_checked_events(comments, sent_at).filter(col("outcome") == SENT), keep
    )


def start_publishing(
    comments: DataFrame,
    output: MessageQueue | str,
    sent_at: Column | None = None,
    keep: Sequence[str] = (),
    every: float | None = None,
) -> StreamingQuery:
    """Publish the output of :func:`comments_to_messages` to a queue. A path is treated as a Parquet-backed queue."""
    queue = MessageQueue(output) if isinstance(output, str) else output
    return start_queue_sink(comments_to_messages(comments, sent_at, keep), queue, every)


def start_intake(
    records: DataFrame, output: str, every: float | None = None
) -> StreamingQuery:
    """Ingest a stream of CSV records as events, adding the current time and the source ``file_name``.

    The table is partitioned by ``outcome``, so skipped records are retained but pruned on read.
    """
    events = _to_checked_events(extract_field_columns(records), None)
    columns = ("file_name", *schemas.EVENT_FIELDS, "outcome")
    return start_file_sink(
        events.select(*columns), output, every, partition_by=["outcome"]
    )


def read_intake(spark: SparkSession, path: str) -> DataFrame:
    """Read the events sent by :func:`start_intake`."""
    records = spark.read.schema(_INTAKE_SCHEMA).parquet(path)
    return records.filter(col("outcome") == SENT).select(*schemas.EVENT_FIELDS)


def summarise_intake(spark: SparkSession, path: str) -> DataFrame:
    """For each ingested file, count the sent and skipped records and the distinct subreddits among those sent."""
    is_sent = col("outcome") == SENT
    records_by_file = (
        spark.read.schema(_INTAKE_SCHEMA).parquet(path).groupBy("file_name")
    )
    subreddit_count = count_distinct(when(is_sent, col("subreddit"))).alias(
        "subreddits"
    )
    return records_by_file.agg(*_outcome_counts(), subreddit_count)


def _to_checked_events(comments: DataFrame, sent_at: Column | None) -> DataFrame:
    outcome = when(col("bad_field").isNull(), SENT).otherwise(SKIPPED)
    validated_comments = clean_fields(comments).withColumn("outcome", outcome)
    return with_send_time(
        validated_comments.observe("producer", *_outcome_counts()), sent_at
    )


def _outcome_counts() -> list[Column]:
    return [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in (SENT, SKIPPED)
    ]
