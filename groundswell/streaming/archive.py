"""Archive every live event to the master table, from which the baseline can be rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from groundswell import schemas
from groundswell.functions.clock import LAST_CALENDAR_EPOCH
from groundswell.sources.hourly_log import (
    PARTITION_COLUMNS,
    HourlyLog,
    with_partition_columns,
)
from groundswell.streaming.runner import start_batch_sink


def start_archiving(
    events: DataFrame, output: str, every: float | None = None
) -> StreamingQuery:
    """Append events to hourly UTC partitions, deduplicating on ``seq_no`` regardless of lateness.

    Events are partitioned by send time, falling back to arrival time if it is null or out of range.
    """
    archive = _archive_table(events.sparkSession, output)

    def archive_batch(batch: DataFrame, _: int) -> None:
        archive.add(batch)

    sent_epoch = col("ingested_epoch")
    partition_epoch = when(
        sent_epoch.between(0, LAST_CALENDAR_EPOCH), sent_epoch
    ).otherwise(unix_seconds("arrived_at"))
    return start_batch_sink(
        with_partition_columns(events, partition_epoch), archive_batch, output, every
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived events. Filters on date and hour enable partition pruning."""
    return (
        _archive_table(spark, path)
        .read()
        .select("seq_no", *PARTITION_COLUMNS, *schemas.EVENT_FIELDS)
    )


def _archive_table(spark: SparkSession, path: str) -> HourlyLog:
    return HourlyLog(spark, path, f"seq_no BIGINT, {schemas.EVENT}", "seq_no")
