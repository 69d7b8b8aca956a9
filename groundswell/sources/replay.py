"""Replay stored data as a stream, for backfills and restart testing."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType, TimestampType

from groundswell.sources import storage
from groundswell.sources.tables import stream_parquet


class ReplaySource:
    """A file-based streaming source that is fed one batch at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._watched = storage.join_path(folder, "watched")
        self._staging = storage.join_path(folder, "staging")
        self._numbers = itertools.count()
        storage.make_folder(spark, self._watched)
        # No per-trigger file limit, because files within a batch are unordered.
        self.stream = stream_parquet(
            spark, storage.join_path(self._watched, "*"), schema, max_files=None
        )

    def deliver(self, df: DataFrame) -> None:
        """Publish ``df`` as the stream's next input, staging it first so that its files appear atomically."""
        batch_folder = storage.ManagedFolder(df.sparkSession, self._staging)
        df.write.mode("append").parquet(batch_folder.path)
        batch_folder.move(storage.join_path(self._watched, str(next(self._numbers))))


def split_into_ordered_batches(
    df: DataFrame, order_by: str, count: int
) -> Iterator[DataFrame]:
    """Split ``df`` into about ``count`` consecutive ranges of an integer or timestamp column."""
    column = col(order_by)
    is_timestamp = isinstance(df.schema[order_by].dataType, TimestampType)
    quantiles = [i / count for i in range(1, count + 1)]
    boundaries = percentile_approx(
        unix_micros(column) if is_timestamp else column, quantiles
    )
    for boundary in sorted(set(df.agg(boundaries).first()[0] or []))[:-1]:
        upper_bound = timestamp_micros(lit(boundary)) if is_timestamp else lit(boundary)
        yield df.filter(column <= upper_bound)
        df = df.filter(column > upper_bound)
    yield df


def split_at_time_midpoint(
    df: DataFrame, time_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows at or before the midpoint of its time range, and rows after it."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    midpoint = timestamp_micros(
        lit(0 if min_micros is None else (min_micros + max_micros) // 2)
    )
    return df.filter(col(time_column) <= midpoint), df.filter(
        col(time_column) > midpoint
    )
