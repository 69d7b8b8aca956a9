"""An append-only Parquet table, partitioned by UTC date and hour and deduplicated by key.

Unbounded stateful deduplication would keep a state entry for every event ever seen and shuffle all
duplicates of an event to one task. Duplicates always fall in the same partition, so each batch is instead
anti-joined against the existing keys in the partitions it touches. No streaming state is needed.
"""

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundswell.functions.clock import hour_of_day, utc_date
from groundswell.sources import storage
from groundswell.sources.tables import empty_table

PARTITION_COLUMNS = ("event_date", "event_hour")

# Batches that touch more hourly partitions than this, such as backfills, are checked against the full table.
MAX_LISTED_HOURS = 1000


def with_partition_columns(df: DataFrame, epoch: Column) -> DataFrame:
    """Derive ``event_date`` and ``event_hour`` from ``epoch``, which must be in the supported date range."""
    return df.withColumns(
        {"event_date": utc_date(epoch), "event_hour": hour_of_day(epoch).cast("int")}
    )


class HourlyLog:
    """A single-writer table at ``path``, partitioned by hour. Rows with the same ``key`` must be exact duplicates."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, event_date DATE, event_hour INT"
        self._key = key

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """Read the full table, or only the partitions in ``folders``."""
        requested_paths = [self._path] if folders is None else folders
        existing_paths = [
            folder for folder in requested_paths if storage.exists(self._spark, folder)
        ]
        if not existing_paths:
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*existing_paths)
        )

    def add(self, df: DataFrame) -> list[str] | None:
        """Append rows with new keys. Idempotent, so it is safe to retry even after a partial write.

        Returns the affected partition paths (None for the full table), as accepted by :meth:`read`.
        """
        partition_paths = self._folders_of(df)
        stored_keys = self.read(partition_paths).select(self._key)
        new_df = (
            df.select(*StructType.fromDDL(self._schema).names)
            .distinct()
            .join(stored_keys, self._key, "left_anti")
        )
        (
            new_df.hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("append")
            # Use a unique attempt ID to avoid committing files left behind by a crashed write.
            .option(
                "mapreduce.job.application.attempt.id",
                random.SystemRandom().randrange(1, 2**31),
            )
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self._path)
        )
        return partition_paths

    def _folders_of(self, df: DataFrame) -> list[str] | None:
        partitions = df.select(*PARTITION_COLUMNS).distinct().take(MAX_LISTED_HOURS + 1)
        if len(partitions) > MAX_LISTED_HOURS:
            return None
        return [
            storage.join_path(self._path, f"event_date={date}", f"event_hour={hour}")
            for date, hour in partitions
        ]
