"""Test helpers for creating small DataFrames and streams and for simulating failures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from groundswell.sources.tables import stream_parquet
from tests.support.odd_tables import create_arrow_table


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def stored(path: Path, table_name: str, rows: list[dict]) -> str:
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


class FileStreamSource:
    """A streaming file source in which each batch passed to ``add`` becomes one micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, table_name: str = "live_events"
    ) -> None:
        folder.mkdir()
        self.folder = folder
        self._table = table_name
        self._files = 0
        self.stream = stream_parquet(
            spark,
            str(folder),
            create_dataframe(spark, table_name, []).schema,
            max_files=1,
        )

    def add(self, *batches: list[dict]) -> None:
        for rows in batches:
            self._files += 1
            staging_path = stored(self.folder / "_next", self._table, rows)
            os.utime(staging_path, (1_700_000_000 + self._files,) * 2)
            os.rename(staging_path, self.folder / f"{self._files}.parquet")


def delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink wrote the last batch."""
    commits_dir = Path(output, "_progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop every shuffle output and cached block."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)
