"""Versioned Parquet tables that support streaming upserts with concurrent readers.

Spark's file sink is append-only, but the count of an open window keeps changing. Each micro-batch
therefore writes its changed rows to a new version folder, and readers select the latest row per key.
A folder is committed once it has a ``_SUCCESS`` marker, which makes every batch atomic and
idempotent. If your table format supports ``MERGE INTO``, use that instead.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from groundswell.sources import storage
from groundswell.sources.tables import empty_table

_VERSION_COLUMN = "_version"
_VERSION_FOLDER_PATTERN = re.compile(r".*/v(?P<version>\d+)-(?P<kind>whole|changes)")


class VersionedTable:
    """A keyed table with a single writer, which must use increasing version numbers.

    When a read would span more than ``max_folders`` folders, an upsert compacts the table into a full
    snapshot instead of writing only its changes. ``prune`` can drop rows, such as expired ones, during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_folders: int = 32,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._max_folders = max_folders
        self._prune = prune
        self._own_folders: dict[int, storage.ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return bool(self._listing())

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._folders(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before version ``before`` was written.

        A batch that depends on stored rows should pass its own version, so that retries produce
        the same result. Filters on key columns are pushed down to the Parquet scan.
        """
        folders = self._folders(before)
        if not folders:
            return empty_table(self._spark, self._schema)
        df = self._load(*folders.values())
        return (self._newest(df) if len(folders) > 1 else df).drop(_VERSION_COLUMN)

    def changes(self, version: int) -> DataFrame:
        """Return the rows changed by a committed version."""
        return (
            self._load(self._folders(version + 1)[version])
            .filter(col(_VERSION_COLUMN) == version)
            .drop(_VERSION_COLUMN)
        )

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace rows by key."""
        df = self._stamp(changes, version)
        prior_folders = self._folders(version)
        if len(prior_folders) < self._max_folders:
            self._write(df, version, "changes")
        else:
            self._write(
                self._prune(
                    self._newest(self._load(*prior_folders.values()).union(df))
                ),
                version,
                "whole",
            )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table atomically; readers see either the old version or the new one."""
        self._write(self._stamp(df, version), version, "whole")

    def _listing(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _VERSION_FOLDER_PATTERN.fullmatch,
                    storage.glob_paths(self._spark, storage.join_path(self.path, "v*")),
                ),
            )
        )

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Return committed folders keyed by version, back to the most recent full snapshot."""
        folders = {}
        for match in reversed(self._listing()):
            version, path = int(match["version"]), match[0]
            if (before is None or version < before) and _is_complete(self._spark, path):
                folders[version] = path
                if match["kind"] == "whole":
                    break
        return folders

    def _load(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(
            f"{self._schema}, {_VERSION_COLUMN} BIGINT"
        ).parquet(*paths)

    def _stamp(self, df: DataFrame, version: int) -> DataFrame:
        columns = (
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self._schema)
        )
        return df.select(*columns, lit(version).cast("long").alias(_VERSION_COLUMN))

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(_VERSION_COLUMN))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        path = storage.join_path(self.path, f"v{version:012d}-{kind}")
        if not storage.exists(self._spark, path):
            self._own_folders[version] = storage.ManagedFolder(self._spark, path)
        write_idempotently(df, path)
        if kind == "whole":
            # Delete this run's old folders, keeping those needed by readers up to ``max_folders`` versions behind.
            min_retained_version = min(
                self._folders(version - self._max_folders + 1), default=0
            )
            for expired_version in [
                v for v in self._own_folders if v < min_retained_version
            ]:
                self._own_folders.pop(expired_version).remove()


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append a micro-batch to a plain Parquet table as its own ``batch_id`` partition."""
    write_idempotently(df, storage.join_path(table_path, f"batch_id={batch_id}"))


def write_idempotently(df: DataFrame, folder: str) -> None:
    """Write a micro-batch to ``folder``, unless a previous attempt already committed it."""
    writer = df.write.mode("overwrite")
    if _is_complete(df.sparkSession, folder):
        # The batch must still be evaluated to commit the streaming state.
        writer.format("noop").save()
    else:
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return storage.exists(spark, storage.join_path(folder, "_SUCCESS"))
