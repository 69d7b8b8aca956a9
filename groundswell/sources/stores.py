"""The baseline and window counter tables read by the serving layer."""

from pyspark.sql import DataFrame, SparkSession

from groundswell import schemas
from groundswell.sources.tables import replace_table
from groundswell.sources.versioned import VersionedTable

BASELINE_VIEW = "subreddit_baseline"


def baseline_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned baseline table that can be overwritten while a stream reads it."""
    return VersionedTable(spark, path, schemas.BASELINE, ["subreddit"])


def counter_table(spark: SparkSession, path: str, **options) -> VersionedTable:
    """Return a counter table for streaming upserts; ``options`` are passed to :class:`VersionedTable`."""
    return VersionedTable(spark, path, schemas.COUNTERS, schemas.WINDOW_KEY, **options)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read the baseline from a versioned or plain Parquet table."""
    return _read_versioned_or_plain(
        spark, baseline_table(spark, path), schemas.BASELINE
    )


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """Read the current value of every counter from a versioned or plain Parquet table."""
    return _read_versioned_or_plain(spark, counter_table(spark, path), schemas.COUNTERS)


def write_baseline(baseline: DataFrame, path: str, versioned: bool = False) -> None:
    """Overwrite a baseline table, replacing all existing rows.

    A plain table works with any Parquet reader but is briefly unavailable during the overwrite. Use
    ``versioned`` if streams read it. A table that is already versioned stays versioned.
    """
    table = baseline_table(baseline.sparkSession, path)
    latest_version = table.latest_version()
    if versioned or latest_version is not None:
        table.replace(baseline, (latest_version or 0) + 1)
    else:
        replace_table(baseline, path)


def register_baseline(
    spark: SparkSession, path: str, view_name: str = BASELINE_VIEW
) -> DataFrame:
    """Register a baseline table as the temporary view ``view_name`` and return the view."""
    read_baseline(spark, path).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _read_versioned_or_plain(
    spark: SparkSession, table: VersionedTable, schema: str
) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else spark.read.schema(schema).parquet(table.path)
    )
