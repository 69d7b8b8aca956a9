"""Batch and streaming access to tables stored as ``<name>.parquet`` in a data folder."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from groundswell import schemas
from groundswell.sources.storage import (
    join_path,
    file_size,
    require_replaceable,
    to_stream_path,
)

MAX_FILES_PER_BATCH = 10_000
SMALL_TABLE_BYTES = 64 << 20

_SCHEMAS = {
    "raw_comments": schemas.RAW_COMMENTS,
    "comment_files": schemas.UPLOADS,
    "deliveries": schemas.DELIVERIES,
    "live_events": schemas.LIVE_EVENTS,
    "stored_baseline": schemas.BASELINE,
    "window_counters": schemas.COUNTERS,
    "event_log": schemas.LIVE_EVENTS,
    "drifted_counters": schemas.COUNTERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Stream a table's files in place, with no guaranteed row order; see :func:`repartition_if_small`."""
    stream = stream_parquet(spark, table_path(data_dir, name), _SCHEMAS[name])
    return (
        repartition_if_small(stream, spread_by, load_table(spark, data_dir, name))
        if spread_by
        else stream
    )


def repartition_if_small(
    rows: DataFrame, partition_column: str, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table across all cores before expensive parsing.

    A file with one row group is read by a single task, however large its rows are. ``rows`` is shuffled if
    ``scan_df`` (``rows`` by default) has fewer files than there are cores and totals at most ``SMALL_TABLE_BYTES``.
    """
    spark = rows.sparkSession
    files = (rows if scan_df is None else scan_df).inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) < num_cores
        and sum(file_size(spark, unquote(file)) for file in files) <= SMALL_TABLE_BYTES
    )
    return rows.repartition(num_cores, partition_column) if is_small else rows


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of delivered batches, repartitioning it for decoding if it is small."""
    return repartition_if_small(
        spark.read.schema(schemas.DELIVERIES).parquet(path), "delivery_id"
    )


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of uploaded files, repartitioning it for parsing if it is small."""
    return repartition_if_small(
        spark.read.schema(schemas.UPLOADS).parquet(path), "file_id"
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet data from a folder or a single file."""
    return file_stream(spark, schema, max_files).parquet(to_stream_path(spark, path))


def file_stream(
    spark: SparkSession, schema: str | StructType, max_files: int | None
) -> DataStreamReader:
    """Return a stream reader limited to ``max_files`` files per micro-batch, or unlimited if None."""
    # Moved files keep their modification time, and by default Spark skips files a week older than the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals, entirely in the JVM."""
    return spark.range(0, 1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema).fields
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)
