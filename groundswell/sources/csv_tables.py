"""Read and write CSV tables whose files share one header, such as the two parts of a split export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get
from pyspark.sql.types import StructType

from groundswell.session import session_settings
from groundswell.sources.storage import require_replaceable
from groundswell.sources.tables import MAX_FILES_PER_BATCH, file_stream

# Quotes are escaped only by doubling, so backslashes and NUL are treated as literal characters.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit their size.
_WRITE_OPTIONS = _DIALECT | {"maxRecordsPerFile": 200_000}

# The schema is applied by position, so fail on a header mismatch rather than misread the columns.
_READ_OPTIONS = _DIALECT | {"multiLine": True, "enforceSchema": False}


def write_csv_table(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV table. All values round-trip except empty strings, which are read back as null."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def write_csv_export(
    records: DataFrame, header: Sequence[str], path: str, quote_all: bool
) -> None:
    """Overwrite a CSV table with each record's ``fields``, sorted by ``ordinal`` across files in name order."""
    require_replaceable(records.sparkSession, path)
    columns = (get("fields", index).alias(name) for index, name in enumerate(header))
    with session_settings(records.sparkSession, {"spark.sql.caseSensitive": True}):
        writer = records.orderBy("ordinal").select(*columns).write.mode("overwrite")
        writer.options(quoteAll=quote_all, **_WRITE_OPTIONS).csv(path)


def read_csv_table(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a table written by :func:`write_csv_table`."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def stream_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table written by :func:`write_csv_table`."""
    return file_stream(spark, schema, max_files).options(**_READ_OPTIONS).csv(path)
