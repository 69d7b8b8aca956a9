"""Parse CSV exports, each with its own header, into rows of raw comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
)

from groundswell.functions import csv_text
from groundswell.operators.ordering import with_offset
from groundswell.schemas import COMMENT_FIELDS
from groundswell.sources.workspace import materialize

# Maximum number of columns that Spark's CSV reader accepts.
MAX_COLUMNS = 20_480


def split_upload_records(uploads: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per CSV record, with ``header``, ``record_no`` and ``record`` columns.

    The header row has ``record_no`` -1. Works on batch or streaming input without a shuffle.
    """
    passthrough_cols = uploads.drop("content").columns
    return (
        uploads.withColumn(
            "records", csv_text.records(csv_text.decode_utf8(col("content")))
        )
        .withColumn(
            "header",
            transform(csv_text.fields(get("records", 0)), csv_text.field_value),
        )
        # A non-outer explode would make Spark infer a non-empty filter that splits every file two more times.
        .select(
            *passthrough_cols,
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .withColumn("record_no", (col("record_no") - 1).cast("long"))
    )


def extract_field_columns(
    records: DataFrame, field_names: Sequence[str] = COMMENT_FIELDS
) -> DataFrame:
    """Parse data records into the ``field_names`` columns, dropping ``header`` and ``record``.

    Fields are matched by exact header name and returned as raw strings. A value is null if its field is
    empty, absent from the header or missing from a short record.
    """
    values = (_field_by_name(lit(name)).alias(name) for name in field_names)
    return _with_fields(records).select(
        *records.drop("header", "record").columns, *values
    )


def extract_field_array(records: DataFrame, field_names: Column) -> DataFrame:
    """Like :func:`extract_field_columns`, but take an array column of names and return a ``fields`` array."""
    return (
        _with_fields(records)
        .withColumn("fields", transform(field_names, _field_by_name))
        .drop("header", "record")
    )


def parse_uploads(
    uploads: DataFrame, field_names: Sequence[str] = COMMENT_FIELDS
) -> DataFrame:
    """Split each upload's ``content`` into records and parse them with :func:`extract_field_columns`."""
    return extract_field_columns(split_upload_records(uploads), field_names)


def merge_headers(records: DataFrame, file_col: str) -> list[str]:
    """Return the distinct column names in order of first appearance, with files ordered by ``file_col``."""
    columns = records.filter(col("record_no") == -1).select(
        file_col, posexplode("header").alias("place", "name")
    )
    first_seen = (
        columns.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min(struct(file_col, "place")).alias("first"))
    )
    names = [row.name for row in first_seen.orderBy("first").take(MAX_COLUMNS + 1)]
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"these files have over {MAX_COLUMNS} column names; do they lack their headers?"
        )
    return names


def with_ordinal(records: DataFrame, file_col: str) -> DataFrame:
    """Replace ``record_no`` with a consecutive 0-based ``ordinal``, with files ordered by ``file_col``.

    Records are materialised in the shared workspace so that they are parsed only once. Only the
    per-file record counts are sorted and summed.
    """
    records = materialize(records)
    record_counts = records.groupBy(file_col).agg(count("*").alias("_size"))
    offsets = with_offset(record_counts, [col(file_col)], "_size", "_offset")
    ordinal = (col("_offset") + col("record_no")).alias("ordinal")
    return records.join(offsets, file_col).select(
        ordinal, *records.drop("record_no").columns
    )


def _with_fields(records: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown. Without it, each filter would split the record again.
    fields = explode(array(csv_text.fields(col("record"))))
    return records.filter(col("record_no") >= 0).withColumn("fields", fields)


def _field_by_name(name: Column) -> Column:
    return csv_text.field_value(
        get("fields", (array_position("header", name) - 1).cast("int"))
    )
