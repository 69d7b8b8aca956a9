"""Readers for raw CSV exports of any size, with per-file headers.

Spark's CSV reader streams each file through one task and detects record boundaries. However, it assumes
that all files share the same header and line ending, so records are read as raw text and their fields
are parsed by ``operators.landing``, exactly as for files in an uploads table.
"""

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_replace, when

from groundswell.functions.csv_text import quote_field
from groundswell.sources.storage import to_stream_path
from groundswell.sources.tables import file_stream

# Multi-field records do not match the single data column, so their raw text goes to the corrupt record column.
_SCHEMA = "only_field STRING, record STRING"
_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "record",
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``record`` with its ``file_name``, ``header`` and ``record_no`` (-1 for the header row)."""
    return _with_record_numbers(
        spark.read.schema(_SCHEMA).options(**_OPTIONS).csv(path)
    )


def stream_records(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream records from files anywhere under ``folder``, with the same schema as :func:`read_records`.

    Each micro-batch reads at most ``max_files`` files or about ``max_bytes``. Files must appear atomically,
    for example by being moved into the folder.
    """
    if max_files and max_bytes:
        raise ValueError("limit the intake by files or by bytes, not by both")
    reader = file_stream(spark, _SCHEMA, max_files).options(
        recursiveFileLookup=True, **_OPTIONS
    )
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return _with_record_numbers(reader.csv(to_stream_path(spark, folder)))


def _with_record_numbers(raw_df: DataFrame) -> DataFrame:
    """Add per-file headers and record numbers. Relies on each file being read unsplit and in order by one task."""

    def number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file, header, offset = None, None, 0
        for batch in batches:
            file_runs = pc.run_end_encode(batch["file_name"])
            run_ends = file_runs.run_ends.to_pylist()
            for file_name, start, end in zip(
                file_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                rows = batch.slice(start, end - start)
                if file_name != current_file:
                    column_names = next(
                        csv.reader(
                            [rows["record"][0].as_py().replace("\ufeff", "", 1)]
                        ),
                        [],
                    )
                    current_file = file_name
                    header = pa.scalar(column_names, pa.list_(pa.string()))
                    offset = -1
                indices = pa.array(np.arange(offset, offset + len(rows)))
                offset = offset + len(rows)
                yield rows.append_column(
                    "header", pa.repeat(header, len(rows))
                ).append_column("record_no", indices)

    record = coalesce(
        "record", quote_field(regexp_replace("only_field", r"\r\z", "")), lit("")
    )
    is_empty_line = isnull("record") & col("only_field").eqNullSafe("\r")
    records = raw_df.select("_metadata.file_path", when(~is_empty_line, record)).toDF(
        "file_name", "record"
    )
    schema = "file_name STRING, record STRING, header ARRAY<STRING>, record_no BIGINT"
    return records.dropna().mapInArrow(number_records, schema)
