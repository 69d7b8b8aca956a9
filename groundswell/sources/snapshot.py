"""Read and write the dashboard's JSON snapshot: summary metrics followed by ranked results."""

import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_json,
    when,
)

from groundswell import schemas
from groundswell.sources import storage
from groundswell.sources.tables import single_row

_OPENING, _RESULTS, _CLOSING = range(3)


def write_snapshot(
    summary: Mapping[str, object],
    results: DataFrame,
    order_by: Sequence[Column],
    path: str,
) -> None:
    """Overwrite the snapshot at ``path``, creating its parent folder if needed.

    A single task writes the file, but it only streams lines serialized by upstream tasks; the results
    are never collected into one value. Readers see the old snapshot until the new one is complete.
    """
    spark = results.sparkSession
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging = storage.ManagedFolder(
        spark, posixpath.join(posixpath.dirname(path), staging_name)
    )
    try:
        lines = _document_lines(summary, results, order_by)
        lines.write.mode("append").options(
            compression="none", maxRecordsPerFile=0
        ).text(staging.path)
        (part_file,) = storage.glob_paths(
            spark, storage.join_path(staging.path, "part-*")
        )
        storage.publish_file(spark, part_file, path)
    finally:
        staging.remove()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot as a single row, regardless of JSON indentation."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"there is no snapshot at {path}; run the serving job first"
        )
    corrupt_column = "_corrupt_record"
    document = spark.read.schema(f"{schemas.SNAPSHOT}, {corrupt_column} STRING").json(
        path, multiLine=True, columnNameOfCorruptRecord=corrupt_column
    )
    is_valid = col(corrupt_column).isNull() & col("results").isNotNull()
    results = when(is_valid, col("results")).otherwise(
        raise_error(f"{path} is not a complete snapshot")
    )
    return document.withColumn("results", results).drop(corrupt_column)


def _document_lines(
    summary: Mapping[str, object], results: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    spark = results.sparkSession
    opening_line = json.dumps({**summary, "results": []}).removesuffix("]}")
    result_json = to_json(struct(*schemas.RESULT_FIELDS), {"ignoreNullFields": "false"})
    lines = (
        results.withColumns({"section": lit(_RESULTS), "line": result_json})
        .unionByName(
            single_row(spark, section=_OPENING, line=opening_line),
            allowMissingColumns=True,
        )
        .unionByName(
            single_row(spark, section=_CLOSING, line="]}"), allowMissingColumns=True
        )
        .repartition(1)
        .sortWithinPartitions("section", *order_by)
        .withColumn("line_no", monotonically_increasing_id())
    )
    needs_comma = (col("section") == _RESULTS) & (col("line_no") > 1)
    return lines.select(concat(when(needs_comma, ",").otherwise(""), "line"))
