"""Ingestion jobs: land export files, split them into history and live data, and quarantine invalid records."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, get, lit

from groundswell import schemas
from groundswell.operators import landing
from groundswell.operators.events import (
    take_first_valid_comments,
    filter_invalid_comments,
    with_send_time,
)
from groundswell.operators.messages import validate_deliveries, rejected, to_messages
from groundswell.operators.split import describe_split, find_split_point, history_size
from groundswell.settings import HISTORY_RATIO
from groundswell.sources.csv_files import read_records
from groundswell.sources.csv_tables import write_csv_export, write_csv_table
from groundswell.sources.queue import MessageQueue
from groundswell.sources.storage import require_disjoint_paths, require_replaceable
from groundswell.sources.tables import read_deliveries, read_uploads, replace_table
from groundswell.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitReport:
    """Row counts for an export and each of its splits, plus the sort key of the first live row."""

    total_rows: int
    history_rows: int
    live_rows: int
    first_live: object


def read_csv_comments(
    spark: SparkSession,
    path: str,
    uploads_table: bool = False,
    columns: tuple[str, ...] = schemas.COMMENT_FIELDS,
) -> DataFrame:
    """Read the data records from CSV exports of any size, parsing each file with its own header.

    ``path`` is a CSV file, directory or glob pattern, and ``file_name`` and ``record_no`` define the
    record order. If ``uploads_table`` is set, it is a Parquet table with one file per row, and
    ``file_id`` and ``record_no`` define the order.
    """
    return landing.extract_field_columns(
        _read_export_records(spark, path, uploads_table), columns
    )


def land_exports(
    spark: SparkSession,
    source: str,
    output: str,
    uploads_table: bool = False,
    columns: tuple[str, ...] = schemas.COMMENT_FIELDS,
) -> DataFrame:
    """Overwrite ``output`` with a Parquet table of all records, numbered in file order by ``ordinal``."""
    require_disjoint_paths(spark, source, output)
    records = read_csv_comments(spark, source, uploads_table, columns)
    return replace_table(
        landing.with_ordinal(records, _file_column(uploads_table)), output
    )


def split_csv_export(
    spark: SparkSession,
    source: str,
    history_output: str,
    live_output: str,
    ratio: float = HISTORY_RATIO,
    uploads_table: bool = False,
) -> SplitReport:
    """Split CSV exports into two CSV tables: history (the first ``ratio`` of the records) and live (the rest).

    Both preserve record order and contain the union of all files' columns, in order of first appearance.
    """
    require_disjoint_paths(spark, source, history_output, live_output)
    require_replaceable(spark, live_output)
    records = _read_export_records(spark, source, uploads_table)
    file_col = _file_column(uploads_table)
    header = landing.merge_headers(records, file_col)
    numbered_df = landing.with_ordinal(
        landing.extract_field_array(records, lit(header).cast("array<string>")),
        file_col,
    )
    # Spark's writer does not quote carriage returns, so one ending a record would be read as part of a CRLF.
    total_rows, quote_all = numbered_df.agg(
        count("*"), bool_or(get("fields", len(header) - 1).endswith("\r"))
    ).first()
    if total_rows == 0:
        raise ValueError(f"{source} has no rows to split")

    split_index = history_size(total_rows, ratio)
    for output, predicate in [
        (history_output, col("ordinal") < split_index),
        (live_output, col("ordinal") >= split_index),
    ]:
        write_csv_export(
            numbered_df.filter(predicate),
            header,
            output,
            bool(quote_all) or len(header) == 1,
        )
    report = SplitReport(
        total_rows,
        split_index,
        total_rows - split_index,
        split_index if split_index < total_rows else None,
    )
    log.info("split %s: %s", source, report)
    return report


def split_export(
    spark: SparkSession,
    source: str,
    history_output: str,
    live_output: str,
    ratio: float = HISTORY_RATIO,
    order_by: str = "row_no",
) -> SplitReport:
    """Split a Parquet table into two CSV tables: history (the first ``ratio`` of the rows) and live (the rest).

    Nothing is written unless the split is exact, which requires ``order_by`` to be unique at the split point.
    """
    require_disjoint_paths(spark, source, history_output, live_output)
    export = spark.read.parquet(source)
    split_point = find_split_point(export, [order_by], ratio)
    if split_point.total_rows == 0:
        raise ValueError(f"{source} has no rows to split")

    is_history = split_point.is_history(export)
    stats = describe_split(export, order_by, is_history).first()
    if stats.history_rows != split_point.history_rows:
        raise ValueError(
            f"{order_by} repeats at the cut, so it does not define an order"
        )

    write_csv_table(export.filter(is_history), history_output)
    write_csv_table(export.filter(~is_history), live_output)
    report = SplitReport(
        stats.total_rows,
        stats.history_rows,
        stats.live_rows,
        stats[f"first_live_{order_by}"],
    )
    log.info("split %s: %s", source, report)
    return report


def publish_first(
    comments: DataFrame,
    queue: MessageQueue,
    limit: int,
    order_by: str = "row_no",
    sent_at: Column | None = None,
) -> dict[str, int]:
    """Publish the first ``limit`` valid comments as a single batch, to smoke-test a setup.

    Returns the number of comments ``sent`` and the number ``skipped`` before the limit was reached.
    """
    batch_df = materialize(take_first_valid_comments(comments, limit, order_by))
    queue.write(to_messages(with_send_time(batch_df, sent_at)))
    sent_count, last_sort_key = batch_df.agg(count("*"), F.max(order_by)).first()
    scanned_df = (
        comments.filter(col(order_by) < last_sort_key)
        if sent_count == limit
        else comments
    )
    counts = {
        "sent": sent_count,
        "skipped": filter_invalid_comments(scanned_df).count(),
    }
    log.info("published to %s: %s", queue.path, counts)
    return counts


def quarantine_comments(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite ``output`` with the invalid raw comments, including all columns and the rejection reason."""
    require_disjoint_paths(spark, source, output)
    return replace_table(
        filter_invalid_comments(spark.read.parquet(source)).hint("rebalance"), output
    )


def quarantine_messages(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite ``output`` with the delivered messages that fail validation, including the rejection reason."""
    require_disjoint_paths(spark, source, output)
    return replace_table(
        rejected(validate_deliveries(read_deliveries(spark, source))).hint("rebalance"),
        output,
    )


def _read_export_records(
    spark: SparkSession, path: str, uploads_table: bool
) -> DataFrame:
    if uploads_table:
        return landing.split_upload_records(
            read_uploads(spark, path).select("file_id", "content")
        )
    return read_records(spark, path)


def _file_column(uploads_table: bool) -> str:
    return "file_id" if uploads_table else "file_name"
