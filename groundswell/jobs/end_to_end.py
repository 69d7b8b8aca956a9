"""End-to-end pipeline for a single export, from the history/live split to the dashboard snapshot."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from groundswell.jobs.ingest import read_csv_comments, split_csv_export, split_export
from groundswell.jobs.serving import ServingRun, serve_trends
from groundswell.operators.baseline import build_comment_baseline
from groundswell.operators.landing import extract_field_columns
from groundswell.operators.ordering import sorts_before_pivot
from groundswell.schemas import COMMENT_FIELDS
from groundswell.settings import DEFAULT_RULE, HISTORY_RATIO, TrendRule
from groundswell.sources import storage
from groundswell.sources.csv_files import stream_records
from groundswell.sources.csv_tables import read_csv_table, stream_csv_table
from groundswell.sources.queue import MessageQueue
from groundswell.sources.stores import counter_table, write_baseline
from groundswell.sources.tables import (
    MAX_FILES_PER_BATCH,
    replace_table,
    single_row,
    repartition_if_small,
)
from groundswell.streaming.counting import start_message_counts
from groundswell.streaming.producer import start_publishing
from groundswell.streaming.runner import run_until_termination

log = logging.getLogger(__name__)


class _ExportSplits(NamedTuple):
    history: DataFrame
    live: DataFrame
    live_stream: DataFrame


def run_end_to_end(
    spark: SparkSession,
    export: str,
    work_dir: str,
    snapshot: str,
    ratio: float = HISTORY_RATIO,
    rule: TrendRule = DEFAULT_RULE,
    order_by: str = "row_no",
    sent_at: str | None = "read_at",
    csv: bool = False,
) -> ServingRun:
    """Split an export, build the baseline from its history, stream the rest and serve the last window.

    The export is a Parquet table ordered by ``order_by`` or, if ``csv`` is set, CSV files in file order.
    ``sent_at`` names the send time column; if it is None, wall-clock time is used.

    A run can be interrupted at any point and restarted with the same ``work_dir``. A completed split is
    reused and both streams resume, so nothing is counted twice. Support and threshold may change between
    runs; the export files and any other settings that affect the stored counts must not.
    """
    (
        history_path,
        live_path,
        baseline_path,
        messages_path,
        counters_path,
        split_record_path,
    ) = (
        storage.join_path(work_dir, name)
        for name in ("history", "live", "baseline", "messages", "counters", "split")
    )
    files = storage.fingerprint(spark, export)
    settings = f"{export=} {files=} {csv=} {ratio=} {order_by=} {sent_at=} {rule.window_seconds=}"
    split = _load_recorded_split(spark, split_record_path, settings)
    if split is None:
        paths = export, history_path, live_path
        report = (
            split_csv_export(spark, *paths, ratio)
            if csv
            else split_export(spark, *paths, ratio, order_by)
        )
        split = Row(settings=settings, first_live=report.first_live)
        first_live = (
            lit(None).cast("long") if split.first_live is None else split.first_live
        )
        replace_table(
            single_row(spark, settings=settings, first_live=first_live),
            split_record_path,
        )
    if csv:
        export_splits = _load_csv_splits(spark, history_path, live_path, sent_at)
    else:
        export_splits = _load_table_splits(
            spark.read.parquet(export), live_path, order_by, split.first_live
        )

    write_baseline(build_comment_baseline(export_splits.history), baseline_path)
    queue = MessageQueue(messages_path)
    send_time = None if sent_at is None else col(sent_at).cast("timestamp")
    publish_metrics = run_until_termination(
        start_publishing(export_splits.live_stream, queue, send_time)
    )
    count_metrics = run_until_termination(
        start_message_counts(
            queue.stream(spark),
            counter_table(spark, counters_path),
            rule.window_seconds,
        )
    )
    log.info("live portion: %s", dict(publish_metrics + count_metrics))

    # Skipped comments also advance the send time, so take its maximum from the live split, not the counters.
    last_sent_epoch = (
        None
        if send_time is None
        else export_splits.live.agg(unix_seconds(F.max(send_time))).first()[0]
    )
    return serve_trends(
        spark, baseline_path, counters_path, snapshot, rule, last_sent_epoch
    )


def _load_table_splits(
    export: DataFrame, live: str, order_by: str, first_live: object
) -> _ExportSplits:
    """Load the splits, filtering the export for batch reads: it matches the CSV splits and allows column pruning."""
    spark = export.sparkSession
    is_history = (
        lit(True)
        if first_live is None
        else sorts_before_pivot(export, Row(**{order_by: first_live}))
    )
    stream_df = stream_csv_table(spark, live, export.schema)
    batch_df = read_csv_table(spark, live, export.schema)
    return _ExportSplits(
        export.filter(is_history),
        export.filter(~is_history),
        repartition_if_small(stream_df, order_by, batch_df),
    )


def _load_csv_splits(
    spark: SparkSession, history: str, live: str, sent_at: str | None
) -> _ExportSplits:
    columns = (
        COMMENT_FIELDS
        if sent_at in (None, *COMMENT_FIELDS)
        else (*COMMENT_FIELDS, sent_at)
    )
    stream_df = extract_field_columns(
        stream_records(spark, live, MAX_FILES_PER_BATCH), columns
    )
    return _ExportSplits(
        read_csv_comments(spark, history),
        read_csv_comments(spark, live, columns=columns),
        stream_df,
    )


def _load_recorded_split(spark: SparkSession, record: str, settings: str) -> Row | None:
    """Return the record of a previously completed split, if any. Raise ValueError if its settings differ."""
    if not storage.glob_paths(spark, storage.join_path(record, "part-*")):
        return None
    split = spark.read.parquet(record).first()
    if split.settings != settings:
        raise ValueError(
            f"this folder holds a run with {split.settings}; choose a new one"
        )
    return split
