"""Batch commands that run once over stored tables."""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from groundswell.jobs import baseline as baseline_jobs
from groundswell.jobs import counters as counter_jobs
from groundswell.jobs import ingest
from groundswell.jobs.end_to_end import run_end_to_end
from groundswell.jobs.serving import ServingRun, serve_trends
from groundswell.operators import dashboard as panels
from groundswell.operators.keyed import detect_trends
from groundswell.operators.scoring import trend_sort_order
from groundswell.plans.catalog import find_query
from groundswell.settings import (
    HISTORY_RATIO,
    MIN_SUPPORT,
    TREND_THRESHOLD,
    WINDOW_SECONDS,
    TrendRule,
)
from groundswell.sources.snapshot import read_snapshot
from groundswell.sources.storage import join_path, require_disjoint_paths
from groundswell.sources.tables import replace_table
from groundswell.sources.workspace import cached

MAX_DISPLAY_ROWS = 50


def run(
    spark: SparkSession,
    export: str,
    work_dir: str,
    snapshot: str,
    csv: bool = False,
    order_by: str = "row_no",
    sent_at: str | None = None,
    ratio: float = HISTORY_RATIO,
    window_seconds: int = WINDOW_SECONDS,
    min_support: int = MIN_SUPPORT,
    threshold: float = TREND_THRESHOLD,
) -> None:
    """Run the full pipeline on one export: split, baseline, publish, count and serve."""
    rule = TrendRule(window_seconds, min_support, threshold)
    _show_run(
        run_end_to_end(
            spark, export, work_dir, snapshot, ratio, rule, order_by, sent_at, csv
        )
    )


def land(
    spark: SparkSession, source: str, table: str, uploads_table: bool = False
) -> None:
    """Ingest CSV exports into one Parquet table, mapping columns by header and recording row order as an ordinal."""
    ingest.land_exports(spark, source, table, uploads_table)


def split(
    spark: SparkSession,
    export: str,
    history: str,
    live: str,
    csv: bool = False,
    order_by: str = "row_no",
    ratio: float = HISTORY_RATIO,
) -> None:
    """Split an export into historical and live CSV tables."""
    if csv:
        print(ingest.split_csv_export(spark, export, history, live, ratio))
    else:
        print(ingest.split_export(spark, export, history, live, ratio, order_by))


def baseline(
    spark: SparkSession,
    history: str,
    table: str,
    uploads_table: bool = False,
    versioned: bool = False,
) -> None:
    """Rebuild the baseline table from historical CSV files."""
    baseline_jobs.rebuild_baseline(spark, history, table, uploads_table, versioned)


def baseline_from_archive(
    spark: SparkSession,
    archive: str,
    table: str,
    since: str | None = None,
    versioned: bool = False,
) -> None:
    """Rebuild the baseline table from archived live events."""
    start_date = date.fromisoformat(since) if since else None
    baseline_jobs.rebuild_from_archive(spark, archive, table, start_date, versioned)


def merge_baseline(
    spark: SparkSession, baseline: str, events: str, merged: str
) -> None:
    """Merge live events into a baseline and write the result."""
    baseline_jobs.merge_events(spark, baseline, events, merged).groupBy(
        "outcome"
    ).count().show()


def apply_deliveries(
    spark: SparkSession,
    counters: str,
    deliveries: str,
    merged: str,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Merge delivered messages into a counter table and write the result."""
    merged_counters = counter_jobs.apply_deliveries(
        spark, counters, deliveries, merged, window_seconds
    )
    merged_counters.groupBy("outcome").count().show()


def expire(
    spark: SparkSession,
    counters: str,
    compacted: str,
    as_of: int | None = None,
    now: bool = False,
) -> None:
    """Drop expired counters and write the compacted table."""
    counter_jobs.compact_counters(
        spark, counters, compacted, int(time.time()) if now else as_of
    )


def reconcile(
    spark: SparkSession,
    counters: str,
    events: str,
    corrected: str,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Reconcile counters against an event log and write the corrected table."""
    corrected_counters = counter_jobs.correct_counters(
        spark, counters, events, corrected, window_seconds
    )
    corrected_counters.groupBy("outcome").count().show()


def quarantine_comments(spark: SparkSession, export: str, table: str) -> None:
    """Write raw comments that cannot be converted to events to a quarantine table."""
    ingest.quarantine_comments(spark, export, table).groupBy("bad_field").count().show()


def quarantine_messages(spark: SparkSession, deliveries: str, table: str) -> None:
    """Write delivered messages that fail validation to a quarantine table."""
    ingest.quarantine_messages(spark, deliveries, table).groupBy(
        "reason"
    ).count().show()


def serve(
    spark: SparkSession,
    baseline: str,
    counters: str,
    snapshot: str,
    as_of: int | None = None,
    now: bool = False,
    window_seconds: int = WINDOW_SECONDS,
    min_support: int = MIN_SUPPORT,
    threshold: float = TREND_THRESHOLD,
) -> None:
    """Score the current window and overwrite the dashboard's JSON snapshot."""
    rule = TrendRule(window_seconds, min_support, threshold)
    _show_run(
        serve_trends(
            spark,
            baseline,
            counters,
            snapshot,
            rule,
            int(time.time()) if now else as_of,
        )
    )


def dashboard(spark: SparkSession, snapshot: str, output: str | None = None) -> None:
    """Show the dashboard panels for a snapshot, each sorted by rank."""
    with cached(read_snapshot(spark, snapshot)) as snapshot_df:
        scores = panels.flatten_snapshot(snapshot_df)
        tables = {
            "summary": snapshot_df.drop("results"),
            "trending": panels.trending_panel(scores).orderBy("ratio_rank"),
            "ratios": panels.ratio_panel(scores).orderBy("ratio_rank"),
            "comparison": panels.comparison_panel(scores).orderBy(
                "ratio_rank", "series"
            ),
            "statuses": panels.status_panel(scores).orderBy("status_rank"),
        }
        for name, table in tables.items():
            _write_or_show(table, snapshot, output and join_path(output, name))


def keyed_trends(
    spark: SparkSession,
    events: str,
    key: str = "subreddit",
    time: str = "ingested_epoch",
    order_by: str | None = None,
    ratio: float = HISTORY_RATIO,
    window_seconds: int = WINDOW_SECONDS,
    min_support: int = MIN_SUPPORT,
    threshold: float = TREND_THRESHOLD,
    output: str | None = None,
) -> None:
    """Score the latest window of any Parquet table of keyed events."""
    rule = TrendRule(window_seconds, min_support, threshold)
    scores = detect_trends(
        spark.read.parquet(events),
        key,
        time,
        [order_by] if order_by else [],
        rule,
        ratio,
    )
    _write_or_show(scores.orderBy("ratio", ascending=False), events, output)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query against a data directory."""
    _write_or_show(find_query(name)(spark, data_dir), data_dir, output)


COMMANDS = (
    run,
    land,
    split,
    baseline,
    baseline_from_archive,
    merge_baseline,
    apply_deliveries,
    expire,
    reconcile,
    quarantine_comments,
    quarantine_messages,
    serve,
    dashboard,
    keyed_trends,
    query,
)


def _write_or_show(df: DataFrame, source: str, output: str | None) -> None:
    if output:
        require_disjoint_paths(df.sparkSession, source, output)
        replace_table(df, output)
    else:
        _show(df)


def _show_run(serving_run: ServingRun) -> None:
    _show(serving_run.scores.orderBy(*trend_sort_order()))
    print(serving_run.summary.asDict())


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)
