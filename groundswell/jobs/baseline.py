"""Batch layer jobs for full rebuilds and incremental updates of the baseline table."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell import schemas
from groundswell.jobs.ingest import read_csv_comments
from groundswell.operators.baseline import (
    busiest,
    build_comment_baseline,
    build_event_baseline,
    fold_into_baseline,
    extract_comment_times,
)
from groundswell.sources.ledger import merge_idempotently
from groundswell.sources.storage import exists, require_disjoint_paths
from groundswell.sources.stores import read_baseline, write_baseline
from groundswell.streaming.archive import read_archive

log = logging.getLogger(__name__)


def rebuild_baseline(
    spark: SparkSession,
    source_path: str,
    output: str,
    uploads_table: bool = False,
    versioned: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Rebuild the baseline table from historical CSV files and log the top subreddits by volume.

    Input with no subreddit values most likely means the wrong files were given, so it is rejected by default.
    """
    require_disjoint_paths(spark, source_path, output)
    history = read_csv_comments(
        spark, source_path, uploads_table, ("subreddit", "created_utc")
    )
    if not allow_empty and extract_comment_times(history).isEmpty():
        raise ValueError(
            f"no record in {source_path} has a subreddit; the baseline was left as it is"
        )
    return _publish_baseline(build_comment_baseline(history), output, versioned)


def rebuild_from_archive(
    spark: SparkSession,
    archive_path: str,
    output: str,
    since: date | None = None,
    versioned: bool = False,
) -> DataFrame:
    """Rebuild the baseline table from archived events on or after the UTC date ``since``, if given."""
    require_disjoint_paths(spark, archive_path, output)
    if not exists(spark, archive_path):
        raise FileNotFoundError(f"there is no archive at {archive_path}")
    events = read_archive(spark, archive_path)
    return _publish_baseline(
        build_event_baseline(
            events.filter(col("event_date") >= since) if since else events
        ),
        output,
        versioned,
    )


def merge_events(
    spark: SparkSession, baseline_path: str, events_path: str, output: str
) -> DataFrame:
    """Merge live events into the baseline and write the result, skipping events that were already merged."""
    require_disjoint_paths(spark, events_path, output)
    new_events = spark.read.schema(schemas.LIVE_EVENTS).parquet(events_path)
    merge_fn = partial(fold_into_baseline, read_baseline(spark, baseline_path))
    return merge_idempotently(new_events, "seq_no", merge_fn, baseline_path, output)


def _publish_baseline(baseline: DataFrame, output: str, versioned: bool) -> DataFrame:
    write_baseline(baseline, output, versioned)
    published_baseline = read_baseline(baseline.sparkSession, output)
    for row in busiest(published_baseline).collect():
        log.info(
            "busiest %2d: %r with %d comments",
            row.volume_rank,
            row.subreddit,
            row.total_comments,
        )
    return published_baseline
