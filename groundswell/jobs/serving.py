"""The serving layer: scoring the open window and publishing the dashboard snapshot."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from groundswell.operators.dashboard import flatten_snapshot
from groundswell.operators.scoring import trend_sort_order
from groundswell.operators.serving import ServingView
from groundswell.settings import DEFAULT_RULE, TrendRule
from groundswell.sources.snapshot import read_snapshot, write_snapshot
from groundswell.sources.stores import read_baseline, read_counters
from groundswell.sources.workspace import cached

log = logging.getLogger(__name__)

_SUMMARY_COLUMNS = (
    "generated_at",
    "historical_subreddits",
    "live_subreddits",
    "trending_count",
)


@dataclass(frozen=True)
class ServingRun:
    """The result of a serving run: the published summary metrics and the underlying scores."""

    summary: Row
    scores: DataFrame


def load_serving_view(
    spark: SparkSession,
    baseline_path: str,
    counters_path: str,
    rule: TrendRule = DEFAULT_RULE,
    as_of: int | None = None,
) -> ServingView:
    """Load a view of the baseline and counters at epoch time ``as_of``, which defaults to the last counter update."""
    return ServingView.at(
        read_baseline(spark, baseline_path),
        read_counters(spark, counters_path),
        as_of,
        rule,
    )


def serve_trends(
    spark: SparkSession,
    baseline_path: str,
    counters_path: str,
    snapshot_path: str,
    rule: TrendRule = DEFAULT_RULE,
    as_of: int | None = None,
) -> ServingRun:
    """Score the window that is open at ``as_of`` and overwrite the snapshot, even if the result is empty."""
    view = load_serving_view(spark, baseline_path, counters_path, rule, as_of)
    with cached(view.scores()) as scores:
        run = ServingRun(view.summary().first(), view.scores())
        summary = {name: run.summary[name] for name in _SUMMARY_COLUMNS} | {
            "threshold": float(rule.threshold)
        }
        write_snapshot(summary, scores, trend_sort_order(), snapshot_path)
    log.info("published %s: %s", snapshot_path, run.summary.asDict())
    return run


def load_dashboard(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Load the published snapshot as the flat table used by all dashboard panels."""
    return flatten_snapshot(read_snapshot(spark, snapshot_path))
