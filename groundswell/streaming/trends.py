"""Streaming trend detection: incremental scores, sliding windows and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from groundswell.operators import counters
from groundswell.operators.alerts import (
    update_alert_state,
    count_by_seq_bucket,
    find_triggering_events,
    with_seq_bucket,
)
from groundswell.operators.scoring import score_counts
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, TrendRule
from groundswell.sources.storage import join_path
from groundswell.sources.stores import baseline_table, counter_table, read_baseline
from groundswell.sources.versioned import VersionedTable, append_batch
from groundswell.sources.workspace import cached
from groundswell.streaming.counting import start_counting, window_open_seconds
from groundswell.streaming.runner import start_batch_sink

_SCORES_SCHEMA = (
    "subreddit STRING, window_start BIGINT, comment_count BIGINT, current_per_hour DOUBLE,"
    " baseline_per_hour DOUBLE, ratio DOUBLE, status STRING, baseline_version BIGINT"
)
_ALERT_CELLS_SCHEMA = "subreddit STRING, window_start BIGINT, comment_count BIGINT, alerted BOOLEAN, last_seq_no BIGINT"
_ALERTS_SCHEMA = (
    "subreddit STRING, window_start BIGINT, alert_seq_no BIGINT, alerted_at TIMESTAMP,"
    " count_at_alert BIGINT, ratio_at_alert DOUBLE"
)


def get_score_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table where scoring queries store the latest score for each subreddit and window."""
    return VersionedTable(spark, path, _SCORES_SCHEMA, WINDOW_KEY)


def start_scoring(
    events: DataFrame,
    baseline_path: str,
    output: str,
    rule: TrendRule = DEFAULT_RULE,
    lateness_seconds: int | None = None,
    slide_seconds: int | None = None,
    keep_unsupported: bool = False,
    every: float | None = None,
) -> StreamingQuery:
    """Score the counters updated by each batch against the current baseline.

    All counts are stored in a table under ``output``, so the baseline can be replaced at any time without
    losing counts. Scores against a versioned baseline record its ``baseline_version``.

    Setting ``slide_seconds`` enables sliding windows with that slide interval. These detect spikes that
    a tumbling window boundary would split into two parts below the threshold. Events are pre-aggregated
    per slide interval, and only those counts are expanded into the overlapping windows.
    """
    spark = events.sparkSession
    window_seconds = rule.window_seconds
    slide = slide_seconds or rule.window_seconds
    if slide < 0 or window_seconds % slide:
        raise ValueError(
            f"a slide of {slide} s does not divide a window of {window_seconds} s"
        )
    scores_table = get_score_table(spark, output)
    counts_table = counter_table(spark, join_path(output, "_counts"))

    def score_batch(batch_id: int) -> None:
        changed_counts = counts_table.changes(batch_id)
        if slide < window_seconds:
            window_range = changed_counts.agg(
                *counters.window_range_aggregates()
            ).first()
            nearby_counts = counters.filter_by_window_range(
                counts_table.read(before=batch_id + 1),
                window_range,
                margin=window_seconds - slide,
            )
            changed_counts = counters.sliding_counts(
                nearby_counts, changed_counts, window_seconds, slide
            )
        scores_table.upsert(
            _score_against_baseline(
                changed_counts, baseline_path, rule, keep_unsupported
            ),
            batch_id,
        )

    windowed_events = counters.assign_windows(events, slide)
    open_seconds = window_open_seconds(window_seconds, lateness_seconds)
    return start_counting(
        windowed_events,
        "arrived_at",
        counts_table,
        open_seconds,
        output,
        every,
        score_batch,
    )


def start_alerts(
    events: DataFrame,
    baseline_path: str,
    output: str,
    rule: TrendRule = DEFAULT_RULE,
    every: float | None = None,
) -> StreamingQuery:
    """Append one alert per subreddit and window, for the event that brings its count to the threshold.

    Rows may be unordered within a batch, but a batch is rejected if its events could have changed an
    earlier batch's contribution to an alert. Running counts are stored in a table under ``output``.
    """
    spark = events.sparkSession
    state_table = VersionedTable(
        spark, join_path(output, "_cells"), _ALERT_CELLS_SCHEMA, WINDOW_KEY
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        batch = with_seq_bucket(batch)
        with cached(count_by_seq_bucket(batch)) as bucket_counts:
            window_range = bucket_counts.agg(
                *counters.window_range_aggregates()
            ).first()
            stored_state = counters.filter_by_window_range(
                state_table.read(before=batch_id), window_range
            )
            with cached(
                update_alert_state(
                    stored_state,
                    bucket_counts,
                    read_baseline(spark, baseline_path),
                    rule,
                )
            ) as updated_state:
                state_table.upsert(updated_state, batch_id)
                append_batch(
                    find_triggering_events(updated_state, bucket_counts, batch),
                    output,
                    batch_id,
                )

    windowed_events = counters.assign_windows(events, rule.window_seconds).select(
        *WINDOW_KEY, "seq_no", "arrived_at"
    )
    return start_batch_sink(windowed_events, emit_alerts, output, every)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written by :func:`start_alerts`."""
    return spark.read.schema(_ALERTS_SCHEMA).parquet(path).drop("batch_id")


def _score_against_baseline(
    counts: DataFrame, baseline_path: str, rule: TrendRule, keep_unsupported: bool
) -> DataFrame:
    spark = counts.sparkSession
    table = baseline_table(spark, baseline_path)
    version = table.latest_version()
    baseline = (
        read_baseline(spark, baseline_path)
        if version is None
        else table.read(version + 1)
    )
    scores = score_counts(counts, baseline, rule, keep_unsupported=keep_unsupported)
    return scores.withColumn("baseline_version", lit(version))
