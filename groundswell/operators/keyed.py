"""Generic trend detection for any table of keyed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, unix_micros
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from groundswell.functions.clock import MICROS_PER_SECOND, floor_div, naive_to_micros
from groundswell.operators.baseline import build_baseline
from groundswell.operators.counters import window_start_at
from groundswell.operators.scoring import score_counts
from groundswell.operators.split import split_with_duplicates
from groundswell.settings import DEFAULT_RULE, HISTORY_RATIO, TrendRule


def detect_trends(
    events: DataFrame,
    key: str,
    time_col: str,
    order_by: Sequence[str] = (),
    rule: TrendRule = DEFAULT_RULE,
    history_ratio: float = HISTORY_RATIO,
) -> DataFrame:
    """Score each key's live events in the table's last window against the key's historical baseline.

    Rows are ordered by ``order_by``, then by time and key, and the first ``history_ratio`` of them
    are used as history. ``time_col`` holds epoch seconds or timestamps; naive timestamps are treated as UTC.
    """
    time_type = events.schema[time_col].dataType
    if not isinstance(time_type, (NumericType, TimestampType, TimestampNTZType)):
        raise TypeError(
            f"{time_col} must be a timestamp or epoch seconds, not {time_type.typeName()}"
        )

    projected = events.select(
        *(
            _to_sort_key(events, name).alias(f"order_{n}")
            for n, name in enumerate(order_by)
        ),
        _to_sort_key(events, time_col).alias("time"),
        col(key).alias("key"),
    )
    if isinstance(time_type, NumericType):
        epoch = floor("time").cast("long")
    else:
        epoch = floor_div(col("time"), MICROS_PER_SECOND)
    history, live = (
        split.filter(col("key").isNotNull()).select("key", epoch.alias("epoch"))
        for split in split_with_duplicates(projected, history_ratio)
    )

    last_window = window_start_at(
        projected.agg(F.max(epoch)).first()[0], rule.window_seconds
    )
    current_events = live.filter(col("epoch") >= last_window)
    counts = current_events.groupBy("key").agg(count("*").alias("comment_count"))
    scores = score_counts(counts, build_baseline(history, "key"), rule, "key")
    return scores.withColumnsRenamed({"comment_count": "current_count", "key": key})


def _to_sort_key(events: DataFrame, name: str) -> Column:
    """Return the column, converting timestamps to epoch microseconds so that time zones cannot affect ordering."""
    data_type = events.schema[name].dataType
    if isinstance(data_type, TimestampNTZType):
        return naive_to_micros(col(name))
    return unix_micros(name) if isinstance(data_type, TimestampType) else col(name)
