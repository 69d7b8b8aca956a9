"""Per-subreddit time series of comment counts over the observed windows.

A window is observed if any subreddit has an event in it. Most subreddits are inactive in most windows,
so series are stored sparsely. Each cell has a ``step``: the zero-based index of its observed window.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from groundswell.functions.clock import floor_div
from groundswell.functions.rates import count_ratio, is_usable_rate
from groundswell.operators.counters import window_counts
from groundswell.operators.ordering import with_rank
from groundswell.operators.scoring import get_baseline_rates
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, HOUR, TrendRule
from groundswell.sources.workspace import materialize

# Weights within a block span at most this many orders of magnitude; two blocks exceed a double's range.
_BLOCK_DECADES = 180


def with_period_index(cells: DataFrame, period_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the cells and the distinct values of ``period_col``, both with a zero-based ``step`` index."""
    cells = materialize(cells)
    ranked = with_rank(cells.select(period_col).distinct(), [asc(period_col)], "step")
    periods = ranked.withColumn("step", col("step") - 1)
    return cells.join(periods, period_col), periods


def build_indexed_cells(
    events: DataFrame, window_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Aggregate events into cells and return them with the observed windows, both indexed by ``step``."""
    return with_period_index(window_counts(events, window_seconds), "window_start")


def fill_gaps(cells: DataFrame, periods: DataFrame, subreddits: DataFrame) -> DataFrame:
    """Expand each row of ``subreddits`` to every period, with a zero-filled ``comment_count``.

    Only the sparse cells are shuffled. Each is then exploded to fill the gap up to its subreddit's next
    cell, and a sentinel row before the first period fills the gap at the start of the series.
    """
    observed = cells.select("subreddit", "step", "comment_count").join(
        subreddits, "subreddit"
    )
    sparse = observed.unionByName(
        subreddits.withColumn("step", lit(-1)), allowMissingColumns=True
    )

    window_spec = Window.partitionBy("subreddit").orderBy("known_step")
    filled_count = when(
        col("step") == col("known_step"), col("comment_count")
    ).otherwise(0)
    return (
        sparse.withColumnRenamed("step", "known_step")
        .withColumn(
            "gap_end", lead("known_step", 1, periods.count()).over(window_spec) - 1
        )
        .withColumn("step", explode(sequence("known_step", "gap_end")))
        .withColumn("comment_count", filled_count)
        .drop("known_step", "gap_end")
        .join(periods, "step")
    )


def with_usable_rate(
    cells: DataFrame, baseline: DataFrame, rule: TrendRule
) -> DataFrame:
    """Add ``baseline_per_hour`` to the cells, keeping only supported subreddits with a positive rate."""
    rates = get_baseline_rates(baseline, rule.min_support)
    return cells.join(
        rates.filter(is_usable_rate(col("baseline_per_hour"))), "subreddit"
    )


def build_dense_series(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per supported subreddit and observed window, with a rolling one-hour total."""
    cells, windows = build_indexed_cells(events, rule.window_seconds)
    dense = fill_gaps(cells, windows, get_baseline_rates(baseline, rule.min_support))

    window_spec = Window.partitionBy("subreddit")
    window_index = floor_div(col("window_start"), rule.window_seconds)
    trailing_window = window_spec.orderBy(window_index).rangeBetween(
        -((HOUR - 1) // rule.window_seconds), 0
    )
    return dense.select(
        *WINDOW_KEY,
        "comment_count",
        F.sum("comment_count").over(trailing_window).alias("last_hour_count"),
        (col("baseline_per_hour") / rule.windows_per_hour).alias("expected_count"),
    )


def compute_smoothed_scores(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    weight: float = 0.1,
) -> DataFrame:
    """Score each cell against an exponentially weighted moving average (EWMA) of earlier rates.

    The EWMA starts at the stored baseline rate and is updated after every observed window with smoothing
    factor ``weight``. Unrolled, this is a running sum of rates with exponentially growing weights. To
    avoid overflow, the series is split into blocks, each of which also sums the two preceding blocks;
    older contributions have decayed below the smallest double.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    block_size = int(_BLOCK_DECADES / -math.log10(decay))

    cells, windows = build_indexed_cells(events, rule.window_seconds)
    step = col("step")
    count = col("comment_count")
    cell_block = floor_div(step, block_size)
    last_block = windows.agg(F.max(cell_block)).scalar()
    blocks = (
        with_usable_rate(cells, baseline, rule)
        .withColumn("reach", least(cell_block + 2, last_block))
        .withColumn("block", explode(sequence(cell_block, "reach")))
    )

    block_offset = step - col("block") * block_size
    preceding_rows = (
        Window.partitionBy("subreddit", "block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted_rate = weight * rule.windows_per_hour * count * F.pow(decay, -block_offset)
    decayed_sum = zeroifnull(F.sum(weighted_rate).over(preceding_rows)) * F.pow(
        decay, block_offset - 1
    )
    ewma = col("baseline_per_hour") * F.pow(decay, step) + decayed_sum
    smoothed = blocks.withColumn("baseline_per_hour", ewma).filter(
        col("block") == cell_block
    )
    ratio = count_ratio(count, col("baseline_per_hour"), rule)
    return smoothed.select(
        *WINDOW_KEY, count, "baseline_per_hour", ratio.alias("ratio")
    )
