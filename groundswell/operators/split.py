"""Split an ordered table into history and live data.

The split point is computed first and then applied as two filters, so the table is never sorted or
shuffled and the predicates are pushed down to the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx, when

from groundswell.operators.ordering import (
    equals_pivot,
    pivot_literal,
    sorts_before_pivot,
    find_row_at_position,
)
from groundswell.settings import HISTORY_RATIO

# The approximate split point has a relative error of at most 1 / SPLIT_QUANTILE_ACCURACY.
SPLIT_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class SplitPoint:
    """The history/live boundary. ``first_live`` holds the sort key of the first live row, if any."""

    total_rows: int
    history_rows: int
    first_live: Row | None

    def is_history(self, df: DataFrame) -> Column:
        """Return a predicate that matches rows sorting before the first live row."""
        return (
            lit(True)
            if self.first_live is None
            else sorts_before_pivot(df, self.first_live)
        )


def history_size(total_rows: int, ratio: float = HISTORY_RATIO) -> int:
    """Return the number of rows in the history split."""
    _check_ratio(ratio)
    return int(total_rows * ratio)


def find_split_point(
    df: DataFrame, order_by: Sequence[str], ratio: float = HISTORY_RATIO
) -> SplitPoint:
    """Find the split point after the first ``floor(n * ratio)`` of ``n`` rows."""
    sort_keys = df.select(*order_by)
    total_rows = sort_keys.count()
    history_rows = history_size(total_rows, ratio)
    return SplitPoint(
        total_rows,
        history_rows,
        (
            find_row_at_position(sort_keys, history_rows, total_rows)
            if history_rows < total_rows
            else None
        ),
    )


def split_ordered(
    df: DataFrame, order_by: str, ratio: float = HISTORY_RATIO
) -> tuple[DataFrame, DataFrame]:
    """Split a table into history and live rows. The ``order_by`` column must be unique."""
    is_history = find_split_point(df, [order_by], ratio).is_history(df)
    return df.filter(is_history), df.filter(~is_history)


def split_with_duplicates(
    df: DataFrame, ratio: float = HISTORY_RATIO
) -> tuple[DataFrame, DataFrame]:
    """Split a table into history and live rows, ordering by all columns with nulls first.

    The split point may fall within a group of duplicate rows. Duplicates are indistinguishable, so
    the required number of copies is generated for each split instead of ranking them.
    """
    split_point = find_split_point(df, df.columns, ratio)
    if split_point.first_live is None:
        return df, df.limit(0)

    is_before_pivot = split_point.is_history(df)
    is_pivot = equals_pivot(df, split_point.first_live)
    before_count, pivot_count = df.agg(
        count_if(is_before_pivot), count_if(is_pivot)
    ).first()
    history_copies = split_point.history_rows - before_count
    if history_copies == 0:
        return df.filter(is_before_pivot), df.filter(~is_before_pivot)

    def repeat_pivot_row(num_copies: int) -> DataFrame:
        values = [
            pivot_literal(df, split_point.first_live, name).alias(name)
            for name in df.columns
        ]
        return df.sparkSession.range(num_copies).select(*values)

    return (
        df.filter(is_before_pivot).unionByName(repeat_pivot_row(history_copies)),
        df.filter(~is_before_pivot & ~is_pivot).unionByName(
            repeat_pivot_row(pivot_count - history_copies)
        ),
    )


def describe_split(df: DataFrame, order_by: str, is_history: Column) -> DataFrame:
    """Return one row with the split sizes and the sort key values on either side of the split point."""
    return df.agg(
        count("*").alias("total_rows"),
        count_if(is_history).alias("history_rows"),
        count_if(~is_history).alias("live_rows"),
        F.max(when(is_history, col(order_by))).alias(f"last_history_{order_by}"),
        F.min(when(~is_history, col(order_by))).alias(f"first_live_{order_by}"),
    )


def approx_history_predicate(
    df: DataFrame, order_by: str, ratio: float = HISTORY_RATIO
) -> Column:
    """Return a predicate for roughly the first ``ratio`` of rows, using a single-pass quantile sketch."""
    _check_ratio(ratio)
    pivot = df.agg(
        percentile_approx(order_by, ratio, SPLIT_QUANTILE_ACCURACY).alias(order_by)
    ).first()
    if abs(pivot[order_by] or 0) >= 2**53:
        # The sketch uses doubles, which lose integer precision here, so fall back to an exact split.
        return find_split_point(df, [order_by], ratio).is_history(df)
    return sorts_before_pivot(df, pivot)


def _check_ratio(ratio: float) -> None:
    if not 0 <= ratio <= 1:
        raise ValueError(f"the history ratio must lie between 0 and 1, not {ratio}")
