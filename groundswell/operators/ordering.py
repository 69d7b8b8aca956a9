"""Global ranking and selection without moving a whole table into a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_if,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
)

from groundswell.sources.workspace import materialize

# Maximum number of rows for a global sort in a single task.
SORT_LIMIT = 200_000

# Approximate number of rows sampled to choose pivots.
SAMPLE_SIZE = 20_000


def top_n(df: DataFrame, order: Sequence[Column], count: int, rank: str) -> DataFrame:
    """Return the first ``count`` rows in ``order``, numbered from 1 in the column ``rank``."""
    if count > SORT_LIMIT:
        return with_rank(df, order, rank).filter(col(rank) <= count)
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(count).withColumn(rank, row_number)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per group, numbered from 1.

    For a small ``count``, each task shuffles only its local top rows.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col(rank) <= count).withColumn(rank, col(rank).cast("long"))


def with_rank(df: DataFrame, order: Sequence[Column], rank: str) -> DataFrame:
    """Number all rows from 1 in ``order``.

    A distributed sort range-partitions the rows. A row's rank is its position within its
    partition plus the row counts of all preceding partitions.
    """
    partitioned = _sort_into_range_partitions(df, order)
    partition_stats = (
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_slot")).collect()
    )
    offsets, running_total = {}, 0
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = running_total + 1 - first_row_id
        running_total += row_count
    return partitioned.withColumn(
        rank, col("_slot") + _lookup_by_partition(offsets)
    ).drop("_range", "_slot")


def with_offset(
    df: DataFrame, order: Sequence[Column], size: str, offset_col: str
) -> DataFrame:
    """Add ``offset_col``, the sum of the column ``size`` over all preceding rows in ``order``."""
    partitioned = _sort_into_range_partitions(df, order)
    offsets, running_total = {}, 0
    for partition_id, total in sorted(
        partitioned.groupBy("_range").agg(F.sum(size)).collect()
    ):
        offsets[partition_id] = running_total
        running_total += total
    local_offset = F.sum(size).over(
        Window.partitionBy("_range").orderBy("_slot")
    ) - col(size)
    return partitioned.withColumn(
        offset_col, local_offset + _lookup_by_partition(offsets)
    ).drop("_range", "_slot")


def find_row_at_position(
    df: DataFrame, position: int, size: int, sort_limit: int = SORT_LIMIT
) -> Row:
    """Return the row at 0-based ``position`` when the ``size`` rows are ordered by all columns.

    The table is never shuffled. Each iteration picks two pivots near the position from a fixed-size
    sample, counts the rows around them exactly in one pass, and narrows the search to the segment that
    contains the position, about 3% of the rows. A poor sample costs an iteration, but the result is exact.
    """
    while size > sort_limit:
        low, high = _sample_quantile_bounds(
            df, position / size, min(SAMPLE_SIZE, sort_limit) / size
        )
        segments = [
            (sorts_before_pivot(df, low), None),
            (equals_pivot(df, low), low),
            (
                ~sorts_before_pivot(df, low)
                & ~equals_pivot(df, low)
                & sorts_before_pivot(df, high),
                None,
            ),
            (equals_pivot(df, high) & ~equals_pivot(df, low), high),
            (~sorts_before_pivot(df, high) & ~equals_pivot(df, high), None),
        ]
        segment_sizes = df.agg(
            *(count_if(predicate) for predicate, _ in segments)
        ).first()
        for (predicate, pivot), size in zip(segments, segment_sizes):
            if position < size:
                break
            position -= size
        if pivot is not None:
            return pivot
        df = df.filter(predicate)
    return df.orderBy(*df.columns).offset(position).first()


def sorts_before_pivot(df: DataFrame, pivot: Row) -> Column:
    """Return a null-safe predicate for rows that sort before ``pivot`` on its columns, nulls first."""
    is_before = lit(False)
    for name in reversed(pivot.asDict()):
        column = col(name)
        value = pivot_literal(df, pivot, name)
        is_less = (
            lit(False) if pivot[name] is None else column.isNull() | (column < value)
        )
        is_before = is_less | (column.eqNullSafe(value) & is_before)
    return is_before


def equals_pivot(df: DataFrame, pivot: Row) -> Column:
    """Return a null-safe predicate for rows that equal ``pivot`` on its columns."""
    is_equal = lit(True)
    for name in pivot.asDict():
        is_equal &= col(name).eqNullSafe(pivot_literal(df, pivot, name))
    return is_equal


def pivot_literal(df: DataFrame, pivot: Row, name: str) -> Column:
    """Return ``pivot[name]`` as a literal, cast to that column's type in ``df``."""
    return lit(pivot[name]).cast(df.schema[name].dataType)


def _sort_into_range_partitions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    # Materialise the result, because recomputing the sort could sample different partition boundaries.
    id_cols = {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
    return materialize(df.orderBy(*order).withColumns(id_cols))


def _lookup_by_partition(values: dict[int, int]) -> Column:
    lookup = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return get(from_json(lit(json.dumps(lookup)), "ARRAY<BIGINT>"), "_range")


def _sample_quantile_bounds(
    df: DataFrame, quantile: float, fraction: float
) -> tuple[Row, Row]:
    """Return two rows from a small sample, at least four standard errors below and above ``quantile``."""
    n_sampled = array_size("sample")
    indices = (
        least(
            greatest(quantile * n_sampled + factor * sqrt(n_sampled), lit(0)),
            n_sampled - 1,
        )
        for factor in (-2, 2)
    )
    bounds = [get("sample", index.cast("int")) for index in indices]
    low = high = None
    while low is None:
        sample = df.sample(fraction).agg(
            sort_array(collect_list(struct("*"))).alias("sample")
        )
        low, high = sample.select(*bounds).first()
    return low, high
