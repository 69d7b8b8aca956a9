"""Burst detection using the two-state model from Kleinberg's "Bursty and Hierarchical Structure in Streams"."""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from groundswell.analysis.series import build_indexed_cells, with_usable_rate
from groundswell.settings import DEFAULT_RULE, TrendRule

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BURST_SCHEMA = "subreddit STRING, first_window BIGINT, last_window BIGINT, comments BIGINT, gain DOUBLE"
_BURSTS_PER_BATCH = 10_000


class _Cell(NamedTuple):
    subreddit: str
    step: int
    window_start: int
    comment_count: int
    expected_count: float


def find_bursts(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    entry_cost: float = 3.0,
) -> DataFrame:
    """Find runs of windows that are best modelled by ``rule.threshold`` times the baseline rate.

    Counts are assumed to be Poisson. Each burst incurs a log-likelihood penalty of ``entry_cost``, so
    that noise neither starts nor splits one. ``gain`` is the log-likelihood improvement before that
    penalty. Ties go to the state sequence that stays in the baseline state longer.

    The search is sequential within each series. Spark sorts the non-empty cells, and tasks iterate
    over them in constant memory.
    """
    cells = with_usable_rate(
        build_indexed_cells(events, rule.window_seconds)[0], baseline, rule
    )
    return (
        cells.withColumn(
            "expected_count", col("baseline_per_hour") / rule.windows_per_hour
        )
        .select(*_Cell._fields)
        .repartition("subreddit")
        .sortWithinPartitions("subreddit", desc("step"))
        .mapInArrow(
            partial(_scan_partition, factor=rule.threshold, entry_cost=entry_cost),
            _BURST_SCHEMA,
        )
    )


def _scan_partition(
    batches: Iterator[pa.RecordBatch], factor: float, entry_cost: float
) -> Iterator[pa.RecordBatch]:
    cells = (
        _Cell(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    bursts = (
        burst
        for _, series in itertools.groupby(cells, attrgetter("subreddit"))
        for burst in _scan_series(series, factor, entry_cost)
    )
    while output_rows := list(itertools.islice(bursts, _BURSTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)


def _scan_series(
    cells_desc: Iterable[_Cell], factor: float, entry_cost: float
) -> Iterator[dict]:
    """Yield bursts from a backward Viterbi pass over cells sorted by descending step.

    ``advantage`` is the log-likelihood gained by reaching the later windows in the burst state. It is
    capped at ``entry_cost``, since they could start a new burst at that cost. A burst cannot span a
    point where it drops to zero, and starts at the earliest cell in its segment where it exceeds the cap.
    """
    advantage, next_step, burst = 0.0, None, None
    for cell in cells_desc:
        window_cost = (factor - 1) * cell.expected_count
        if advantage > 0:
            advantage -= (next_step - cell.step - 1) * window_cost
        if advantage <= 0:
            if burst:
                yield burst
            advantage = 0.0
            burst = None
            end_cell = cell
            total_comments = 0

        total_comments += cell.comment_count
        advantage += cell.comment_count * math.log(factor) - window_cost
        if advantage > entry_cost:
            advantage = entry_cost
            burst = {
                "subreddit": cell.subreddit,
                "first_window": cell.window_start,
                "last_window": end_cell.window_start,
                "comments": total_comments,
                "gain": total_comments * math.log(factor)
                - (end_cell.step - cell.step + 1) * window_cost,
            }
        next_step = cell.step
    if burst:
        yield burst
