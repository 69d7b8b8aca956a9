"""Start streaming queries and monitor their progress."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from groundswell.sources.queue import MessageQueue
from groundswell.sources.replay import ReplaySource
from groundswell.sources.storage import join_path

log = logging.getLogger(__name__)

# Batch IDs are only meaningful relative to their checkpoint. To prevent a mismatch, the
# checkpoint is stored inside the output directory, where readers ignore it.
PROGRESS_FOLDER = "_progress"

_POLL_SECONDS = 1


def start_file_sink(
    df: DataFrame, output: str, every: float | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", output)
        .partitionBy(*partition_by)
    )
    return _start_query(writer, output, every)


def start_queue_sink(
    messages: DataFrame, queue: MessageQueue, every: float | None
) -> StreamingQuery:
    """Write a stream to a queue. Delivery is exactly-once for file-backed queues and connector-dependent otherwise."""
    return _start_query(
        messages.writeStream.format(queue.format).options(**queue.sink_options),
        queue.path,
        every,
    )


def start_batch_sink(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    every: float | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(write_batch), output, every
    )


def run_until_termination(query: StreamingQuery) -> Counter:
    """Wait for a query to terminate, logging each batch, and return the totals of its observed metrics.

    ``dropped`` counts late updates to closed windows; all rows for the same counter in a batch count as one.
    """
    totals = Counter()
    next_batch_id = 0
    terminated = False
    try:
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if (
                    progress.batchId >= next_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    counts = _observed_counts(progress)
                    log.info(
                        "batch %d done in %d ms %s",
                        progress.batchId,
                        progress.batchDuration,
                        counts or "",
                    )
                    totals.update(counts)
                    next_batch_id = progress.batchId + 1
    finally:
        query.stop()
    return totals


def replay(
    batches: Iterable[DataFrame],
    source: ReplaySource,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay batches through a streaming job in order, restarting the query for each batch."""
    for batch in batches:
        source.deliver(batch)
        run_until_termination(start_query(source.stream))


def _observed_counts(progress: StreamingQueryProgress) -> dict[str, int]:
    counts = {
        name: count
        for row in progress.observedMetrics.values()
        for name, count in row.asDict().items()
    }
    if dropped := sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    ):
        log.warning(
            "batch %d dropped the rows for %d counters of closed windows",
            progress.batchId,
            dropped,
        )
        counts["dropped"] = dropped
    return counts


def _start_query(
    writer: DataStreamWriter, output: str, every: float | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    return (
        writer.option("checkpointLocation", join_path(output, PROGRESS_FOLDER))
        .trigger(**trigger)
        .start()
    )
