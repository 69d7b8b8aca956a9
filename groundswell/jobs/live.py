"""The live dashboard: ingestion, counting and serving running concurrently on wall-clock time."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundswell.jobs.serving import ServingRun, serve_trends
from groundswell.operators.counters import get_last_update_epoch, filter_unexpired
from groundswell.settings import DEFAULT_RULE, REFRESH_SECONDS, TrendRule
from groundswell.sources.queue import MessageQueue
from groundswell.sources.storage import join_path
from groundswell.sources.stores import counter_table
from groundswell.streaming.counting import LATENESS_SECONDS, start_message_counts
from groundswell.streaming.producer import start_publishing


class LiveDashboard:
    """Context manager that publishes and counts a stream of raw comments.

    Windows are finalized an hour after they end and expired counters are dropped, so the job can
    run indefinitely. Re-entering with the same ``work_dir`` resumes processing.
    """

    def __init__(
        self,
        comments: DataFrame,
        baseline_path: str,
        work_dir: str,
        snapshot_path: str,
        rule: TrendRule = DEFAULT_RULE,
        batch_seconds: float = 1,
    ) -> None:
        self._spark = comments.sparkSession
        self._comments = comments
        self._baseline = baseline_path
        self._snapshot = snapshot_path
        self._rule = rule
        self._batch_seconds = batch_seconds
        self._messages = MessageQueue(join_path(work_dir, "messages"))
        self._counters = counter_table(
            self._spark,
            join_path(work_dir, "counters"),
            prune=lambda df: filter_unexpired(df, _now()),
        )
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "LiveDashboard":
        try:
            trigger_seconds = self._batch_seconds
            self._queries.append(
                start_publishing(self._comments, self._messages, every=trigger_seconds)
            )
            messages = self._messages.stream(self._spark)
            window_seconds = self._rule.window_seconds
            self._queries.append(
                start_message_counts(
                    messages,
                    self._counters,
                    window_seconds,
                    LATENESS_SECONDS,
                    trigger_seconds,
                )
            )
        except BaseException:
            self._stop()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self._stop()

    def refresh(self, as_of: int | None = None) -> ServingRun:
        """Overwrite the snapshot for ``as_of`` (default: now). Re-raise the error of any failed streaming query."""
        for query in self._queries:
            if error := query.exception():
                raise error
        as_of = _now() if as_of is None else as_of
        return serve_trends(
            self._spark,
            self._baseline,
            self._counters.path,
            self._snapshot,
            self._rule,
            as_of,
        )

    def keep_refreshing(
        self,
        interval_seconds: float = REFRESH_SECONDS,
        until: Callable[[ServingRun], bool] = lambda _: False,
    ) -> None:
        """Refresh every ``interval_seconds``, even when no comments arrive, so that stale trends are removed."""
        while not until(self.refresh()):
            time.sleep(interval_seconds - time.monotonic() % interval_seconds)

    def catch_up(self, interval_seconds: float = REFRESH_SECONDS) -> ServingRun:
        """Refresh every ``interval_seconds`` until the backlog is processed, then publish its last window."""
        pool = ThreadPoolExecutor(max_workers=1)
        futures = [pool.submit(query.processAllAvailable) for query in self._queries]
        pool.shutdown(wait=False)
        self.refresh()
        while wait(futures, timeout=interval_seconds).not_done:
            self.refresh()
        return self.refresh(get_last_update_epoch(self._counters.read()))

    def counted_windows(self) -> list[int]:
        """Return the sorted start times of windows with counters. Expiry keeps the result small enough to collect."""
        return sorted(
            start
            for (start,) in self._counters.read()
            .select("window_start")
            .distinct()
            .collect()
        )

    def _stop(self) -> None:
        while self._queries:
            self._queries.pop(0).stop()


def _now() -> int:
    return int(time.time())
