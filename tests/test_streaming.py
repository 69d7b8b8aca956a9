"""Tests for streaming jobs across micro-batch boundaries, restarts and batch retries."""

import logging
import os
import random
from collections import Counter
from functools import partial
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from groundswell.plans import deliveries_sql, streams, streams_sql
from groundswell.schemas import WINDOW_KEY, EVENT_FIELDS, MESSAGES
from groundswell.session import session_settings
from groundswell.sources import hourly_log
from groundswell.sources.csv_files import stream_records
from groundswell.sources.stores import counter_table, read_counters, write_baseline
from groundswell.sources.tables import stream_parquet, table_path
from groundswell.streaming import activity, archive, counting, producer, trends
from groundswell.streaming.runner import run_until_termination
from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql, read_stored_rows
from tests.support.frames import FileStreamSource, delete_last_commit, create_dataframe
from tests.support.odd_tables import make_event, instant, make_baseline_row


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


def replay_with_crash(source, rows, start_query, output):
    """Replay rows in four batches, forcing a retry of the second by simulating a crash between its write and commit."""
    batches = [list(batch) for batch in batched(rows, len(rows) // 4 + 1)]
    source.add(*batches[:2])
    run_until_termination(start_query(source.stream, output=output))
    delete_last_commit(output)
    source.add(*batches[2:])
    run_until_termination(start_query(source.stream, output=output))


def read_sorted_events(data_dir, column):
    return sorted(
        read_stored_rows(data_dir, "live_events"), key=lambda row: row[column]
    )


def test_counts_recover_from_crash(spark, odd_dir, inbox, output):
    start_query = partial(counting.start_event_counts, lateness_seconds=None)
    replay_with_crash(
        inbox, read_stored_rows(odd_dir, "live_events"), start_query, output
    )
    expected = [
        (*window_key, count)
        for window_key, count in plain.compute_cell_counts(odd_dir).items()
    ]
    assert_same_rows(read_counters(spark, output).drop("expiry_time"), expected)


def test_distinct_counts_recover_from_crash(spark, odd_dir, inbox, output):
    replay_with_crash(
        inbox,
        read_stored_rows(odd_dir, "live_events"),
        counting.start_distinct_counts,
        output,
    )
    expected = run_sql(streams_sql.STREAM_DEDUP_COUNTS, odd_dir)
    assert_same_rows(read_counters(spark, output).drop("expiry_time"), expected)


def test_expiring_counts_recover_from_crash(spark, odd_dir, inbox, output):
    replay_with_crash(
        inbox,
        read_sorted_events(odd_dir, "arrived_at"),
        counting.start_expiring_counts,
        output,
    )
    assert_same_rows(
        read_counters(spark, output),
        run_sql(streams_sql.STREAM_COUNTER_RETENTION, odd_dir),
    )


def test_sessions_recover_from_crash_with_out_of_order_events(
    spark, odd_dir, inbox, output
):
    replay_with_crash(
        inbox, read_stored_rows(odd_dir, "live_events"), activity.start_sessions, output
    )
    expected = run_sql(streams_sql.STREAM_ACTIVITY_SESSIONS, odd_dir)
    assert_same_rows(activity.read_sessions(spark, output), expected)


def test_archive_recovers_from_crash_with_out_of_order_events(
    spark, odd_dir, inbox, output, tmp_path
):
    replay_with_crash(
        inbox, read_stored_rows(odd_dir, "live_events"), archive.start_archiving, output
    )
    assert_same_rows(
        archive.read_archive(spark, output),
        run_sql(streams_sql.STREAM_EVENT_ARCHIVE, odd_dir),
    )
    assert (tmp_path / "output" / "event_date=2024-03-10" / "event_hour=2").is_dir()


def test_scores_recover_from_crash_with_out_of_order_events(
    spark, odd_dir, inbox, output
):
    start_query = partial(
        trends.start_scoring,
        baseline_path=table_path(odd_dir, "stored_baseline"),
        lateness_seconds=None,
    )
    replay_with_crash(
        inbox, read_stored_rows(odd_dir, "live_events"), start_query, output
    )
    actual = trends.get_score_table(spark, output).read().drop("baseline_version")
    assert_same_rows(actual, run_sql(streams_sql.STREAM_TREND_SCORES, odd_dir))


def test_sliding_scores_recover_from_crash_with_out_of_order_events(
    spark, odd_dir, inbox, output
):
    start_query = partial(
        trends.start_scoring,
        baseline_path=table_path(odd_dir, "stored_baseline"),
        slide_seconds=60,
    )
    replay_with_crash(
        inbox, read_stored_rows(odd_dir, "live_events"), start_query, output
    )
    actual = trends.get_score_table(spark, output).read().filter("status = 'TRENDING'")
    assert_same_rows(
        actual.select(*WINDOW_KEY, "comment_count", "ratio"),
        run_sql(streams_sql.STREAM_SLIDING_TRENDS, odd_dir),
    )
    assert not os.path.exists(f"{output}/_progress/state/0")


def test_alerts_are_emitted_exactly_once_after_crash(spark, odd_dir, inbox, output):
    start_query = partial(
        trends.start_alerts, baseline_path=table_path(odd_dir, "stored_baseline")
    )
    replay_with_crash(inbox, read_sorted_events(odd_dir, "seq_no"), start_query, output)
    assert_same_rows(
        trends.read_alerts(spark, output),
        run_sql(streams_sql.STREAM_TREND_ALERTS, odd_dir),
    )


def test_deliveries_are_counted_and_quarantined_exactly_once_after_crash(
    spark, odd_dir, tmp_path, output, caplog
):
    quarantine_path = str(tmp_path / "quarantine")
    start_query = partial(counting.start_delivery_counts, quarantine=quarantine_path)
    with caplog.at_level(logging.INFO, "groundswell"):
        inbox = FileStreamSource(spark, tmp_path / "inbox", "deliveries")
        replay_with_crash(
            inbox,
            sorted(read_stored_rows(odd_dir, "deliveries"), key=str),
            start_query,
            output,
        )

    assert_same_rows(
        read_counters(spark, output),
        run_sql(deliveries_sql.COUNT_DELIVERIES_STREAM, odd_dir),
    )
    rejected = spark.read.parquet(quarantine_path).drop("batch_id")
    assert_same_rows(rejected, run_sql(deliveries_sql.REJECTED_MESSAGES, odd_dir))
    assert caplog.text.count("messages processed") == 5
    with pytest.raises(ValueError, match="another stream"):
        start_query(inbox.stream, output=str(tmp_path / "other"))


def test_producer_publishes_exactly_once_and_reports_metrics(spark, tmp_path, output):
    inbox = FileStreamSource(spark, tmp_path / "inbox", "raw_comments")
    start_query = partial(
        producer.start_publishing, sent_at=col("read_at"), keep=["row_no"]
    )
    rows = [
        {"row_no": n, "read_at": instant(n), "score": "inf" if n % 5 == 0 else "1"}
        for n in range(40)
    ]
    replay_with_crash(inbox, rows[:30], start_query, output)

    inbox.add(rows[30:35], rows[35:])
    assert run_until_termination(start_query(inbox.stream, output)) == {
        "sent": 8,
        "skipped": 2,
    }
    assert_same_rows(
        spark.read.parquet(output).select("row_no"), [(n,) for n in range(40) if n % 5]
    )


@pytest.mark.parametrize("limit", [{"max_files": 1}, {"max_bytes": 30}])
def test_ingestion_limits_batch_size_and_reads_each_file_once_regardless_of_age(
    spark, tmp_path, output, limit
):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for names in (["a", "b"], ["c"]):
        for name in names:
            (upload_dir / f"{name}.csv").write_text(
                f"score,subreddit\n7, {name}\ninf,x\n"
            )
        if names == ["c"]:
            os.utime(upload_dir / "c.csv", (1_000_000_000,) * 2)
        query = producer.start_intake(
            stream_records(spark, str(upload_dir), **limit), output
        )
        run_until_termination(query)
        assert [progress.numInputRows for progress in query.recentProgress] == [
            3
        ] * len(names)

    events = producer.read_intake(spark, output)
    assert tuple(events.columns) == EVENT_FIELDS
    assert_same_rows(
        events.select(*EVENT_FIELDS[:5]),
        [(name, "", 0, 7, "unknown") for name in "abc"],
    )


def test_watermark_evicts_window_state_but_preserves_count(spark, inbox, output):
    event_times = [[310, 320, 610], [4200], [4201], [330, 620]]
    inbox.add(
        *([make_event(time, "a", time) for time in batch] for batch in event_times)
    )
    query = counting.start_event_counts(inbox.stream, output)
    assert run_until_termination(query) == {"dropped": 1}

    actual = read_counters(spark, output).select("window_start", "comment_count")
    assert_same_rows(actual, [(300, 2), (600, 2), (4200, 2)])
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2]


def test_future_dated_event_does_not_close_windows(spark, inbox, output):
    now = 1_716_213_600
    for batch in [
        [make_event(1, "a", now), make_event(2, "a", now * 1000, arrived=now)],
        [make_event(3, "a", now + 1)],
    ] * 2:
        inbox.add(batch)
        assert not run_until_termination(
            counting.start_event_counts(inbox.stream, output)
        )
    assert_same_rows(
        read_counters(spark, output).select("window_start", "comment_count"),
        [(now, 4), (now * 1000, 2)],
    )


def test_file_with_old_mtime_is_processed_after_restart(spark, inbox, output):
    for seq_no in (1, 2):
        inbox.add([make_event(seq_no, "a", 600)])
        os.utime(inbox.folder / f"{seq_no}.parquet", (1_700_000_000 // seq_no,) * 2)
        run_until_termination(counting.start_event_counts(inbox.stream, output))
    assert_same_rows(read_counters(spark, output).select("comment_count"), [(2,)])


def test_order_sensitive_jobs_reject_out_of_order_batches(spark, inbox, tmp_path):
    baseline_path = str(tmp_path / "baseline")
    write_baseline(
        create_dataframe(spark, "stored_baseline", [make_baseline_row("a", 12.0)]),
        baseline_path,
    )
    inbox.add(
        [make_event(3, "a", 30), make_event(4, "a", 40)],
        [make_event(1, "a", 10), make_event(2, "a", 20)],
    )
    jobs = (
        partial(trends.start_alerts, baseline_path=baseline_path),
        counting.start_expiring_counts,
    )
    for index, start_query in enumerate(jobs):
        with pytest.raises(StreamingQueryException, match="came after later ones"):
            run_until_termination(
                start_query(inbox.stream, output=str(tmp_path / f"output{index}"))
            )


def test_only_events_beyond_allowed_lateness_are_dropped(spark, any_dir):
    min_counts, max_event_time = Counter(), -(2**63)
    for row in plain.events(any_dir):
        min_counts[row["cell"]] += max_event_time < row["cell"][1] + 3900
        max_event_time = max(max_event_time, row["ingested_epoch"])
    rows = streams.stream_counts_bounded_lateness(spark, any_dir).collect()
    actual = Counter({row[:2]: row.comment_count for row in rows})
    assert len(actual) == len(rows)
    assert min_counts <= actual <= plain.compute_cell_counts(any_dir)


def test_counter_resets_exactly_at_expiry(spark, inbox, output):
    inbox.add(
        [
            make_event(1, "kept", 0, arrived=1000),
            make_event(2, "restarted", 0, arrived=1000),
            make_event(3, "gone", 0, arrived=1001),
        ],
        [
            make_event(4, "kept", 0, arrived=4599.9),
            make_event(5, "restarted", 0, arrived=4600),
        ],
        [make_event(6, None, None, arrived=4601)],
    )
    run_until_termination(counting.start_expiring_counts(inbox.stream, output))
    assert_same_rows(
        read_counters(spark, output), [("kept", 0, 2, 8199), ("restarted", 0, 1, 8200)]
    )


def test_late_event_merges_two_sessions(spark, inbox, output):
    inbox.add([make_event(1, "a", 0), make_event(2, "a", 600), make_event(3, "a", 901)])
    run_until_termination(activity.start_sessions(inbox.stream, output))
    assert activity.read_sessions(spark, output).count() == 3

    inbox.add([make_event(4, "a", 300)])
    run_until_termination(activity.start_sessions(inbox.stream, output))
    assert_same_rows(
        activity.read_sessions(spark, output), [("a", 0, 600, 3), ("a", 901, 901, 1)]
    )


def test_sessions_handle_int64_boundary_timestamps(spark, inbox, output):
    min_long, max_long = -(2**63), 2**63 - 1
    inbox.add(
        *(
            [make_event(n, "a", time, arrived=0)]
            for n, time in enumerate([min_long, max_long, min_long + 300])
        )
    )
    run_until_termination(activity.start_sessions(inbox.stream, output))
    assert_same_rows(
        activity.read_sessions(spark, output),
        [("a", min_long, min_long + 300, 2), ("a", max_long, max_long, 1)],
    )


def test_archive_recovers_from_partial_commit(spark, inbox, output, tmp_path):
    inbox.add([make_event(1, "a", 10), make_event(2, "a", 3610)])
    run_until_termination(archive.start_archiving(inbox.stream, output))
    # Move the second hour's partition back to the staging directory where task output awaits the job commit.
    staging_dir = (
        tmp_path
        / "output/_temporary/0/task_202401010000_0001_m_000000/event_date=1970-01-01"
    )
    staging_dir.mkdir(parents=True)
    (tmp_path / "output/event_date=1970-01-01/event_hour=1").rename(
        staging_dir / "event_hour=1"
    )
    delete_last_commit(output)

    run_until_termination(archive.start_archiving(inbox.stream, output))
    assert_same_rows(
        archive.read_archive(spark, output).select("seq_no", "event_hour"),
        [(1, 0), (2, 1)],
    )


@pytest.mark.parametrize(
    "start", [archive.start_archiving, counting.start_distinct_counts]
)
def test_deduplicates_batches_exceeding_max_listed_hours(
    spark, inbox, output, monkeypatch, start
):
    monkeypatch.setattr(hourly_log, "MAX_LISTED_HOURS", 2)
    events = [make_event(n, "a", 3600 * n) for n in range(5)]
    inbox.add(events[:4], events[1:])
    run_until_termination(start(inbox.stream, output))
    if start is archive.start_archiving:
        assert_same_rows(
            archive.read_archive(spark, output).select("seq_no"),
            [(n,) for n in range(5)],
        )
    else:
        assert_same_rows(
            read_counters(spark, output).select("comment_count"), [(1,)] * 5
        )


def test_baseline_update_does_not_duplicate_or_drop_alerts(
    spark, inbox, output, tmp_path
):
    baseline_path = str(tmp_path / "baseline")
    for first_seq_no, rates in [
        (0, {"raised": 6.0, "lowered": 600.0}),
        (10, {"raised": 24.0, "lowered": 6.0}),
    ]:
        write_baseline(
            create_dataframe(
                spark,
                "stored_baseline",
                [make_baseline_row(*item) for item in rates.items()],
            ),
            baseline_path,
            True,
        )
        inbox.add(
            [
                make_event(first_seq_no + n, name, 0)
                for n, name in enumerate(["raised", "lowered"] * 3)
            ]
        )
        run_until_termination(trends.start_alerts(inbox.stream, baseline_path, output))
    alerts = trends.read_alerts(spark, output).select(
        "subreddit", "alert_seq_no", "count_at_alert"
    )
    assert_same_rows(alerts, [("raised", 0, 1), ("lowered", 11, 4)])


def assert_within_summary_bounds(rows, subreddits):
    counts = Counter(subreddits)
    total = len(subreddits)
    assert {name for name, count in counts.items() if count * 100 >= total} <= {
        row.subreddit for row in rows
    }
    for name, estimate, stream_comments in rows:
        assert stream_comments == total
        assert (
            counts[name] >= 0.008 * total
            and abs(counts[name] - estimate) <= 0.002 * total
        )


def test_approx_busiest_subreddits_is_within_error_bounds(spark, any_dir):
    subreddits = [
        row["subreddit"]
        for row in read_stored_rows(any_dir, "live_events")
        if row["subreddit"]
    ]
    assert_within_summary_bounds(
        streams.approx_busiest_subreddits(spark, any_dir).collect(), subreddits
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_heavy_hitters_summary_has_bounded_size_and_error(
    spark, inbox, output, shuffled
):
    subreddits = (
        ["just enough"] * 200
        + ["too few"] * 159
        + [f"tail{n % 2500}" for n in range(19_641)]
    )
    if shuffled:
        random.Random(1).shuffle(subreddits)
    replay_with_crash(
        inbox,
        [make_event(n, name, 0) for n, name in enumerate(subreddits)],
        activity.start_busiest,
        output,
    )
    assert_within_summary_bounds(
        activity.read_busiest(spark, output).collect(), subreddits
    )
    assert spark.read.parquet(f"{output}/v*3-whole").count() == 501


def test_open_windows_are_readable_while_the_stream_runs(spark, inbox, output):
    query = counting.start_event_counts(inbox.stream, output, every=0.1)
    try:
        for count in (1, 2):
            inbox.add([make_event(count, "a", 600 + count)])
            query.processAllAvailable()
            actual = (
                counter_table(spark, output).read().select(*WINDOW_KEY, "comment_count")
            )
            assert_same_rows(actual, [("a", 600, count)])
    finally:
        query.stop()


def test_table_is_compacted_during_streaming(spark, tmp_path, output):
    inbox = FileStreamSource(spark, tmp_path / "inbox", "raw_comments")
    messages_path = str(tmp_path / "messages")
    inbox.add(*([{"subreddit": name, "read_at": instant(600)}] for name in "abacaba"))
    run_until_termination(
        producer.start_publishing(inbox.stream, messages_path, col("read_at"))
    )

    table = counter_table(spark, output, max_folders=2)
    run_until_termination(
        counting.start_message_counts(
            stream_parquet(spark, messages_path, MESSAGES, max_files=1), table
        )
    )
    assert_same_rows(
        table.read().select("subreddit", "comment_count"),
        [("a", 4), ("b", 2), ("c", 1)],
    )
    retained_versions = sorted(
        path.name.lstrip("v0") for path in (tmp_path / "output").glob("v*")
    )
    assert retained_versions == ["4-whole", "5-changes", "6-whole"]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_counts_are_preserved_while_baseline_is_empty(
    spark, inbox, output, tmp_path, broadcast_bytes
):
    baseline_path = str(tmp_path / "baseline")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        for baseline_rows in ([], [make_baseline_row("a", 12.0)]):
            write_baseline(
                create_dataframe(spark, "stored_baseline", baseline_rows),
                baseline_path,
                versioned=True,
            )
            inbox.add([make_event(1, "a", 600), make_event(2, "z", 600)])
            run_until_termination(
                trends.start_scoring(inbox.stream, baseline_path, output)
            )
    assert_same_rows(
        trends.get_score_table(spark, output).read(),
        [("a", 600, 2, 24.0, 12.0, 2.0, "TRENDING", 2)],
    )
