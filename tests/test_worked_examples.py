"""Query tests on small synthetic inputs, with hand-computed results covering ties and boundary conditions."""

import hashlib

import pytest

from groundswell.plans.catalog import find_query
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import (
    counter,
    make_event,
    instant,
    message,
    make_baseline_row,
    write_tables,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: find_query(name)(
        spark, write_tables(tmp_path, tables)
    )


@pytest.fixture
def open_window():
    """Return tables as of time 1049, halfway through the window starting at 900. ``B`` and ``a`` tie at the threshold."""
    baseline = [
        make_baseline_row("a", 12.0),
        make_baseline_row("B", 24.0),
        make_baseline_row("half", 12.0),
        make_baseline_row("unrated", None),
    ]
    counts = {"a": 2, "B": 4, "half": 1, "unrated": 5, "thin": 9, "idle": 0}
    return {
        "stored_baseline": [
            *baseline,
            make_baseline_row("thin", 1.0, total=999),
            make_baseline_row("idle", 1.0),
        ],
        "window_counters": [counter(name, 900, n, 4649) for name, n in counts.items()]
        + [counter("a", 600, 99)],
    }


def events(*specs) -> list[dict]:
    """Build sequentially numbered events from (subreddit, send time, count) tuples."""
    expanded_rows = (spec[:2] for spec in specs for _ in range(spec[2]))
    return [make_event(seq_no, *row) for seq_no, row in enumerate(expanded_rows)]


def comments(*specs) -> list[dict]:
    expanded_rows = (spec[:2] for spec in specs for _ in range(spec[2]))
    return [
        {"row_no": n, "subreddit": name, "created_utc": str(time)}
        for n, (name, time) in enumerate(expanded_rows)
    ]


def deliveries(*batches) -> list[dict]:
    return [
        {"delivery_id": n, "received_at": instant(epoch), "records": batch}
        for n, (epoch, batch) in enumerate(batches)
    ]


def sent(subreddit, epoch, sequence_number=None) -> dict:
    return message({"subreddit": subreddit, "ingested_epoch": epoch}, sequence_number)


def test_top_by_ratio(run, open_window):
    expected = [
        ("B", 2.0, "TRENDING"),
        ("a", 2.0, "TRENDING"),
        ("half", 1.0, "NORMAL"),
        ("unrated", 0.0, "NORMAL"),
    ]
    assert_same_rows(
        run("top_by_ratio", **open_window),
        [(*row, rank) for rank, row in enumerate(expected, 1)],
    )


def test_rate_comparison(run, open_window):
    ranked = enumerate(
        [
            ("B", 48.0, 24.0),
            ("a", 24.0, 12.0),
            ("half", 12.0, 12.0),
            ("unrated", 60.0, None),
        ],
        1,
    )
    expected = [
        (name, *pair, rank)
        for rank, (name, *rates) in ranked
        for pair in zip(["Current/hr", "Baseline/hr"], rates)
    ]
    assert_same_rows(run("rate_comparison", **open_window), expected)


def test_status_distribution(run, open_window):
    assert_same_rows(
        run("status_distribution", **open_window),
        [("NORMAL", 2, 0.5, 1), ("TRENDING", 2, 0.5, 2)],
    )


def test_open_window_projection(run, open_window):
    assert_same_rows(
        run("open_window_projection", **open_window),
        [
            ("a", 2, 150, 2.0, 48.0, 4.0, False),
            ("B", 4, 150, 2.0, 96.0, 4.0, False),
            ("half", 1, 150, 1.0, 24.0, 2.0, True),
            ("unrated", 5, 150, 0.0, 120.0, 0.0, False),
        ],
    )


def test_trend_transitions(run):
    counts = {
        "on": (2, 2),
        "up": (1, 2),
        "down": (2, 1),
        "gone": (3, 0),
        "calm": (1, 1),
    }
    counters = [
        counter(name, start, n)
        for name, window_counts in counts.items()
        for start, n in zip((300, 600), window_counts)
    ]
    baseline = [make_baseline_row(name, 12.0) for name in counts]
    assert_same_rows(
        run(
            "trend_transitions",
            stored_baseline=baseline,
            window_counters=[*counters, counter("calm", 900, 9)],
        ),
        [
            ("on", 600, 2.0, 2.0, "continued"),
            ("up", 600, 1.0, 2.0, "started"),
            ("down", 600, 2.0, 1.0, "ended"),
            ("gone", 600, 3.0, 0.0, "ended"),
        ],
    )


def test_window_leaderboard(run):
    subreddits = "abcdefghijklmnop"
    event_log = events(
        *((name, 299, 1) for name in subreddits), ("p", 300, 2), ("p", 900, 1)
    )
    assert_same_rows(
        run(
            "window_leaderboard",
            live_events=event_log,
            stored_baseline=[make_baseline_row(name, 12.0) for name in subreddits],
        ),
        [
            *(
                (0, rank, name, 1.0, "NORMAL", None, None)
                for rank, name in enumerate(subreddits[:15], 1)
            ),
            (300, 1, "p", 2.0, "TRENDING", 16, "NORMAL"),
            (900, 1, "p", 1.0, "NORMAL", None, None),
        ],
    )


def test_ingest_summary(run):
    rows = [
        {"subreddit": " ", "body": "🙂" * 500, "score": "nan"},
        {"subreddit": "", "body": "x" * 501, "score": "1e308"},
        {"created_utc": "junk"},
        {"body": "x" * 501, "score": "1e309"},
        {"subreddit": "a", "created_utc": " -Infinity"},
    ]
    assert_same_rows(run("ingest_summary", raw_comments=rows), [(5, 3, 2, 2, 1)])


def test_delivery_summary(run):
    batches = deliveries(
        (0, None),
        (0, []),
        (0, [sent("a", 1), sent("a", 1), message({}), None, sent(None, 1)]),
    )
    assert_same_rows(
        run("delivery_summary", deliveries=batches),
        [(0, 0, 0, 0, 0), (1, 0, 0, 0, 0), (2, 5, 3, 3, 2)],
    )


def test_delivery_health(run):
    messages = [
        sent("a", 299),
        sent("a", 300),
        sent("a", 599),
        sent("a", 600),
        message({}),
        sent("", 300),
    ]
    batches = deliveries((299.9, []), (300, messages), (599, None))
    assert_same_rows(
        run("delivery_health", deliveries=batches),
        [(0, 1, 0, 0, 0, 0, 0), (300, 2, 6, 1, 1, 1, 1)],
    )


def test_redelivery_overcount(run):
    first_batch = [sent("a", 1, "1"), sent(None, 1, "2"), sent("c", 1), sent("c", 1)]
    batches = deliveries(
        (0, first_batch),
        (0, [sent("a", 2, "1"), sent("a", 2, "2"), sent("b", 300, "1")]),
    )
    assert_same_rows(
        run("redelivery_overcount", deliveries=batches),
        [("a", 0, 3, 1, 2), ("b", 300, 1, 1, 0)],
    )


def test_arrival_lag(run):
    event_log = [
        make_event(n, None, 100, arrived_at)
        for n, arrived_at in enumerate([90, 100, 299.9, 300, 3899, 3900])
    ]
    event_log += [event_log[-1], make_event(9, "a", None, 5)]
    assert_same_rows(
        run("arrival_lag", live_events=event_log), [(0, 6, 199, 3800, 3800, 3, 1)]
    )


def test_lateness_tradeoff(run):
    event_log = [
        make_event(1, "a", 0),
        make_event(2, "a", 0, arrived=360),
        make_event(3, "b", 0, arrived=300),
        make_event(4, "b", 0),
    ]
    assert_same_rows(
        run(
            "lateness_tradeoff",
            live_events=event_log,
            stored_baseline=[make_baseline_row("a", 12.0)],
        ),
        [
            (0, 2, 0.5, 2, 1, 1),
            (60, 1, 0.25, 1, 1, 1),
            *((n, 0, 0.0, 0, 1, 0) for n in (300, 900, 1800, 3600, 7200)),
        ],
    )


def test_stream_baseline_swap(run):
    event_log = [
        make_event(1, "a", 0),
        make_event(2, "a", 300),
        make_event(3, "b", 300),
        make_event(4, "a", 0, arrived=600),
    ]
    tables = {
        "raw_comments": comments(("a", 5, 4)),
        "stored_baseline": [make_baseline_row("a", 6.0, total=1)],
    }
    assert_same_rows(
        run("stream_baseline_swap", live_events=event_log, **tables),
        [
            ("a", 0, 2, 2, 6.0, 4.0),
            ("a", 300, 1, 1, 30000.0, 0.0004),
            ("b", 300, 1, 1, None, 0.0),
        ],
    )


def test_stream_sliding_trends(run):
    # Each event is in a different tumbling window. Those at 299 and 420 share the sliding windows starting at 180 and 240.
    event_log = events(("a", 299, 1), ("a", 420, 1), ("a", 720, 1))
    actual = run(
        "stream_sliding_trends",
        live_events=event_log,
        stored_baseline=[make_baseline_row("a", 12.0)],
    )
    assert_same_rows(actual, [("a", 180, 2, 2.0), ("a", 240, 2, 2.0)])


def test_activity_rollup(run):
    event_log = [
        make_event(1, "a", 3599, score=2, author="ash"),
        make_event(2, "b", 3599, score=-5, author="ash"),
        make_event(3, "a", 3600, author="[deleted]"),
    ]
    first_hour = [("a", 1, 2, 1), ("b", 1, -5, 1), ("", 2, -3, 1)]
    second_hour = [("a", 1, 0, 0), ("", 1, 0, 0)]
    periods = {
        (300, 3300): first_hour,
        (300, 3600): second_hour,
        (3600, 0): first_hour,
        (3600, 3600): second_hour,
    }
    periods[SECONDS_PER_DAY, 0] = [("a", 2, 2, 1), ("b", 1, -5, 1), ("", 3, -3, 1)]
    expected = [(*period, *row) for period, rows in periods.items() for row in rows]
    assert_same_rows(run("activity_rollup", live_events=event_log), expected)


def test_baseline_drift(run):
    event_log = events(("a", 0, 1), ("a", 300, 2), ("a", 600, 5), ("other", 3000, 1))
    assert_same_rows(
        run(
            "baseline_drift",
            live_events=event_log,
            stored_baseline=[
                make_baseline_row("a", 8.0),
                make_baseline_row("silent", 0.0),
            ],
        ),
        [("a", 8, 24.0, 18.0, 8.0, 3.0), ("silent", 0, 0.0, 0.0, 0.0, None)],
    )


def test_seasonal_trend_scores(run):
    raw_comments = comments(
        ("a", SECONDS_PER_DAY, 3),
        ("b", 2 * SECONDS_PER_DAY + 3599, 1),
        ("a", 4 * SECONDS_PER_DAY, 3),
        ("a", 4 * SECONDS_PER_DAY + 3600, 9),
        ("a", 0, 1),
    )
    assert_same_rows(
        run("seasonal_trend_scores", raw_comments=raw_comments),
        [("a", 4 * SECONDS_PER_DAY, 3, 1.5, 2.0, "TRENDING")],
    )


def test_rolling_baseline_scores(run):
    raw_comments = comments(
        ("a", SECONDS_PER_DAY, 12),
        ("a", 2 * SECONDS_PER_DAY, 1),
        ("a", 3 * SECONDS_PER_DAY + 3600, 1),
    )
    assert_same_rows(
        run("rolling_baseline_scores", raw_comments=raw_comments),
        [
            ("a", SECONDS_PER_DAY, 12, 0, 0.0, 0.0, "NORMAL"),
            ("a", 2 * SECONDS_PER_DAY, 1, 12, 0.5, 2.0, "TRENDING"),
            ("a", 3 * SECONDS_PER_DAY + 3600, 1, 0, 0.0, 0.0, "NORMAL"),
        ],
    )


def test_trend_terms(run):
    bodies = {
        0: "Moon moon ab étude zoo rare",
        1: "MOON9zoo étude ab rare",
        2: "moon zoo Étude ab",
        300: "moon",
    }
    event_log = [
        make_event(time, "a", time, body=body) for time, body in bodies.items()
    ]
    assert_same_rows(
        run(
            "trend_terms",
            live_events=event_log,
            stored_baseline=[make_baseline_row("a", 18.0)],
        ),
        [
            ("a", 1, "zoo", 3, 0, 3.0),
            ("a", 2, "étude", 3, 0, 3.0),
            ("a", 3, "moon", 3, 1, 1.5),
        ],
    )


def test_duplicate_uploads(run):
    contents = {5: b"same", 2: b"same", 9: b"same", 3: b"same\n"}
    files = [
        {"file_id": n, "file_name": "export.csv", "content": content}
        for n, content in contents.items()
    ]
    assert_same_rows(
        run("duplicate_uploads", comment_files=files),
        [(hashlib.sha256(b"same").hexdigest(), 2, 9, 3, 4)],
    )


def test_reconcile_counters(run):
    # The event log spans 300 to 4200, so windows starting at 300 through 3900 are reconciled.
    event_log = [make_event(1, "right", 300)] * 2 + [
        make_event(2, "expired", 600),
        make_event(3, "lost", 601),
        make_event(4, "early", 0, 400),
    ]
    stored_counters = [
        counter("right", 300, 1),
        counter("ghost", 3900, 7),
        counter("open", 4200, 7),
        counter("early", 0, 7),
    ]
    assert_same_rows(
        run(
            "reconcile_counters",
            event_log=[*event_log, make_event(5, None, 4200)],
            drifted_counters=stored_counters,
        ),
        [
            ("right", 300, 1, 1, 4600, "confirmed"),
            ("ghost", 3900, 7, 0, 4600, "corrected"),
            ("lost", 600, None, 1, 4201, "inserted"),
            ("open", 4200, 7, 7, 4600, "unchecked"),
            ("early", 0, 7, 7, 4600, "unchecked"),
        ],
    )
