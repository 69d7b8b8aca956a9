import json
import os
import re
from pathlib import Path

import pytest

from groundswell import cli
from groundswell.operators.messages import from_messages
from groundswell.plans import (
    activity_sql,
    baselines_sql,
    deliveries_sql,
    ingest_sql,
    serving_sql,
    streams_sql,
)
from groundswell.sources.stores import read_baseline, read_counters
from groundswell.streaming import activity, producer, trends
from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import stored
from tests.support.odd_tables import counter, make_event, message, make_baseline_row


@pytest.fixture
def command(spark, monkeypatch, odd_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to an input table path and ``~name`` to a path in ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    path_templates = {"@": f"{odd_dir}/{{}}.parquet", "~": f"{tmp_path}/{{}}"}

    def run_command(line: str) -> None:
        cli.main(
            [
                (
                    path_templates[arg[0]].format(arg[1:])
                    if arg[0] in path_templates
                    else arg
                )
                for arg in line.split()
            ]
        )

    return run_command


@pytest.fixture
def export(tmp_path):
    """Write a synthetic CSV export with a surge in one subreddit in the last 25% of rows."""
    history_rows = [
        f'{n},{subreddit},"line one\nline two",{600 * n}'
        for n in range(15)
        for subreddit in ("calm", "rising")
    ]
    live_rows = ["15,calm,hello,9000", *["16,rising,hello,9000"] * 9]
    (tmp_path / "export.csv").write_text(
        "\n".join(["id,subreddit,body,created_utc", *history_rows, *live_rows])
    )


def results(path: Path) -> list[tuple]:
    return [
        (r["subreddit"], r["current_5min"], r["status"])
        for r in json.loads(path.read_text())["results"]
    ]


def test_pipeline_stages_run_individually_from_csv(command, export, tmp_path, capsys):
    command("split ~export.csv ~history ~live --csv")
    command("baseline ~history ~baseline")
    command("publish ~live ~messages --csv")
    command("count-messages ~messages ~counters")
    command("serve ~baseline ~counters ~snapshot.json --min-support 15")
    assert results(tmp_path / "snapshot.json") == [
        ("rising", 9, "TRENDING"),
        ("calm", 1, "NORMAL"),
    ]
    assert "history_rows=30, live_rows=10" in capsys.readouterr().out

    command("dashboard ~snapshot.json")
    assert "Baseline/hr" in capsys.readouterr().out


def test_dashboard_shows_top_trends_and_exports_all_trends(
    spark, command, tmp_path, capsys
):
    stored(
        tmp_path / "baseline",
        "stored_baseline",
        [make_baseline_row(f"s{n}.", 1.0) for n in range(1, 81)],
    )
    stored(
        tmp_path / "counters",
        "window_counters",
        [counter(f"s{n}.", 900, n) for n in range(1, 81)],
    )
    command("serve ~baseline ~counters ~snapshot.json")
    capsys.readouterr()
    command("dashboard ~snapshot.json")
    assert re.findall(r"s(\d+)\.", capsys.readouterr().out)[:50] == [
        str(n) for n in range(80, 30, -1)
    ]
    command("dashboard ~snapshot.json --output ~panels")
    assert spark.read.parquet(f"{tmp_path}/panels/trending").count() == 80


@pytest.mark.parametrize(
    "queue", ["--format orc", '--format json --options {"compression":"gzip"}']
)
def test_messages_are_written_and_read_in_configured_format(
    spark, command, export, tmp_path, queue
):
    command(f"publish ~export.csv ~messages --csv {queue}")
    command(f"count-messages ~messages ~counters {queue}")
    assert any(
        (tmp_path / "messages").glob("*.json.gz" if "json" in queue else "*.orc")
    )
    counts_df = read_counters(spark, f"{tmp_path}/counters").select(
        "subreddit", "comment_count"
    )
    assert_same_rows(counts_df, [("calm", 16), ("rising", 24)])


def test_run_command_is_idempotent_and_rejects_changed_input(
    command, export, tmp_path, capsys
):
    for _ in range(2):
        command("run ~export.csv ~work ~snapshot.json --csv --min-support 15")
        assert results(tmp_path / "snapshot.json") == [
            ("rising", 9, "TRENDING"),
            ("calm", 1, "NORMAL"),
        ]

    (tmp_path / "export.csv").write_text(
        (tmp_path / "export.csv").read_text().replace("calm", "cold")
    )
    with pytest.raises(SystemExit):
        command("run ~export.csv ~work ~snapshot.json --csv --min-support 15")
    assert "choose a new one" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("limit", "keys", "skipped"), [(2, "ab", 1), (3, "abc", 2), (4, "abc", 3)]
)
def test_publish_stops_at_message_limit(
    spark, command, tmp_path, capsys, limit, keys, skipped
):
    (tmp_path / "export.csv").write_text(
        "subreddit,score\na,1\nx,inf\nb,1\nx,inf\nc,1\nx,inf\n"
    )
    command(f"publish ~export.csv ~messages --csv --limit {limit}")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/messages").select("key"), keys)
    assert str({"sent": len(keys), "skipped": skipped}) in capsys.readouterr().out


def test_named_query_writes_results(spark, command, odd_dir, tmp_path):
    command(f"query top_by_ratio {odd_dir} --output ~out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(serving_sql.TOP_BY_RATIO, odd_dir),
    )


def test_count_deliveries_matches_reference_sql(spark, command, odd_dir, tmp_path):
    command("count-deliveries @deliveries ~out ~rejected")
    assert_same_rows(
        read_counters(spark, f"{tmp_path}/out"),
        run_sql(deliveries_sql.COUNT_DELIVERIES_STREAM, odd_dir),
    )


def test_json_envelopes_use_file_mtime_as_received_time(spark, command, tmp_path):
    # Synthetic messages: one complete, one without a timestamp, and two intentionally malformed.
    records = [
        message({"subreddit": "a", "ingested_epoch": 10}),
        message({}),
        message(b"[1]"),
        None,
    ]
    (tmp_path / "envelopes").mkdir()
    (tmp_path / "envelopes" / "1.json").write_text(
        json.dumps({"Records": records}, indent=2)
    )
    os.utime(tmp_path / "envelopes" / "1.json", (1000, 1000))

    command("count-deliveries ~envelopes ~out ~rejected --json")
    assert_same_rows(
        read_counters(spark, f"{tmp_path}/out"),
        [("a", 0, 1, 4600), ("unknown", 900, 1, 4600)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "record_no", "reason"
    )
    assert_same_rows(rejected_df, [(2, "bad_json"), (3, "no_data")])


def test_baseline_from_archive_filters_by_start_date(spark, command, tmp_path):
    stored(
        tmp_path / "events",
        "live_events",
        [make_event(1, "old", 86399), make_event(2, "new", 86400)],
    )
    command("archive ~events ~archive")
    command("baseline-from-archive ~archive ~baseline --since 1970-01-02 --versioned")
    assert_same_rows(
        read_baseline(spark, f"{tmp_path}/baseline").select("subreddit"), [("new",)]
    )


def read_plain(spark, path):
    return spark.read.parquet(path)


def read_scores(spark, path):
    return (
        trends.get_score_table(spark, path)
        .read()
        .withColumnRenamed("comment_count", "current_5min")
    )


def read_published(spark, path):
    return from_messages(spark.read.parquet(path))


KEYED_ARGS = "--key user_id --time ts --order-by event_id --window-seconds 86400 --min-support 50"
COMMANDS_WITH_REFERENCE_SQL = {
    "merge-baseline @stored_baseline @live_events ~out": (
        read_plain,
        baselines_sql.MERGE_LIVE_INTO_BASELINE,
    ),
    "apply-deliveries @window_counters @deliveries ~out": (
        read_plain,
        deliveries_sql.UPSERT_COUNTER_STORE,
    ),
    "expire @window_counters ~out": (read_plain, activity_sql.EXPIRE_COUNTERS),
    "expire @window_counters ~out --now": (read_plain, "FROM window_counters LIMIT 0"),
    "reconcile @drifted_counters @event_log ~out": (
        read_plain,
        activity_sql.RECONCILE_COUNTERS,
    ),
    "quarantine-comments @raw_comments ~out": (read_plain, ingest_sql.SKIPPED_COMMENTS),
    "quarantine-messages @deliveries ~out": (
        read_plain,
        deliveries_sql.REJECTED_MESSAGES,
    ),
    f"keyed-trends @events {KEYED_ARGS} --output ~out": (
        read_plain,
        serving_sql.KEYED_EVENT_TRENDS,
    ),
    "publish @raw_comments ~out --sent-at read_at": (
        read_published,
        f"SELECT * EXCLUDE row_no FROM ({ingest_sql.PUBLISH_COMMENT_STREAM})",
    ),
    "count-events @live_events ~out --lateness-seconds -1": (
        read_counters,
        f"SELECT * EXCLUDE count_at_stop FROM ({streams_sql.STREAM_WINDOW_COUNTS})",
    ),
    "count-distinct @live_events ~out": (
        read_counters,
        streams_sql.STREAM_DEDUP_COUNTS,
    ),
    "count-expiring @live_events ~out": (
        read_counters,
        streams_sql.STREAM_COUNTER_RETENTION,
    ),
    "score @live_events @stored_baseline ~out": (
        read_scores,
        streams_sql.STREAM_TREND_SCORES,
    ),
    "alert @live_events @stored_baseline ~out": (
        trends.read_alerts,
        streams_sql.STREAM_TREND_ALERTS,
    ),
    "sessions @live_events ~out": (
        activity.read_sessions,
        streams_sql.STREAM_ACTIVITY_SESSIONS,
    ),
}


@pytest.mark.parametrize("line", COMMANDS_WITH_REFERENCE_SQL)
def test_command_output_matches_reference_sql(spark, command, odd_dir, tmp_path, line):
    read_output, reference_sql = COMMANDS_WITH_REFERENCE_SQL[line]
    command(line)
    expected = run_sql(reference_sql, odd_dir)
    assert_same_rows(
        read_output(spark, f"{tmp_path}/out").select(*expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("line", "read", "expected"),
    [
        (
            "score ~events ~baseline ~out --slide-seconds 150",
            read_scores,
            [(150, 2), (300, 3), (450, 1)],
        ),
        ("score ~events ~baseline ~out --lateness-seconds 60", read_scores, [(300, 3)]),
        ("alert ~events ~baseline ~out --threshold 3", trends.read_alerts, [(300, 9)]),
        (
            "sessions ~events ~out --gap-seconds 60",
            activity.read_sessions,
            [(300, 360), (500, 500)],
        ),
        ("busiest ~events ~out", activity.read_busiest, [(3, 3)]),
    ],
)
def test_cli_options_are_passed_to_streaming_queries(
    spark, command, tmp_path, line, read, expected
):
    stored(
        tmp_path / "events",
        "live_events",
        [make_event(7, "a", 300), make_event(8, "a", 360), make_event(9, "a", 500)],
    )
    stored(tmp_path / "baseline", "stored_baseline", [make_baseline_row("a", 12.0)])
    command(line)
    assert_same_rows(
        [row[1:3] for row in read(spark, f"{tmp_path}/out").collect()], expected
    )


def test_land_and_intake_commands_ingest_csv_exports(
    spark, command, export, odd_dir, tmp_path
):
    command("land @comment_files ~landed --uploads-table")
    expected = [
        (n, *record.values())
        for n, record in enumerate(plain.read_uploaded_records(odd_dir))
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/landed"), expected)

    command("intake ~export.csv ~events --max-files 1")
    counts_df = (
        producer.read_intake(spark, f"{tmp_path}/events").groupBy("subreddit").count()
    )
    assert_same_rows(counts_df, [("calm", 16), ("rising", 24)])


def test_live_command_stops_after_configured_duration(spark, command, tmp_path):
    command(
        "live @raw_comments @stored_baseline ~work ~snapshot.json --run-seconds 1 --refresh-seconds 0.2"
    )
    assert (tmp_path / "snapshot.json").is_file() and not spark.streams.active


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("dashboard ~absent.json", "no snapshot"),
        ("query nonsense ~data", "trend_backtest"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, capsys, line, complaint):
    with pytest.raises(SystemExit, match="1"):
        command(line)
    assert complaint in capsys.readouterr().err
