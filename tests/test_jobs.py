import json
import logging
import math
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrameWriter

from groundswell import TrendRule
from groundswell.jobs import end_to_end
from groundswell.jobs.baseline import merge_events, rebuild_baseline
from groundswell.jobs.counters import apply_deliveries, compact_counters
from groundswell.jobs.ingest import split_export
from groundswell.jobs.live import LiveDashboard
from groundswell.jobs.serving import load_dashboard, serve_trends
from groundswell.operators import dashboard
from groundswell.operators.keyed import detect_trends
from groundswell.plans import baselines_sql, deliveries_sql, serving, serving_sql
from groundswell.sources import storage
from groundswell.sources.tables import table_path
from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql, read_stored_rows, tuples
from tests.support.frames import FileStreamSource, stored
from tests.support.odd_tables import counter, instant, message, make_baseline_row


@pytest.fixture
def stores(tmp_path):
    baseline = [
        make_baseline_row("up", 21.6),
        make_baseline_row("edge", 24.0),
        make_baseline_row("big", 5267.0),
        make_baseline_row("zero", 0.0),
    ]
    baseline += [
        make_baseline_row("unrated", None),
        make_baseline_row("idle", 10.0),
        make_baseline_row("thin", 1.0, total=999),
    ]
    counts = {
        "up": 4,
        "edge": 4,
        "big": 72,
        "zero": 3,
        "unrated": 3,
        "idle": 0,
        "thin": 50,
        "new": 50,
    }
    counters = [counter(name, 900, count) for name, count in counts.items()] + [
        counter("idle", 600, 9)
    ]
    return stored(tmp_path / "baseline", "stored_baseline", baseline), stored(
        tmp_path / "counters", "window_counters", counters
    )


def test_serve_trends_writes_single_json_snapshot(spark, stores, tmp_path):
    path = tmp_path / "not" / "yet" / "there.json"
    run = serve_trends(spark, *stores, str(path))

    snapshot = json.loads(path.read_text())
    assert [tuple(result.values()) for result in snapshot.pop("results")] == [
        ("up", 4, 48, 21.6, 48 / 21.6, "TRENDING"),
        ("edge", 4, 48, 24, 2, "TRENDING"),
        ("big", 72, 864, 5267, 864 / 5267, "NORMAL"),
        ("unrated", 3, 36, None, 0, "NORMAL"),
        ("zero", 3, 36, 0, 0, "NORMAL"),
    ]
    assert snapshot == {
        "generated_at": "1970-01-01 00:16:40 UTC",
        "historical_subreddits": 6,
        "live_subreddits": 8,
        "trending_count": 2,
        "threshold": 2,
    }
    assert run.summary.normal_count == 3
    assert list(path.parent.iterdir()) == [path]


def test_serve_trends_applies_options_and_overwrites_snapshot(spark, stores, tmp_path):
    path = str(tmp_path / "snapshot.json")

    def serve_and_get_trending(**options):
        serve_trends(spark, *stores, path, **options)
        panel_df = dashboard.trending_panel(load_dashboard(spark, path))
        return [row.subreddit for row in panel_df.orderBy("ratio_rank").collect()]

    assert serve_and_get_trending(rule=TrendRule(min_support=999, threshold=2.1)) == [
        "thin",
        "up",
    ]
    assert serve_and_get_trending(as_of=899) == ["idle"]
    assert serve_and_get_trending(as_of=5000) == []
    assert json.loads(Path(path).read_text())["results"] == []


def test_load_dashboard_reads_pretty_printed_snapshot(spark, stores, tmp_path):
    path = tmp_path / "snapshot.json"
    serve_trends(spark, *stores, str(path))
    expected = load_dashboard(spark, str(path)).collect()
    path.write_text(json.dumps(json.loads(path.read_text()), indent=4))
    assert_same_rows(load_dashboard(spark, str(path)), expected)


def test_raises_when_snapshot_path_is_missing_or_a_directory(spark, stores, tmp_path):
    with pytest.raises(FileNotFoundError, match="run the serving job first"):
        load_dashboard(spark, str(tmp_path / "absent.json"))
    (tmp_path / "folder").mkdir()
    with pytest.raises(IsADirectoryError):
        serve_trends(spark, *stores, str(tmp_path / "folder"))


@pytest.mark.parametrize(
    "text", ['{"results": [', '{"threshold": 2}', '{"results": [{"ratio": "high"}]}']
)
def test_load_dashboard_rejects_malformed_snapshot(spark, tmp_path, text):
    # The JSON documents are synthetic and intentionally malformed.
    (tmp_path / "snapshot.json").write_text(text)
    with pytest.raises(SparkRuntimeException, match="not a complete snapshot"):
        load_dashboard(spark, str(tmp_path / "snapshot.json")).collect()


def test_apply_deliveries_is_idempotent(spark, odd_dir, tmp_path):
    deliveries = sorted(
        read_stored_rows(odd_dir, "deliveries"), key=lambda row: row["delivery_id"]
    )
    counters_path = table_path(odd_dir, "window_counters")
    for n, batch in enumerate([deliveries[:40], deliveries[20:], deliveries]):
        source_path = stored(tmp_path / f"deliveries{n}", "deliveries", batch)
        merged_df = apply_deliveries(
            spark,
            counters_path,
            source_path,
            counters_path := str(tmp_path / f"counters{n}"),
        )

    assert_same_rows(
        merged_df.drop("outcome"),
        run_sql(deliveries_sql.UPSERT_COUNTER_STORE, odd_dir).drop("outcome"),
    )
    assert_same_rows(merged_df.select("outcome").distinct(), [("unchanged",)])


@pytest.mark.parametrize("failure", ["planning", "rows", "ledger", "publishing"])
def test_failed_merge_keeps_target_data_and_ledger_consistent(
    spark, tmp_path, monkeypatch, failure
):
    def write_deliveries(name, ids):
        records = {n: [message({"subreddit": f"s{n}"})] for n in ids}
        rows = [
            {"delivery_id": n, "received_at": instant(0), "records": records[n]}
            for n in ids
        ]
        return stored(tmp_path / name, "deliveries", rows)

    def write_with_injected_failure(
        writer, path, original_write=DataFrameWriter.parquet
    ):
        original_write(writer, path)
        if failure == ("ledger" if storage.LEDGER_FOLDER in path else "rows"):
            raise OSError

    def raise_os_error(*_):
        raise OSError

    empty_path = stored(tmp_path / "empty", "window_counters", [])
    target_path = str(tmp_path / "target")
    apply_deliveries(
        spark, empty_path, write_deliveries("first", [-1, 63, 2**62]), target_path
    )
    with monkeypatch.context() as patch, pytest.raises((AnalysisException, OSError)):
        patch.setattr(DataFrameWriter, "parquet", write_with_injected_failure)
        patch.setattr(storage.ManagedFolder, "move", raise_os_error)
        source_path = f"{empty_path}-mistyped" if failure == "planning" else empty_path
        apply_deliveries(spark, source_path, write_deliveries("next", [2]), target_path)

    merged_df = apply_deliveries(
        spark,
        target_path,
        write_deliveries("all", [-1, 2, 63, 2**62]),
        str(tmp_path / "merged"),
    )
    assert_same_rows(
        merged_df.select("subreddit", "comment_count"),
        [(f"s{n}", 1) for n in (-1, 2, 63, 2**62)],
    )
    assert not list(tmp_path.glob("*draft*"))


def test_merge_events_deduplicates_overlapping_batches(spark, odd_dir, tmp_path):
    events = read_stored_rows(odd_dir, "live_events")
    baseline_path = table_path(odd_dir, "stored_baseline")
    for n, batch in enumerate([events[:1500], events[1000:]]):
        source_path = stored(tmp_path / f"events{n}", "live_events", batch)
        output_path = str(tmp_path / f"baseline{n}")
        merge_events(spark, baseline_path, source_path, output_path)
        merged_df = merge_events(spark, baseline_path, source_path, output_path)
        baseline_path = output_path

    expected_df = run_sql(baselines_sql.MERGE_LIVE_INTO_BASELINE, odd_dir)
    assert_same_rows(merged_df.drop("outcome"), expected_df.drop("outcome"))
    with pytest.raises(ValueError, match="overlap"):
        merge_events(spark, baseline_path, source_path, baseline_path)


def test_compaction_preserves_delivery_ledger(spark, odd_dir, tmp_path):
    deliveries_path = table_path(odd_dir, "deliveries")
    merged_path, compacted_path, replay_path = (
        str(tmp_path / name) for name in ("merged", "compacted", "again")
    )
    apply_deliveries(
        spark, table_path(odd_dir, "window_counters"), deliveries_path, merged_path
    )
    compacted_df = compact_counters(spark, merged_path, compacted_path)
    assert_same_rows(
        apply_deliveries(spark, compacted_path, deliveries_path, replay_path).drop(
            "outcome"
        ),
        compacted_df,
    )

    compact_counters(
        spark, table_path(odd_dir, "window_counters"), compacted_path, as_of=0
    )
    reapplied_df = apply_deliveries(spark, compacted_path, deliveries_path, replay_path)
    assert_same_rows(
        reapplied_df, run_sql(deliveries_sql.UPSERT_COUNTER_STORE, odd_dir)
    )


@pytest.mark.parametrize(("as_of", "kept"), [(4599, 9), (4600, 0)])
def test_compaction_drops_counters_at_expiry_time(spark, stores, tmp_path, as_of, kept):
    compacted_df = compact_counters(spark, stores[1], str(tmp_path / "once"), as_of)
    assert compacted_df.count() == kept
    assert_same_rows(
        compact_counters(spark, str(tmp_path / "once"), str(tmp_path / "twice"), as_of),
        compacted_df,
    )


def test_rebuild_baseline_reads_csv_and_logs_top_subreddit(spark, tmp_path, caplog):
    history_path = tmp_path / "history.csv"
    history_path.write_text(
        "created_utc,subreddit\n0,a\n1800,a\n3600,a\njunk,a\n100, a \n12.9,b\n12,b\n1e3,c\n5,\n"
    )
    with caplog.at_level(logging.INFO, "groundswell"):
        baseline_df = rebuild_baseline(
            spark, str(history_path), str(tmp_path / "baseline")
        )
    assert_same_rows(
        baseline_df.select("subreddit", "total_comments", "avg_comments_per_hour"),
        [("a", 4, 4 / 1.0001), (" a ", 1, 10000.0), ("b", 2, 20000.0), ("c", 1, None)],
    )
    assert "'a' with 4 comments" in caplog.messages[0]

    history_path.write_text("some,other\ntable,altogether\n")
    with pytest.raises(ValueError, match="left as it is"):
        rebuild_baseline(spark, str(history_path), str(tmp_path / "baseline"))
    assert baseline_df.count() == 4


def test_rebuild_baseline_reads_split_history_with_mixed_headers(
    spark, odd_dir, tmp_path
):
    history_path, live_path, output_path = (
        str(tmp_path / name) for name in ("history", "live", "baseline")
    )
    split_export(spark, table_path(odd_dir, "raw_comments"), history_path, live_path)
    Path(history_path, "stray.csv").write_text("created_utc,subreddit\n1,stray\n")
    expected = [
        *tuples(run_sql(baselines_sql.HISTORY_BASELINE, odd_dir)),
        ("stray", 1, 1, 1, 0.0, 10000.0),
    ]
    assert_same_rows(rebuild_baseline(spark, history_path, output_path), expected)


@pytest.mark.parametrize(
    "stage", ["write_baseline", "start_message_counts", "serve_trends"]
)
def test_interrupted_pipeline_resumes_without_double_counting(
    spark, odd_dir, tmp_path, monkeypatch, stage
):
    def run_pipeline(**options):
        paths = (
            table_path(odd_dir, "raw_comments"),
            str(tmp_path / "work"),
            str(tmp_path / "snapshot.json"),
        )
        return end_to_end.run_end_to_end(
            spark, *paths, rule=TrendRule(min_support=10), **options
        )

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, stage, interrupt)
        run_pipeline()
    assert_same_rows(
        run_pipeline().scores,
        run_sql(serving_sql.TRENDS_END_TO_END, odd_dir).drop("ratio_rank"),
    )
    with pytest.raises(ValueError, match="choose a new one"):
        run_pipeline(ratio=0.5)


def test_live_dashboard_processes_new_comments_and_resumes_after_restart(
    spark, stores, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "inbox", "raw_comments")
    snapshot_path = tmp_path / "snapshot.json"
    # Use a single window long enough that it cannot close during the test.
    rule = TrendRule(window_seconds=2 * int(time.time()))
    live = LiveDashboard(
        source.stream,
        stores[0],
        str(tmp_path / "work"),
        str(snapshot_path),
        rule,
        batch_seconds=0.1,
    )
    deadline = time.monotonic() + 120

    def read_snapshot_counts():
        return {
            result["subreddit"]: result["current_5min"]
            for result in json.loads(snapshot_path.read_text())["results"]
        }

    with live:
        live.refresh()
        assert read_snapshot_counts() == {}
        source.add([{"subreddit": " up "}] * 3)
        live.keep_refreshing(
            0.1,
            until=lambda _: bool(read_snapshot_counts()) or time.monotonic() > deadline,
        )
        assert read_snapshot_counts() == {"up": 3}
    assert not spark.streams.active

    source.add([{"subreddit": "up"}, {"subreddit": "big"}])
    with live:
        live.catch_up()
        assert read_snapshot_counts() == {"up": 4, "big": 1}
        live.refresh(as_of=rule.window_seconds)
        assert read_snapshot_counts() == {}


def test_live_dashboard_counts_valid_comments_for_subreddits_meeting_min_support(
    spark, odd_dir
):
    eligible = {
        row["subreddit"]
        for row in read_stored_rows(odd_dir, "stored_baseline")
        if row["total_comments"] >= 1000
    }
    subreddits = (
        (row["subreddit"] or "unknown").strip()
        for row in read_stored_rows(odd_dir, "raw_comments")
        if not any(
            math.isinf(plain.parse_live_number(row[field]))
            for field in ("created_utc", "score")
        )
    )
    actual_df = (
        serving.live_dashboard_refresh(spark, odd_dir)
        .groupBy("subreddit")
        .sum("current_5min")
    )
    assert_same_rows(
        actual_df,
        Counter(name for name in subreddits if name and name in eligible).items(),
    )


def test_detect_trends_supports_custom_key_and_time_columns(spark):
    history = [(page, 600 * n) for page in ("calm", "rising") for n in range(7)]
    live = [("calm", 7200)] + [("rising", 7200 + n) for n in range(5)]
    views_df = spark.createDataFrame(history + live, "page string, second long")
    actual_df = detect_trends(
        views_df,
        "page",
        "second",
        rule=TrendRule(window_seconds=600, min_support=7),
        history_ratio=0.7,
    )
    expected = [("calm", 1, "NORMAL"), ("rising", 5, "TRENDING")]
    assert_same_rows(actual_df.select("page", "current_count", "status"), expected)
    with pytest.raises(TypeError):
        detect_trends(views_df, "second", "page")
