"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import col

from groundswell.analysis import evidence, spread
from groundswell.models import topics
from groundswell.operators import alerts
from groundswell.operators.counters import filter_current_window, assign_windows
from groundswell.operators.landing import parse_uploads
from groundswell.plans.catalog import find_query
from groundswell.session import session_settings
from groundswell.sources.stores import counter_table
from groundswell.sources.tables import load_table, repartition_if_small
from groundswell.sources.workspace import materialize


def get_physical_plan(spark, df) -> str:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(spark, find_query(name)(spark, sample_dir))


@pytest.fixture
def plans_of_all_steps(spark, sample_dir, monkeypatch):
    """Return a function that captures a query's intermediate and final plans with auto-broadcast disabled."""
    plans = []

    def capture_and_materialize(df):
        plans.append(get_physical_plan(spark, df))
        return materialize(df)

    def collect_plans(name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            plans.append(get_physical_plan(spark, find_query(name)(spark, sample_dir)))
        return "".join(plans)

    for module in (evidence, spread, topics):
        monkeypatch.setattr(module, "materialize", capture_and_materialize)
    return collect_plans


def assert_events_are_aggregated_before_shuffle(plan_text: str) -> None:
    """Assert that events are aggregated before any shuffle, except one on ``seq_no``, which is not skewed."""
    first_shuffles = [
        fragment.rpartition("Exchange")[2]
        for fragment in plan_text.split("live_events")[:-1]
    ]
    assert first_shuffles and all(
        re.search(r"Aggregate|^ hashpartitioning\(seq_no", stage)
        for stage in first_shuffles
    )


def get_scanned_columns(plan_text: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (\S+)", plan_text)
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("supported_baseline", "GreaterThanOrEqual(total_comments,1000)"),
        ("top_by_ratio", "EqualTo(window_start,"),
        ("history_baseline", "LessThan(row_no,"),
        ("window_counts_as_of", "GreaterThanOrEqual(ingested_epoch,"),
        ("unified_comment_totals", "GreaterThan(window_start,"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


def test_history_baseline_reads_three_columns_and_shuffles_once(plan):
    plan_text = plan("history_baseline")
    assert get_scanned_columns(plan_text) == [{"row_no", "subreddit", "created_utc"}]
    assert plan_text.count("Exchange") == 1 and "Window" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["trend_backtest", "trend_episodes", "trend_parameter_sweep", "surge_significance"],
)
def test_events_are_scanned_once_and_aggregated_before_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        get_scanned_columns(plan_text).count({"subreddit", "ingested_epoch"})
        == plan_text.count("live_events")
        == 1
    )
    assert (
        "partial_count"
        in plan_text[: plan_text.index("live_events")].rpartition("Exchange")[2]
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


@pytest.mark.parametrize(
    "name", ["decode_deliveries", "delivery_summary", "redelivery_overcount"]
)
def test_messages_are_decoded_once(plan, name):
    assert plan(name).count("unbase64(") == 1


def test_uploads_are_parsed_once_without_shuffle(spark, sample_dir):
    records = parse_uploads(load_table(spark, sample_dir, "comment_files"))
    plan_text = get_physical_plan(spark, records.filter(col("subreddit") != ""))
    assert (
        plan_text.count("makeValid")
        == plan_text.count("regexp_extract_all(concat(,, record#")
        == 1
    )
    assert "Exchange" not in plan_text


@pytest.mark.parametrize("name", ["trend_top_comments", "trend_terms"])
def test_top_n_uses_partial_window_group_limit(plans_of_all_steps, name):
    assert re.search(r"WindowGroupLimit .*Partial", plans_of_all_steps(name))


@pytest.mark.parametrize(
    "name", ["trend_top_comments", "trend_terms", "surge_topics", "surge_spread_groups"]
)
def test_raw_events_are_not_shuffled_by_subreddit(plans_of_all_steps, name):
    assert_events_are_aggregated_before_shuffle(plans_of_all_steps(name))


def test_alerts_aggregate_events_before_shuffle(spark, sample_dir):
    events = alerts.with_seq_bucket(
        assign_windows(load_table(spark, sample_dir, "live_events"))
    )
    assert_events_are_aggregated_before_shuffle(
        get_physical_plan(spark, alerts.count_by_seq_bucket(events))
    )


@pytest.mark.parametrize(
    "name",
    ["top_by_ratio", "trend_backtest", "dense_window_series", "window_leaderboard"],
)
def test_no_broadcast_above_size_threshold(spark, plan, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert not re.search("Broadcast|Cartesian", plan(name))


def test_current_window_filter_is_pushed_down_to_versioned_table(
    spark, sample_dir, tmp_path
):
    table = counter_table(spark, str(tmp_path))
    for version in range(2):
        table.upsert(load_table(spark, sample_dir, "window_counters"), version)
    assert "EqualTo(window_start,900)" in get_physical_plan(
        spark, filter_current_window(table.read(), 1000)
    )


def test_only_small_scans_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for name, num_files in [("one file", 1), ("many", cores)]:
        spark.range(0, 999, numPartitions=num_files).write.parquet(f"{tmp_path}/{name}")
    small_df, large_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("one file", "many")
    )
    assert repartition_if_small(small_df, "id").rdd.getNumPartitions() == cores
    assert repartition_if_small(large_df, "id") is large_df
