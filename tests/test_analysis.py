"""Verify reports that cannot be expressed in SQL against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, collect_list, lit, timestamp_seconds

from groundswell.analysis.activity import estimate_distinct_authors
from groundswell.analysis.bursts import find_bursts
from groundswell.analysis.series import compute_smoothed_scores
from groundswell.operators import components
from groundswell.plans import activity, baselines, trends
from groundswell.session import session_settings
from tests.support import plain
from tests.support.compare import assert_same_rows, read_stored_rows
from tests.support.frames import create_dataframe
from tests.support.odd_tables import make_event, make_baseline_row


def create_events_from_counts(spark, series: dict[str, list[int]]):
    """Create events with the given counts in consecutive windows, plus a ``tick`` event so no window is empty."""
    series = series | {"tick": [1] * max(map(len, series.values()))}
    cells = [
        (subreddit, step)
        for subreddit, counts in series.items()
        for step, n in enumerate(counts)
        for _ in range(n)
    ]
    return create_dataframe(
        spark,
        "live_events",
        [
            make_event(n, subreddit, 300 * step)
            for n, (subreddit, step) in enumerate(cells)
        ],
    )


def compute_labelling_cost(counts, labels, mean):
    emission_cost = sum(
        mean * 2**is_burst - count * math.log(mean * 2**is_burst)
        for count, is_burst in zip(counts, labels)
    )
    return emission_cost + 3 * sum(
        is_burst for is_burst, _ in itertools.groupby(labels)
    )


def iter_burst_runs(subreddit, windows, counts, labels, mean):
    for is_burst, run in itertools.groupby(range(len(labels)), labels.__getitem__):
        steps = list(run)
        if is_burst:
            comment_count = sum(counts[step] for step in steps)
            yield subreddit, windows[steps[0]], windows[
                steps[-1]
            ], comment_count, comment_count * math.log(2) - len(steps) * mean


def test_baseline_removes_surge_hours_until_convergence(spark, any_dir):
    counts = plain.compute_hourly_counts(any_dir)
    hours = {hour for _, hour in counts}
    expected = []
    for subreddit in {subreddit for subreddit, _ in counts}:
        iterations = [[counts[subreddit, hour] for hour in hours]]
        while len(iterations) < 2 or iterations[-1] != iterations[-2]:
            remaining, total = iterations[-1], sum(iterations[-1])
            iterations.append(
                [n for n in remaining if n < 3 or n * len(remaining) < 2 * total]
            )
        initial, final = iterations[0], iterations[-1]
        expected.append(
            (
                subreddit,
                len(iterations) - 2,
                len(initial) - len(final),
                sum(initial) / len(initial),
                sum(final) / len(final),
            )
        )
    assert_same_rows(baselines.surge_free_baseline(spark, any_dir), expected)


def test_bursts_match_minimum_cost_labelling(spark):
    rng = random.Random(2)
    series = {f"s{n}": rng.choices([0, 0, 1, 2, 3, 5, 8], k=9) for n in range(120)}
    means = {subreddit: rng.uniform(0.1, 3) for subreddit in series}
    expected = []
    for subreddit, counts in series.items():
        best_labels = min(
            itertools.product((0, 1), repeat=9),
            key=lambda labels: compute_labelling_cost(counts, labels, means[subreddit]),
        )
        expected += iter_burst_runs(
            subreddit, range(0, 2700, 300), counts, best_labels, means[subreddit]
        )

    baseline_df = create_dataframe(
        spark,
        "stored_baseline",
        [make_baseline_row(subreddit, 12 * mean) for subreddit, mean in means.items()],
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert_same_rows(
            find_bursts(create_events_from_counts(spark, series), baseline_df), expected
        )


def test_bursts_match_viterbi_on_dense_series(spark, any_dir):
    cell_counts = plain.compute_cell_counts(any_dir)
    windows = sorted({window for _, window in cell_counts})
    expected = []
    for subreddit, rate in plain.read_positive_baseline_rates(any_dir).items():
        counts = [cell_counts[subreddit, window] for window in windows]
        normal_path = (0.0, ())
        burst_path = (math.inf, ())
        for count in counts:
            to_normal = min(normal_path, burst_path)
            to_burst = min((normal_path[0] + 3, normal_path[1]), burst_path)
            normal_path = to_normal[0], (*to_normal[1], 0)
            burst_path = to_burst[0] + rate / 12 - count * math.log(2), (
                *to_burst[1],
                1,
            )
        expected += iter_burst_runs(
            subreddit, windows, counts, min(normal_path, burst_path)[1], rate / 12
        )
    assert_same_rows(trends.burst_segments(spark, any_dir), expected)


def test_smoothing_matches_ewma_recurrence_across_blocks(spark):
    rng = random.Random(4)
    counts = rng.choices([0, 0, 1, 3], k=300) + [0] * 250 + [2] + [0] * 700 + [1, 1]
    ewma, expected = 30.0, []
    for step, count in enumerate(counts):
        if count:
            expected.append(
                ("a", 300 * step, count, ewma, count * 12 / ewma if ewma else 0.0)
            )
        ewma = (1 - 0.9) * ewma + 0.9 * 12 * count

    baseline_df = create_dataframe(
        spark, "stored_baseline", [make_baseline_row("a", 30.0)]
    )
    assert_same_rows(
        compute_smoothed_scores(
            create_events_from_counts(spark, {"a": counts}), baseline_df, weight=0.9
        ),
        expected,
    )


def test_surge_spread_groups_match_pairwise_comparison(spark, any_dir):
    cells = plain.trending_cells(any_dir)
    authors = defaultdict(set)
    for row in plain.events(any_dir):
        if plain.is_known_author(row["author"]):
            authors[row["cell"]].add(row["author"])
    edges = [
        (a, b)
        for a, b in itertools.combinations(cells, 2)
        if abs(a[1] - b[1]) <= 300 and (a[0] == b[0] or authors[a] & authors[b])
    ]
    expected = [
        (
            *cell,
            *min(component, key=lambda cell: cell[::-1]),
            len(component),
            len({subreddit for subreddit, _ in component}),
        )
        for component in plain.find_connected_components(cells, edges)
        for cell in component
    ]
    assert_same_rows(trends.surge_spread_groups(spark, any_dir), expected)


def test_connected_components_merge_across_small_edge_chunks(spark, monkeypatch):
    rng = random.Random(6)
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1000, n) for n in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2500), 2)) for _ in range(250)]
    edges = chain_edges + star_edges + random_edges

    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 60}):
        labels_df = components.connected_components(
            spark.createDataFrame(edges, "left long, right long")
        )
    actual = [
        sorted(row[1])
        for row in labels_df.groupBy("component").agg(collect_list("node")).collect()
    ]
    assert sorted(actual) == sorted(
        map(sorted, plain.find_connected_components(itertools.chain(*edges), edges))
    )


def test_author_estimates_are_exact_for_small_subreddits(spark, any_dir):
    authors = defaultdict(set)
    for row in read_stored_rows(any_dir, "raw_comments"):
        if row["subreddit"] and plain.is_known_author(row["author"]):
            for period in (row["read_at"].date().isoformat(), "all"):
                authors[row["subreddit"], period].add(row["author"])
    expected = [(*key, len(names)) for key, names in authors.items()]
    assert_same_rows(activity.approx_distinct_authors(spark, any_dir), expected)


def test_large_author_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    comments_df = spark.range(120_000).select(
        lit("a").alias("subreddit"),
        timestamp_seconds(col("id") % 3 * 86400).alias("read_at"),
        col("id").cast("string").alias("author"),
    )
    estimates = estimate_distinct_authors(comments_df).collect()
    for row in estimates:
        assert row.authors == pytest.approx(
            120_000 if row.period == "all" else 40_000, rel=0.05
        )
    assert_same_rows(
        estimate_distinct_authors(comments_df.union(comments_df).repartition(3)),
        estimates,
    )


def test_ratio_quantiles_are_within_rank_error_tolerance(spark, any_dir):
    rates = plain.read_positive_baseline_rates(any_dir, min_support=-math.inf)
    totals = {
        row["subreddit"]: row["total_comments"]
        for row in read_stored_rows(any_dir, "stored_baseline")
    }
    ratios = defaultdict(list)
    for (subreddit, _), count in plain.compute_cell_counts(any_dir).items():
        if subreddit in rates:
            size_bucket = (
                "small"
                if totals[subreddit] < 1000
                else "medium" if totals[subreddit] < 10000 else "large"
            )
            ratios[size_bucket].append(count * 12 / rates[subreddit])

    actual = trends.approx_ratio_quantiles(spark, any_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        itertools.product(ratios, (0.5, 0.9, 0.99))
    )
    for size_bucket, quantile, num_cells, ratio in actual:
        assert num_cells == len(ratios[size_bucket]) and ratio in ratios[size_bucket]
        assert (
            sum(other <= ratio for other in ratios[size_bucket])
            >= (quantile - 0.002) * num_cells
        )
        assert (
            sum(other < ratio for other in ratios[size_bucket])
            <= (quantile + 0.002) * num_cells
        )
