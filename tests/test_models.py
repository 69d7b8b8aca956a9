"""Tests for model invariants and accuracy on held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from groundswell.functions.numbers import plain_long
from groundswell.models import rhythms
from groundswell.models.forecast import forecast_last_hours
from groundswell.models.persistence import predict_persistence
from groundswell.models.shrinkage import GammaPrior, fit_prior
from groundswell.models.topics import describe_surges
from groundswell.plans import learning, trends
from groundswell.sources.tables import load_table
from tests.support import plain
from tests.support.compare import assert_same_rows, read_stored_rows
from tests.support.frames import create_dataframe
from tests.support.odd_tables import make_event, make_baseline_row


def sum_squared_errors(pairs):
    return sum((actual - predicted) ** 2 for actual, predicted in pairs)


def test_forecast_covers_holdout_hours_for_subreddits_with_enough_training_data(
    spark, any_dir
):
    counts = plain.compute_hourly_counts(any_dir)
    hours = sorted({hour for _, hour in counts})
    training_totals = {
        name: sum(counts[name, hour] for hour in hours[:-24])
        for name in {name for name, _ in counts}
    }
    expected = [
        (name, hour, counts[name, hour], total / len(hours[:-24]))
        for name, total in training_totals.items()
        if total >= 50
        for hour in hours[-24:]
    ]
    actual = learning.forecast_hourly_volume(spark, any_dir).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row.forecast < math.inf for row in actual)


def test_forecast_outperforms_historical_mean(spark, large_sample_dir):
    rows = learning.forecast_hourly_volume(spark, large_sample_dir).collect()
    flat_sse = sum_squared_errors(
        (row.comment_count, row.flat_forecast) for row in rows
    )
    assert (
        sum_squared_errors((row.comment_count, row.forecast) for row in rows)
        <= 0.8 * flat_sse
    )


def test_forecast_has_no_leakage_from_current_or_future_hours(spark, sample_dir):
    comments_df = load_table(spark, sample_dir, "raw_comments")
    cutoff_hour = sorted({hour for _, hour in plain.compute_hourly_counts(sample_dir)})[
        -10
    ]
    inflated_df = comments_df.union(
        comments_df.filter(plain_long(col("created_utc")) >= cutoff_hour)
    )
    before_df, after_df = (
        forecast_last_hours(df)
        .filter(col("hour_start") <= cutoff_hour)
        .drop("comment_count")
        for df in (comments_df, inflated_df)
    )
    assert_same_rows(after_df, before_df)


def build_persistence_cases(data_dir):
    trending_windows = plain.trending_cells(data_dir)
    arrival_times = [
        row["arrived_at"].timestamp()
        for row in read_stored_rows(data_dir, "live_events")
    ]
    open_window = max(arrival_times, default=0) // 300 * 300
    cases = [
        (name, window, (name, window + 300) in trending_windows)
        for name, window in trending_windows
    ]
    training_cases = [case for case in cases if case[1] < open_window - 3900]
    return training_cases, [
        case for case in cases if open_window - 3900 <= case[1] <= open_window - 600
    ]


def test_persistence_predictions_cover_last_hour_of_labeled_cases(spark, any_dir):
    actual = learning.predict_trend_persistence(spark, any_dir).collect()
    assert_same_rows([row[:3] for row in actual], build_persistence_cases(any_dir)[1])
    assert all(0 <= row.probability <= 1 for row in actual)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_persistence_outperforms_base_rate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    base_rate = np.mean([case[2] for case in build_persistence_cases(data_dir)[0]])
    rows = learning.predict_trend_persistence(spark, data_dir).collect()
    base_rate_sse = sum_squared_errors((row.persisted, base_rate) for row in rows)
    assert (
        sum_squared_errors((row.persisted, row.probability) for row in rows)
        < base_rate_sse
    )


def test_persistence_has_no_leakage_from_future_windows(spark, sample_dir):
    events_df, baseline_df = (
        load_table(spark, sample_dir, name)
        for name in ("live_events", "stored_baseline")
    )
    cutoff_window = sorted(
        {case[1] for case in build_persistence_cases(sample_dir)[1]}
    )[4]
    inflated_df = events_df.union(
        events_df.filter(col("ingested_epoch") >= cutoff_window + 300)
    )
    before_df, after_df = (
        predict_persistence(df, baseline_df)
        .filter(col("window_start") <= cutoff_window)
        .drop("persisted")
        for df in (events_df, inflated_df)
    )
    assert_same_rows(after_df, before_df)


def test_persistence_probability_defaults_to_half_without_training_data(spark):
    events_df = create_dataframe(
        spark, "live_events", [make_event(1, "a", 9000), make_event(2, "b", 9600)]
    )
    actual_df = predict_persistence(
        events_df,
        create_dataframe(spark, "stored_baseline", [make_baseline_row("a", 1.0)]),
    )
    assert_same_rows(actual_df, [("a", 9000, False, 0.5)])


def assert_clustering_converged(rows, counts):
    histograms = defaultdict(lambda: np.zeros(24))
    for (name, hour), count in counts.items():
        histograms[name][hour // 3600 % 24] += count
    profiles = {
        name: histogram / histogram.sum()
        for name, histogram in histograms.items()
        if histogram.sum() >= 24
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(name, int(histograms[name].sum())) for name in profiles],
    )

    cluster_ids = range(min(4, len(set(map(tuple, profiles.values())))))
    assert {row.cluster_id for row in rows} == set(cluster_ids)
    centroids = [
        np.mean([profiles[r.subreddit] for r in rows if r.cluster_id == n], axis=0)
        for n in cluster_ids
    ]
    for row in rows:
        distances = [
            math.dist(profiles[row.subreddit], centroid) for centroid in centroids
        ]
        assert row.distance == pytest.approx(distances[row.cluster_id])
        assert row.distance - min(distances) <= 0.005


def test_daily_profile_clustering_converges(spark, any_dir):
    rows = learning.cluster_daily_rhythms(spark, any_dir).collect()
    assert_clustering_converged(rows, plain.compute_hourly_counts(any_dir))


@pytest.mark.parametrize("distinct", [1, 3, 4, 6])
def test_no_empty_clusters_when_most_profiles_are_identical(spark, distinct):
    counts = Counter({(f"s{n}", 3600 * min(n + 1, distinct)): 24 for n in range(40)})
    comments = [
        {"subreddit": name, "created_utc": str(hour)}
        for name, hour in counts.elements()
    ]
    assert_clustering_converged(
        rhythms.cluster_rhythms(
            create_dataframe(spark, "raw_comments", comments)
        ).collect(),
        counts,
    )


def compute_mean_log_likelihood(totals, hours, shape, rate):
    log_gamma_term = np.mean(
        [math.lgamma(total + shape) for total in totals]
    ) - math.lgamma(shape)
    return log_gamma_term + np.mean(
        shape * np.log(rate / (rate + hours)) - totals * np.log(rate + hours), axis=-1
    )


@pytest.mark.parametrize(
    ("shape", "mean_rate"), [(0.2, 5), (3, 0.1), (1.5, 1e5), (1e9, 2)]
)
def test_fitted_prior_maximizes_likelihood_over_parameter_grid(spark, shape, mean_rate):
    rng = np.random.default_rng(8)
    hours = np.exp(rng.uniform(0, 6, 1500))
    totals = rng.poisson(rng.gamma(shape, mean_rate / shape, 1500) * hours)
    rows = [
        make_baseline_row(str(n), None, int(total), hours_covered=h)
        for n, (total, h) in enumerate(zip(totals, hours))
    ]
    prior = fit_prior(create_dataframe(spark, "stored_baseline", rows))

    totals, hours = totals[totals > 0], hours[totals > 0]
    factors = np.exp(np.sinh(np.linspace(-2.2, 2.2, 41)) ** 3 / 20)
    grid_log_likelihoods = (
        compute_mean_log_likelihood(
            totals,
            hours,
            prior.comments * factor,
            prior.hours * factor * factors[:, None],
        ).max()
        for factor in factors
    )
    assert (
        max(grid_log_likelihoods)
        - compute_mean_log_likelihood(totals, hours, prior.comments, prior.hours)
        < 1e-4
    )


def test_fit_prior_handles_extreme_finite_exposure(spark):
    rows = [
        make_baseline_row("a", None, 5, hours_covered=1.0),
        make_baseline_row("b", None, 2**62, hours_covered=1e308),
    ]
    prior = fit_prior(create_dataframe(spark, "stored_baseline", rows))
    assert 0 < prior.comments < math.inf and 0 < prior.hours < math.inf


def test_rates_shrink_toward_prior(spark, any_dir, empty_dir):
    prior = fit_prior(load_table(spark, any_dir, "stored_baseline"))
    assert (prior == GammaPrior(1, 1)) == (any_dir == empty_dir)
    expected = []
    for row in read_stored_rows(any_dir, "stored_baseline"):
        total = row["total_comments"]
        hours = row["hours_covered"]
        observed_count, exposure = (
            (total, hours) if hours is not None and 0 <= hours < math.inf else (0, 0)
        )
        rate = (observed_count + prior.comments) / (exposure + prior.hours)
        expected.append((row["subreddit"], total, prior.comments, prior.hours, rate))
    assert_same_rows(learning.shrunk_baseline(spark, any_dir), expected)


def test_surge_topics_cover_all_trend_episodes(spark, any_dir):
    columns = ("subreddit", "episode_start", "episode_end", "comments")
    topics_df = learning.surge_topics(spark, any_dir)
    assert_same_rows(
        topics_df.select(*columns),
        trends.trend_episodes(spark, any_dir).select(*columns),
    )


def test_topic_model_recovers_known_topics(spark):
    # Synthetic corpus: all comments contain common words, and each surge adds terms from one topic.
    rng = random.Random(9)
    common_words = ["the", "and", "very", "just", "think", "about"]
    topics = [
        ["goal", "match", "keeper"],
        ["storm", "flood", "wind"],
        ["vote", "ballot", "poll"],
    ]
    comments = [("chatter", rng.sample(common_words, 3)) for _ in range(3000)]
    for n in range(18):
        comments += [
            (f"s{n}", rng.sample(common_words, 3) + rng.sample(topics[n % 3], 2))
            for _ in range(20)
        ]
    events = [
        make_event(n, name, 0, body=" ".join(words))
        for n, (name, words) in enumerate(comments)
    ]
    baseline_df = create_dataframe(
        spark, "stored_baseline", [make_baseline_row(f"s{n}", 12.0) for n in range(18)]
    )

    rows = describe_surges(
        create_dataframe(spark, "live_events", events), baseline_df, terms_shown=3
    ).collect()
    assert len(rows) == 18
    for row in rows:
        expected_terms = set(topics[int(row.subreddit[1:]) % 3])
        assert (
            set(row.surge_terms.split())
            == set(row.topic_terms.split())
            == expected_terms
        )


def test_topic_model_separates_topics_with_large_overlapping_vocabularies(spark):
    # Synthetic corpus: each topic has 40 terms and shares 10 with the next. Some surges have very few comments.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(160)]
    common_words = vocabulary[130:]
    topics = [vocabulary[30 * n : 30 * n + 40] for n in range(4)]
    comments = [("chatter", rng.sample(common_words, 3)) for _ in range(8000)]
    for n in range(32):
        comment_count = 40 if n < 24 else 4
        comments += [
            (f"s{n}", rng.sample(common_words, 3) + rng.sample(topics[n % 4], 3))
            for _ in range(comment_count)
        ]
    comments += [("s32", rng.sample(common_words, 3)) for _ in range(40)]
    events = [
        make_event(n, name, 0, body=" ".join(words))
        for n, (name, words) in enumerate(comments)
    ]
    baseline_df = create_dataframe(
        spark, "stored_baseline", [make_baseline_row(f"s{n}", 12.0) for n in range(33)]
    )

    surges_df = describe_surges(
        create_dataframe(spark, "live_events", events), baseline_df
    )
    rows = {int(row.subreddit[1:]): row for row in surges_df.collect()}
    assert rows.pop(32).topic_id is None
    assert len({row.topic_id for row in rows.values()}) == 4
    for n, row in rows.items():
        assert row.topic_id == rows[n % 4].topic_id and set(
            row.topic_terms.split()
        ) <= set(topics[n % 4])
