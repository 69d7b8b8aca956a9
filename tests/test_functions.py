import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_micros

from groundswell import TrendRule
from groundswell.functions import clock, numbers, poisson, rates, text
from groundswell.session import session_settings
from tests.support import plain
from tests.support.odd_tables import (
    EDGE_CASE_SUBREDDITS,
    EDGE_CASE_NUMBERS,
    START_EPOCH,
    instant,
)


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def generate_numeric_strings():
    """Generate valid and invalid synthetic strings to exercise every numeric parsing rule."""
    rng = random.Random(1)
    tokens = [
        *"0123456789",
        *"+-._eE \t\n\x1c\xa0d",
        "inf",
        "INFINITY",
        "nan",
        "999",
        "٣",
        "0x",
    ]
    random_strings = [
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)
    ]
    return [*EDGE_CASE_NUMBERS, "9" * 308, "9" * 309, *random_strings]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_live_number_parsing_matches_python_float_for_ascii(spark, ansi):
    def parse_number(value):
        return struct(
            numbers.is_infinite(value),
            numbers.truncate_to_long(numbers.parse_lenient_double(value)),
        )

    inputs = generate_numeric_strings()
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate_column_function(spark, parse_number, inputs)
    for value, row in zip(inputs, actual):
        number = plain.parse_live_number(value)
        assert tuple(row) == (
            math.isinf(number),
            int(number) if -(2**63) <= number < 2**63 else None,
        ), value


def test_batch_epoch_parsing_accepts_only_plain_decimals(spark):
    inputs = generate_numeric_strings()
    assert evaluate_column_function(spark, numbers.plain_long, inputs) == [
        plain.parse_batch_epoch(value) for value in inputs
    ]


def test_subreddits_are_defaulted_and_then_stripped(spark):
    padded = [f"{chr(code)}a{chr(code)}b{chr(code)}" for code in range(0x3100)]
    names = [*EDGE_CASE_SUBREDDITS, *padded, "a" + " " * 300_000 + "b"]
    assert evaluate_column_function(spark, text.clean_subreddit, names) == [
        (name or "unknown").strip() for name in names
    ]


def test_authors_are_defaulted_but_not_stripped(spark):
    assert evaluate_column_function(spark, text.clean_author, [None, "", " kim "]) == [
        "unknown",
        "unknown",
        " kim ",
    ]


def test_bodies_and_keys_are_truncated_by_code_point(spark):
    assert evaluate_column_function(spark, text.clip_body, [None, "🙂" * 600]) == [
        "",
        "🙂" * 500,
    ]
    assert evaluate_column_function(spark, text.message_key, ["", "🙂" * 600]) == [
        "default",
        "🙂" * 256,
    ]


def test_distinct_terms_tokenizes_full_text_before_lowercasing(spark):
    bodies = ["Sea SEA, ab l33t_code", "İzmir", "x " * 100_000 + "end", None]
    assert evaluate_column_function(spark, text.distinct_terms, bodies) == [
        ["sea", "code"],
        ["İzmir".lower()],
        ["end"],
        None,
    ]


def test_windows_floor_toward_negative_infinity(spark):
    epochs = [0, 299, 300, -1, -300, 2**63 - 1]
    window_starts = evaluate_column_function(
        spark, lambda epoch: clock.floor_to(epoch, 300), [*epochs, -(2**63)], "long"
    )
    assert window_starts == [*(epoch // 300 * 300 for epoch in epochs), None]
    assert evaluate_column_function(
        spark, lambda n: clock.floor_div(n, 300), epochs, "long"
    ) == [n // 300 for n in epochs]


def test_timestamps_use_utc_during_session_dst_gap(spark):
    micros = [0, -1, (START_EPOCH + 5400) * 10**6, (START_EPOCH + 5400) * 10**6 + 400]
    iso_strings = evaluate_column_function(
        spark,
        lambda value: clock.format_iso_timestamp(timestamp_micros(value)),
        micros,
        "long",
    )
    assert iso_strings == [instant(value / 10**6).isoformat() for value in micros]
    assert evaluate_column_function(
        spark, clock.snapshot_time, [START_EPOCH + 5407], "long"
    ) == ["2024-03-10 02:30:07 UTC"]

    naive_timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate_column_function(
        spark, clock.naive_to_micros, naive_timestamps, "timestamp_ntz"
    ) == [micros[2] + 1, -500_000]


def test_ratio_is_zero_for_invalid_rates_and_trend_threshold_is_inclusive(spark):
    def classify_trend(rate):
        ratio = rates.count_ratio(lit(4), rate)
        return struct(ratio, rates.trend_status(ratio))

    actual = evaluate_column_function(
        spark,
        classify_trend,
        [21.6, 24.0, 24.000001, 0.0, -1.0, None, math.nan],
        "double",
    )
    assert [row[1] for row in actual] == ["TRENDING"] * 2 + ["NORMAL"] * 5
    assert [row[0] for row in actual] == [48 / 21.6, 2.0, 48 / 24.000001, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "rule", [TrendRule(), TrendRule(window_seconds=86400, threshold=1.1)]
)
def test_least_trending_count_is_minimum_count_meeting_threshold(spark, rule):
    boundary_rates = [n * rule.windows_per_hour / rule.threshold for n in range(1, 400)]
    baseline_rates = [
        1e-300,
        *(
            math.nextafter(rate, direction)
            for rate in boundary_rates
            for direction in (0, rate, math.inf)
        ),
    ]
    actual = evaluate_column_function(
        spark,
        lambda rate: rates.least_trending_count(rate, rule),
        baseline_rates,
        "double",
    )
    for rate, count in zip(baseline_rates, actual):
        assert (
            (count - 1) * rule.windows_per_hour / rate
            < rule.threshold
            <= count * rule.windows_per_hour / rate
        )
    assert (
        evaluate_column_function(
            spark, rates.least_trending_count, [0.0, None, math.inf], "double"
        )
        == [None] * 3
    )


@pytest.mark.parametrize("times_the_mean", [0.5, 0.99, 1, 1.0001, 1.2, 2, 50])
def test_poisson_tail_matches_direct_summation(spark, times_the_mean):
    counts = [1, 2, 19, 20, 21, 22, 60, 200]
    actual = evaluate_column_function(
        spark, lambda n: poisson.upper_tail(n, n / times_the_mean), counts, "long"
    )
    for count, tail_probability in zip(counts, actual):
        mean = count / times_the_mean
        terms = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(count, count + 999)
        )
        assert tail_probability == pytest.approx(math.fsum(terms), rel=1e-11, abs=0)


@pytest.mark.parametrize(
    "options", [{"window_seconds": 0}, {"threshold": 0}, {"threshold": math.nan}]
)
def test_trend_rule_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        TrendRule(**options)
