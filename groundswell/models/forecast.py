"""Next-hour forecasts: a subreddit's daily rhythm, corrected by how the last hour departed from it."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lag, lit, regr_slope, try_divide

from groundswell.analysis.hourly import (
    HOURS_PER_DAY,
    sum_by_hour_of_day,
    compute_hourly_counts,
)
from groundswell.analysis.series import fill_gaps, with_period_index
from groundswell.functions.clock import hour_of_day
from groundswell.sources.workspace import materialize

# A rhythm is a sum of waves with these numbers of cycles per day.
CYCLES_PER_DAY = (1, 2)

# Surges make counts vary about this many times more than Poisson noise would.
OVERDISPERSION = 2.0


def forecast_last_hours(
    comments: DataFrame,
    held_out_hours: int = HOURS_PER_DAY,
    min_training_comments: int = 50,
) -> DataFrame:
    """Forecast each of the last observed hours from the hours before it, beside the flat average.

    Rhythms and the share of a departure that lasts into the next hour are fitted on the earlier
    hours only. That share is one number for all subreddits, as most are too small to show theirs.
    """
    cells, hours = with_period_index(compute_hourly_counts(comments), "hour_start")
    is_training = col("step") < hours.count() - held_out_hours
    exposure = hours.filter(is_training).agg(sum_by_hour_of_day(lit(1))).first()[0]
    rhythms = _fit_seasonality(
        cells.filter(is_training), [seen or 0 for seen in exposure]
    )
    rhythms = materialize(rhythms.filter(col("comments") >= min_training_comments))

    in_order = Window.partitionBy("subreddit").orderBy("step")
    series = materialize(
        fill_gaps(cells, hours, rhythms)
        .select(
            "subreddit",
            "hour_start",
            "step",
            "comment_count",
            "flat_forecast",
            _expected_count(),
        )
        .withColumn("departure", col("comment_count") - col("usual_count"))
        .withColumn("last_departure", lag("departure").over(in_order))
    )
    slope = (
        series.filter(is_training)
        .agg(regr_slope("departure", "last_departure"))
        .first()[0]
    )
    lasting_share = min(max(slope or 0.0, 0.0), 1.0)

    forecast = col("usual_count") + lasting_share * col("last_departure")
    return series.filter(~is_training).select(
        "subreddit",
        "hour_start",
        "comment_count",
        "flat_forecast",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def _fit_seasonality(cells: DataFrame, exposure: list[int]) -> DataFrame:
    """Each subreddit's mean level and Fourier coefficients over the hours of the day.

    ``exposure`` says how often each hour of the day was observed. One that never was is taken to
    be at the mean level. A wave is damped by the share of its power that noise would explain.
    """
    seen = [hour for hour, times in enumerate(exposure) if times]
    times_seen = get(lit(exposure), hour_of_day(col("hour_start")).cast("int"))
    rate = try_divide("comment_count", times_seen)
    comments = F.sum("comment_count")
    level = F.sum(rate) / max(len(seen), 1)

    waves = []
    for cycles in CYCLES_PER_DAY:
        angles = [_radians_per_hour(cycles) * hour for hour in seen]
        cos, sin = (
            (F.sum(rate * wave(_angle(cycles))) / level - sum(map(plain_wave, angles)))
            / HOURS_PER_DAY
            for wave, plain_wave in ((F.cos, math.cos), (F.sin, math.sin))
        )
        noise_share = try_divide(
            lit(OVERDISPERSION), comments * (cos * cos + sin * sin)
        )
        kept = greatest(1 - noise_share, lit(0.0))
        waves += [
            (2 * kept * cos).alias(f"cos_{cycles}"),
            (2 * kept * sin).alias(f"sin_{cycles}"),
        ]

    flat = (comments / max(sum(exposure), 1)).alias("flat_forecast")
    return cells.groupBy("subreddit").agg(
        comments.alias("comments"), flat, level.alias("level"), *waves
    )


def _expected_count() -> Column:
    swing = sum(
        col(f"cos_{cycles}") * F.cos(_angle(cycles))
        + col(f"sin_{cycles}") * F.sin(_angle(cycles))
        for cycles in CYCLES_PER_DAY
    )
    return (col("level") * greatest(1 + swing, lit(0.0))).alias("usual_count")


def _radians_per_hour(cycles: int) -> float:
    return 2 * math.pi * cycles / HOURS_PER_DAY


def _angle(cycles: int) -> Column:
    return hour_of_day(col("hour_start")) * _radians_per_hour(cycles)
