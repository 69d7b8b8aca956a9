"""Hourly rates and rate ratios. The order of floating-point operations affects results at the threshold."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, when

from groundswell.settings import (
    DEFAULT_RULE,
    HOUR,
    NORMAL,
    SPAN_EPSILON_HOURS,
    TRENDING,
    TrendRule,
)


def hours_between(start_epoch: Column, end_epoch: Column) -> Column:
    """Compute the hours between two epoch times, even if their difference overflows 64 bits."""
    return (end_epoch.cast("decimal(20,0)") - start_epoch).cast("double") / HOUR


def baseline_rate(total: Column, hours: Column) -> Column:
    """Compute historical events per hour. The epsilon prevents division by zero for a zero-length span."""
    return total / (hours + SPAN_EPSILON_HOURS)


def is_usable_rate(rate: Column) -> Column:
    """Check that a rate is non-null, positive and not NaN, which Spark treats as greater than zero."""
    return rate.isNotNull() & (rate > 0) & ~isnan(rate)


def rate_ratio(observed_per_hour: Column, usual_per_hour: Column) -> Column:
    """Divide the observed rate by the baseline rate, returning 0 if the baseline rate is unusable."""
    return when(
        is_usable_rate(usual_per_hour), observed_per_hour / usual_per_hour
    ).otherwise(0.0)


def count_ratio(
    count: Column, usual_per_hour: Column, rule: TrendRule = DEFAULT_RULE
) -> Column:
    """Convert a window's count to an hourly rate and return its ratio to the baseline rate."""
    return rate_ratio(count * rule.windows_per_hour, usual_per_hour)


def is_trending_count(
    count: Column, usual_per_hour: Column, rule: TrendRule = DEFAULT_RULE
) -> Column:
    """Check whether a window's count reaches the trend threshold."""
    return count_ratio(count, usual_per_hour, rule) >= rule.threshold


def trend_status(ratio: Column, rule: TrendRule = DEFAULT_RULE) -> Column:
    """Return ``TRENDING`` if the ratio is at or above the threshold, otherwise ``NORMAL``."""
    return when(ratio >= rule.threshold, TRENDING).otherwise(NORMAL)


def least_trending_count(
    usual_per_hour: Column, rule: TrendRule = DEFAULT_RULE
) -> Column:
    """Return the minimum count that reaches the trend threshold, or null if there is none.

    Floating-point error can make the estimate off by one, so candidates are checked with :func:`is_trending_count`.
    """
    estimate = usual_per_hour * rule.threshold / rule.windows_per_hour
    lower_bound = when(
        is_usable_rate(usual_per_hour) & (estimate < 2.0**52), estimate.cast("long")
    )
    candidates = (lower_bound + offset for offset in range(3))
    return coalesce(
        *(when(is_trending_count(n, usual_per_hour, rule), n) for n in candidates)
    )
