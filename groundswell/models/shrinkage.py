"""Empirical Bayes shrinkage of noisy rates toward a gamma prior fitted across all subreddits.

With gamma-distributed rates and Poisson totals, the log-likelihood separates into a sum over totals
and a sum over hours. Spark aggregates each into a fine-grained log-scale histogram, whose size
depends on the value range rather than the number of subreddits. The two prior parameters can then
be optimized without rescanning the table.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, log, when

# Histogram bins per factor of e. Each bin is represented by its weighted mean, so the error is second order.
BINS_PER_LOG_UNIT = 500

_LOG_SHAPE_RANGE = (-15.0, 45.0)
_MAX_LOG_HOURS = 709.0
_STIRLING_THRESHOLD = 1e4

# If all rates are similar, the likelihood keeps increasing with the shape. This penalty stops the
# search once the remaining log-likelihood gain per subreddit is at most this value.
_SHAPE_PENALTY = 1e-5


@dataclass(frozen=True)
class GammaPrior:
    """Gamma prior on hourly rates, equivalent to observing ``comments`` comments in ``hours`` hours."""

    comments: float = 1.0
    hours: float = 1.0


def shrink_rates(baseline: DataFrame, prior: GammaPrior) -> DataFrame:
    """Return each subreddit's posterior mean rate, or the prior mean if ``hours_covered`` is invalid."""
    hours = col("hours_covered")
    posterior_mean = (col("total_comments") + prior.comments) / (hours + prior.hours)
    rate = when(_is_finite_at_least(hours, 0), posterior_mean).otherwise(
        prior.comments / prior.hours
    )
    return baseline.select(
        "subreddit",
        "total_comments",
        lit(prior.comments).alias("prior_comments"),
        lit(prior.hours).alias("prior_hours"),
        rate.alias("shrunk_per_hour"),
    )


def fit_prior(baseline: DataFrame) -> GammaPrior:
    """Fit the maximum-likelihood prior on subreddits with comments and at least one hour of coverage."""
    eligible = baseline.filter(
        (col("total_comments") > 0) & _is_finite_at_least(col("hours_covered"), 1)
    )
    total = col("total_comments").cast("double")
    log_hours = log("hours_covered")

    totals_hist = _histogram(eligible, log(total), count("*"), avg(total))
    if not totals_hist.size:
        return GammaPrior()
    hours_hist = _histogram(
        eligible,
        log_hours,
        count("*"),
        F.sum(total),
        F.sum(log_hours),
        F.sum(total * log_hours),
    )

    def objective(log_shape: float) -> float:
        log_likelihood, _ = _fit_prior_for_shape(
            math.exp(log_shape), totals_hist, hours_hist
        )
        return log_likelihood / totals_hist[0].sum() - _SHAPE_PENALTY * log_shape

    low, high = _LOG_SHAPE_RANGE
    while high - low > 1e-5:
        grid, spacing = np.linspace(low, high, 17, retstep=True)
        best_log_shape = max(grid, key=objective)
        low = best_log_shape - spacing
        high = best_log_shape + spacing
    return _fit_prior_for_shape(math.exp(best_log_shape), totals_hist, hours_hist)[1]


def _is_finite_at_least(value: Column, minimum: float) -> Column:
    # Spark sorts NaN above infinity, so this excludes it too.
    return (value >= minimum) & (value < math.inf)


def _histogram(df: DataFrame, log_value: Column, *aggregates: Column) -> np.ndarray:
    """Bin rows by ``log_value`` and return one array per aggregate, with an entry for each non-empty bin."""
    bins = df.groupBy(floor(log_value * BINS_PER_LOG_UNIT)).agg(*aggregates)
    return np.array([row[1:] for row in sorted(bins.collect())], dtype=float).T


def _fit_prior_for_shape(
    shape: float, totals_hist: np.ndarray, hours_hist: np.ndarray
) -> tuple[float, GammaPrior]:
    """Fit the prior for a fixed shape, returning the log-likelihood (up to a constant) and the prior."""
    subreddit_counts, comment_counts, log_sum, weighted_log_sum = hours_hist
    weights = comment_counts + shape * subreddit_counts
    log_hours = (weighted_log_sum + shape * log_sum) / weights

    # At the optimum, the comment total expected under the posterior rates equals the observed total.
    # It decreases monotonically as the prior's hours increase, so solve by bisection.
    low = log_hours.min() - 100
    high = min(log_hours.max() + 100, _MAX_LOG_HOURS)
    while high - low > 1e-11:
        log_prior_hours = (low + high) / 2
        expected_total = weights @ np.exp(-np.logaddexp(0, log_prior_hours - log_hours))
        low, high = (
            (log_prior_hours, high)
            if expected_total > comment_counts.sum()
            else (low, log_prior_hours)
        )

    log_likelihood = (
        totals_hist[0] @ _log_rising_ratio(shape, totals_hist[1])
        + comment_counts.sum() * (math.log(shape) - log_prior_hours)
        - weights @ np.logaddexp(0, log_hours - log_prior_hours)
    )
    return log_likelihood, GammaPrior(shape, math.exp(log_prior_hours))


def _log_rising_ratio(shape: float, counts: np.ndarray) -> np.ndarray:
    """Compute log(Gamma(shape + n) / (Gamma(shape) * shape^n)), avoiding catastrophic cancellation at large shapes."""
    if shape < _STIRLING_THRESHOLD:
        return (
            np.vectorize(math.lgamma)(shape + counts)
            - math.lgamma(shape)
            - counts * math.log(shape)
        )
    remainder = (1 / (shape + counts) - 1 / shape) / 12
    return (shape + counts - 0.5) * np.log1p(counts / shape) - counts + remainder
