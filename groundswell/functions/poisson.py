"""Poisson distribution functions, which Spark SQL does not provide."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    when,
)

_LARGEST_EXACT_FACTORIAL = 20
_LOG_PRECISION = 53 * math.log(2)


def log_pmf(count: Column, mean: Column) -> Column:
    """Compute the log probability of exactly ``count`` events, for a positive ``mean``."""
    n = count.cast("double")
    exact = n * log(mean) - mean - log(factorial(count.cast("int")))
    # Stirling's series for log(n!) is accurate to double precision for n > 20.
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)
    ) / n
    approximation = (
        n * (log(mean) - log(n)) + (n - mean) - log(2 * math.pi * n) / 2 - correction
    )
    return when(count <= _LARGEST_EXACT_FACTORIAL, exact).otherwise(approximation)


def upper_tail(count: Column, mean: Column) -> Column:
    """Compute the probability of at least ``count`` events, for a positive ``count``.

    Sums the tail that extends away from the mean. Its terms decay at least geometrically and become
    negligible within ten standard deviations, even when the count is close to the mean.
    """
    num_terms = least(
        try_divide(lit(_LOG_PRECISION), F.abs(log(count / mean))), 10 * sqrt(count) + 20
    )

    def sum_series(term_ratio: Callable[[Column], Column]) -> Column:
        indices = sequence(ceil(num_terms) + 1, lit(1))
        return aggregate(indices, lit(1.0), lambda acc, k: 1 + acc * term_ratio(k))

    upper = exp(log_pmf(count, mean)) * sum_series(lambda k: mean / (count + k))
    lower = exp(log_pmf(count - 1, mean)) * sum_series(
        lambda k: greatest(count - k, lit(0)) / mean
    )
    return when(mean >= count, 1 - lower).when(mean > 0, upper).otherwise(0.0)
