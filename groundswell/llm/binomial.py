"""The binomial distribution as a column expression."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    greatest,
    lit,
    sequence,
    sqrt,
    when,
)

from groundswell.functions.poisson import log_pmf


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, p)``, summed term by term to full precision."""
    return (
        when(successes >= trials, 1.0)
        .when(successes <= trials * p, _lower_tail(successes, trials, p))
        .otherwise(1 - _lower_tail(trials - successes - 1, trials, 1 - p))
    )


def _lower_tail(successes: Column, trials: Column, p: float) -> Column:
    """Return the CDF at or below the mean, where terms become negligible within ten standard deviations."""
    # A binomial variable is distributed as one of two independent Poisson variables conditioned on their sum.
    largest_term = exp(
        log_pmf(successes, trials * p)
        + log_pmf(trials - successes, trials * (1 - p))
        - log_pmf(trials, trials.cast("double"))
    )
    lower_bound = greatest(successes - ceil(10 * sqrt(successes)), lit(0))
    relative_sum = aggregate(
        sequence(lower_bound, successes),
        lit(1.0),
        lambda acc, k: 1 + acc * k * (1 - p) / ((trials - k + 1) * p),
    )
    return largest_term * relative_sum
