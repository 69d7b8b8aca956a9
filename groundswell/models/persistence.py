"""Logistic regression model for the probability that a trend persists into the next window."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    unix_seconds,
    zeroifnull,
)

from groundswell.functions.clock import floor_div, floor_to
from groundswell.functions.rates import least_trending_count
from groundswell.operators.scoring import is_trending, score_windows
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, TrendRule
from groundswell.sources.workspace import materialize

# Number of windows in each rolling mean, including the current window.
LOOKBACKS = (1, 3, 12)


def predict_persistence(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    held_out_windows: int = 12,
) -> DataFrame:
    """Return the ``persisted`` label and predicted ``probability`` for the latest trends with a known outcome.

    The window containing the last arrival is still open, so the latest labeled trend is two windows earlier.
    The holdout set covers the ``held_out_windows`` ending there, and the model is trained on earlier trends.
    """
    window_seconds = rule.window_seconds
    open_window_start, first_window_index = events.agg(
        zeroifnull(floor_to(unix_seconds(F.max("arrived_at")), window_seconds)),
        floor_div(unix_seconds(F.min("arrived_at")), window_seconds),
    ).first()
    holdout_end = open_window_start - 2 * window_seconds
    holdout_start = holdout_end - (held_out_windows - 1) * window_seconds

    examples = materialize(
        _build_examples(score_windows(events, baseline, rule), first_window_index, rule)
    )
    training = examples.filter(col("window_start") < holdout_start)
    holdout = examples.filter(col("window_start").between(holdout_start, holdout_end))
    return _with_probability(holdout, training).select(
        *WINDOW_KEY, "persisted", "probability"
    )


def _build_examples(
    scores: DataFrame, first_window_index: int | None, rule: TrendRule
) -> DataFrame:
    """Build a labeled example for each trending window, with features from current and past windows only.

    Each feature is the number of standard deviations by which a Poisson count, at either the baseline
    rate or a recent rate, exceeds the trending threshold.
    """
    window_index = floor_div(col("window_start"), rule.window_seconds)
    subreddit_window = Window.partitionBy("subreddit").orderBy(window_index)
    elapsed_windows = greatest(window_index - lit(first_window_index) + 1, lit(1))
    rolling_means = [
        F.sum("comment_count").over(subreddit_window.rangeBetween(1 - lookback, 0))
        / least(lit(lookback), elapsed_windows)
        for lookback in LOOKBACKS
    ]

    def compute_margin(mean: Column) -> Column:
        return 2 * (sqrt(mean) - sqrt(col("needed") - 0.5))

    means = [col("baseline_per_hour") / rule.windows_per_hour, *rolling_means]
    is_next_trending = (
        count_if(is_trending()).over(subreddit_window.rangeBetween(1, 1)) > 0
    )
    return (
        scores.withColumn(
            "needed", least_trending_count(col("baseline_per_hour"), rule)
        )
        # asinh keeps a few extreme surges from dominating the fit.
        .withColumns(
            {
                "persisted": is_next_trending,
                "margins": array(*(asinh(compute_margin(m)) for m in means)),
            }
        )
        .filter(is_trending())
        .select(*WINDOW_KEY, "persisted", "margins")
    )


def _with_probability(examples: DataFrame, training: DataFrame) -> DataFrame:
    num_train, num_positive = training.agg(count("*"), count_if("persisted")).first()
    if num_positive in (0, num_train):
        # The training set is empty or has a single class, so fall back to a constant probability.
        return examples.withColumn(
            "probability", lit(num_positive / num_train if num_train else 0.5)
        )

    input_cols = {
        "features": array_to_vector(col("margins")),
        "label": col("persisted").cast("double"),
    }
    # Regularization acts as a fixed prior on the weights: it stabilizes small samples and barely affects large ones.
    model = LogisticRegression(regParam=4 / num_train, tol=1e-4).fit(
        training.withColumns(input_cols)
    )
    predictions = model.transform(examples.withColumns(input_cols))
    return predictions.withColumn("probability", vector_to_array(col("probability"))[1])
