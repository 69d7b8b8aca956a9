"""Supporting evidence for trends: statistical significance, author concentration, top comments and terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from groundswell.functions.aggregates import argmax
from groundswell.functions.poisson import upper_tail
from groundswell.functions.rates import is_trending_count
from groundswell.functions.text import distinct_terms, named_author
from groundswell.operators.counters import assign_windows
from groundswell.operators.ordering import top_n_per_group
from groundswell.operators.scoring import is_trending, score_counts, score_windows
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, TrendRule
from groundswell.sources.workspace import materialize

MIN_P_VALUE = 1e-100


def trending_cells(
    events: DataFrame, baseline: DataFrame, rule: TrendRule
) -> DataFrame:
    """Return the (subreddit, window) key of each trending cell."""
    return (
        score_windows(events, baseline, rule).filter(is_trending()).select(*WINDOW_KEY)
    )


def compute_significance(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    alpha: float = 0.001,
) -> DataFrame:
    """Compute the upper-tail Poisson p-value of each trending cell's count under the baseline rate."""
    trending = score_windows(events, baseline, rule).filter(is_trending())
    expected_count = (col("baseline_per_hour") / rule.windows_per_hour).alias(
        "expected_count"
    )
    p_value = upper_tail(col("comment_count"), col("expected_count"))
    return (
        trending.select(*WINDOW_KEY, "comment_count", expected_count)
        .withColumn("p_value", greatest(p_value, lit(MIN_P_VALUE)))
        .withColumn("significant", col("p_value") < alpha)
    )


def compute_author_concentration(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Return each trending cell's most active named author and whether it still trends without them."""
    author_counts = (
        assign_windows(events, rule.window_seconds)
        .groupBy(*WINDOW_KEY, named_author(col("author")).alias("author"))
        .agg(F.count("*").alias("comments"))
    )
    named_comments = when(col("author").isNotNull(), col("comments"))
    cells = author_counts.groupBy(*WINDOW_KEY).agg(
        F.sum("comments").alias("comment_count"),
        F.count("author").alias("named_authors"),
        argmax("author", named_comments).alias("top_author"),
        zeroifnull(F.max(named_comments)).alias("top_author_comments"),
    )
    count_without_top = col("comment_count") - col("top_author_comments")
    trends_without_top = is_trending_count(
        count_without_top, col("baseline_per_hour"), rule
    )
    trending = score_counts(cells, baseline, rule).filter(is_trending())
    return trending.select(
        *cells.columns, trends_without_top.alias("trends_without_top")
    )


def get_top_comments(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    count: int = 3,
) -> DataFrame:
    """Return the top ``count`` comments by score for each trending cell, deduplicating redeliveries.

    Only scores are ranked, and each task keeps a local top N per cell, so a hot key is never fully
    sorted in a single task. Authors and bodies are then joined back on ``seq_no``.
    """
    scores = (
        assign_windows(events, rule.window_seconds)
        .select(*WINDOW_KEY, "seq_no", "score")
        .distinct()
    )
    top_scores = top_n_per_group(
        scores,
        WINDOW_KEY,
        [desc_nulls_last("score"), asc("seq_no")],
        count,
        "comment_rank",
    )
    top_trending = materialize(
        top_scores.join(trending_cells(events, baseline, rule), list(WINDOW_KEY))
    )
    comments = top_trending.join(
        events.select("seq_no", "author", "body"), "seq_no"
    ).distinct()
    return comments.select(
        *WINDOW_KEY, "comment_rank", "seq_no", "author", "score", "body"
    )


def count_terms(events: DataFrame, rule: TrendRule = DEFAULT_RULE) -> DataFrame:
    """Count the comments that contain each ``term``, per cell.

    Counts are pre-aggregated map-side, and shuffling by term distributes a hot cell across tasks.
    """
    terms = assign_windows(events, rule.window_seconds).select(
        *WINDOW_KEY, explode(distinct_terms(col("body"))).alias("term")
    )
    return terms.groupBy(*WINDOW_KEY, "term").agg(F.count("*").alias("uses"))


def find_distinctive_terms(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    count: int = 5,
    min_comments: int = 3,
) -> DataFrame:
    """Return the ``count`` most distinctive terms in each subreddit's trending windows.

    ``contrast`` is the number of comments containing the term in trending windows, divided by one plus
    the corresponding number in the subreddit's other windows.
    """
    trending = materialize(trending_cells(events, baseline, rule))
    terms = (
        count_terms(events, rule)
        .join(trending.withColumn("trends", lit(True)), list(WINDOW_KEY), "left")
        .groupBy("subreddit", "term")
        .agg(
            F.sum(when(col("trends"), col("uses"))).alias("trending_comments"),
            F.sum(when(col("trends"), 0).otherwise(col("uses"))).alias(
                "other_comments"
            ),
        )
        .filter(col("trending_comments") >= min_comments)
        .withColumn("contrast", col("trending_comments") / (col("other_comments") + 1))
    )
    sort_order = [desc("contrast"), asc("term")]
    return top_n_per_group(
        terms, ("subreddit",), sort_order, count, "term_rank"
    ).select(
        "subreddit",
        "term_rank",
        "term",
        "trending_comments",
        "other_comments",
        "contrast",
    )
