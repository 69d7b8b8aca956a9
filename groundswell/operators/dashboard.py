"""Build the dashboard's panel tables from serving-layer or snapshot scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, posexplode

from groundswell.operators.ordering import top_n
from groundswell.operators.scoring import is_trending, rank_trends, trend_sort_order
from groundswell.settings import NORMAL, TOP_RATIO_LIMIT, TRENDING

# Legend labels of the comparison chart.
SERIES_LABELS = {"current_per_hour": "Current/hr", "baseline_per_hour": "Baseline/hr"}


def flatten_snapshot(snapshot: DataFrame) -> DataFrame:
    """Explode a snapshot into one row per result, with its position as ``ratio_rank`` and the summary fields."""
    summary_cols = [name for name in snapshot.columns if name != "results"]
    results = snapshot.select(
        *summary_cols, posexplode("results").alias("place", "result")
    )
    rank = (col("place") + 1).cast("long").alias("ratio_rank")
    return results.select("result.*", rank, *summary_cols)


def trending_panel(scores: DataFrame) -> DataFrame:
    """Return all trending subreddits, ranked."""
    columns = ("subreddit", "current_per_hour", "baseline_per_hour", "ratio", "status")
    return rank_trends(scores.filter(is_trending()).select(*columns))


def ratio_panel(scores: DataFrame, limit: int = TOP_RATIO_LIMIT) -> DataFrame:
    """Return the top subreddits by ratio, regardless of status."""
    top_scores = top_n(scores, trend_sort_order(), limit, "ratio_rank")
    return top_scores.select("subreddit", "ratio", "status", "ratio_rank")


def comparison_panel(scores: DataFrame, limit: int = TOP_RATIO_LIMIT) -> DataFrame:
    """Unpivot the current and baseline rates of the top subreddits by ratio into two series."""
    top_scores = top_n(scores, trend_sort_order(), limit, "ratio_rank")
    series = [col(name).alias(label) for name, label in SERIES_LABELS.items()]
    long_form = top_scores.unpivot(
        ["subreddit", "ratio_rank"], series, "series", "per_hour"
    )
    return long_form.select("subreddit", "series", "per_hour", "ratio_rank")


def status_panel(scores: DataFrame) -> DataFrame:
    """Return the count and share of scored subreddits per status, ranked by descending count."""
    status_counts = scores.groupBy("status").agg(count("*").alias("subreddits"))
    order = [desc("subreddits"), asc("status")]
    ranked = top_n(status_counts, order, len((NORMAL, TRENDING)), "status_rank")
    share = col("subreddits") / F.sum("subreddits").over(Window.partitionBy())
    return ranked.select("status", "subreddits", share.alias("share"), "status_rank")
