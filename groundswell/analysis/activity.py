"""Comment volume and distinct author metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    zeroifnull,
)

from groundswell.functions.clock import floor_to, utc_date
from groundswell.functions.text import named_author
from groundswell.operators.counters import assign_windows
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DAY, HOUR, WINDOW_SECONDS

SITE_WIDE_KEY = ""
ALL_TIME_KEY = "all"

# A sketch retains 2^13 hashes: counts are exact up to that many authors, with a 1.1% error above it.
SKETCH_SIZE_LOG2 = 13


def rollup_activity(
    events: DataFrame, periods: Sequence[int] = (WINDOW_SECONDS, HOUR, DAY)
) -> DataFrame:
    """Aggregate comments, scores and exact distinct authors per period, by subreddit and site-wide.

    Site-wide rows have an empty ``subreddit``. The author stays in the shuffle key until authors are
    deduplicated, so even the site-wide daily aggregate is distributed across all tasks.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("comment_count", "score_sum")]
    group_cols = ["period_seconds", "period_start", "subreddit"]
    return (
        assign_windows(events, math.gcd(*periods))
        .groupBy(*WINDOW_KEY, named_author(col("author")).alias("author"))
        .agg(
            count("*").alias("comment_count"),
            F.sum(zeroifnull("score")).alias("score_sum"),
        )
        .withColumn("period_seconds", explode(lit(list(periods)).cast("array<bigint>")))
        .withColumn(
            "period_start", floor_to(col("window_start"), col("period_seconds"))
        )
        .withColumn("subreddit", explode(array("subreddit", lit(SITE_WIDE_KEY))))
        .groupBy(*group_cols, "author")
        .agg(*sum_exprs)
        .groupBy(*group_cols)
        .agg(*sum_exprs, count("author").alias("named_authors"))
    )


def estimate_distinct_authors(comments: DataFrame) -> DataFrame:
    """Estimate each subreddit's distinct named authors per UTC day of ``read_at`` and overall.

    Daily sketches are merged for the total, so the export is scanned only once. A merged theta sketch
    depends only on the set of authors and is unaffected by row order or duplicates.
    """
    day = utc_date(unix_seconds("read_at")).alias("day")
    merged_sketch = theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    return (
        comments.filter(
            (col("subreddit") != "") & named_author(col("author")).isNotNull()
        )
        .groupBy("subreddit", day)
        .agg(theta_sketch_agg("author", SKETCH_SIZE_LOG2).alias("sketch"))
        .withColumn(
            "period", explode(array(col("day").cast("string"), lit(ALL_TIME_KEY)))
        )
        .groupBy("subreddit", "period")
        .agg(theta_sketch_estimate(merged_sketch).alias("authors"))
    )
