"""Group trends that spread across windows and subreddits using connected components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    monotonically_increasing_id,
    struct,
    try_subtract,
    when,
)

from groundswell.analysis.evidence import trending_cells
from groundswell.functions.text import named_author
from groundswell.operators.components import connected_components
from groundswell.operators.counters import assign_windows
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, TrendRule
from groundswell.sources.workspace import materialize


def find_spread_groups(
    events: DataFrame, baseline: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Return each trending cell with the earliest cell and the size of its spread group.

    Cells in the same or adjacent windows are connected if they share a subreddit or a named author,
    and each connected component is a group. To avoid generating all pairs, an author's cells in a window
    are linked to one hub cell, which is linked to the same author's hub in the next window.
    """
    cells_with_ids = trending_cells(events, baseline, rule).withColumn(
        "node", monotonically_increasing_id()
    )
    cells = materialize(cells_with_ids)
    author_nodes = materialize(
        assign_windows(events, rule.window_seconds)
        .filter(named_author(col("author")).isNotNull())
        .select(*WINDOW_KEY, "author")
        .distinct()
        .join(cells, list(WINDOW_KEY))
        .select("author", "window_start", "node")
    )
    hubs = materialize(
        author_nodes.groupBy("author", "window_start").agg(F.min("node").alias("node"))
    )
    spokes = author_nodes.join(
        hubs.withColumnRenamed("node", "hub"), ["author", "window_start"]
    )
    edges = (
        spokes.select(col("hub").alias("left"), col("node").alias("right"))
        .union(_build_temporal_edges(hubs, "author", rule.window_seconds))
        .union(_build_temporal_edges(cells, "subreddit", rule.window_seconds))
    )

    labelled = cells.join(connected_components(edges), "node", "left")
    members = labelled.select(*WINDOW_KEY, coalesce("component", "node").alias("story"))
    origin = F.min(struct("window_start", "subreddit"))
    # Materialize so that the join can either broadcast the group stats or split a skewed group.
    group_stats = materialize(
        members.groupBy("story", "subreddit")
        .agg(F.min("window_start").alias("window_start"), count("*").alias("cells"))
        .groupBy("story")
        .agg(
            origin["subreddit"].alias("origin_subreddit"),
            origin["window_start"].alias("origin_window"),
            F.sum("cells").alias("group_cells"),
            count("*").alias("group_subreddits"),
        )
    )
    return members.join(group_stats, "story").drop("story")


def _build_temporal_edges(
    nodes: DataFrame, key_col: str, window_seconds: int
) -> DataFrame:
    """Link nodes that share ``key_col`` in adjacent windows. Assumes one node per key and window."""
    window_spec = Window.partitionBy(key_col).orderBy("window_start")
    gap_seconds = try_subtract("window_start", lag("window_start").over(window_spec))
    previous_node = when(gap_seconds == window_seconds, lag("node").over(window_spec))
    return nodes.select(
        previous_node.alias("left"), col("node").alias("right")
    ).dropna()
