"""Discover topics by clustering surges on their keywords.

The number of subjects grows with the data, so a model with a fixed topic count would merge unrelated
ones. Instead, surges with keywords are linked when their overrepresented terms are similar, and the terms
of each connected component are pooled into a topic. Every surge, including those too small to have keywords,
is then assigned the topic that best explains its overrepresented terms. No step requires the vocabulary
to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    try_add,
)

from groundswell.analysis.evidence import count_terms
from groundswell.analysis.retrospect import with_episode_start
from groundswell.operators.components import connected_components
from groundswell.operators.counters import window_counts
from groundswell.operators.ordering import top_n_per_group, with_rank
from groundswell.operators.scoring import is_trending, score_counts
from groundswell.schemas import WINDOW_KEY
from groundswell.settings import DEFAULT_RULE, TrendRule
from groundswell.sources.workspace import materialize

# Minimum comment count and surprise (log-likelihood ratio) for a term to qualify as a keyword.
MIN_MARKER_USES = 3
MIN_MARKER_SURPRISE = 8.0

# Minimum cosine similarity between the surprise vectors of two surges with keywords to link them.
MIN_SIMILARITY = 0.3

# A term counts toward topics holding at least this share of its surprise, which caps it at ten topics.
MIN_TOPIC_SHARE = 0.1

# Subreddit term frequencies are smoothed with a site-wide prior weighted as this many comments.
SITE_WEIGHT_COMMENTS = 50

_SURGE_KEYS = ["subreddit", "episode_start"]


def describe_surges(
    events: DataFrame,
    baseline: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    terms_shown: int = 5,
) -> DataFrame:
    """Return one row per surge (a run of trending windows) with its top terms and topic.

    ``surge_terms`` lists the surge's most overrepresented terms. Surges on the same subject share a topic,
    even across subreddits. ``topic_surges`` is the topic's surge count and ``topic_terms`` lists its top
    terms. Topics are numbered by descending strength. The topic columns are null for a surge that matches
    no topic, such as one caused by random noise.
    """
    counts = materialize(window_counts(events, rule.window_seconds))
    trending = score_counts(counts, baseline, rule).filter(is_trending())
    surge_windows = materialize(with_episode_start(trending, rule.window_seconds))
    surges = surge_windows.groupBy(*_SURGE_KEYS).agg(
        try_add(F.max("window_start"), lit(rule.window_seconds)).alias("episode_end"),
        F.sum("comment_count").alias("comments"),
    )
    term_counts = _count_term_uses(count_terms(events, rule), surge_windows)
    term_scores = materialize(_score_surge_terms(term_counts, surges, counts))

    key_terms = _top_terms(term_scores, _SURGE_KEYS, terms_shown).withColumnRenamed(
        "terms", "surge_terms"
    )
    vocabularies = _topic_vocabularies(term_scores, _cluster_surges(term_scores))
    topics = _label_topics(
        _assign_topics(term_scores, vocabularies), vocabularies, terms_shown
    )
    return surges.join(key_terms, _SURGE_KEYS, "left").join(topics, _SURGE_KEYS, "left")


def _count_term_uses(term_counts: DataFrame, surge_windows: DataFrame) -> DataFrame:
    """Count comments per term and surge. A subreddit's non-surge comments share a null ``episode_start``."""
    with_episodes = term_counts.join(
        surge_windows.select(*WINDOW_KEY, "episode_start"), list(WINDOW_KEY), "left"
    )
    return materialize(
        with_episodes.groupBy(*_SURGE_KEYS, "term").agg(F.sum("uses").alias("uses"))
    )


def _score_surge_terms(
    term_counts: DataFrame, surges: DataFrame, comment_counts: DataFrame
) -> DataFrame:
    """Score the terms overrepresented in a surge relative to both the site and the rest of its subreddit.

    ``surprise`` is the log-likelihood ratio of the Poisson count.
    """
    subreddit_totals = comment_counts.groupBy("subreddit").agg(
        F.sum("comment_count").alias("own_comments")
    )
    site_total = comment_counts.agg(F.sum("comment_count")).first()[0] or 1
    site_shares = materialize(
        term_counts.groupBy("term").agg(
            (F.sum("uses") / site_total).alias("site_share")
        )
    )

    count = col("uses")
    site_share = col("site_share")
    subreddit_share = (col("own_uses") - count + SITE_WEIGHT_COMMENTS * site_share) / (
        col("own_comments") - col("comments") + SITE_WEIGHT_COMMENTS
    )
    expected = col("comments") * greatest(subreddit_share, site_share)
    return (
        term_counts.withColumn(
            "own_uses", F.sum(count).over(Window.partitionBy("subreddit", "term"))
        )
        .join(surges.join(subreddit_totals, "subreddit"), _SURGE_KEYS)
        .join(site_shares, "term")
        .filter(count > expected)
        .select(
            *_SURGE_KEYS,
            "term",
            count,
            (count * log(count / expected) - count + expected).alias("surprise"),
        )
    )


def _is_topic_keyword() -> Column:
    return (col("uses") >= MIN_MARKER_USES) & (col("surprise") >= MIN_MARKER_SURPRISE)


def _cluster_surges(term_scores: DataFrame) -> DataFrame:
    """Assign a ``topic`` to each surge that has at least one keyword.

    To avoid an all-pairs comparison, each of a surge's terms pairs it only with the surge where that term
    scores highest as a keyword. Candidate pairs are then compared on all their overrepresented terms.
    """
    surge_stats = term_scores.groupBy(*_SURGE_KEYS).agg(
        sqrt(F.sum(col("surprise") ** 2)).alias("norm"),
        F.count("*").alias("size"),
        bool_or(_is_topic_keyword()).alias("is_marked"),
    )
    surges = materialize(
        surge_stats.filter("is_marked").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    surge = struct("size", "node").alias("surge")
    weight = (col("surprise") / col("norm")).alias("weight")
    vectors = materialize(
        term_scores.join(surges, _SURGE_KEYS).select(
            surge, "term", weight, "uses", "surprise", *_SURGE_KEYS
        )
    )

    top_surge = max_by("surge", struct("surprise", *_SURGE_KEYS)).alias("hub")
    hubs = vectors.filter(_is_topic_keyword()).groupBy("term").agg(top_surge)
    # Put the surge with fewer terms on the left, since the join expands each pair by the left side's terms.
    pair_cols = least("surge", "hub")["node"].alias("left"), greatest("surge", "hub")[
        "node"
    ].alias("right")
    candidate_pairs = (
        vectors.join(hubs, "term")
        .filter(col("surge") != col("hub"))
        .select(*pair_cols)
        .distinct()
    )
    term_weights = vectors.select("surge.node", "term", "weight")
    left, right = (
        term_weights.toDF(side, "term", f"{side}_weight")
        for side in candidate_pairs.columns
    )
    shared_terms = (
        candidate_pairs.join(left, "left")
        .join(right, ["right", "term"])
        .groupBy("left", "right")
    )
    similarities = shared_terms.agg(
        F.sum(col("left_weight") * col("right_weight")).alias("cosine")
    )

    clustered = surges.join(
        connected_components(similarities.filter(col("cosine") >= MIN_SIMILARITY)),
        "node",
        "left",
    )
    return clustered.select(*_SURGE_KEYS, coalesce("component", "node").alias("topic"))


def _topic_vocabularies(term_scores: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's pooled keywords, with the cluster's ``share`` of each keyword's total surprise."""
    topic_terms = term_scores.join(clusters, _SURGE_KEYS).groupBy("topic", "term")
    keywords = topic_terms.agg(
        F.sum("uses").alias("uses"), F.sum("surprise").alias("surprise")
    ).filter(_is_topic_keyword())
    share = col("surprise") / F.sum("surprise").over(Window.partitionBy("term"))
    return materialize(keywords.withColumn("share", share))


def _assign_topics(term_scores: DataFrame, vocabularies: DataFrame) -> DataFrame:
    distinctive_terms = vocabularies.filter(col("share") >= MIN_TOPIC_SHARE).select(
        "term", "topic", "share"
    )
    topic_scores = (
        term_scores.join(distinctive_terms, "term")
        .groupBy(*_SURGE_KEYS, "topic")
        .agg(
            F.sum("surprise").alias("explained"),
            F.sum(col("surprise") * col("share")).alias("fit"),
        )
    )
    candidates = topic_scores.filter(col("explained") >= MIN_MARKER_SURPRISE).groupBy(
        *_SURGE_KEYS
    )
    return materialize(candidates.agg(max_by("topic", "fit").alias("topic")))


def _label_topics(
    assignments: DataFrame, vocabularies: DataFrame, terms_shown: int
) -> DataFrame:
    labels = _top_terms(
        vocabularies, ["topic"], terms_shown, F.sum("surprise").alias("strength")
    )
    ranked_topics = with_rank(labels, [desc("strength"), asc("terms")], "topic_id")
    topic_sizes = assignments.groupBy("topic").agg(F.count("*").alias("topic_surges"))
    return assignments.join(ranked_topics.join(topic_sizes, "topic"), "topic").select(
        *_SURGE_KEYS, "topic_id", col("terms").alias("topic_terms"), "topic_surges"
    )


def _top_terms(
    term_scores: DataFrame, group_cols: list[str], count: int, *extra_aggs: Column
) -> DataFrame:
    """Return each group's top ``count`` terms by surprise as one string, plus ``extra_aggs`` over those terms."""
    top_terms = top_n_per_group(
        term_scores, group_cols, [desc("surprise"), asc("term")], count, "place"
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy(*group_cols).agg(
        array_join(sorted_terms, " ").alias("terms"), *extra_aggs
    )
