"""K-means clustering of subreddits by their hour-of-day activity profiles."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    from_json,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from groundswell.analysis.hourly import (
    HOURS_PER_DAY,
    sum_by_hour_of_day,
    compute_hourly_counts,
)
from groundswell.sources.workspace import materialize

# Clustering has converged when every centre is within this distance of its cluster's mean.
TOLERANCE = 0.001

Profile = list[float]


def cluster_rhythms(
    comments: DataFrame,
    num_clusters: int = 4,
    min_comments: int = HOURS_PER_DAY,
    seed: int = 1,
) -> DataFrame:
    """Assign each subreddit with at least ``min_comments`` a ``cluster_id`` and a ``distance`` to the cluster mean.

    A subreddit's profile is the fraction of its comments in each hour of the day. Clusters are never
    empty, and there are fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    profiles = materialize(
        compute_hourly_counts(comments)
        .groupBy("subreddit")
        .agg(
            F.sum("comment_count").alias("comments"),
            sum_by_hour_of_day(col("comment_count")).alias("profile"),
        )
        .filter(col("comments") >= min_comments)
        .withColumn(
            "profile", transform("profile", lambda count: count / col("comments"))
        )
    )
    centres = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    effective_k = min(len(centres), num_clusters)
    if len(centres) > num_clusters > 1:
        vectors = profiles.select(array_to_vector(col("profile")).alias("features"))
        model = KMeans(k=num_clusters, tol=TOLERANCE / 2, maxIter=100, seed=seed).fit(
            vectors
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]

    centres, means = _run_lloyd_iterations(profiles, centres[:effective_k], effective_k)
    return (
        profiles.withColumn("cluster_id", _nearest_centre(centres))
        .withColumn("distance", get(_distances_to_centres(means), "cluster_id"))
        .drop("profile")
    )


def _run_lloyd_iterations(
    profiles: DataFrame, centres: list[Profile], k: int
) -> tuple[list[Profile], list[Profile]]:
    """Run Lloyd's algorithm until ``k`` clusters converge, and return their centres and exact means.

    This takes a single pass after a converged fit. It is needed because a fit can stop early or leave
    a cluster empty. An empty cluster is reinitialized at the profile farthest from its nearest centre.
    """
    mean = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY))).alias(
        "mean"
    )
    outlier = F.max(struct(col("distance"), "profile")).alias("outlier")
    while True:
        assignments = profiles.withColumns(
            {
                "cluster_id": _nearest_centre(centres),
                "distance": array_min(_distances_to_centres(centres)),
            }
        )
        cluster_stats = sorted(
            assignments.groupBy("cluster_id").agg(mean, outlier).collect()
        )
        means = [cluster.mean for cluster in cluster_stats]
        if len(means) < k:
            means.append(max(cluster.outlier for cluster in cluster_stats).profile)
        elif all(math.dist(*pair) <= TOLERANCE for pair in zip(centres, means)):
            return centres, means
        centres = means


def _nearest_centre(centres: list[Profile]) -> Column:
    distances = _distances_to_centres(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _distances_to_centres(centres: list[Profile]) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) ** 2)
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(json.dumps(centres)), "ARRAY<ARRAY<DOUBLE>>"), euclidean_distance
    )
