"""Cluster validity metrics and selection of the number of tiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.scores import TIER_NAMES
from tillframe.operators import kmeans
from tillframe.operators.ranking import unpartitioned_window
from tillframe.operators.silhouette import approx_silhouette
from tillframe.runtime import checkpoint
from tillframe.schemas import FEATURES

VALIDITY_INDICES = ("inertia", "silhouette", "davies_bouldin", "calinski_harabasz")


def cluster_quality(clustered_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute inertia and the Davies-Bouldin (1979) and Calinski-Harabasz (1974) indices.

    Each ``by`` group is a separate clustering and produces one row, which also includes the ``customers``
    and ``clusters`` counts and the smallest cluster's share. The indices require at least two clusters and
    fewer clusters than customers. The input is aggregated to one row per cluster in two passes.
    """
    # Skip averaging equal values, so that rounding error can't give identical points a non-zero inertia.
    means = ", ".join(
        f"if(min({name}) = max({name}), min({name}), avg({name}))" for name in FEATURES
    )
    centres_df = clustered_df.groupBy(*by, "cluster").agg(
        F.expr(f"array({means}) AS mean")
    )
    point = f"array({', '.join(FEATURES)})"
    # The broadcast side and the ``parts`` list below both have only one entry per cluster.
    cluster_stats_df = (
        clustered_df.join(F.broadcast(centres_df), [*by, "cluster"])
        .withColumn("squared", F.expr(_squared_distance(point, "mean")))
        .groupBy(*by, "cluster")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"array({means}) AS mean"),
            F.expr("sum(squared) AS inertia"),
            F.expr("avg(sqrt(squared)) AS spread"),
        )
    )
    overall_mean = ", ".join(
        f"sum(size * mean[{i}]) / sum(size)" for i in range(len(FEATURES))
    )
    group_stats_df = cluster_stats_df.groupBy(*by).agg(
        F.expr("coalesce(sum(size), 0) AS customers"),
        F.expr("CAST(count(*) AS int) AS clusters"),
        F.expr("100 * min(size) / sum(size) AS smallest_tier_pct"),
        F.expr("coalesce(sum(inertia), 0) AS inertia"),
        F.expr(f"array({overall_mean}) AS overall"),
        F.expr("collect_list(struct(cluster, size, mean, spread)) AS parts"),
    )
    similarity = f"try_divide(a.spread + b.spread, sqrt({_squared_distance('a.mean', 'b.mean')}))"
    max_similarity = f"array_max(transform(filter(parts, b -> b.cluster <> a.cluster), b -> {similarity}))"
    davies_bouldin = (
        f"aggregate(parts, 0D, (so_far, a) -> so_far + {max_similarity}) / clusters"
    )
    between_ss = f"aggregate(parts, 0D, (so_far, a) -> so_far + a.size * ({_squared_distance('a.mean', 'overall')}))"
    calinski_harabasz = (
        f"try_divide({between_ss} * (customers - clusters), inertia * (clusters - 1))"
    )
    is_defined = "clusters >= 2 AND clusters < customers"
    return group_stats_df.withColumns(
        {
            "davies_bouldin": F.expr(
                f"CASE WHEN {is_defined} THEN {davies_bouldin} END"
            ),
            "calinski_harabasz": F.expr(
                f"CASE WHEN {is_defined} THEN {calinski_harabasz} END"
            ),
        }
    ).drop("overall", "parts")


def _squared_distance(left: str, right: str) -> str:
    return " + ".join(
        f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(len(FEATURES))
    )


def compare_cluster_counts(
    points_df: DataFrame, results_by_k: Mapping[int, kmeans.Fit]
) -> DataFrame:
    """Return quality metrics for each k-means result whose k is below the number of distinct points.

    ``best_silhouette`` flags the highest approximate silhouette, breaking ties by the smallest k.
    """
    distinct_count = kmeans.count_distinct_points(
        points_df, up_to=max(results_by_k) + 1
    )
    labels = [
        F.struct(
            F.lit(k).alias("k"),
            kmeans.nearest_centre(result.centres)["cluster"].alias("cluster"),
        )
        for k, result in results_by_k.items()
    ]
    labelled_df = checkpoint(
        points_df.select(*FEATURES, F.array(*labels).alias("labels"))
    )
    clustered_df = labelled_df.select(*FEATURES, F.inline("labels")).where(
        F.col("k") < distinct_count
    )
    overall_score = F.expr("max(overall_silhouette) AS silhouette")
    silhouettes_df = (
        approx_silhouette(clustered_df, ["k"]).groupBy("k").agg(overall_score)
    )
    is_best = (
        F.row_number().over(unpartitioned_window().orderBy(F.desc("silhouette"), "k"))
        == 1
    )
    metrics_df = cluster_quality(clustered_df, ["k"]).join(silhouettes_df, "k")
    return metrics_df.select(
        "k", *VALIDITY_INDICES, "smallest_tier_pct", is_best.alias("best_silhouette")
    )


def recommend_cluster_count(
    metrics_df: DataFrame,
    min_k: int = 3,
    max_k: int = len(TIER_NAMES),
    min_tier_pct: float = 5.0,
) -> DataFrame:
    """Score each row of ``compare_cluster_counts`` and mark exactly one as ``recommended``.

    ``elbow`` is how far the inertia lies below the straight line from the smallest to the largest k, both
    axes scaled to 0..1. ``validity`` averages the three indices, each scaled from its worst k to its best.
    The indices favour very few clusters, so the elbow makes up half of the ``score``.

    A k is ``usable`` if it gives enough tiers to treat customers differently, few enough for each to have
    a name, and none too small to act on; ``objection`` holds the rejection reason. The highest-scoring
    usable k is recommended, falling back to the highest-scoring k overall if none is usable.
    """

    def min_max_scale(value: Column) -> Column:
        low = F.min(value).over(unpartitioned_window())
        high = F.max(value).over(unpartitioned_window())
        return F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))

    indices = (
        F.col("silhouette"),
        -F.col("davies_bouldin"),
        F.col("calinski_harabasz"),
    )
    criteria_df = metrics_df.select(
        "k",
        *VALIDITY_INDICES,
        "smallest_tier_pct",
        (min_max_scale(-F.col("inertia")) - min_max_scale(F.col("k"))).alias("elbow"),
        (sum(map(min_max_scale, indices)) / len(indices)).alias("validity"),
    )
    rejection_reason = (
        F.when(F.col("k") < min_k, "too few tiers")
        .when(F.col("k") > max_k, "too many tiers")
        .when(F.col("smallest_tier_pct") < min_tier_pct, "a tier is too small")
    )
    scored_df = criteria_df.withColumns(
        {
            "score": (min_max_scale(F.col("elbow")) + F.col("validity")) / 2,
            "usable": rejection_reason.isNull(),
            "objection": rejection_reason,
        }
    )
    rank = F.row_number().over(
        unpartitioned_window().orderBy(F.desc("usable"), F.desc("score"), "k")
    )
    return scored_df.withColumn("recommended", rank == 1)
