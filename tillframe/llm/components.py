"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.llm.skew import salted_join
from tillframe.runtime import checkpoint, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node in its connected component.

    Expects a materialised edge list with columns ``node`` and ``other``. No step increases the edge count,
    and even a path graph converges in a number of steps that is polylogarithmic in its length.
    Neighbours are only ever aggregated, so high-degree nodes do not become a bottleneck.
    """
    edges = edges.where(F.col("node") != F.col("other"))
    while True:
        symmetric_edges = edges.select("node", "other").union(
            edges.select("other", "node")
        )
        neighbour_stats = symmetric_edges.groupBy("node").agg(
            F.least(F.min("other"), "node").alias("root"),
            F.max("other").alias("top"),
            F.count("*").alias("degree"),
        )
        is_in_star = (F.col("root") == F.col("node")) | (F.col("root") == F.col("top"))
        nodes, metrics = checkpoint_with_metrics(
            neighbour_stats, unsettled=F.count_if(~is_in_star)
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "root")
        large_star = salted_join(
            symmetric_edges.where("other > node"),
            nodes,
            "node",
            "degree",
            F.col("other"),
        )
        edges = _small_star(
            checkpoint(
                large_star.select(
                    F.col("other").alias("node"), F.col("root").alias("other")
                )
            )
        )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    roots = checkpoint(
        descending_edges.groupBy("node").agg(
            F.min("other").alias("root"), F.count("*").alias("degree")
        )
    )
    relinked_edges = salted_join(
        descending_edges, roots, "node", "degree", F.col("other")
    ).select("other", "root")
    edges = relinked_edges.union(roots.select("node", "root")).toDF("node", "other")
    return checkpoint(edges.where("node != other").distinct())
