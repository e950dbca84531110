"""Exact and approximate silhouette scores (Rousseeuw 1987) using Euclidean distance.

MLlib's ``ClusteringEvaluator`` uses squared distances, a different metric that tends to give higher scores.

Both variants aggregate customers into weighted points and split each cluster's points into blocks of bounded size.
Each block is shuffled as one packed row. A task holds one block (the *host*) in memory and streams half of the
others (the *visitors*), so each pair is compared once, producing distance sums for both blocks. The exact variant
has one weighted point per distinct point. Each needs distances only to its own cluster and the nearest other
cluster (``rival``), so irrelevant block pairs are pruned. The computation is still inherently quadratic in the
number of points. The approximate variant has one weighted point per grid cell, so after two passes over the data
its cost is independent of the number of customers.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillframe.operators import geometry
from tillframe.runtime import checkpoint_with_metrics, register_pickle_by_value
from tillframe.schemas import FEATURES

register_pickle_by_value(geometry.__name__)
register_pickle_by_value(__name__)

BLOCK_SIZE = 50_000
_MIN_BLOCK_SIZE = 2_000
_BLOCKS_PER_CORE = 4
_WEIGHTED_POINT_FIELDS = ("weight", *FEATURES, "variance")

# Grid cell width near the cluster mean, in cluster radii. Cells get wider further from the mean.
_CELL_WIDTH = 0.25
_CELLS_PER_DIRECTION = 16
# The nearest-cluster search uses a grid coarser by this factor, with at most 512 cells per cluster.
_NEIGHBOUR_GRID_COARSENESS = 4


def compute_exact_silhouette(
    clustered_df: DataFrame, by: Sequence[str] = (), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``customers`` count, mean ``silhouette`` and ``overall_silhouette`` for each ``cluster``.

    Each ``by`` group is a separate clustering. Both scores are null for a group with a single cluster.
    """
    points_df = clustered_df.groupBy(*by, "cluster", *FEATURES).agg(
        F.expr("count(*) AS weight")
    )
    return _compute_silhouette(
        points_df.withColumns(
            {"variance": F.lit(0.0), "rival": _nearest_other_cluster(clustered_df, by)}
        ),
        by,
        block_size,
    )


def approx_silhouette(clustered_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``compute_exact_silhouette`` deterministically, without sampling.

    Each cluster gets a grid fitted to its own extent. The distances between the members of two cells
    are replaced by their root mean square, derived from the cells' means and variances.
    """
    return _compute_silhouette(
        _aggregate_grid_cells(clustered_df, by).withColumn(
            "rival", F.lit(None).cast("long")
        ),
        by,
        BLOCK_SIZE,
    )


def _aggregate_grid_cells(
    clustered_df: DataFrame, by: Sequence[str], coarseness: int = 1
) -> DataFrame:
    """Return the point count (``weight``), mean and ``variance`` of each cluster's non-empty grid cells."""
    cell_width = _CELL_WIDTH * coarseness
    cells_per_direction = _CELLS_PER_DIRECTION // coarseness
    variance = " + ".join(f"var_pop({name})" for name in FEATURES)
    cluster_stats_df = clustered_df.groupBy(*by, "cluster").agg(
        F.expr(f"sqrt({variance}) AS radius"),
        *[F.expr(f"avg({name}) AS mean_{name}") for name in FEATURES],
    )
    bin_exprs = [
        f"floor(asinh(try_divide({name} - mean_{name}, radius)) / {cell_width})"
        for name in FEATURES
    ]
    cell_coords = ", ".join(
        f"greatest(least({expr}, {cells_per_direction - 1}), -{cells_per_direction})"
        for expr in bin_exprs
    )
    # The broadcast side has one row per cluster.
    return (
        clustered_df.join(F.broadcast(cluster_stats_df), [*by, "cluster"])
        .groupBy(*by, "cluster", F.expr(f"array({cell_coords}) AS cell"))
        .agg(
            F.expr("count(*) AS weight"),
            F.expr(f"{variance} AS variance"),
            *[F.avg(name).alias(name) for name in FEATURES],
        )
        .drop("cell")
    )


def _nearest_other_cluster(clustered_df: DataFrame, by: Sequence[str]) -> Column:
    """Return each point's nearest other cluster by mean distance, or null if none is provably nearest."""
    group_key = F.to_json(_group_join_key(by)).alias("clustering")
    # Wrap the cluster ID in an array so that a null cluster survives the join and also gets a grid.
    labelled_df = clustered_df.select(
        group_key, F.array("cluster").alias("cluster"), *FEATURES
    )
    cells_df = _aggregate_grid_cells(
        labelled_df, ["clustering"], _NEIGHBOUR_GRID_COARSENESS
    )
    grids = defaultdict(dict)
    for key, (cluster,), cell in cells_df.select(
        "clustering", "cluster", F.array(*_WEIGHTED_POINT_FIELDS)
    ).collect():
        grids[key].setdefault(cluster, []).append(cell)

    @F.pandas_udf("long")
    def find_nearest_cluster(points: pd.DataFrame) -> pd.Series:
        nearest_clusters = pd.Series(index=points.index, dtype="Int64")
        for (key, cluster), members in points.groupby(["clustering", "cluster"]):
            other_grids = {
                other: np.array(grid, float).T
                for other, grid in grids[key].items()
                if other != cluster
            }
            for other, is_nearest in geometry.get_provably_nearest_masks(
                members[list(FEATURES)].to_numpy().T, other_grids
            ).items():
                nearest_clusters.loc[members.index[is_nearest]] = other
        return nearest_clusters

    return find_nearest_cluster(F.struct(group_key, "cluster", *FEATURES))


def _group_join_key(by: Sequence[str]) -> Column:
    """Build a null-safe join key from the ``by`` columns, valid even if ``by`` is empty."""
    return F.struct(F.lit(0), *by)


def _compute_silhouette(
    points_df: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    cluster_totals_df = (
        _compute_block_sums(points_df, by, block_size)
        .groupBy(*by, "cluster")
        .agg(F.expr("sum(customers) AS customers"), F.expr("sum(summed) AS summed"))
    )
    # The window input has only one row per cluster.
    group_window = Window.partitionBy(*by)
    overall_score = F.sum("summed").over(group_window) / F.sum("customers").over(
        group_window
    )
    return cluster_totals_df.select(
        *by,
        "cluster",
        "customers",
        F.expr("summed / customers AS silhouette"),
        overall_score.alias("overall_silhouette"),
    )


def _compute_block_sums(
    points_df: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Return each block's ``cluster``, ``customers`` count and sum of silhouette scores (``summed``)."""
    checkpointed_df, metrics = checkpoint_with_metrics(points_df, count=F.count("*"))
    # Use the fewest blocks that keep every core busy, because each block is replicated to half of the others.
    target_blocks = (
        _BLOCKS_PER_CORE * points_df.sparkSession.sparkContext.defaultParallelism
    )
    points_per_block = min(
        block_size, max(_MIN_BLOCK_SIZE, math.ceil(metrics["count"] / target_blocks))
    )
    num_partitions = max(1, math.ceil(metrics["count"] / points_per_block))
    layout_df = _plan_block_layout(checkpointed_df, by, points_per_block)
    pairs_df = _replicate_blocks(
        _pack_blocks(checkpointed_df, by, layout_df), by, layout_df
    )
    sums_schema = (
        "host long, step long, cluster long, size double, packed array<double>"
    )
    sums_df = _apply_per_block(pairs_df, by, num_partitions, _meet, sums_schema)
    scored_df = _apply_per_block(
        sums_df,
        by,
        num_partitions,
        _score,
        "cluster long, customers long, summed double",
    )
    return scored_df.withColumn(
        "cluster", F.col("cluster").cast(checkpointed_df.schema["cluster"].dataType)
    )


def _plan_block_layout(points_df: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Allocate each (cluster, rival) pair ``pieces`` blocks of about ``size`` points, starting at ``first_block``."""
    group_window = Window.partitionBy(*by)
    return (
        points_df.groupBy(*by, "cluster", "rival")
        .agg(
            F.expr(f"ceil(count(*) / {size}) AS pieces"),
            F.expr(f"2 * count(*) < {size} AS is_light"),
        )
        .withColumn(
            "first_block",
            F.sum("pieces").over(group_window.orderBy("cluster", "rival"))
            - F.col("pieces"),
        )
        .withColumn("blocks", F.sum("pieces").over(group_window))
    )


def _pack_blocks(
    points_df: DataFrame, by: Sequence[str], layout_df: DataFrame
) -> DataFrame:
    """Pack points with the same cluster and rival into one row per ``block``, numbered within each ``by`` group."""
    join_key = F.struct(*by, "cluster", "rival").alias("owner")
    block_id = F.col("first_block") + F.pmod(F.xxhash64(*FEATURES), "pieces")
    # Distance sums are matched to points by position, so the order must be deterministic if a block is recomputed.
    return (
        points_df.select("*", join_key)
        .join(
            F.broadcast(
                layout_df.select(
                    join_key, "pieces", "is_light", "first_block", "blocks"
                )
            ),
            "owner",
        )
        .groupBy(*by, "cluster", "rival", "is_light", "blocks", block_id.alias("block"))
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.array(*_WEIGHTED_POINT_FIELDS)))
            ).alias("packed")
        )
    )


def _replicate_blocks(
    blocks_df: DataFrame, by: Sequence[str], layout_df: DataFrame
) -> DataFrame:
    """Replicate each block to every paired ``host``, including itself, and flag which side needs the sums.

    A block with a null ``rival`` needs distances to every cluster.
    """
    hosts_df = layout_df.select(
        _group_join_key(by).alias("clustering"),
        "blocks",
        F.expr("cluster AS host_cluster"),
        F.expr("rival AS host_rival"),
        F.expr("is_light AS host_is_light"),
        F.expr("sequence(first_block, first_block + pieces - 1) AS hosts"),
    )
    needs_sums_cols = {
        "host_needs": F.expr(
            "cluster <=> host_cluster OR host_rival IS NULL OR host_rival <=> cluster"
        ),
        "visitor_needs": F.expr(
            "cluster <=> host_cluster OR rival IS NULL OR rival <=> host_cluster"
        ),
    }
    # Treat block IDs as a ring and send each block to the next half. Of two opposite blocks, send the lower ID.
    # When a small (``is_light``) block is paired with a full one, always send the small one to reduce the shuffle.
    is_host_ahead = "2 * step < blocks OR 2 * step = blocks AND block < host"
    return (
        blocks_df.withColumn("clustering", _group_join_key(by))
        .join(F.broadcast(hosts_df), ["clustering", "blocks"])
        .withColumns(needs_sums_cols)
        .where("host_needs OR visitor_needs")
        .withColumn("host", F.explode("hosts"))
        .withColumn("step", F.expr("pmod(host - block, blocks)"))
        .where(f"if(is_light = host_is_light, {is_host_ahead}, is_light)")
        .select(*by, "host", "step", "block", "cluster", *needs_sums_cols, "packed")
    )


def _apply_per_block(
    df: DataFrame,
    by: Sequence[str],
    num_partitions: int,
    func: Callable[..., Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Call ``func`` once per host with the host's own row (``step`` 0) and an iterator over its other rows."""
    schema = StructType([*df.select(*by).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            metadata | {"packed": packed.values.to_numpy()}
            for batch in batches
            for metadata, packed in zip(
                batch.drop_columns("packed").to_pylist(), batch["packed"]
            )
        )
        for _, group in itertools.groupby(
            rows, lambda row: [row[name] for name in (*by, "host")]
        ):
            host = next(group)
            # Skip empty blocks, which have visitor rows but no row of their own.
            if host["step"] == 0:
                yield from (
                    pa.RecordBatch.from_pylist([host | row], arrow_schema)
                    for row in func(host, group)
                )

    # Blocks are small but CPU-intensive, so partition them round-robin instead of hashing or coalescing.
    partition_id = F.pmod(
        F.hash(F.lit(0), *by) + F.col("host"), F.lit(num_partitions)
    ).cast("int")
    return (
        df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*by, "host", "step")
        .mapInArrow(process_partition, schema)
    )


def _meet(host: dict, visitors: Iterator[dict]) -> Iterator[dict]:
    """Yield the host's weights, then host and visitor distance sums to ``size`` members of a ``cluster``."""
    host_points = _unpack_block(host)
    yield {"size": host_points[0].sum(), "packed": host_points[0]}
    sums = defaultdict(float)
    sizes = defaultdict(float)
    for visitor in itertools.chain([host], visitors):
        visitor_points = _unpack_block(visitor)
        host_sums, visitor_sums = geometry.distance_sums(
            host_points[1:], visitor_points[1:], host_points[0], visitor_points[0]
        )
        if visitor["host_needs"]:
            sums[visitor["cluster"]] += host_sums
            sizes[visitor["cluster"]] += visitor_points[0].sum()
        if visitor["visitor_needs"] and visitor is not host:
            yield {
                "host": visitor["block"],
                "step": visitor["step"] + 1,
                "size": host_points[0].sum(),
                "packed": visitor_sums,
            }
    for cluster, size in sizes.items():
        yield {"step": 1, "cluster": cluster, "size": size, "packed": sums[cluster]}


def _unpack_block(block: dict) -> np.ndarray:
    return np.ascontiguousarray(
        block["packed"].reshape(-1, len(_WEIGHTED_POINT_FIELDS)).T
    )


def _score(host: dict, parts: Iterator[dict]) -> Iterator[dict]:
    """Combine one block's partial sums from ``_meet`` and sum its silhouette scores."""
    sums = defaultdict(float)
    sizes = defaultdict(float)
    for part in parts:
        sums[part["cluster"]] += part["packed"]
        sizes[part["cluster"]] += part["size"]
    score_sum = (
        host["packed"] @ geometry.compute_silhouettes(sums, sizes, host["cluster"])
        if len(sums) > 1
        else None
    )
    yield {"customers": int(host["size"]), "summed": score_sum}
