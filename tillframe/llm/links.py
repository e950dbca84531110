"""Shared steps of the near-duplicate joins: collapsing exact duplicates, tiling regions and grouping linked rows.

Exact duplicates collapse into one *node*. A join assigns nodes to *regions*, and a region that is too large for
one task is split into *tiles*. A tile emits each node's link count and one edge of a spanning forest, so pairs
are never shuffled, however many there are.

The nodes clustered around one centre form a *core*. The triangle inequality determines the links within it, so
they are counted without being compared, and a core is compared only with the non-core nodes of a region.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.components import connected_components
from tillframe.llm.skew import salted_join
from tillframe.runtime import (
    Sized,
    checkpoint,
    checkpoint_with_metrics,
    create_literal_df,
    checkpoint_to_parquet,
    task_count,
)

# Sentinel fingerprint for rows that are never linked, not even to each other.
UNLINKABLE = b""

_NO_CORE = -1


def seniority(row_id: Column, *tie_breakers: Column | str) -> Column:
    """Build the sort key for the rows of a group: ascending id, nulls last."""
    return F.struct(
        row_id.isNull().alias("nameless"), row_id.alias("id"), *tie_breakers
    )


def build_nodes(rows: DataFrame, *shared_columns: str) -> DataFrame:
    """Collapse rows to one per ``fingerprint`` and checkpoint the result.

    Each has a ``node`` id, its row count (``copies``), its smallest sort key (``eldest``) and ``shared_columns``.
    """
    grouped = rows.groupBy("fingerprint").agg(
        F.count("*").alias("copies"),
        F.min("seniority").alias("eldest"),
        *(F.first(x).alias(x) for x in shared_columns),
    )
    return checkpoint_to_parquet(
        grouped.withColumn("node", F.monotonically_increasing_id())
    )


def flag_oversized_regions(
    members: DataFrame, max_weight: int
) -> tuple[DataFrame, bool]:
    """Add ``overweight``, a ``region``'s total ``weight`` if it exceeds ``max_weight``, and return whether any does."""
    totals = members.groupBy("region").agg(
        F.sum("weight").alias("overweight"), F.count("*").alias("n_members")
    )
    oversized, metrics = checkpoint_with_metrics(
        totals.where(F.col("overweight") > max_weight), regions=F.count("*")
    )
    if not metrics["regions"]:
        return members.withColumn("overweight", F.lit(None).cast("long")), False
    return (
        salted_join(
            members, oversized, "region", "n_members", F.col("node"), "left"
        ).drop("n_members"),
        True,
    )


def empty_cores(spark: SparkSession) -> Sized:
    """Return an empty cores table, for a join with no oversized regions."""
    return Sized(
        create_literal_df(spark, [], "node long, copies long, core long"), 0, 0
    )


class Tile:
    """The members of one or two blocks of a region, and the links found among them so far."""

    def __init__(self, members: pa.Table):
        self.members = members.sort_by("node").combine_chunks()
        self._copies, self._blocks = self.values("copies"), self.values("block")
        self._cores = self.members["core"].fill_null(_NO_CORE).to_numpy()
        self._within_block = len(set(self.members["tile"][0].as_py())) == 1
        self._links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def values(self, name: str) -> np.ndarray:
        """Return a column of ``members`` as a NumPy array."""
        return self.members[name].to_numpy()

    def record(
        self, primaries: np.ndarray, candidates: np.ndarray, is_linked: np.ndarray
    ) -> None:
        """Record ``is_linked[i, j]`` for member ``primaries[i]``. A two-block tile keeps only cross-block pairs."""
        rows, columns = np.nonzero(is_linked)
        src, dst = primaries[rows], candidates[columns]
        in_scope = (
            src != dst if self._within_block else self._blocks[src] != self._blocks[dst]
        )
        in_scope &= (self._cores[src] == _NO_CORE) | (
            self._cores[src] != self._cores[dst]
        )
        src, dst = src[in_scope], dst[in_scope]
        np.add.at(self._links, src, self._copies[dst])
        while (roots_differ := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[roots_differ]]
            dst = self._roots[dst[roots_differ]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def summary(self) -> pa.Table:
        """Return each linked node with its link count and the smallest node it is known to be connected to."""
        nodes = self.values("node")
        is_linked = (self._links > 0) | (nodes[self._roots] != nodes)
        return pa.table(
            {
                "node": nodes[is_linked],
                "n_links": self._links[is_linked],
                "other": nodes[self._roots][is_linked],
            }
        )


def link_in_tiles(
    members: DataFrame,
    node_attributes: DataFrame,
    cores: Sized,
    max_weight: int,
    find_links: Callable[[Tile], None],
) -> DataFrame:
    """Run ``find_links`` over flagged regions, in tiles of up to about twice ``max_weight``, and checkpoint the summaries.

    ``node_attributes`` has the ``copies`` of each node and the columns that ``find_links`` compares. ``cores`` has
    the ``copies`` and ``core`` of the nodes that belong to a core.
    """
    partner_blocks = F.sequence(F.lit(0), F.col("n_partners") - 1)
    tiles = F.transform(
        partner_blocks, lambda partner: F.sort_array(F.array("block", partner))
    )
    tiled = (
        assign_blocks(members, cores, max_weight)
        .join(node_attributes, "node")
        .withColumn("tile", F.explode(tiles))
    )

    def summarise_tile(table: pa.Table) -> pa.Table:
        tile = Tile(table)
        find_links(tile)
        return tile.summary()

    by_tile = tiled.repartition(
        task_count(members.sparkSession), "region", "tile"
    ).groupBy("region", "tile")
    summaries = by_tile.applyInArrow(
        summarise_tile, "node long, n_links long, other long"
    )
    return checkpoint_to_parquet(
        summaries.unionByName(_summarise_core_links(cores.rows))
        if cores.count
        else summaries
    )


def assign_blocks(members: DataFrame, cores: Sized, max_weight: int) -> DataFrame:
    """Add each member's ``core`` and its ``block``, to be compared with the region's first ``n_partners`` blocks.

    Nodes outside the region's largest core by weight fill the first blocks, which are compared with all blocks.
    That core fills the rest and is compared only with the first blocks, so it is dropped if there are none.
    """
    if cores.count:
        with_cores = members.join(cores.for_join.select("node", "core"), "node", "left")
        by_core = with_cores.dropna(subset=["overweight", "core"]).groupBy(
            "region", "overweight", "core"
        )
        by_region = by_core.agg(F.sum("weight").alias("weight")).groupBy(
            "region", F.col("overweight").alias("total")
        )
        main_cores = checkpoint(
            by_region.agg(F.max(F.struct("weight", "core")).alias("main"))
        )
        with_main_core = salted_join(
            with_cores, main_cores, "region", "total", F.col("node"), "left"
        )
    else:
        with_main_core = members.selectExpr(
            "*",
            "bigint(NULL) AS core",
            "struct(0L AS weight, bigint(NULL) AS core) AS main",
        )
    core_weight = F.coalesce("main.weight", F.lit(0))
    n_outer_blocks = F.coalesce(
        F.ceil((F.col("overweight") - core_weight) / max_weight), F.lit(1)
    )
    n_core_blocks = F.ceil(core_weight / max_weight)
    in_main_core = F.col("core") == F.col("main.core")
    node_hash = F.shiftrightunsigned(F.xxhash64("node"), 1)
    return with_main_core.select(
        *members.columns,
        "core",
        F.when(in_main_core, n_outer_blocks + F.try_mod(node_hash, n_core_blocks))
        .otherwise(F.try_mod(node_hash, n_outer_blocks))
        .alias("block"),
        F.when(in_main_core, n_outer_blocks)
        .otherwise(n_outer_blocks + n_core_blocks)
        .alias("n_partners"),
    ).where("n_partners > 0")


def _summarise_core_links(cores: DataFrame) -> DataFrame:
    """Derive from aggregates the summary that an all-pairs comparison within each core would produce."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("all_copies"),
        F.min("node").alias("other"),
        F.count("*").alias("n_nodes"),
    )
    joined = salted_join(cores, checkpoint(totals), "core", "n_nodes", F.col("node"))
    return joined.selectExpr("node", "all_copies - copies AS n_links", "other")


def with_groups(rows: DataFrame, nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other rows linked directly, and ``leader``, the group's smallest ``seniority``."""
    degrees = summaries.groupBy("node").agg(F.sum("n_links").alias("outside_links"))
    with_components = nodes.join(
        connected_components(summaries).join(degrees, "node"), "node", "left"
    ).select(
        "fingerprint",
        "copies",
        "eldest",
        F.coalesce("root", "node").alias("root"),
        (F.coalesce("outside_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked_nodes = checkpoint(with_components.where("n_links > 0"))
    canonical_keys = checkpoint(
        linked_nodes.groupBy("root").agg(
            F.min("eldest").alias("leader"), F.count("*").alias("n_nodes")
        )
    )
    node_groups = salted_join(
        linked_nodes, canonical_keys, "root", "n_nodes", F.col("fingerprint")
    )
    node_groups = checkpoint(
        node_groups.select("fingerprint", "copies", "n_links", "leader")
    )
    is_linkable = F.col("fingerprint") != F.lit(UNLINKABLE)
    return salted_join(
        rows, node_groups, "fingerprint", "copies", F.col("seniority"), "left"
    ).withColumns(
        {
            "n_links": F.coalesce(F.when(is_linkable, F.col("n_links")), F.lit(0)),
            "leader": F.coalesce(F.when(is_linkable, F.col("leader")), "seniority"),
        }
    )
