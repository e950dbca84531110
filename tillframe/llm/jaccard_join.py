"""An exact self-join of documents under the Jaccard distance of their word shingles.

Pivots partition a region into Voronoi cells. A document is a *primary* member (``is_host``) of its nearest
pivot's cell, and is replicated to the cells where, by the triangle inequality, it may have a neighbour. Cells are
partitioned recursively: by Spark while they are too large for a task, then inside the task, until each cell's
primary members are compared exactly with all its members (Jacox and Samet 2008; Silva and Reed 2012).

Pivots cannot separate disjoint documents, since all of those are at distance 1 and would fall in every window.
So the initial regions come from prefix filtering: *neighbourhoods* of documents that share a rare shingle, which
provably keep every linked pair together (Chaudhuri et al. 2006; Wang et al. 2012). Nor can pivots split a large
cluster of near-duplicates. There the triangle inequality gives an upper bound instead: documents that are all
close to one centre are close to each other, and need not be compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.llm import jaccard_space as space
from tillframe.llm.batches import limit_batch_bytes
from tillframe.llm.columns import pack_passthrough, restore, text_or_empty
from tillframe.llm.links import (
    UNLINKABLE,
    Tile,
    link_in_tiles,
    empty_cores,
    build_nodes,
    seniority,
    flag_oversized_regions,
    with_groups,
)
from tillframe.llm.skew import salted_join
from tillframe.runtime import Sized, checkpoint, checkpoint_to_parquet, temporary_table

# A sketch holds as many shingles as a neighbour may lack, plus one in this many, to test whether one can exist.
_SKETCH_DIVISOR = 10
_TEXTS_PER_BATCH = 500
_CENTRE_SAMPLE_SIZE = 15
_WEIGHT_SQL = "ceil(n_shingles / 1000) AS weight"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of ``words``-word shingles have at least this Jaccard ``similarity``."""

    words: int = 5
    similarity: Fraction = Fraction("0.8")

    def __post_init__(self):
        object.__setattr__(
            self, "similarity", Fraction(self.similarity).limit_denominator(10**6)
        )
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError("words must be positive and similarity in (0, 1]")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked documents."""
        return float(1 - self.similarity)

    @property
    def least_overlap(self) -> Column:
        """The minimum number of its ``n_shingles`` that a document shares with any linked document."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    task_documents: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other rows linked
    directly. Words are split on ASCII whitespace, with A to Z lowercased; shingles are compared by their 64-bit
    hashes. No link is missed: ``task_documents``, counted in documents of up to a thousand shingles, only controls
    task size. In a large cluster, the texts within half the radius of its centre take linear work; each of the
    others is compared with the whole cluster, distributed over tiles.

    A null or blank text has no shingles and no links; a text shorter than a shingle has one shingle. Repeated
    rows are treated like any other exact duplicates. A null id is never a ``component_id`` unless the group has
    no other. Texts are never truncated, and other columns are ignored.
    """
    groups = _compute_groups(docs, likeness, task_documents, count_links=True)
    return groups.select(
        "doc_id", "n_shingles", F.col("leader.id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    task_documents: int = 1000,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns.

    Groups are those of ``find_near_duplicate_groups``. Links need not be counted here, so in a large cluster
    texts up to the full radius from the centre can take linear work.
    """
    is_canonical = (F.col("leader") == F.col("seniority")).alias("leads")
    key_counts = (
        _compute_groups(docs, likeness, task_documents, count_links=False)
        .groupBy("seniority", is_canonical)
        .count()
    )
    duplicate_keys = Sized.of(key_counts.where("NOT leads OR count > 1").drop("count"))
    rows = pack_passthrough(
        docs, seniority=_doc_priority_key(F.xxhash64(text_or_empty()))
    )
    flagged = rows.join(duplicate_keys.for_join, "seniority", "left")
    deduplicated_canonical = flagged.where("leads").dropDuplicates(["seniority"])
    return restore(flagged.where("leads IS NULL").unionByName(deduplicated_canonical))


def _doc_priority_key(text_hash: Column) -> Column:
    return seniority(F.col("doc_id").cast("long"), text_hash.alias("text_hash"))


def _compute_groups(
    docs: DataFrame, likeness: SimilarityConfig, task_documents: int, count_links: bool
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with temporary_table(
        _shingle_texts(texts, likeness, witnesses_only=True)
    ) as sketches:
        rows = checkpoint_to_parquet(sketches.drop("shingles")).withColumn(
            "seniority", _doc_priority_key(F.col("text_hash"))
        )
        nodes = build_nodes(rows, "n_shingles")
        candidates = Sized.of(_filter_candidate_nodes(nodes, sketches, likeness))

    candidate_texts = texts.join(
        candidates.for_join, F.col("doc_id").eqNullSafe(F.col("eldest_id")), "semi"
    )
    full_sets = (
        _shingle_texts(candidate_texts, likeness)
        .select("fingerprint", "n_shingles", "shingles")
        .dropDuplicates(["fingerprint"])
    )
    with temporary_table(
        full_sets.join(candidates.for_join, "fingerprint").drop(
            "fingerprint", "eldest_id"
        )
    ) as shingle_sets:
        anchored_nodes = checkpoint(
            _assign_neighbourhoods(shingle_sets, likeness).join(shingle_sets, "node")
        )
    cells = _partition_regions(anchored_nodes, likeness, task_documents)
    cores = _cores(anchored_nodes, likeness.radius, task_documents, count_links)
    summaries = link_in_tiles(
        cells, anchored_nodes, cores, task_documents, partial(_find_links, likeness)
    )
    groups = with_groups(rows, nodes, summaries)
    return groups if count_links else groups.drop("n_links")


def _shingle_texts(
    texts: DataFrame, likeness: SimilarityConfig, witnesses_only: bool = False
) -> DataFrame:
    """Compute each text's shingle set with its size and fingerprint.

    With ``witnesses_only``, ``shingles`` holds only a bottom-k sketch: the lowest hashes of the set.
    """
    numerator, denominator = likeness.similarity.as_integer_ratio()

    def build_sketch(shingles: np.ndarray) -> np.ndarray:
        return shingles[
            : len(shingles) * (denominator - numerator) // denominator
            + len(shingles) // _SKETCH_DIVISOR
            + 1
        ]

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(
                _TEXTS_PER_BATCH
            ):
                shingle_sets = [
                    space.shingle_set(text, likeness.words)
                    for text in batch["text"].to_pylist()
                ]
                fingerprints = [
                    xxhash.xxh3_128_digest(x) if len(x) else UNLINKABLE
                    for x in shingle_sets
                ]
                output_sets = (
                    [build_sketch(x) for x in shingle_sets]
                    if witnesses_only
                    else shingle_sets
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "text_hash": batch["text_hash"],
                        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                        "fingerprint": pa.array(fingerprints, pa.binary()),
                        "shingles": pa.array(output_sets, pa.list_(pa.int64())),
                    }
                )

    limit_batch_bytes(texts.sparkSession)
    encoded = texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")
    )
    return encoded.mapInArrow(
        shingle_batches,
        "doc_id long, text_hash long, n_shingles long, fingerprint binary, shingles array<long>",
    )


def _filter_candidate_nodes(
    nodes: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the nodes that may have a neighbour.

    The lowest hashes of an intersection appear in the sketches of both sets. So a set with a neighbour shares more
    than ``least_overlap / _SKETCH_DIVISOR`` sketch hashes, and one with too many unshared hashes can be pruned.
    """
    set_hash = F.xxhash64("fingerprint").alias("holder")
    postings = sketches.select(set_hash, F.explode("shingles").alias("shingle"))
    set_hash_ranges = postings.groupBy("shingle").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last_holder")
    )
    unshared_counts = (
        set_hash_ranges.where("holder = last_holder")
        .groupBy("holder")
        .agg(F.count("*").alias("n_unshared"))
    )

    sketch_size = (
        F.col("n_shingles")
        - likeness.least_overlap
        + F.floor(F.col("n_shingles") / _SKETCH_DIVISOR)
        + 1
    )
    has_min_overlap = sketch_size - F.coalesce("n_unshared", F.lit(0)) > F.floor(
        likeness.least_overlap / _SKETCH_DIVISOR
    )
    has_hash_collision = F.count("*").over(Window.partitionBy("holder")) > 1
    return (
        nodes.where("n_shingles > 0")
        .select("*", set_hash)
        .join(unshared_counts, "holder", "left")
        .withColumn("sociable", has_min_overlap | has_hash_collision)
        .where("sociable")
        .select("fingerprint", "node", "copies", F.col("eldest.id").alias("eldest_id"))
    )


def _assign_neighbourhoods(
    shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each node with the ``anchors`` of its neighbourhoods. Linked nodes have an anchor in common.

    With shingles ordered by ascending frequency, linked sets share one of their first ``n - least_overlap + 1``.
    The anchor of each such prefix shingle is the node with the fewest unshared shingles among those that have it
    in their prefix. That node is the most central, so a cluster of near-duplicates has few anchors.
    """
    postings = shingle_sets.select(
        "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = checkpoint(postings.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy("count", "shingle")
    n_shared = F.count("*").over(
        frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    prefixes = checkpoint(
        salted_join(postings, shared_shingles, "shingle", "count", F.col("node"))
        .withColumns(
            {
                "n_own": F.col("n_shingles") - n_shared,
                "rank": F.row_number().over(frequency_window),
            }
        )
        .where(
            F.col("n_own") + F.col("rank")
            <= F.col("n_shingles") - likeness.least_overlap + 1
        )
        .select("node", "shingle", "n_own")
    )
    anchors = prefixes.groupBy("shingle").agg(
        F.expr("min(struct(n_own, node)) AS anchor"), F.expr("count(*) AS count")
    )
    anchored = salted_join(
        prefixes,
        checkpoint(anchors.where("count > 1")),
        "shingle",
        "count",
        F.col("node"),
    )
    return anchored.groupBy("node").agg(F.collect_set("anchor.node").alias("anchors"))


def _cores(
    anchored_nodes: DataFrame, radius: float, max_weight: int, count_links: bool
) -> Sized:
    """Return the nodes close to the centre of their largest neighbourhood, if its weight exceeds ``max_weight``.

    Within half the radius of the centre, all nodes are linked to each other. When links aren't counted, a core
    extends further: to all nodes guaranteed to be linked to the one nearest to the centre.
    """
    flagged, any_oversized = flag_oversized_regions(
        anchored_nodes.selectExpr("explode(anchors) AS region", "node", _WEIGHT_SQL),
        max_weight,
    )
    if not any_oversized:
        return empty_cores(anchored_nodes.sparkSession)
    largest_region = F.max_by("region", F.struct("overweight", "region")).alias("core")
    core_candidates = checkpoint(
        flagged.where("overweight IS NOT NULL").groupBy("node").agg(largest_region)
    )
    with_centres = salted_join(
        anchored_nodes.join(core_candidates, "node"),
        _compute_core_centres(core_candidates, anchored_nodes),
        "core",
        "count",
        F.col("node"),
    )
    overlaps = with_centres.withColumn(
        "shared", F.size(F.array_intersect("shingles", "centre"))
    )
    distance_sql = "1 - shared / (n_shingles + size(centre) - shared) AS distance"
    distances = checkpoint(overlaps.selectExpr("node", "copies", "core", distance_sql))
    core_radius = F.lit(radius / 2) if count_links else radius - F.min("distance")
    core_radii = checkpoint(
        distances.groupBy("core").agg(
            F.count("*").alias("count"), core_radius.alias("reach")
        )
    )
    with_radii = salted_join(distances, core_radii, "core", "count", F.col("node"))
    return Sized.of(
        with_radii.where(
            F.col("distance") + space.FLOAT_TOLERANCE <= F.col("reach")
        ).select("node", "copies", "core")
    )


def _compute_core_centres(
    core_candidates: DataFrame, anchored_nodes: DataFrame
) -> DataFrame:
    """Estimate each core's ``centre``, the shingles found in most of its nodes, from a weighted sample.

    Any centre gives exact results; a good one avoids more comparisons.
    """
    node_hash = F.xxhash64("node")
    buckets = core_candidates.groupBy(
        "core", F.pmod(node_hash, F.lit(_CENTRE_SAMPLE_SIZE))
    )
    sampled_nodes = buckets.agg(
        F.min_by("node", node_hash).alias("node"), F.count("*").alias("votes")
    )
    sampled_sets = sampled_nodes.withColumn(
        "count", F.sum("votes").over(Window.partitionBy("core"))
    ).join(anchored_nodes, "node")
    by_shingle = sampled_sets.withColumn("shingle", F.explode("shingles")).groupBy(
        "core", "count", "shingle"
    )
    majority_shingles = by_shingle.agg(F.sum("votes").alias("votes")).where(
        "2 * votes > count"
    )
    return checkpoint(
        majority_shingles.groupBy("core", "count").agg(
            F.collect_list("shingle").alias("centre")
        )
    )


def _partition_regions(
    anchored_nodes: DataFrame, likeness: SimilarityConfig, max_weight: int
) -> DataFrame:
    """Split regions into Voronoi cells until each fits a task or is dense. A region's key is its path of cells."""
    members = anchored_nodes.select(
        F.explode(F.transform("anchors", lambda anchor: F.array(anchor))).alias(
            "region"
        ),
        "node",
        F.lit(True).alias("is_host"),
        F.expr(_WEIGHT_SQL),
        F.lit(float("inf")).alias("parent_weight"),
    )
    leaf_regions = []
    while True:
        flagged, any_oversized = flag_oversized_regions(members, max_weight)
        is_splittable = (
            F.col("overweight") <= space.DENSE_FRACTION * F.col("parent_weight")
        ).eqNullSafe(True)
        if any_oversized:
            flagged = checkpoint(flagged)
        leaf_regions.append(
            flagged.where(~is_splittable).select(
                "region", "node", "is_host", "weight", "overweight"
            )
        )
        if not any_oversized or flagged.where(is_splittable).isEmpty():
            return reduce(DataFrame.union, leaf_regions)
        oversized = flagged.where(is_splittable).join(
            anchored_nodes.select("node", "shingles"), "node"
        )
        members = checkpoint(_assign_voronoi_cells(oversized, likeness, max_weight))


def _assign_voronoi_cells(
    oversized: DataFrame, likeness: SimilarityConfig, max_weight: int
) -> DataFrame:
    """Sample pivots from each region, replicate them to each of its blocks, and assign the members to cells."""
    passthrough_columns = ["region", "node", "is_host", "weight", "overweight"]
    sample_hash = F.xxhash64("region", "node")
    n_blocks = F.ceil(F.col("overweight") / max_weight)
    pivots = (
        oversized.groupBy(
            "region",
            "overweight",
            F.pmod(sample_hash, F.lit(space.NUM_PIVOTS)).alias("slot"),
        )
        .agg(F.min_by("shingles", sample_hash).alias("shingles"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    )

    def assign_cells(block: pa.Table) -> pa.Table:
        block_pivots = block.filter(block["slot"].is_valid()).sort_by("slot")
        members = block.filter(block["slot"].is_null())
        rows = cells = np.zeros(0, np.int64)
        is_nearest = np.zeros(0, bool)
        if len(members):
            nearest_cell, windows = space.voronoi_partition(
                members["shingles"].to_numpy(),
                block_pivots["shingles"].to_numpy(),
                likeness.radius,
            )
            rows, cells = np.nonzero(windows)
            is_nearest = nearest_cell[rows] == cells
        replicated = members.select(passthrough_columns).take(rows)
        return replicated.append_column("cell", pa.array(cells)).append_column(
            "at_home", pa.array(is_nearest)
        )

    blocked = oversized.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    with_pivots = blocked.unionByName(pivots, allowMissingColumns=True)
    schema = (
        with_pivots.select(*passthrough_columns)
        .schema.add("cell", "long")
        .add("at_home", "boolean")
    )
    assigned = with_pivots.groupBy("region", "block").applyInArrow(assign_cells, schema)
    return assigned.select(
        F.array_append("region", F.col("cell")).alias("region"),
        "node",
        (F.col("is_host") & F.col("at_home")).alias("is_host"),
        "weight",
        F.col("overweight").cast("double").alias("parent_weight"),
    )


def _find_links(likeness: SimilarityConfig, tile: Tile) -> None:
    """Record a tile's links. A pair that shares several neighbourhoods counts only under its smallest anchor."""
    shingle_sets = tile.values("shingles")
    anchor = tile.members["region"][0][0].as_py()
    smaller_anchors = [anchors[anchors < anchor] for anchors in tile.values("anchors")]
    numerator, denominator = likeness.similarity.as_integer_ratio()
    for primaries, members in space.iter_leaf_cells(
        shingle_sets, tile.values("is_host"), likeness.radius
    ):
        intersection, union = space.intersection_and_union_sizes(
            shingle_sets[primaries], shingle_sets[members]
        )
        shares_smaller_anchor = (
            space.intersection_sizes(
                [smaller_anchors[i] for i in primaries],
                [smaller_anchors[i] for i in members],
            )
            > 0
        )
        tile.record(
            primaries,
            members,
            (denominator * intersection >= numerator * union) & ~shares_smaller_anchor,
        )
