"""Find near-duplicate embeddings with a pivot-permutation index (Chávez et al. 2008; Tellez et al. 2011).

Similar vectors have the same nearest pivots (reference points). Each vector is therefore represented by a prefix
of its pivot permutation and added to those pivots' inverted lists. Two vectors that share enough pivots
form a candidate pair, which is verified by cosine similarity.

A pair is counted only in the list of its lowest shared pivots, so an oversized list can be split on an
additional shared pivot without changing the result. When more vectors than fit in a task lie within half the
threshold angle of their first pivot, that bound verifies all their pairs without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.llm.columns import deterministic_uniform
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
from tillframe.runtime import Sized, checkpoint, checkpoint_to_parquet, temporary_table

_ROWS_PER_BATCH = 256
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotIndexConfig:
    """Configuration for the pivot-permutation index.

    Up to ``pivots`` reference points are chosen from a sample of at most twice as many vectors. Every vector
    is indexed under its ``nearest`` pivots, and candidates have ``min_shared`` of them in common. Lists longer
    than ``task_vectors`` are split across several tasks. More pivots mean shorter lists on a larger corpus.
    """

    pivots: int = 2048
    nearest: int = 10
    min_shared: int = 3
    task_vectors: int = 2000

    def __post_init__(self):
        if not 1 <= self.min_shared <= self.nearest <= 255:
            raise ValueError("need 1 <= min_shared <= nearest <= 255")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Each row gets ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` (whether
    the row has that id).

    Every link has a double-precision cosine similarity of at least ``min_cosine``; the index may miss a few. An
    ``embedding`` that is null, empty, zero, or contains a null or non-finite value has no links, and vectors of
    different dimensions never link. Repeated rows are treated as ordinary duplicates, ties between pivots are
    broken by pivot index, and a null id represents a component only if it has no other id. Other columns are ignored.
    """
    valid_embedding = F.when(_is_finite_nonzero(F.col("embedding")), F.col("embedding"))
    cleaned = vectors.select(
        F.col("vec_id").cast("long"), valid_embedding.alias("embedding")
    )
    pivots = _choose_pivots(
        cleaned.select("embedding").dropna(), index.pivots, min_cosine
    )
    min_shared = max(min(index.min_shared, len(pivots)), 1)

    sort_key = seniority(F.col("vec_id")).alias("seniority")
    with temporary_table(
        _add_index_columns(cleaned, pivots, index.nearest, min_cosine).select(
            "*", sort_key
        )
    ) as indexed:
        rows = checkpoint_to_parquet(
            indexed.select("vec_id", "fingerprint", "seniority")
        )
        nodes = build_nodes(indexed, "embedding", "permutation", "is_at_pivot")
    postings = _build_inverted_lists(nodes, min_shared, index.task_vectors)
    node_attrs = nodes.select("node", "copies", "embedding", "permutation")
    cores = _cores(nodes, index.task_vectors)
    verify = partial(_find_links, min_cosine, min_shared)
    summaries = link_in_tiles(postings, node_attrs, cores, index.task_vectors, verify)
    component_id = F.col("leader.id")
    return with_groups(rows, nodes, summaries).select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(embedding: Column) -> Column:
    return F.forall(embedding, lambda x: F.abs(x) < float("inf")) & F.exists(
        embedding, lambda x: x != 0
    )


def _rescale_vectors(vectors: list[np.ndarray], dim: int) -> np.ndarray:
    """Stack vectors into a float64 matrix, scaling each row by a power of two so that squaring can't overflow."""
    matrix = np.zeros((len(vectors), dim))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:dim]
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _choose_pivots(
    embeddings: DataFrame, max_pivots: int, min_cosine: float
) -> np.ndarray:
    """Sample unit vectors more than twice the threshold angle apart, then move each to the mean of its neighbours.

    This gives a large cluster of duplicates a single pivot, at its centroid.
    """
    sample_key = deterministic_uniform("embedding")
    downsampled = embeddings.where(
        sample_key * embeddings.count() < 2 * max_pivots
    ).distinct()
    sample = [
        np.array(row.embedding)
        for row in downsampled.orderBy(sample_key).limit(2 * max_pivots).collect()
    ]
    directions = _rescale_vectors(sample, max(map(len, sample), default=0))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    pivots = np.empty_like(directions[:max_pivots])
    n_pivots = 0
    for direction in directions:
        if (
            n_pivots < max_pivots
            and (pivots[:n_pivots] @ direction < 2 * min_cosine**2 - 1).all()
        ):
            pivots[n_pivots] = direction
            n_pivots += 1
    for pivot in pivots[:n_pivots]:
        pivot += directions[directions @ pivot >= abs(min_cosine)].sum(axis=0)
        pivot /= np.linalg.norm(pivot)
    return pivots[:n_pivots]


def _add_index_columns(
    df: DataFrame, pivots: np.ndarray, n_nearest: int, min_cosine: float
) -> DataFrame:
    """Add each vector's ``fingerprint`` and ``permutation`` (its nearest pivots, closest first).

    ``is_at_pivot`` is true if it has the pivots' dimension and is within half the threshold angle of the closest.
    """
    dim = pivots.shape[1]
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _FLOAT_TOLERANCE

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(
                _ROWS_PER_BATCH
            ):
                vectors = [
                    np.zeros(0) if x is None else x
                    for x in batch["embedding"].to_numpy(zero_copy_only=False)
                ]
                fingerprints = [
                    xxhash.xxh3_128_digest(x.tobytes()) if len(x) else UNLINKABLE
                    for x in vectors
                ]
                rescaled = _rescale_vectors(vectors, dim)
                similarities = rescaled @ pivots.T
                rankings = _rank_nearest_pivots(similarities, n_nearest)
                permutations = [
                    ranking if len(x) else None for ranking, x in zip(rankings, vectors)
                ]
                is_near = similarities.max(
                    axis=1, initial=0
                ) > half_angle_cosine * np.linalg.norm(rescaled, axis=1)
                batch = batch.append_column(
                    "fingerprint", pa.array(fingerprints, pa.binary())
                )
                batch = batch.append_column(
                    "is_at_pivot", pa.array(is_near & [len(x) == dim for x in vectors])
                )
                yield batch.append_column(
                    "permutation", pa.array(permutations, pa.list_(pa.int32()))
                )

    schema = f"{df.schema.toNullable().toDDL()}, fingerprint binary, is_at_pivot boolean, permutation array<int>"
    return df.mapInArrow(index_batches, schema)


def _rank_nearest_pivots(similarities: np.ndarray, k: int) -> np.ndarray:
    if similarities.shape[1] <= k:
        return np.argsort(-similarities, axis=1, kind="stable").astype(np.int32)
    thresholds = np.partition(similarities, -k, axis=1)[:, -k]
    candidates = [
        np.flatnonzero(row >= threshold)
        for row, threshold in zip(similarities, thresholds)
    ]
    rankings = [
        indices[np.argsort(-row[indices], kind="stable")[:k]]
        for row, indices in zip(similarities, candidates)
    ]
    return np.array(rankings, np.int32)


def _cores(nodes: DataFrame, limit: int) -> Sized:
    """Return the ``is_at_pivot`` nodes of each pivot that has more than ``limit`` such nodes."""
    near_pivot = nodes.where("is_at_pivot").selectExpr(
        "node", "copies", "bigint(permutation[0]) AS region", "1 AS weight"
    )
    flagged, has_oversized = flag_oversized_regions(near_pivot, limit)
    if not has_oversized:
        return empty_cores(nodes.sparkSession)
    return Sized.of(
        flagged.where("overweight IS NOT NULL").selectExpr(
            "node", "copies", "region AS core"
        )
    )


def _build_inverted_lists(nodes: DataFrame, min_shared: int, limit: int) -> DataFrame:
    """Return each node's postings, keyed by ``region``: the vector dimension, then the list's pivots ascending."""
    postings = nodes.select(
        "node",
        F.array(F.size("embedding")).alias("region"),
        F.sort_array("permutation").alias("later"),
    ).withColumn("weight", F.lit(1))
    completed = []
    for remaining in reversed(range(min_shared)):
        # A pivot can be among a pair's lowest shared pivots only if enough higher pivots remain.
        eligible_pivots = F.slice(
            "later", 1, F.greatest(F.size("later") - remaining, F.lit(0))
        )
        postings = postings.withColumn("pivot", F.explode(eligible_pivots)).select(
            "node",
            "weight",
            F.array_append("region", F.col("pivot")).alias("region"),
            F.filter("later", lambda pivot: pivot > F.col("pivot")).alias("later"),
        )
        flagged, has_oversized = flag_oversized_regions(postings, limit)
        if not has_oversized or not remaining:
            break
        flagged = checkpoint(flagged)
        completed.append(flagged.where("overweight IS NULL"))
        postings = flagged.where("overweight IS NOT NULL")
    return reduce(DataFrame.unionByName, completed, flagged).select(
        "region", "node", "weight", "overweight"
    )


def _find_links(min_cosine: float, min_shared: int, tile: Tile) -> None:
    dim, *region_pivots = tile.members["region"][0].as_py()
    member_idx = np.arange(len(tile.members))
    pivots, permutations = np.unique(
        np.stack(tile.values("permutation")), return_inverse=True
    )
    permutations = permutations.reshape(len(member_idx), -1)
    membership = np.zeros((len(pivots), len(member_idx)), np.uint8)
    membership[permutations, member_idx[:, None]] = 1
    lower_membership = (
        membership
        * ((pivots < region_pivots[-1]) & ~np.isin(pivots, region_pivots))[:, None]
    )
    vectors = _rescale_vectors(tile.values("embedding"), dim)
    norms = np.linalg.norm(vectors, axis=1)

    for start in range(0, len(member_idx), _ROWS_PER_BATCH):
        left_idx = member_idx[start : start + _ROWS_PER_BATCH]
        shared_counts = membership[permutations[left_idx]].sum(axis=1, dtype=np.uint8)
        candidates = (shared_counts >= min_shared) & (
            lower_membership[permutations[left_idx]].max(axis=1) == 0
        )
        has_candidate = candidates.any(axis=1)
        right_idx = np.flatnonzero(candidates.any(axis=0))
        left_idx = left_idx[has_candidate]
        cosines = (
            vectors[left_idx]
            @ vectors[right_idx].T
            / np.outer(norms[left_idx], norms[right_idx])
        )
        tile.record(
            left_idx,
            right_idx,
            candidates[has_candidate][:, right_idx] & (cosines >= min_cosine),
        )
