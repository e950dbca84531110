"""Exact ranks, running totals and top-N queries that avoid shuffling a whole group to one task.

A window ordered over a whole table, or over one skewed group, runs in a single task. This module
range-partitions and sorts the rows instead. Each partition computes local ranks and sums, then adds an
offset for the preceding partitions, which requires only one small row per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillframe.runtime import Sized, checkpoint

Ordering = Sequence[Column | str]


def unpartitioned_window() -> WindowSpec:
    """Return a global window for results whose row count is bounded by a parameter or the calendar.

    Use it only for clusters, tiers or months; use ``with_rank`` for anything that grows with the data.
    """
    return Window.partitionBy()


def with_rank(
    rows: DataFrame,
    order_by: Ordering,
    by: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank`` within each ``by`` group, and the group's row count as ``ranked_rows``.

    For each column x in ``running``, add its inclusive running total ``cum_x`` and group total ``total_x``.
    ``order_by`` must break all ties, which also lets equal values spread across partitions.
    """
    # Range partition boundaries are sampled, so checkpoint the sorted rows to keep both reads consistent.
    sorted_df = checkpoint(
        rows.orderBy(*by, *order_by).withColumns(
            {
                "_group": F.struct(*by) if by else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = Sized.of(_compute_slice_offsets(sorted_df, running))
    running_window = (
        "OVER (PARTITION BY _group, _slice ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    )
    exprs = ["_position + _rank_offset AS rank", "ranked_rows"]
    for name in running:
        exprs += [
            f"`_before_{name}` + coalesce(sum(`{name}`) {running_window}, 0) AS `cum_{name}`",
            f"`total_{name}`",
        ]
    return sorted_df.join(offsets.for_join, ["_group", "_slice"]).select(
        *rows.columns, *map(F.expr, exprs)
    )


def _compute_slice_offsets(sorted_df: DataFrame, running: Sequence[str]) -> DataFrame:
    """Return one row per group and partition, with offsets from preceding partitions and group totals."""
    partition_stats = sorted_df.groupBy("_group", "_slice").agg(
        F.expr("count(*) AS _rows"),
        F.expr("min(_position) AS _first"),
        *[F.sum(name).alias(name) for name in running],
    )
    group_window = "OVER (PARTITION BY _group)"
    preceding_window = "OVER (PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return partition_stats.selectExpr(
        "_group",
        "_slice",
        f"coalesce(sum(_rows) {preceding_window}, 0) - _first + 1 AS _rank_offset",
        f"sum(_rows) {group_window} AS ranked_rows",
        *[
            f"coalesce(sum(`{name}`) {preceding_window}, 0) AS `_before_{name}`"
            for name in running
        ],
        *[
            f"coalesce(sum(`{name}`) {group_window}, 0) AS `total_{name}`"
            for name in running
        ],
    )


def top_n(
    rows: DataFrame, n: int, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each ``by`` group, with their ``rank``.

    For small ``n``, Spark's window group limit keeps only ``n`` rows per group in each task before the
    shuffle. That optimisation is disabled above a configured threshold, so larger ``n`` uses ``with_rank``.
    """
    if n > int(
        rows.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold", "1000"
        )
    ):
        ranked = with_rank(rows, order_by, by).where(F.col("rank") <= n)
        return ranked.select(*rows.columns, F.col("rank").cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("rank", row_number).where(F.col("rank") <= n)
