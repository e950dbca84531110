"""Skew-aware duplicate counting, for data where most rows are unique but a few may be heavily duplicated."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.operators.glossary import EncodingDictionary
from tillframe.runtime import checkpoint_with_metrics

ROWS_PER_TASK = 1_000_000

_SAMPLED_PER_TASK = 10_000
# Fractions of a task's rows at which a row counts as heavily duplicated, and a group as too large to co-locate.
_MUCH_COPIED = 0.1
_LARGE_GROUP = 0.01
_MOST_LISTED = 1_000

# A dictionary-encoded row has two extra fields: its dictionary id and its partition key.
_ADDED_BYTES = 16


def count_copies(
    rows: DataFrame, at_most: int, texts: Sequence[str] = (), group: str | None = None
) -> DataFrame:
    """Return the distinct ``rows``, with each row's exact occurrence count in ``copies``. Nulls compare equal.

    A plain groupBy holds every distinct row a task reads in memory, and a well-compressed file can contain very
    many. Inputs too large for one task are therefore hash-partitioned first, into enough partitions for
    ``at_most`` rows. Only heavily duplicated rows are aggregated before the shuffle, to avoid skew.

    Frequent values in the ``texts`` columns are dictionary-encoded for the shuffle if that reduces row size.
    In that case the rows of a ``group`` are also co-located, so that their shared values compress well.

    Heavily duplicated rows, frequent strings and large groups are detected from a sample. It affects only how a
    row is processed, never the result.
    """
    if at_most <= ROWS_PER_TASK:
        return _counted(rows)
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(at_most / ROWS_PER_TASK),
    )
    sample, metrics = checkpoint_with_metrics(
        rows.sample(_sample_fraction(), seed=0), count=F.count("*")
    )
    is_hot = _is_heavily_duplicated(sample)
    regular_rows = rows.where(~is_hot)
    dictionary = EncodingDictionary.of(sample.where(~is_hot), texts) if texts else None
    if dictionary and dictionary.sampled_bytes > _ADDED_BYTES * metrics["count"]:
        encoded = dictionary.shorten(
            regular_rows.withColumn("_lot", _lot(sample, group))
        )
        counts = dictionary.restore(
            _counted(encoded.repartition(n_partitions, "_lot"))
        ).select(*rows.columns, "copies")
    else:
        counts = _counted(regular_rows.repartition(n_partitions, *rows.columns))
    return counts.unionByName(_counted(rows.where(is_hot)))


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.expr("count(*) AS copies"))


def _sample_fraction() -> float:
    return min(1.0, _SAMPLED_PER_TASK / ROWS_PER_TASK)


def _find_hot_keys(sample: DataFrame, code: Column, task_fraction: float) -> list[int]:
    """Return the most frequent values of ``code`` estimated to fill at least ``task_fraction`` of a task."""
    min_count = task_fraction * ROWS_PER_TASK * _sample_fraction()
    hot_keys = (
        sample.groupBy(code.alias("code")).count().where(F.col("count") >= min_count)
    )
    return [row.code for row in hot_keys.orderBy(F.desc("count")).take(_MOST_LISTED)]


def _is_heavily_duplicated(sample: DataFrame) -> Column:
    """Build a predicate for heavily duplicated rows that gives the same result for identical rows.

    If there are no such rows it is a literal, which Spark optimises away.
    """
    row_hash = F.xxhash64(*sample.columns)
    hot_keys = _find_hot_keys(sample, row_hash, _MUCH_COPIED)
    return row_hash.isin(hot_keys) if hot_keys else F.lit(False)


def _lot(sample: DataFrame, group: str | None) -> Column:
    """Return a partition key shared by identical rows, and by all rows of a ``group`` unless it may be large."""
    row_hash = F.hash(*sample.columns)
    if group is None:
        return row_hash
    group_hash = F.hash(group)
    hot_keys = _find_hot_keys(sample, group_hash, _LARGE_GROUP)
    return (
        row_hash
        if len(hot_keys) == _MOST_LISTED
        else F.when(group_hash.isin(hot_keys), row_hash).otherwise(group_hash)
    )
