"""Intermediate storage, size estimation and parallelism utilities for a Spark session.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss. Scratch directories are deleted when the application exits. Checkpoint cleanup is left to
Spark and requires ``spark.cleaner.referenceTracking.cleanCheckpoints`` to be enabled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from tillframe import files

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SLOT_BYTES = 8


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name one. A single-machine session without that setting gets a new folder in its SQL
    warehouse, which is removed when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        if not checkpoint_dir:
            checkpoint_dir, _ = files.create_temp_dir(
                spark, spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"
            )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    path, _ = files.create_temp_dir(spark, get_shared_folder(spark), purpose)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage so that repeated reads avoid recomputation."""
    get_shared_folder(rows.sparkSession)
    # toDF assigns new expression IDs. Without them, Spark can fail to join the result back to its source.
    return rows.checkpoint().toDF(*rows.columns)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for large results that benefit from predicate pushdown or column pruning."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``checkpoint_to_parquet``, but delete the files when the context exits."""
    temp_dir, cleanup = files.create_temp_dir(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "table"
    )
    try:
        yield _write_and_reload(rows, temp_dir)
    finally:
        cleanup()


def _write_and_reload(rows: DataFrame, temp_dir: str) -> DataFrame:
    rows.write.parquet(f"{temp_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


@dataclass(frozen=True)
class Sized:
    """A checkpointed DataFrame with its row count and estimated size."""

    rows: DataFrame
    count: int
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> Sized:
        """Checkpoint ``rows`` and estimate the in-memory size."""
        size_expr = F.sum(_estimate_struct_bytes(rows, rows.schema))
        checkpointed_df, metrics = checkpoint_with_metrics(
            rows, count=F.count("*"), size=size_expr
        )
        return cls(checkpointed_df, metrics["count"], metrics["size"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast limit."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, otherwise unchanged for a shuffle join."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def _estimate_struct_bytes(
    record: DataFrame | Column, struct_type: StructType
) -> Column:
    return sum(
        (
            _estimate_value_bytes(record[field.name], field.dataType)
            for field in struct_type
        ),
        F.lit(_SLOT_BYTES).cast("long"),
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size as its fixed-width slot in the row plus any variable-length data."""
    match kind:
        case StringType() | BinaryType():
            variable_bytes = F.octet_length(value)
        case StructType():
            variable_bytes = _estimate_struct_bytes(value, kind)
        case ArrayType():
            variable_bytes = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        case MapType():
            variable_bytes = F.octet_length(F.to_json(value))
        case _:
            return _SLOT_BYTES * (3 if isinstance(kind, DecimalType) else 1)
    return F.coalesce(variable_bytes, F.lit(0)) + _SLOT_BYTES


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost isn't reflected in its input size."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return default_parallelism
    return max(default_parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults to unset session configs, for queries started within the context."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local values via Arrow, so reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
