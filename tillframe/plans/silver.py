"""Silver layer writes: full loads and incremental merges of clean lines, plus auxiliary tables."""

import logging
import math
import time
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.operators import cleaning
from tillframe.operators.joins import likely_matches
from tillframe.runtime import Sized, default_settings, create_scratch_folder, task_count
from tillframe.schemas import CLEAN_LINE, LINE_COLUMNS, column_names
from tillframe.sources.tables import LINES_BY_KIND, REJECTED_LINES, TRANSACTIONS_CLEAN
from tillframe.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each write is partitioned by month as yyyyMM, e.g. 201103. Lines with a null timestamp go to partition 0.
_INVOICE_MONTH = "coalesce(year(invoice_ts) * 100 + month(invoice_ts), 0)"

# At or above this many lines per task, each task can write one file per month without creating small files.
_LINES_FOR_OWN_FILES = 500_000

# One concurrent writer per rejection reason lets a task write its rejected lines without sorting them first.
_FILE_PER_REASON = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_FILE_PER_MONTH = {"spark.sql.maxConcurrentOutputFileWriters": "24"}

# Minimum number of incoming lines that justifies an additional task.
_FEWEST_LINES_PER_TASK = 100_000


def _next_write_number(last_write: int) -> Column:
    """Return an increasing write number, based on the clock so that a reloaded table doesn't reuse old ones."""
    return F.lit(max(last_write + 1, time.time_ns() // 1000))


def _with_partition_columns(
    lines: DataFrame, at_most: int, last_write: int = 0
) -> DataFrame:
    """Add the partition columns to lines that are about to be written.

    Small loads are range-partitioned by timestamp to avoid many small files. The hash acts as a salt,
    so a skewed timestamp can span several tasks. Large loads skip this shuffle.
    """
    output_df = lines.withColumns(
        {
            "write_no": _next_write_number(last_write),
            "invoice_month": F.expr(_INVOICE_MONTH),
        }
    )
    is_large = at_most >= _LINES_FOR_OWN_FILES * task_count(lines.sparkSession)
    return (
        output_df
        if is_large
        else output_df.repartitionByRange("invoice_ts", F.xxhash64(*LINE_COLUMNS))
    )


def store_clean_lines(warehouse: Warehouse, raw_lines: DataFrame) -> int:
    """Overwrite the silver table with the cleaned lines of a stored raw table and return the row count."""
    raw_count = raw_lines.count()
    lines = cleaning.clean_lines(
        raw_lines, warehouse.settings.cleaning, raw_count
    ).withColumn("first_batch", F.lit(None))
    return warehouse.replace(
        TRANSACTIONS_CLEAN, _with_partition_columns(lines, raw_count)
    )


def list_write_numbers(warehouse: Warehouse) -> list[int]:
    """Return the write numbers of the silver table's full load and later merges, oldest first."""
    return sorted(map(int, warehouse.partition_values(TRANSACTIONS_CLEAN)))


def read_clean_lines(
    warehouse: Warehouse, write_numbers: list[int] | None = None
) -> DataFrame:
    """Read the clean lines without metadata columns, optionally filtered to ``write_numbers``."""
    silver_df = warehouse.read(TRANSACTIONS_CLEAN)
    filtered_df = (
        silver_df
        if write_numbers is None
        else silver_df.where(F.col("write_no").isin(write_numbers))
    )
    return filtered_df.select(*column_names(CLEAN_LINE))


def store_by_kind(warehouse: Warehouse, lines: DataFrame) -> int:
    """Write lines to the ``kind=purchase`` and ``kind=return`` partitions, which can be read independently."""
    return warehouse.replace(LINES_BY_KIND, cleaning.with_kind(lines))


def read_kind(warehouse: Warehouse, kind: str) -> DataFrame:
    """Read the 'purchase' or 'return' lines. Partition pruning skips the other kind."""
    return warehouse.read(LINES_BY_KIND).where(F.col("kind") == kind)


def store_rejected(warehouse: Warehouse, raw_lines: DataFrame) -> int:
    """Overwrite the quarantine table with the lines rejected by cleaning, partitioned by reason."""
    with default_settings(warehouse.spark, _FILE_PER_REASON):
        return warehouse.replace(
            REJECTED_LINES,
            cleaning.rejected_lines(raw_lines, warehouse.settings.cleaning),
        )


def merge_delivery(
    warehouse: Warehouse,
    delivery_df: DataFrame,
    insert_fn: Callable[[DataFrame], int] | None = None,
) -> int:
    """Insert a delivery's clean lines that are not already in silver and return the inserted row count.

    The merge only appends whole files, so the table stays readable if it is interrupted, and a rerun
    inserts only the lines still missing. Only the month partitions in the delivery are read, and a Bloom
    filter built from the delivery removes nearly all non-matching stored lines before the anti join.

    New lines are appended in one write, unless ``insert_fn`` is given to write them and return their count.
    """
    silver_df = warehouse.read(TRANSACTIONS_CLEAN)
    valid_df = cleaning.filter_valid_lines(delivery_df, warehouse.settings.cleaning)
    incoming = Sized.of(
        valid_df.groupBy(*LINE_COLUMNS).agg(F.min("batch_id").alias("first_batch"))
    )
    months = incoming.rows.selectExpr(f"collect_set({_INVOICE_MONTH})").first()[0]

    join_condition = F.expr(
        " AND ".join(f"offered.{name} <=> stored.{name}" for name in LINE_COLUMNS)
    )
    candidates_df = likely_matches(
        silver_df.where(F.col("invoice_month").isin(months)), incoming, LINE_COLUMNS
    )
    new_lines_df = cleaning.add_revenue(
        incoming.rows.alias("offered").join(
            candidates_df.alias("stored"), join_condition, "left_anti"
        )
    )
    output_df = _with_partition_columns(
        new_lines_df, incoming.count, max(list_write_numbers(warehouse), default=0)
    )
    return (
        insert_fn(output_df)
        if insert_fn
        else warehouse.append(TRANSACTIONS_CLEAN, output_df)
    )


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> dict[int, int]:
    """Merge the feed in batch order and return the inserted row count for each batch.

    A batch inserts only lines absent from both silver and earlier batches, so one anti join covers the whole
    feed. New lines are staged in a scratch directory partitioned by batch, then appended in one write per batch.
    """
    spark = warehouse.spark
    feed = feed.where("batch_id IS NOT NULL")
    batch_sizes = dict(feed.groupBy("batch_id").count().collect())
    inserted_counts = {}

    def insert_by_batch(new_lines_df: DataFrame) -> int:
        staging_path = f"{create_scratch_folder(spark, 'merge')}/rows"
        new_lines_df.write.partitionBy("first_batch").parquet(staging_path)
        staged_df = spark.read.schema(new_lines_df.schema).parquet(staging_path)
        for batch_id in sorted(batch_sizes):
            write_no = _next_write_number(max(list_write_numbers(warehouse), default=0))
            lines = staged_df.where(F.col("first_batch") == batch_id).withColumn(
                "write_no", write_no
            )
            with default_settings(spark, _FILE_PER_MONTH):
                inserted_counts[batch_id] = warehouse.append(TRANSACTIONS_CLEAN, lines)
            log.info("batch %d: %d lines inserted", batch_id, inserted_counts[batch_id])
        return sum(inserted_counts.values())

    if batch_sizes:
        with default_settings(spark, _get_feed_spark_conf(spark, batch_sizes.values())):
            merge_delivery(warehouse, feed, insert_by_batch)
    return inserted_counts


def _get_feed_spark_conf(
    spark: SparkSession, batch_sizes: Collection[int]
) -> dict[str, str]:
    """Return Spark config that keeps the whole feed's shuffle partitions about the size of the largest batch's."""
    lines_per_task = max(_FEWEST_LINES_PER_TASK, max(batch_sizes) / task_count(spark))
    num_partitions = max(
        task_count(spark), math.ceil(sum(batch_sizes) / lines_per_task)
    )
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
