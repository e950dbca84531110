"""Helpers for streaming from a landing folder, writing results exactly once, and running jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillframe.operators.joins import semi_join
from tillframe.runtime import SHUFFLE_PARTITIONS, Sized, default_settings, task_count
from tillframe.sources.tables import Table
from tillframe.sources.warehouse import Warehouse

Job = list[DataStreamWriter]

# Resent lines are deduplicated however late they arrive, so the state store retains every line and must be on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, whereas an aggregation combines
    them before the shuffle. The timestamp is constant within a micro-batch, so it identifies which rows are new.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(_batch) = max(_batch) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch's new and updated rows and its batch ID.

    On restart, Spark can replay the last batch with the same ID, so ``write_batch`` must be idempotent.
    Writing a table revision numbered by the batch ID satisfies this.
    """
    checkpoint_path = f"{warehouse.settings.folders.streams}/{name}"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )


def upsert_into(
    warehouse: Warehouse, table: Table, stream_df: DataFrame
) -> DataStreamWriter:
    """Upsert each micro-batch into a table as one revision containing only the changed rows."""
    return for_each_batch(
        warehouse, table.name, stream_df, warehouse.revised(table).upsert
    )


def accumulate_into(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    latest: Sequence[str] = (),
) -> DataStreamWriter:
    """Aggregate each micro-batch by the table's key and merge the result into the stored aggregates.

    Columns are summed, except those in ``latest``, which take the maximum. Each revision is computed from
    the previous one, so a replayed batch isn't double-counted.
    """
    target_table = warehouse.revised(table)
    measure_cols = [name for name in table.columns if name not in table.key]
    merge_exprs = [
        (F.max(name) if name in latest else F.sum(name)).alias(name)
        for name in measure_cols
    ]

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        increments = Sized.of(aggregate_batch(batch_df))
        existing_df = semi_join(target_table.read(revision - 1), increments, table.key)
        target_table.upsert(
            existing_df.unionByName(increments.rows)
            .groupBy(*table.key)
            .agg(*merge_exprs),
            revision,
        )

    return for_each_batch(warehouse, table.name, stream_df, write_batch)


def start(spark: SparkSession, job: Job, **trigger) -> list[StreamingQuery]:
    """Start a job's queries, with an optional trigger such as ``processingTime="1 minute"``.

    Unless overridden in the session config, state is stored in RocksDB with at least one partition per core.
    Both settings are fixed when a job first starts.
    """
    with default_settings(
        spark, _STATE_DEFAULTS | {SHUFFLE_PARTITIONS: str(task_count(spark))}
    ):
        return [
            (writer.trigger(**trigger) if trigger else writer).start() for writer in job
        ]


def run_available_now(spark: SparkSession, job: Job) -> None:
    """Process all currently available data, then stop."""
    queries = start(spark, job, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
