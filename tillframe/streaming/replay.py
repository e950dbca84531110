"""Backfill a streaming job's tables by replaying an archive of past deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.sources.warehouse import Warehouse
from tillframe.streaming.running import Job, run_available_now, read_landing


def replay_archive(
    warehouse: Warehouse,
    job_factory: Callable[[Warehouse, DataFrame], Job],
    archive: DataFrame,
    sequence_col: str,
    landing_path: str,
    waves: int = 3,
) -> None:
    """Copy the whole archive, unchanged, to a landing folder in chunks, running the job after each chunk.

    The integer column ``sequence_col`` is split into at most ``waves`` consecutive ranges. The job stops after
    each one and resumes from its checkpoint, just as it does between scheduled runs.
    """
    spark = warehouse.spark
    min_seq, max_seq = archive.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_seq is None:
        return
    range_size = (max_seq - min_seq) // waves + 1
    for range_start in range(min_seq, max_seq + 1, range_size):
        chunk_df = archive.where(
            F.col(sequence_col).between(
                range_start, min(range_start + range_size - 1, max_seq)
            )
        )
        chunk_df.write.mode("append").parquet(landing_path)
        run_available_now(
            spark,
            job_factory(
                warehouse, read_landing(spark, landing_path, archive.schema.toDDL())
            ),
        )
