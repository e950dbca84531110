"""Limit the size of Arrow batches of text sent to Python workers."""

from pyspark.sql import SparkSession

_MAX_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BYTES = 4 * 1024 * 1024


def limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it is explicitly configured.

    Spark's default is 64 MB. Each task holds several off-heap copies of a batch, in both the JVM and its
    Python worker, and neither releases that memory promptly.
    """
    if spark.conf.get(_MAX_BYTES_SETTING, None) is None:
        spark.conf.set(_MAX_BYTES_SETTING, _MAX_BYTES)
