"""File utilities built on the session's Hadoop FileSystem API, so they support any storage scheme."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
WRITE_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, which Spark adds as the last step of a write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker for writes where Spark doesn't add one."""
    fs, marker_path = _get_fs_and_path(spark, f"{path}/{SUCCESS_MARKER}")
    fs.create(marker_path, True).close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {target}")


def create_temp_dir(
    spark: SparkSession, parent: str, purpose: str
) -> tuple[str, Callable[[], bool]]:
    """Create a directory that is deleted on application exit. Return its path and a callback to delete it early."""
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path, lambda: fs.delete(hadoop_path, True)


def get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target and adds ``_SUCCESS``, regardless of session defaults."""
    options = {WRITE_MARKER_OPTION: "true", "partitionOverwriteMode": "static"}
    return rows.write.mode("overwrite").options(**options)
