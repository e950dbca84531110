"""Readers for the four invoice line sources, each a Parquet table in the same source directory."""

from pyspark.sql import DataFrame, SparkSession

from tillframe import schemas


def source_path(source_dir: str, table_name: str) -> str:
    """Return the path to a source table, which may be a Parquet file or directory."""
    return f"{source_dir}/{table_name}.parquet"


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read historical invoice lines. They are typed but not cleaned, and any column may be null."""
    return spark.read.schema(schemas.LINE).parquet(
        source_path(source_dir, "invoice_lines")
    )


def line_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the point-of-sale feed, whose numbered batches include late-arriving and redelivered lines."""
    return spark.read.schema(schemas.FEED_LINE).parquet(
        source_path(source_dir, "line_feed")
    )


def sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read spreadsheet rows exported with every cell as a string."""
    return spark.read.schema(schemas.SHEET_ROW).parquet(
        source_path(source_dir, "sheet_rows")
    )


def workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read uploaded .xlsx files as binary content, one row per file."""
    return spark.read.schema(schemas.WORKBOOK).parquet(
        source_path(source_dir, "workbooks")
    )
