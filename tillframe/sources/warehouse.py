"""Read and write warehouse tables and reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillframe import files
from tillframe.runtime import create_literal_df
from tillframe.schemas import conform_to_schema
from tillframe.settings import Settings
from tillframe.sources.reports import Report
from tillframe.sources.revisions import VersionedTable
from tillframe.sources.tables import Table


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written by an upstream job."""


class UnfinishedTableError(OSError):
    """Raised when a table's directory exists but its write was never committed."""


@dataclass(frozen=True)
class Warehouse:
    """Access to the warehouse layers configured in ``settings`` through a Spark session.

    Each table is a plain Parquet directory that other tools can read. A new version is staged in the layer's
    ``pending`` directory and then renamed into place. The previous version is archived in ``retired``, where
    it stays until the storage owner expires it.
    """

    spark: SparkSession
    settings: Settings

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{getattr(self.settings.folders, table.layer)}/{table.name}"

    def pending_path(self, table: Table) -> str:
        """Return the staging directory for the table's next version."""
        return f"{getattr(self.settings.folders, table.layer)}/pending/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read a committed table with its declared schema."""
        return (
            self.spark.read.schema(table.schema)
            .parquet(self._finished_path(table))
            .select(*table.columns)
        )

    def partition_values(self, table: Table) -> list[str]:
        """List the values of a committed table's first partition column, parsed from directory names."""
        prefix = f"{table.partition_by[0]}="
        names = files.list_directory(self.spark, self._finished_path(table))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist. Other errors propagate."""
        try:
            return self.read(table)
        except MissingTableError:
            return create_literal_df(self.spark, [], table.schema)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table and return its row count. A failed write leaves the previous version intact."""
        return self.replace_together({table: rows})[table]

    def replace_together(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, int]:
        """Overwrite tables that must stay consistent, staging all of them before publishing any."""
        row_counts = {}
        for table, df in dfs_by_table.items():
            self._finish_publishing(table)
            observed_df, observation = self._counted(table, df)
            files.get_overwrite_writer(observed_df).partitionBy(
                *table.partition_by
            ).parquet(self.pending_path(table))
            row_counts[table] = observation.get["rows"]
        for table in dfs_by_table:
            if files.exists(self.spark, self.path(table)):
                archive_dir = f"{getattr(self.settings.folders, table.layer)}/retired/{table.name}"
                files.move(
                    self.spark,
                    self.path(table),
                    f"{archive_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
                )
            files.move(self.spark, self.pending_path(table), self.path(table))
        return row_counts

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append to a committed table and return the number of rows written.

        Each task commits its files on completion. An interrupted write can therefore leave some new rows
        visible, but leaves no output in a temporary directory for the next write to pick up.
        """
        self._finish_publishing(table)
        observed_df, observation = self._counted(table, rows)
        writer = observed_df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2"
        )
        writer.partitionBy(*table.partition_by).parquet(self.path(table))
        return observation.get["rows"]

    def replace_partitions(
        self, table: Table, rows: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the partitions for ``partition_values``, leaving all others unchanged."""
        (partition_column,) = table.partition_by
        path = self.path(table)
        observation = Observation()
        rebalanced_df = conform_to_schema(rows, table.schema).hint(
            "rebalance", partition_column
        )
        writer = rebalanced_df.observe(
            observation, F.collect_set(partition_column).alias("written")
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_column
        ).parquet(path)
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those individually.
        unwritten_partitions = {
            f"{partition_column}={value}"
            for value in set(partition_values) - set(observation.get["written"])
        }
        for stale_partition in unwritten_partitions.intersection(
            files.list_directory(self.spark, path)
        ):
            files.get_overwrite_writer(
                rebalanced_df.drop(partition_column).limit(0)
            ).parquet(f"{path}/{stale_partition}")
        files.write_success_marker(self.spark, path)

    def revised(self, table: Table) -> VersionedTable:
        """Open the table as a ``VersionedTable``, which is updated in numbered revisions."""
        return VersionedTable(self.spark, self.path(table), table.schema, table.key)

    def write_report(self, report: Report, rows: DataFrame) -> int:
        """Overwrite a CSV report and return its row count."""
        return report.write(rows, self.settings.folders.reports)

    def read_report(self, report: Report) -> DataFrame:
        """Read a CSV report with its declared schema."""
        return report.read(self.spark, self.settings.folders.reports)

    def _finished_path(self, table: Table) -> str:
        """Return the table's directory, or its staging directory if publishing stopped between the two renames."""
        for path in (self.path(table), self.pending_path(table)):
            if files.has_success_marker(self.spark, path):
                return path
            if files.exists(self.spark, path):
                raise UnfinishedTableError(
                    f"{table.layer} table {table.name} is only partly written: {path}"
                )
        raise MissingTableError(
            f"{table.layer} table {table.name} has not been stored yet: {self.path(table)}"
        )

    def _finish_publishing(self, table: Table) -> None:
        if not files.exists(self.spark, self.path(table)) and files.has_success_marker(
            self.spark, self.pending_path(table)
        ):
            files.move(self.spark, self.pending_path(table), self.path(table))

    def _counted(self, table: Table, rows: DataFrame) -> tuple[DataFrame, Observation]:
        observation = Observation()
        return (
            conform_to_schema(rows, table.schema).observe(
                observation, F.count("*").alias("rows")
            ),
            observation,
        )
