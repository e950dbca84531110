"""Fault injection for verifying, on real warehouse storage, that an interrupted rebuild can be resumed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillframe import files
from tillframe.plans import rebuild
from tillframe.sources.tables import Table
from tillframe.sources.warehouse import Warehouse


class _SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


@dataclass(frozen=True)
class _FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after writing the data files of ``stop_at``, leaving no success marker."""

    stop_at: Table

    def replace_together(self, contents: Mapping[Table, DataFrame]) -> dict[Table, int]:
        if self.stop_at not in contents:
            return super().replace_together(contents)
        writer = files.get_overwrite_writer(contents[self.stop_at]).option(
            files.WRITE_MARKER_OPTION, "false"
        )
        writer.parquet(self.pending_path(self.stop_at))
        raise _SimulatedFailure


def rebuild_until(warehouse: Warehouse, table: Table) -> None:
    """Start a full rebuild and interrupt it while ``table`` is being written."""
    try:
        rebuild.run(
            _FaultInjectingWarehouse(warehouse.spark, warehouse.settings, table)
        )
    except _SimulatedFailure:
        return
    raise ValueError(f"a rebuild doesn't write the table {table.name}")
