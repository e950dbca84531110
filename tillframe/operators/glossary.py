"""Dictionary encoding of the most frequent strings, to reduce row size during shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.runtime import checkpoint_with_metrics

# The dictionary is broadcast, so these limits cap it at 10 MB of text regardless of table size.
_MOST_ENTRIES = 50_000
_LONGEST_ENTRY_BYTES = 200


@dataclass(frozen=True)
class EncodingDictionary:
    """Integer IDs for value combinations of the string ``columns``, and their total size in the source sample."""

    columns: Sequence[str]
    entries: DataFrame
    sampled_bytes: int

    @classmethod
    def of(cls, sample_df: DataFrame, columns: Sequence[str]) -> EncodingDictionary:
        """Build a dictionary of the most frequent repeated combinations, skipping oversized ones and any with nulls."""
        entry_bytes = sum(F.octet_length(name) for name in columns)
        repeated_df = (
            sample_df.where(entry_bytes <= _LONGEST_ENTRY_BYTES)
            .groupBy(*columns)
            .count()
            .where("count > 1")
        )
        most_frequent_df = repeated_df.orderBy(F.desc("count")).limit(_MOST_ENTRIES)
        entries_df, metrics = checkpoint_with_metrics(
            most_frequent_df.withColumn("_entry", F.monotonically_increasing_id()),
            size=F.sum(entry_bytes * F.col("count")),
        )
        return cls(columns, entries_df.drop("count"), metrics["size"] or 0)

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Replace strings with their dictionary ID. Rows with no dictionary entry keep their original values."""
        joined_df = rows.join(F.broadcast(self.entries), list(self.columns), "left")
        return joined_df.withColumns(
            {name: F.when(F.isnull("_entry"), F.col(name)) for name in self.columns}
        )

    def restore(self, rows: DataFrame) -> DataFrame:
        """Decode rows encoded by ``shorten``."""
        aliases = {name: f"_listed_{name}" for name in self.columns}
        joined_df = rows.join(
            F.broadcast(self.entries.withColumnsRenamed(aliases)), "_entry", "left"
        )
        decoded_cols = {name: F.coalesce(name, aliases[name]) for name in self.columns}
        return joined_df.withColumns(decoded_cols).drop("_entry", *aliases.values())
