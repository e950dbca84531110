"""Versioned Parquet tables for upserts and streaming sinks.

Each numbered revision has its own directory and becomes visible only once its write is committed. An
interrupted update therefore leaves the table unchanged, and retrying a revision is idempotent. Updates
write only the changed rows. Superseded directories are retained for time travel reads; those older than
the second most recent full snapshot may be expired.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillframe import files
from tillframe.runtime import create_literal_df
from tillframe.schemas import conform_to_schema

_FULL = "full"
_CHANGES = "changes"
_CONSOLIDATED = "gathered"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a full snapshot plus subsequent changes. Supports only one writer at a time.

    Key columns must not be null. A keyed table is compacted into a new snapshot every ``compact_after``
    revisions. A table without a key is append-only, so snapshots would repeatedly rewrite its entire
    history. It uses tiered compaction instead: every ``compact_after`` revisions are consolidated into one
    directory, every ``compact_after`` of those into another, and so on. In both cases, a read scans only
    a few directories.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    compact_after: int = 16

    def latest_revision(self) -> int:
        """Return the latest committed revision, or -1 if the table has never been written."""
        return max(
            next(self._finished(revision_type), -1)
            for revision_type in (_FULL, _CHANGES)
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state as of revision ``as_of``."""
        base_revision = next(self._finished(_FULL, as_of), -1)
        return (
            self._updated(base_revision, as_of)
            if self.key
            else self._extended(base_revision, as_of)
        )

    def changes(self, revision: int) -> DataFrame:
        """Return the rows written by the ``upsert`` at ``revision``."""
        return self._load(_CHANGES, [revision]).drop("revision")

    def replace(self, rows: DataFrame, revision: int) -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot."""
        self._store(_FULL, revision, rows)

    def upsert(self, rows: DataFrame, revision: int) -> None:
        """Insert ``rows``, replacing any existing rows with the same key."""
        self._store(_CHANGES, revision, rows)
        base_revision = next(self._finished(_FULL, revision - 1), -1)
        span = self._span(revision)
        # A snapshot from an earlier attempt at this revision would shadow the changes just written.
        has_stale_snapshot = next(self._finished(_FULL), -1) == revision
        if has_stale_snapshot or (
            self.key and revision - base_revision >= self.compact_after
        ):
            self.replace(
                (self._updated if self.key else self._extended)(
                    base_revision, revision
                ),
                revision,
            )
        elif not self.key and 1 < span <= revision - base_revision:
            previous_df = self._added(revision - span, revision - 1)
            self._store(
                _CONSOLIDATED,
                revision,
                previous_df.unionByName(self.changes(revision)).hint("rebalance"),
            )

    def _updated(self, base_revision: int, as_of: int | None) -> DataFrame:
        change_revisions = list(
            takewhile(
                lambda revision: revision > base_revision,
                self._finished(_CHANGES, as_of),
            )
        )
        snapshot_df = self._load(_FULL, [base_revision] if base_revision >= 0 else [])
        if not change_revisions:
            return snapshot_df.drop("revision")
        changes_df = self._load(_CHANGES, change_revisions)
        snapshot_df = snapshot_df.join(changes_df, list(self.key), "left_anti")
        if len(change_revisions) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("revision"))
            )
            changes_df = (
                changes_df.withColumn("age", row_number).where("age = 1").drop("age")
            )
        return changes_df.unionByName(snapshot_df).drop("revision")

    def _extended(self, base_revision: int, as_of: int | None) -> DataFrame:
        snapshot_df = self._load(
            _FULL, [base_revision] if base_revision >= 0 else []
        ).drop("revision")
        return snapshot_df.unionByName(self._added(base_revision, as_of))

    def _added(self, after_revision: int, max_revision: int | None) -> DataFrame:
        """Read the rows appended in ``(after_revision, max_revision]`` from as few directories as possible."""
        change_revisions, consolidated_revisions = [], []
        while (
            revision := next(self._finished(_CHANGES, max_revision), -1)
        ) > after_revision:
            span_start = revision - self._span(revision)
            use_consolidated = (
                after_revision <= span_start
                and files.has_success_marker(
                    self.spark, self._folder(_CONSOLIDATED, revision)
                )
            )
            (consolidated_revisions if use_consolidated else change_revisions).append(
                revision
            )
            max_revision = span_start if use_consolidated else revision - 1
        return (
            self._load(_CHANGES, change_revisions)
            .unionByName(self._load(_CONSOLIDATED, consolidated_revisions))
            .drop("revision")
        )

    def _span(self, revision: int) -> int:
        """Return the number of revisions to consolidate at ``revision``.

        This is the largest power of ``compact_after`` that divides ``revision + 1``.
        """
        span = 1
        while (
            self.compact_after > 1 and (revision + 1) % (span * self.compact_after) == 0
        ):
            span *= self.compact_after
        return span

    def _folder(self, revision_type: str, revision: int) -> str:
        return f"{self.path}/{revision_type}/revision={revision}"

    def _finished(
        self, revision_type: str, max_revision: int | None = None
    ) -> Iterator[int]:
        """Yield the committed revisions of the given type, newest first."""
        names = files.list_directory(self.spark, f"{self.path}/{revision_type}")
        revisions = [
            int(name.removeprefix("revision="))
            for name in names
            if name.startswith("revision=")
        ]
        for revision in sorted(revisions, reverse=True):
            if (
                max_revision is None or revision <= max_revision
            ) and files.has_success_marker(
                self.spark, self._folder(revision_type, revision)
            ):
                yield revision

    def _load(self, revision_type: str, revisions: list[int]) -> DataFrame:
        schema = f"{self.schema}, revision bigint"
        if not revisions:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{revision_type}"
        )
        return reader.parquet(
            *[self._folder(revision_type, revision) for revision in revisions]
        )

    def _store(self, revision_type: str, revision: int, rows: DataFrame) -> None:
        if revision < self.latest_revision():
            raise ValueError(
                f"{self.path} is already past revision {revision}; has its job lost its progress?"
            )
        files.get_overwrite_writer(conform_to_schema(rows, self.schema)).parquet(
            self._folder(revision_type, revision)
        )
