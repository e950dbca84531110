"""Tests for warehouse tables, versioned tables, CSV reports, settings and the shared checkpoint directory."""

import csv
from datetime import date
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.comparing import assert_same_rows
from tillframe import files, runtime
from tillframe.runtime import create_literal_df
from tillframe.settings import WarehousePaths, Settings
from tillframe.sources.reports import Report
from tillframe.sources.revisions import VersionedTable
from tillframe.sources.tables import Table
from tillframe.sources.warehouse import MissingTableError, UnfinishedTableError

SCHEMA = "id bigint, label string"
LABELS_TABLE = Table("gold", "labels", SCHEMA)


def _make_failing_df(spark):
    """Return a DataFrame whose last task raises a simulated error."""
    return spark.range(4, numPartitions=4).selectExpr(
        "id", "if(id < 3, 'new', raise_error('lost')) AS label"
    )


def test_missing_table_raises_or_reads_as_empty(warehouse):
    with pytest.raises(MissingTableError, match="labels"):
        warehouse.read(LABELS_TABLE)
    assert warehouse.read_or_empty(LABELS_TABLE).collect() == []


def test_reading_partially_written_table_raises(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(LABELS_TABLE, _make_failing_df(spark))
    for read in (warehouse.read, warehouse.read_or_empty):
        with pytest.raises(UnfinishedTableError, match="labels"):
            read(LABELS_TABLE)


def test_failed_overwrite_preserves_existing_tables(spark, warehouse):
    other_table = Table("gold", "other", SCHEMA)
    old_df, new_df = (
        create_literal_df(spark, [(1, label)], SCHEMA) for label in ("old", "new")
    )
    assert warehouse.replace_together({other_table: old_df, LABELS_TABLE: old_df}) == {
        other_table: 1,
        LABELS_TABLE: 1,
    }
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_together(
            {other_table: new_df, LABELS_TABLE: _make_failing_df(spark)}
        )
    assert_same_rows(
        warehouse.read(other_table).union(warehouse.read(LABELS_TABLE)),
        [(1, "old")] * 2,
    )
    warehouse.replace(LABELS_TABLE, new_df)
    assert_same_rows(warehouse.read(LABELS_TABLE), [(1, "new")])


def test_table_survives_crash_between_renames(spark, warehouse, monkeypatch):
    original_move = files.move

    def move_and_crash(*args):
        original_move(*args)
        raise InterruptedError

    warehouse.replace(LABELS_TABLE, create_literal_df(spark, [(1, "old")], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_and_crash)
        warehouse.replace(LABELS_TABLE, create_literal_df(spark, [(1, "new")], SCHEMA))
    assert_same_rows(warehouse.read(LABELS_TABLE), [(1, "new")])
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(LABELS_TABLE, _make_failing_df(spark))
    assert_same_rows(warehouse.read(LABELS_TABLE), [(1, "new")])


def test_table_without_key_reads_from_compacted_directories(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, compact_after=2)
    for revision in (0, 1, 2, 3, 3, 4, 5, 6):
        table.upsert(create_literal_df(spark, [(revision, "a")], SCHEMA), revision)
    assert_same_rows(table.read(), [(revision, "a") for revision in range(7)])
    assert_same_rows(table.read(as_of=2), [(revision, "a") for revision in range(3)])
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {
        "gathered/revision=3",
        "gathered/revision=5",
        "changes/revision=6",
    }


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=("id",), compact_after=3)
    expected, history = {}, []
    for revision, keys in enumerate([(1, 2), (2, 3), (), (1, 4), (1,)]):
        changes = {key: f"revision {revision}" for key in keys}
        table.upsert(create_literal_df(spark, list(changes.items()), SCHEMA), revision)
        expected = expected | changes
        history.append(expected)
        assert_same_rows(table.read(), expected.items())
    assert (tmp_path / "full" / "revision=2").exists()
    assert_same_rows(table.read(as_of=1), history[1].items())


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=("id",))
    table.replace(create_literal_df(spark, [(1, "old"), (9, "old")], SCHEMA), 0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(_make_failing_df(spark), 1)
    assert table.latest_revision() == 0
    assert_same_rows(table.read(), [(1, "old"), (9, "old")])
    for _ in range(2):
        table.upsert(create_literal_df(spark, [(1, "new")], SCHEMA), 1)
    assert_same_rows(table.read(), [(1, "new"), (9, "old")])
    with pytest.raises(ValueError, match="already past revision 0"):
        table.upsert(create_literal_df(spark, [], SCHEMA), 0)


def test_report_round_trip_preserves_labels_and_order(spark, tmp_path, as_on_a_cluster):
    chars = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é", "a"]
    labels = [
        None,
        "null",
        "NaN",
        "x" * 5000,
        *sorted({"".join(parts) for parts in product(chars, repeat=3)}),
    ]
    rows = [(label, index) for index, label in enumerate(labels)]
    report = Report("labels", "label string, id bigint", order_by=("id",))
    report.write(create_literal_df(spark, [("stale", 0)], report.schema), str(tmp_path))
    assert report.write(
        create_literal_df(spark, rows[::-1], report.schema), str(tmp_path)
    ) == len(rows)
    assert_same_rows(report.read(spark, str(tmp_path)), rows)

    written_labels = []
    for part_file in sorted((tmp_path / "labels").glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            written_labels += [row["label"] for row in csv.DictReader(file)]
    assert written_labels == [label or "" for label in labels]


def test_example_settings_match_defaults():
    example = Settings.from_file(
        str(Path(__file__).parent.parent / "settings.example.toml")
    )
    assert example == Settings(example.folders)


def test_settings_override_defaults_and_reject_unknown_keys(tmp_path):
    path = tmp_path / "settings.toml"
    text = 'snapshot_date = 2012-01-01\n[folders]\nroot = "/w/"\ngold = "/g"\n[cleaning]\ncountry = "*"\n'
    path.write_text(text)
    settings = Settings.from_file(str(path))
    assert settings.folders == WarehousePaths(
        "/w/workbooks", "/w/bronze", "/w/silver", "/g", "/w/reports", "/w/streams"
    )
    assert (settings.snapshot_date, settings.cleaning.country) == (
        date(2012, 1, 1),
        None,
    )
    path.write_text(text + "contry = 'France'\n")
    with pytest.raises(TypeError, match="contry"):
        Settings.from_file(str(path))


def test_temporary_table_deletes_only_its_own_files(spark):
    checkpointed_df = runtime.checkpoint_to_parquet(spark.range(3))
    with runtime.temporary_table(spark.range(5)) as temp_df:
        assert temp_df.count() == 5
        temp_files = temp_df.inputFiles()
    assert not any(files.exists(spark, path) for path in temp_files)
    assert checkpointed_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared"
    runtime.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
