"""Tests for incrementally merging feed batches into warehouse tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import (
    SHOP_LINES,
    make_cleaned_df,
    make_feed_row,
    make_source_df,
    line,
)
from tests.comparing import assert_same_rows
from tillframe import runtime
from tillframe.operators import rfm
from tillframe.plans import customers, silver
from tillframe.sources.revisions import VersionedTable
from tillframe.sources.tables import (
    CUSTOMER_ORDERS,
    CUSTOMER_PROGRESS,
    CUSTOMER_RFM,
    TRANSACTIONS_CLEAN,
)
from tillframe.sources.warehouse import Warehouse

FEED = [
    make_feed_row(2, line("1002", " Red Mug", "2011-12-09 12:50", quantity=4)),
    make_feed_row(2, line("1002", "SPOON", "2009-01-01 10:00")),
    make_feed_row(5, line("1002", "spoon", "2009-01-01 10:00")),
    make_feed_row(
        5, line(None, None, None, stock_code=None, quantity=None, customer_id=2)
    ),
    make_feed_row(5, line("1011", customer_id=3)),
    make_feed_row(7, line("1012", customer_id=None)),
]


@pytest.fixture
def stored(spark, warehouse):
    silver.store_clean_lines(warehouse, make_source_df(spark, SHOP_LINES))
    return warehouse


@pytest.mark.parametrize("broadcast_limit", [0, runtime.BROADCAST_LIMIT_BYTES])
def test_merge_inserts_each_line_once(
    spark, stored, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    feed_df = make_source_df(spark, FEED, "line_feed")
    assert silver.merge_feed(stored, feed_df) == {2: 1, 5: 2, 7: 0}
    assert silver.merge_delivery(stored, feed_df) == 0
    assert_same_rows(
        silver.read_clean_lines(stored), make_cleaned_df(spark, SHOP_LINES + FEED)
    )
    assert dict(
        stored.read(TRANSACTIONS_CLEAN).groupBy("first_batch").count().collect()
    ) == {None: 9, 2: 1, 5: 2}


def test_merge_retry_completes_partial_write(spark, stored, monkeypatch):
    original_append = Warehouse.append
    feed_df = make_source_df(spark, FEED, "line_feed")

    def append_subset_and_crash(warehouse, table, df):
        original_append(warehouse, table, df.where(F.col("customer_id") == 1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", append_subset_and_crash)
        silver.merge_delivery(stored, feed_df)
    assert silver.read_clean_lines(stored).count() == 10
    assert silver.merge_delivery(stored, feed_df) == 2
    assert_same_rows(
        silver.read_clean_lines(stored), make_cleaned_df(spark, SHOP_LINES + FEED)
    )


def test_merge_feed_reads_silver_once_and_writes_per_batch(spark, stored, monkeypatch):
    original_read, tables_read = Warehouse.read, []

    def spy_read(warehouse, table):
        tables_read.append(table)
        return original_read(warehouse, table)

    monkeypatch.setattr(Warehouse, "read", spy_read)
    silver.merge_feed(stored, make_source_df(spark, FEED, "line_feed"))
    assert tables_read == [TRANSACTIONS_CLEAN]
    writes = (
        stored.read(TRANSACTIONS_CLEAN)
        .select("write_no", "first_batch")
        .distinct()
        .collect()
    )
    assert [write.first_batch for write in sorted(writes)] == [None, 2, 5]


def test_shuffle_partitions_scale_with_feed_size(spark, stored, monkeypatch):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_counts = []
    monkeypatch.setattr(silver, "_FEWEST_LINES_PER_TASK", 1)
    monkeypatch.setattr(
        silver,
        "merge_delivery",
        lambda *_: partition_counts.append(int(spark.conf.get(conf_key))),
    )
    for num_batches in (1, 5):
        silver.merge_feed(
            stored,
            spark.range(num_batches * 1024).selectExpr("id DIV 1024 AS batch_id"),
        )
    assert partition_counts[1] > 4 * partition_counts[0]
    assert spark.conf.get(conf_key, None) is None


def test_merge_feed_resumes_after_crash_between_batches(spark, stored, monkeypatch):
    original_append = Warehouse.append
    feed_df = make_source_df(spark, FEED, "line_feed")

    def append_and_crash(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", append_and_crash)
        silver.merge_feed(stored, feed_df)
    assert silver.read_clean_lines(stored).count() == 10
    assert silver.merge_feed(stored, feed_df) == {2: 0, 5: 2, 7: 0}
    assert silver.merge_feed(stored, feed_df) == {2: 0, 5: 0, 7: 0}
    assert_same_rows(
        silver.read_clean_lines(stored), make_cleaned_df(spark, SHOP_LINES + FEED)
    )


def test_merge_feed_ignores_empty_feeds_duplicates_and_null_batch_ids(spark, stored):
    feed_df = make_source_df(spark, FEED, "line_feed")
    null_batch_df = feed_df.withColumns(
        {"batch_id": F.lit(None), "quantity": F.lit(99)}
    )
    assert silver.merge_feed(stored, feed_df.limit(0)) == {}
    assert silver.merge_feed(stored, feed_df.where("batch_id = 7")) == {7: 0}
    assert silver.merge_feed(stored, feed_df.union(feed_df).union(null_batch_df)) == {
        2: 1,
        5: 2,
        7: 0,
    }
    assert_same_rows(
        silver.read_clean_lines(stored), make_cleaned_df(spark, SHOP_LINES + FEED)
    )


def test_apply_delivery_is_idempotent(spark, stored):
    initial_revision = customers.store_customer_values(stored)
    for _ in range(2):
        customers.apply_delivery(stored, make_source_df(spark, FEED, "line_feed"))
        assert_same_rows(
            customers.get_customer_changes(stored, since=initial_revision),
            [
                (1, 0, 2, 19, "updated"),
                (2, 39, 1, -8, "unchanged"),
                (3, 8, 1, Decimal("-2.5"), "inserted"),
                (4, 8, 1, 3, "unchanged"),
                (6, -1, 1, Decimal("2.5"), "unchanged"),
            ],
        )


def _assert_rfm_up_to_date(warehouse):
    assert_same_rows(
        warehouse.revised(CUSTOMER_RFM).read(),
        rfm.rfm_values(silver.read_clean_lines(warehouse)),
    )


@pytest.mark.parametrize("broadcast_limit", [0, runtime.BROADCAST_LIMIT_BYTES])
def test_refresh_is_incremental_and_includes_earlier_merges(
    spark, stored, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    customers.store_customer_values(stored)
    original_fold_in = customers._fold_in
    line_counts = []

    def spy_fold_in(warehouse, lines_df, *args):
        line_counts.append(lines_df.count())
        original_fold_in(warehouse, lines_df, *args)

    monkeypatch.setattr(customers, "_fold_in", spy_fold_in)
    silver.merge_delivery(
        stored,
        make_source_df(
            spark, [make_feed_row(1, line("77", customer_id=6))], "line_feed"
        ),
    )
    customers.apply_delivery(stored, make_source_df(spark, FEED, "line_feed"))
    assert line_counts == [4]
    _assert_rfm_up_to_date(stored)


@pytest.mark.parametrize(
    "unwritten", [CUSTOMER_ORDERS, CUSTOMER_PROGRESS], ids=lambda table: table.name
)
def test_crash_after_merge_loses_no_data(spark, stored, monkeypatch, unwritten):
    customers.store_customer_values(stored)
    original_store = VersionedTable._store

    def store_or_crash(table, *args):
        if table.path == stored.path(unwritten):
            raise InterruptedError
        original_store(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "_store", store_or_crash)
        customers.apply_delivery(stored, make_source_df(spark, FEED, "line_feed"))
    assert stored.revised(CUSTOMER_RFM).read().count() >= 4
    customers.apply_delivery(
        stored,
        make_source_df(
            spark, [make_feed_row(8, line("77", customer_id=6))], "line_feed"
        ),
    )
    _assert_rfm_up_to_date(stored)


def test_rfm_is_recomputed_after_silver_reload(spark, stored):
    customers.store_customer_values(stored)
    silver.store_clean_lines(stored, make_source_df(spark, SHOP_LINES[:3]))
    customers.apply_delivery(stored, make_source_df(spark, FEED, "line_feed"))
    _assert_rfm_up_to_date(stored)
