"""Tests for streaming jobs with late data, invoices split across batches, restarts and crashes."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.building import (
    SHOP_LINES,
    make_feed_row,
    make_source_df,
    line,
    replace_in_sheet_xml,
    make_upload_row,
    write_sources,
    make_yearly_workbook,
)
from tests.comparing import assert_same_rows, run_sql
from tillframe import runtime
from tillframe.operators import segmentation
from tillframe.plans import customers
from tillframe.queries import common
from tillframe.queries.loading import workbook_ingest
from tillframe.queries.streams import stream_kmeans_update, stream_workbook_ingest
from tillframe.queries.updates import RFM_UPSERT_SQL
from tillframe.runtime import create_literal_df
from tillframe.settings import RuleThresholds, Settings
from tillframe.sources import inputs, tables
from tillframe.sources.revisions import VersionedTable
from tillframe.sources.warehouse import Warehouse
from tillframe.streaming import basket_pairs, lines, running, tiers, uploads
from tillframe.streaming.replay import replay_archive


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append rows to the landing directory and run a job, optionally first simulating a crash after a table write."""
    landing_dir = str(tmp_path / "landing")

    def append_and_run(warehouse, job, df, crash_after=None):
        df.write.mode("append").parquet(landing_dir)
        stream_df = running.read_landing(spark, landing_dir, df.schema.toDDL())
        if crash_after:
            original_store = VersionedTable._store

            def store_and_crash(table, *args):
                original_store(table, *args)
                if table.path == warehouse.path(crash_after):
                    raise InterruptedError("crash")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash"
            ):
                patch.setattr(VersionedTable, "_store", store_and_crash)
                running.run_available_now(spark, job(warehouse, stream_df))
        running.run_available_now(spark, job(warehouse, stream_df))

    return append_and_run


def _make_feed_df(spark, *raw_lines, received_at="2011-12-01 10:05"):
    return make_source_df(
        spark, [make_feed_row(1, row, received_at) for row in raw_lines], "line_feed"
    )


def test_customer_rfm_handles_crash_and_out_of_order_lines(spark, warehouse, deliver):
    return_line = line("C1", quantity=-3)
    latest_line = line("2", when="2011-12-08 10:00")
    deliver(warehouse, lines.customer_activity, _make_feed_df(spark, return_line))
    assert lines.read_customer_rfm(warehouse).collect() == []
    deliver(
        warehouse,
        lines.customer_activity,
        _make_feed_df(spark, latest_line),
        crash_after=lines.CUSTOMER_ACTIVITY,
    )
    deliver(
        warehouse,
        lines.customer_activity,
        _make_feed_df(
            spark, return_line, latest_line, line("2", "SPOON", "2009-01-01 10:00")
        ),
    )
    assert_same_rows(
        lines.read_customer_rfm(warehouse),
        [(1, 1, 1, Decimal("-2.5"), datetime(2011, 12, 8, 10))],
    )


def test_feed_quality_aggregates_delivery_across_micro_batches(
    spark, warehouse, deliver
):
    deliver(warehouse, lines.feed_quality, _make_feed_df(spark, *SHOP_LINES[:9]))
    deliver(warehouse, lines.feed_quality, _make_feed_df(spark, *SHOP_LINES[9:]))
    assert_same_rows(
        warehouse.revised(lines.FEED_QUALITY).read(), [(1, 15, 1, 1, 2, 1, 10, 5)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_and_undated_rows_are_quarantined(spark, warehouse, deliver):
    future_line = line("1", when="2030-01-01 10:00")
    on_time_line = line("C2", when="2011-11-24 10:05", quantity=-2)
    deliver(
        warehouse,
        lines.daily_returns,
        _make_feed_df(spark, future_line, line("3", when=None)),
    )
    deliver(
        warehouse,
        lines.daily_returns,
        _make_feed_df(spark, on_time_line, line("4", when="2011-11-24 10:04")),
    )
    assert_same_rows(
        lines.read_daily_returns(warehouse),
        [(date(2030, 1, 1), Decimal("2.5"), 0, 0.0), (date(2011, 11, 24), 0, 5, None)],
    )
    quarantined_df = (
        warehouse.revised(lines.LATE_LINES).read().select("invoice", "reason")
    )
    assert_same_rows(quarantined_df, [("3", "undated"), ("4", "late")])


def test_tier_totals_are_not_double_counted_after_crash(spark, warehouse, deliver):
    segments_df = create_literal_df(
        spark, [(1, 0, 1, Decimal(1), 0, "Loyal")], tables.CUSTOMER_SEGMENTS.schema
    )
    warehouse.replace(tables.CUSTOMER_SEGMENTS, segments_df)
    deliver(warehouse, lines.tier_revenue, _make_feed_df(spark, line("1")))
    next_batch_df = _make_feed_df(
        spark, line("1"), line("2"), line("3", customer_id=2, quantity=2)
    )
    deliver(
        warehouse, lines.tier_revenue, next_batch_df, crash_after=lines.TIER_REVENUE
    )
    totals_df = warehouse.revised(lines.TIER_REVENUE).read().drop("invoice_day")
    assert_same_rows(totals_df, [("Loyal", 2, 5), ("Unassigned", 1, 5)])


@pytest.mark.parametrize("broadcast_limit", [0, runtime.BROADCAST_LIMIT_BYTES])
def test_pair_counts_match_brute_force_after_each_batch(
    spark, warehouse, deliver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    warehouse = Warehouse(
        spark,
        Settings(warehouse.settings.folders, basket=RuleThresholds(min_support=0.3)),
    )
    # A and B start frequent, drop below min support while their baskets keep growing, then recover. X starts infrequent.
    batches = [
        {"1": "AB", "2": "AB", "3": "AXY", "4": "Y"},
        {"3": "B", "4": "X", **dict.fromkeys("56789", "XY"), "10": "Z", "11": "Z"},
        {"1": "AX", "5": "AB", "6": "AB", "12": "Y"},
    ]
    baskets = {}
    for batch, crash_after in zip(batches, (None, basket_pairs.PAIR_COUNTS, None)):
        feed_df = _make_feed_df(
            spark,
            *[
                line(invoice, item)
                for invoice, items in batch.items()
                for item in items
            ],
        )
        deliver(warehouse, basket_pairs.count_pairs, feed_df, crash_after)
        baskets |= {
            invoice: baskets.get(invoice, "") + items
            for invoice, items in batch.items()
        }
        frequent_itemsets = brute_force.count_frequent_itemsets(
            list(baskets.values()), "0.3"
        )
        expected = [
            (*items, freq, freq / len(baskets))
            for items, freq in frequent_itemsets.items()
            if len(items) == 2
        ]
        assert_same_rows(basket_pairs.read_frequent_pairs(warehouse), expected)


def test_large_first_invoice_stores_no_pairs_and_steady_state_batches_skip_history_scan(
    spark, warehouse, deliver, monkeypatch
):
    deliver(
        warehouse,
        basket_pairs.count_pairs,
        _make_feed_df(spark, *[line("0", f"P{item}") for item in range(1000)]),
    )
    assert warehouse.revised(basket_pairs.PAIR_COUNTS).read().count() == 0
    small_basket_lines = [
        line(str(invoice), item)
        for invoice in range(1, 200)
        for item in ("P1", "P2")[: 1 + invoice % 2]
    ]
    deliver(
        warehouse, basket_pairs.count_pairs, _make_feed_df(spark, *small_basket_lines)
    )

    original_read = VersionedTable.read
    read_paths = []
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda table, *as_of: read_paths.append(table.path)
        or original_read(table, *as_of),
    )
    deliver(
        warehouse,
        basket_pairs.count_pairs,
        _make_feed_df(spark, line("1", "P2"), line("2", "P2")),
    )
    assert_same_rows(
        basket_pairs.read_frequent_pairs(warehouse), [("P1", "P2", 102, 0.51)]
    )
    assert warehouse.path(basket_pairs.BASKET_ENTRIES) not in read_paths


def test_each_upload_is_loaded_exactly_once(spark, warehouse, deliver):
    content = make_yearly_workbook(SHOP_LINES)
    first_batch_df = make_source_df(
        spark,
        [
            make_upload_row(1, content),
            make_upload_row(2, replace_in_sheet_xml(content, "2006/main", "}")),
        ],
        "workbooks",
    )
    deliver(
        warehouse,
        uploads.load_workbooks,
        first_batch_df,
        crash_after=uploads.UPLOADED_LINES,
    )
    deliver(
        warehouse,
        uploads.load_workbooks,
        make_source_df(spark, [make_upload_row(3, content)], "workbooks"),
    )
    loaded_df = warehouse.revised(uploads.UPLOADED_LINES).read()
    assert_same_rows(loaded_df.groupBy("workbook_id").count(), [(1, 15), (3, 15)])
    assert_same_rows(
        warehouse.revised(uploads.FAILED_UPLOADS).read(), [(2, "a.xlsx", "unreadable")]
    )


def test_streaming_ingest_matches_batch_ingest(spark, small_folder):
    assert_same_rows(
        stream_workbook_ingest(spark, small_folder),
        workbook_ingest(spark, small_folder),
    )


def test_streaming_kmeans_warm_starts_from_previous_centres(
    spark, small_folder, tmp_path
):
    warehouse = common.create_warehouse_with_silver(spark, small_folder)
    customers.store_customer_values(warehouse)
    initial_model = segmentation.build_preset_model(
        warehouse.revised(tables.CUSTOMER_RFM).read()
    )
    warehouse.replace(tables.SEGMENT_MODEL, initial_model.to_table(spark))
    replay_archive(
        warehouse,
        tiers.follow_customers,
        inputs.line_feed(spark, small_folder),
        "batch_id",
        str(tmp_path),
        waves=2,
    )

    live_tiers = tiers.read_live_tiers(warehouse).collect()
    assert_same_rows(
        [row[:4] for row in live_tiers],
        [row[:4] for row in run_sql(small_folder, RFM_UPSERT_SQL)[1]],
    )
    rfm_values = brute_force.rfm_matrix(live_tiers)
    points = (
        np.copysign(np.log1p(np.abs(rfm_values)), rfm_values)
        - initial_model.scaling.offsets
    ) / initial_model.scaling.scales
    previous_centres = np.array(tiers.read_live_model(warehouse, update_no=1).centres)
    centres, _ = brute_force.run_lloyd(points, previous_centres)
    labels = brute_force.pairwise_distances(points, centres).argmin(axis=1)
    assert [row.cluster_label for row in live_tiers] == brute_force.tiers(
        rfm_values, labels
    )

    drift = (
        warehouse.revised(tiers.CLUSTER_DRIFT)
        .read()
        .orderBy("update_no", "cluster")
        .collect()
    )
    assert [row.update_no for row in drift] == [0] * 4 + [1] * 4 + [2] * 4
    assert np.allclose([row[4:7] for row in drift[-4:]], centres)
    assert np.allclose(
        [row.centre_shift for row in drift[-4:]],
        np.linalg.norm(centres - previous_centres, axis=1),
    )
    assert [row.customers for row in drift[-4:]] == np.bincount(labels).tolist()


def test_tiers_initialise_without_historical_customers(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, line_feed=[make_feed_row(4, row) for row in SHOP_LINES]
    )
    drift_df = stream_kmeans_update(spark, source_dir).select(
        "update_no", "last_batch_id", "cluster_label", "customers"
    )
    assert_same_rows(drift_df, [(1, 4, tier, 1) for tier in brute_force.TIERS[:4]])
