"""Incremental updates to the customer tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.lines import is_order
from tillframe.functions.numbers import total
from tillframe.operators import rfm, rfm_history
from tillframe.operators.joins import likely_matches, semi_join
from tillframe.operators.segmentation import SegmentModel
from tillframe.plans.silver import merge_delivery, read_clean_lines, list_write_numbers
from tillframe.runtime import Sized, create_literal_df
from tillframe.schemas import MEASURES
from tillframe.sources.revisions import VersionedTable
from tillframe.sources.tables import (
    CUSTOMER_ORDERS,
    CUSTOMER_PROGRESS,
    CUSTOMER_RFM,
    CUSTOMER_SEGMENTS,
    CUSTOMER_TOTALS,
    RFM_HISTORY,
    SEGMENT_MODEL,
)
from tillframe.sources.warehouse import Warehouse


def store_customer_values(warehouse: Warehouse) -> int:
    """Incrementally update the stored RFM values from silver and return the revision number.

    A progress table stores the last processed silver write as a high-water mark. Only later writes are read,
    whichever job made them, and merged into the stored customer orders and totals. If that write is no longer
    in silver, silver has been reloaded and the tables are fully refreshed. The high-water mark is written last
    and each revision builds on the previous one, so an interrupted update is safe to rerun.
    """
    progress_table = warehouse.revised(CUSTOMER_PROGRESS)
    revision = progress_table.latest_revision() + 1
    watermark = progress_table.read().first()
    writes = list_write_numbers(warehouse)
    is_incremental = watermark is not None and watermark.write_no in writes
    pending_writes = (
        writes[writes.index(watermark.write_no) + 1 :] if is_incremental else writes
    )
    if is_incremental and not pending_writes:
        return revision - 1
    _fold_in(
        warehouse, read_clean_lines(warehouse, pending_writes), revision, is_incremental
    )
    progress_table.replace(
        create_literal_df(
            warehouse.spark, [(max(writes, default=None),)], progress_table.schema
        ),
        revision,
    )
    return revision


def apply_delivery(warehouse: Warehouse, delivery_df: DataFrame) -> int:
    """Merge a delivery into silver, upsert its customers and return the revision number.

    Only lines inserted by a merge are aggregated, so redelivered lines and retries are not double-counted.
    """
    merge_delivery(warehouse, delivery_df)
    return store_customer_values(warehouse)


def _fold_in(
    warehouse: Warehouse, lines: DataFrame, revision: int, continues: bool
) -> None:
    """Upsert customer orders, totals and RFM values if ``continues`` is set, otherwise overwrite them.

    Totals are also kept for customers with only returns, since these count after their first purchase.
    """
    orders_table = warehouse.revised(CUSTOMER_ORDERS)
    totals_table = warehouse.revised(CUSTOMER_TOTALS)
    write = VersionedTable.upsert if continues else VersionedTable.replace
    # Non-order lines are aggregated under a null invoice.
    order_totals = Sized.of(
        lines.where("customer_id IS NOT NULL")
        .groupBy("customer_id", F.when(is_order(), F.col("invoice")).alias("invoice"))
        .agg(F.max(F.when(is_order(), F.col("invoice_ts"))), total("revenue"))
        .toDF("customer_id", "invoice", "last_purchase_ts", "monetary")
    )
    new_orders_df = order_totals.rows.where("invoice IS NOT NULL")
    if continues:
        existing_orders_df = likely_matches(
            orders_table.read(revision - 1), order_totals, CUSTOMER_ORDERS.columns
        )
        new_orders_df = new_orders_df.join(
            existing_orders_df, list(CUSTOMER_ORDERS.columns), "left_anti"
        )
    write(orders_table, new_orders_df, revision)

    read_changes = VersionedTable.changes if continues else VersionedTable.read
    order_counts_df = read_changes(orders_table, revision).withColumn(
        "frequency", F.lit(1)
    )
    partials_df = order_totals.rows.unionByName(
        order_counts_df, allowMissingColumns=True
    ).drop("invoice")
    if continues:
        affected_ids = Sized.of(order_totals.rows.select("customer_id").distinct())
        partials_df = partials_df.unionByName(
            semi_join(totals_table.read(revision - 1), affected_ids, ["customer_id"])
        )
    totals_df = partials_df.groupBy("customer_id").agg(
        F.max("last_purchase_ts"), total("frequency"), total("monetary")
    )
    write(totals_table, totals_df.toDF(*CUSTOMER_TOTALS.columns), revision)
    rfm_df = rfm.with_recency(
        read_changes(totals_table, revision), F.lit(warehouse.settings.snapshot_date)
    )
    write(warehouse.revised(CUSTOMER_RFM), rfm_df, revision)


def get_customer_changes(warehouse: Warehouse, since: int) -> DataFrame:
    """Return current RFM values marked 'inserted', 'updated' or 'unchanged' relative to revision ``since``."""
    table = warehouse.revised(CUSTOMER_RFM)
    values = F.struct(*MEASURES)
    previous_df = table.read(as_of=since).select("customer_id", values.alias("before"))
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(previous_df, "customer_id", "left")
        .withColumn("change", change_type)
        .drop("before")
    )


def store_segments(
    warehouse: Warehouse, model: SegmentModel, customers: DataFrame
) -> int:
    """Write the model and its customer tier assignments, and return the customer count."""
    contents = {
        SEGMENT_MODEL: model.to_table(warehouse.spark),
        CUSTOMER_SEGMENTS: model.score(customers),
    }
    return warehouse.replace_together(contents)[CUSTOMER_SEGMENTS]


def read_model(warehouse: Warehouse) -> SegmentModel:
    """Load the stored segmentation model."""
    return SegmentModel.from_table(warehouse.read(SEGMENT_MODEL))


def rescore(warehouse: Warehouse) -> DataFrame:
    """Score the current RFM values with the stored model and compare with each customer's stored tier."""
    scored_df = read_model(warehouse).score(warehouse.revised(CUSTOMER_RFM).read())
    old_tiers_df = warehouse.read(CUSTOMER_SEGMENTS).selectExpr(
        "customer_id", "cluster_label AS old_tier"
    )
    return scored_df.join(old_tiers_df, "customer_id", "left").selectExpr(
        "customer_id",
        "cluster",
        "old_tier",
        "cluster_label AS new_tier",
        "coalesce(old_tier <> cluster_label, false) AS moved",
    )


def backfill_scores(
    warehouse: Warehouse, lines: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite the monthly history partitions from ``start_date`` to ``end_date``, leaving others unchanged."""
    snapshots_df = rfm_history.compute_monthly_scores(lines, start_date, end_date)
    warehouse.replace_partitions(
        RFM_HISTORY, snapshots_df, rfm_history.snapshot_dates(start_date, end_date)
    )
