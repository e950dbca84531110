"""Queries that replay the archived feed and uploads through the streaming jobs and return their stored output.

A replay delivers the archive in several chunks and restarts the job from its checkpoint for each one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import segmentation
from tillframe.plans import customers
from tillframe.queries import common
from tillframe.queries.baskets import entries_sql
from tillframe.queries.cleaning import (
    IS_ORDER,
    IS_RETURN,
    clean_lines_sql,
    with_reason_sql,
)
from tillframe.queries.clustering import ASSIGN_SEGMENTS_SQL
from tillframe.queries.rfm import rfm_values_sql
from tillframe.queries.sales import (
    PURCHASE_VALUE,
    RETURN_RATE,
    RETURN_VALUE,
    REVENUE,
    monthly_totals_sql,
)
from tillframe.runtime import create_scratch_folder
from tillframe.sources import inputs, tables
from tillframe.sources.warehouse import Warehouse
from tillframe.streaming import basket_pairs, lines, tiers, uploads
from tillframe.streaming.replay import replay_archive
from tillframe.streaming.running import Job

_IS_LATE = "received_ts > invoice_ts + INTERVAL 168 HOURS"


def _replay_feed(
    warehouse: Warehouse,
    sf_dir: str,
    job_factory: Callable[[Warehouse, DataFrame], Job],
) -> Warehouse:
    spark = warehouse.spark
    replay_archive(
        warehouse,
        job_factory,
        inputs.line_feed(spark, sf_dir),
        "batch_id",
        create_scratch_folder(spark, "landing"),
    )
    return warehouse


def stream_workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream uploaded workbooks into bronze, ingesting each upload exactly once."""
    warehouse = common.create_warehouse(spark, sf_dir)
    archive_df = inputs.workbooks(spark, sf_dir)
    replay_archive(
        warehouse,
        uploads.load_workbooks,
        archive_df,
        "workbook_id",
        create_scratch_folder(spark, "landing"),
    )
    return warehouse.revised(uploads.UPLOADED_LINES).read()


def stream_clean_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and deduplicate the feed continuously into a silver table."""
    warehouse = _replay_feed(
        common.create_warehouse(spark, sf_dir), sf_dir, lines.clean_lines
    )
    return warehouse.revised(lines.FEED_LINES).read()


STREAM_CLEAN_LINES_SQL = clean_lines_sql("line_feed")


def stream_feed_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count late-arriving lines and lines rejected by each cleaning filter, per feed batch."""
    warehouse = _replay_feed(
        common.create_warehouse(spark, sf_dir), sf_dir, lines.feed_quality
    )
    return warehouse.revised(lines.FEED_QUALITY).read()


STREAM_FEED_QUALITY_SQL = f"""
SELECT batch_id, count(*) AS line_count, count(*) FILTER (reason = 'no_customer') AS no_customer,
       count(*) FILTER (reason = 'bad_price') AS bad_price,
       count(*) FILTER (reason = 'excluded_code') AS excluded_code,
       count(*) FILTER (reason = 'other_country') AS other_country, count(*) FILTER (reason IS NULL) AS passed,
       count(*) FILTER ({_IS_LATE}) AS late_lines
FROM ({with_reason_sql("line_feed")}) GROUP BY batch_id
"""


def stream_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly purchase revenue and orders from the feed, restating past months when lines arrive late."""
    return lines.read_monthly_trend(
        _replay_feed(
            common.create_warehouse(spark, sf_dir), sf_dir, lines.monthly_sales
        )
    )


STREAM_MONTHLY_TREND_SQL = monthly_totals_sql(
    STREAM_CLEAN_LINES_SQL, f"NOT {IS_RETURN}"
)


def stream_daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily purchases and returns from the feed, excluding lines that arrive more than a week late."""
    return lines.read_daily_returns(
        _replay_feed(
            common.create_warehouse(spark, sf_dir), sf_dir, lines.daily_returns
        )
    )


STREAM_DAILY_RETURNS_SQL = f"""
SELECT invoice_ts::DATE AS invoice_day, {PURCHASE_VALUE} AS purchase_value, {RETURN_VALUE} AS return_value,
       {RETURN_RATE} AS rate_pct
FROM ({clean_lines_sql("line_feed", kept=f"reason IS NULL AND NOT ({_IS_LATE})")}) GROUP BY invoice_day
"""


def stream_customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each customer's recency, frequency and monetary value as lines arrive."""
    warehouse = _replay_feed(
        common.create_warehouse(spark, sf_dir), sf_dir, lines.customer_activity
    )
    return lines.read_customer_rfm(warehouse)


STREAM_CUSTOMER_RFM_SQL = f"""
SELECT * FROM ({rfm_values_sql(STREAM_CLEAN_LINES_SQL)})
JOIN (SELECT customer_id, max(invoice_ts) AS last_purchase_ts FROM ({STREAM_CLEAN_LINES_SQL})
      WHERE {IS_ORDER} GROUP BY customer_id) USING (customer_id)
"""


def stream_basket_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs with at least 2% basket support, handling invoices that span multiple batches."""
    warehouse = _replay_feed(
        common.create_warehouse(spark, sf_dir), sf_dir, basket_pairs.count_pairs
    )
    return basket_pairs.read_frequent_pairs(warehouse)


STREAM_BASKET_PAIRS_SQL = f"""
WITH entries AS (SELECT *, count(DISTINCT invoice) OVER () AS baskets FROM ({entries_sql(STREAM_CLEAN_LINES_SQL)}))
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_baskets, pair_baskets / baskets AS support
FROM entries AS a JOIN entries AS b USING (invoice, baskets) WHERE a.item < b.item
GROUP BY a.item, b.item, baskets HAVING pair_baskets >= 0.02 * baskets
"""


def stream_segment_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join incoming lines to the stored customer tiers and aggregate net revenue by day and tier."""
    warehouse = common.create_warehouse(spark, sf_dir)
    warehouse.replace(
        tables.CUSTOMER_SEGMENTS,
        common.assign_preset_tiers(common.clean_lines(spark, sf_dir)),
    )
    return (
        _replay_feed(warehouse, sf_dir, lines.tier_revenue)
        .revised(lines.TIER_REVENUE)
        .read()
    )


STREAM_SEGMENT_REVENUE_SQL = f"""
SELECT invoice_ts::DATE AS invoice_day, coalesce(tiers.cluster_label, 'Unassigned') AS cluster_label,
       count(*) AS line_count, {REVENUE} AS net_revenue
FROM ({STREAM_CLEAN_LINES_SQL}) LEFT JOIN ({ASSIGN_SEGMENTS_SQL}) AS tiers USING (customer_id)
WHERE invoice_ts IS NOT NULL GROUP BY ALL
"""


def stream_kmeans_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means tiers on historical data, update them from the feed, and return every cluster after each update."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    customers.store_customer_values(warehouse)
    model = segmentation.fit_model(
        warehouse.revised(tables.CUSTOMER_RFM).read(), warehouse.settings.clustering
    )
    warehouse.replace(tables.SEGMENT_MODEL, model.to_table(spark))
    return (
        _replay_feed(warehouse, sf_dir, tiers.follow_customers)
        .revised(tiers.CLUSTER_DRIFT)
        .read()
    )
