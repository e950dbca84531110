"""Queries that apply the feed to stored tables as incremental batch updates."""

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import segmentation
from tillframe.plans import customers, silver
from tillframe.queries import common
from tillframe.queries.cleaning import (
    LINE_COLUMNS_SQL,
    clean_lines_sql,
    with_reason_sql,
)
from tillframe.queries.clustering import (
    ASSIGN_SEGMENTS_SQL,
    CLUSTER_PROFILE_SQL,
    nearest_cluster_sql,
)
from tillframe.queries.rfm import RFM_VALUES_SQL, rfm_values_sql
from tillframe.sources import inputs, tables

_ALL_LINES_SQL = f"(SELECT {LINE_COLUMNS_SQL}, NULL AS batch_id FROM invoice_lines UNION ALL SELECT {LINE_COLUMNS_SQL}, batch_id FROM line_feed)"
_UPDATED_RFM_SQL = rfm_values_sql(clean_lines_sql(_ALL_LINES_SQL))


def silver_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed into the stored silver table batch by batch, recording which batch inserted each line."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    silver.merge_feed(warehouse, inputs.line_feed(spark, sf_dir))
    return warehouse.read(tables.TRANSACTIONS_CLEAN).drop(
        *tables.TRANSACTIONS_CLEAN.partition_by
    )


SILVER_MERGE_SQL = f"""
SELECT {LINE_COLUMNS_SQL}, (quantity * price::DECIMAL(23,3))::DECIMAL(23,3) AS revenue,
       CASE WHEN count(batch_id) = count(*) THEN min(batch_id) END AS first_batch
FROM ({with_reason_sql(_ALL_LINES_SQL)}) WHERE reason IS NULL GROUP BY ALL
"""


def rfm_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert RFM values from the feed and label each customer as inserted, updated or unchanged."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    base_revision = customers.store_customer_values(warehouse)
    customers.apply_delivery(warehouse, inputs.line_feed(spark, sf_dir))
    return customers.get_customer_changes(warehouse, since=base_revision)


RFM_UPSERT_SQL = f"""
SELECT now.*, CASE WHEN earlier.recency IS NULL THEN 'inserted'
                   WHEN (now.recency, now.frequency, now.monetary)
                        = (earlier.recency, earlier.frequency, earlier.monetary) THEN 'unchanged'
                   ELSE 'updated' END AS change
FROM ({_UPDATED_RFM_SQL}) AS now LEFT JOIN ({RFM_VALUES_SQL}) AS earlier USING (customer_id)
"""


def segment_rescore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the feed, rescore customers with a model frozen beforehand, and flag tier changes."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    customers.store_customer_values(warehouse)
    rfm_df = warehouse.revised(tables.CUSTOMER_RFM).read()
    customers.store_segments(warehouse, segmentation.build_preset_model(rfm_df), rfm_df)
    customers.apply_delivery(warehouse, inputs.line_feed(spark, sf_dir))
    return customers.rescore(warehouse)


SEGMENT_RESCORE_SQL = f"""
WITH frozen AS ({CLUSTER_PROFILE_SQL})
SELECT customer_id, now.cluster, earlier.cluster_label AS old_tier, frozen.cluster_label AS new_tier,
       coalesce(old_tier <> new_tier, false) AS moved
FROM ({nearest_cluster_sql(_UPDATED_RFM_SQL)}) AS now
LEFT JOIN frozen USING (cluster) LEFT JOIN ({ASSIGN_SEGMENTS_SQL}) AS earlier USING (customer_id)
"""
