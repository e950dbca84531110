"""Input and warehouse setup helpers shared by the queries."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import cleaning, rfm, segmentation
from tillframe.plans import silver
from tillframe.runtime import checkpoint, checkpoint_to_parquet, get_shared_folder
from tillframe.settings import WarehousePaths, Settings
from tillframe.sources import inputs
from tillframe.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_valid_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load historical lines that pass the cleaning filters. Use only where duplicates can't affect the result."""
    return cleaning.filter_valid_lines(inputs.invoice_lines(spark, sf_dir))


def clean_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load, filter and deduplicate the historical invoice lines."""
    return cleaning.clean_lines(inputs.invoice_lines(spark, sf_dir))


def materialise_clean_lines(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    """Checkpoint the clean lines to Parquet for reuse, keeping the RFM input columns and ``extra_columns``."""
    required_columns = (
        "customer_id",
        "invoice",
        "invoice_ts",
        "revenue",
        *extra_columns,
    )
    return checkpoint_to_parquet(clean_lines(spark, sf_dir).select(*required_columns))


def compute_customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and checkpoint the RFM values for each customer."""
    return checkpoint(rfm.rfm_values(clean_lines(spark, sf_dir)))


def assign_preset_tiers(lines: DataFrame) -> DataFrame:
    """Compute customer RFM values from clean lines and assign tiers using the preset centroids."""
    rfm_df = checkpoint(rfm.rfm_values(lines))
    return segmentation.build_preset_model(rfm_df).score(rfm_df)


def create_warehouse(spark: SparkSession, sf_dir: str, **settings) -> Warehouse:
    """Create an empty warehouse sourced from the workbooks table in ``sf_dir``. Its output is kept for inspection."""
    root = f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}"
    log.info("tables and reports go to %s", root)
    paths = WarehousePaths.under(
        root, workbooks=inputs.source_path(sf_dir, "workbooks")
    )
    return Warehouse(spark, Settings(paths, **settings))


def create_warehouse_with_silver(
    spark: SparkSession, sf_dir: str, **settings
) -> Warehouse:
    """Create a warehouse and populate its silver table with the cleaned historical lines."""
    warehouse = create_warehouse(spark, sf_dir, **settings)
    silver.store_clean_lines(warehouse, inputs.invoice_lines(spark, sf_dir))
    return warehouse
