"""Warehouse pipeline stages. Each reads stored tables, overwrites its outputs, and returns its counts.

Stages share no other state, so each can be run independently or rerun.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.operators import (
    kmeans,
    profiling,
    quality,
    rfm,
    rules,
    sales,
    segmentation,
    validity,
)
from tillframe.operators.baskets import basket_entries
from tillframe.operators.features import fit_scaling
from tillframe.plans.customers import store_customer_values, store_segments
from tillframe.plans.silver import (
    read_clean_lines,
    store_by_kind,
    store_clean_lines,
    store_rejected,
)
from tillframe.runtime import checkpoint, temporary_table
from tillframe.sources import reports, tables, workbooks
from tillframe.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Counts = dict[str, int]


def ingest(warehouse: Warehouse) -> Counts:
    """Load the workbooks into bronze, record load failures, and clean bronze into silver.

    If the warehouse maintains RFM values incrementally, refresh them from the new silver table.
    """
    settings = warehouse.settings
    uploads = workbooks.read_uploads(warehouse.spark, settings.folders.workbooks)
    with temporary_table(
        workbooks.parse_workbooks(uploads, settings.sheet_names)
    ) as parsed_workbooks:
        warehouse.replace(
            tables.TRANSACTIONS_CONCAT, workbooks.get_loaded_lines(parsed_workbooks)
        )
        failed_count = warehouse.replace(
            tables.FAILED_WORKBOOKS, workbooks.failed_workbooks(parsed_workbooks)
        )
    if failed_count:
        log.warning(
            "%d workbooks could not be loaded; see %s",
            failed_count,
            warehouse.path(tables.FAILED_WORKBOOKS),
        )

    bronze = warehouse.read(tables.TRANSACTIONS_CONCAT)
    funnel_counts = (
        quality.compute_funnel_counts(bronze, settings.cleaning).first().asDict()
    )
    clean_line_count = store_clean_lines(warehouse, bronze)
    if warehouse.revised(tables.CUSTOMER_PROGRESS).latest_revision() >= 0:
        store_customer_values(warehouse)
    return {
        "failed_workbooks": failed_count,
        "raw_lines": funnel_counts.pop("raw"),
        **{f"after_{step}": count for step, count in funnel_counts.items()},
        "clean_lines": clean_line_count,
    }


def sort_lines(warehouse: Warehouse) -> Counts:
    """Store purchases and returns separately, and quarantine the raw lines that cleaning drops."""
    return {
        "sorted_lines": store_by_kind(warehouse, read_clean_lines(warehouse)),
        "rejected_lines": store_rejected(
            warehouse, warehouse.read(tables.TRANSACTIONS_CONCAT)
        ),
    }


def score_customers(warehouse: Warehouse) -> Counts:
    """Compute each customer's RFM values, quintile scores and rule-based segment from silver."""
    rfm_values = rfm.rfm_values(
        read_clean_lines(warehouse), warehouse.settings.snapshot_date
    )
    return {"customers": warehouse.replace(tables.RFM_TABLE, rfm.score(rfm_values))}


def segment_customers(warehouse: Warehouse) -> Counts:
    """Cluster the scored customers into value tiers, and save the model for later scoring."""
    customers = warehouse.read(tables.RFM_TABLE)
    model = segmentation.fit_model(customers, warehouse.settings.clustering)
    return {
        "k": len(model.centres),
        "customers": store_segments(warehouse, model, customers),
    }


def mine_baskets(warehouse: Warehouse) -> Counts:
    """Mine product association rules from silver, and report the top 50 by lift."""
    mined_rules = rules.mine_rules(
        basket_entries(read_clean_lines(warehouse)), warehouse.settings.basket
    )
    rule_count = warehouse.replace(tables.BASKET_RULES, mined_rules)
    report_top_rules(warehouse)
    return {"rules": rule_count}


def report_top_rules(warehouse: Warehouse) -> None:
    """Write a report of the top 50 stored rules by lift."""
    warehouse.write_report(
        reports.TOP_RULES,
        rules.top_rules(warehouse.read(tables.BASKET_RULES), ["lift"], 50),
    )


def profile_tiers(warehouse: Warehouse) -> Counts:
    """Summarise the stored tiers, and write the summary, segment crosstab and top products reports."""
    customers = warehouse.read(tables.CUSTOMER_SEGMENTS)
    customer_view = profiling.build_customer_view(
        customers, warehouse.read(tables.RFM_TABLE)
    )
    top_products = profiling.get_top_products_per_tier(
        read_clean_lines(warehouse), customers
    )

    tier_count = warehouse.replace(
        tables.SEGMENT_SUMMARY, profiling.segment_summary(customers)
    )
    warehouse.write_report(
        reports.SEGMENT_SUMMARY, warehouse.read(tables.SEGMENT_SUMMARY)
    )
    warehouse.write_report(
        reports.SEGMENT_CROSSTAB, profiling.build_crosstab_wide(customer_view)
    )
    warehouse.write_report(
        reports.TOP_PRODUCTS_PER_SEGMENT, profiling.with_tier_rank(top_products)
    )
    return {"tiers": tier_count}


def explore(warehouse: Warehouse, bronze: DataFrame | None = None) -> Counts:
    """Write reports on null counts and country distribution in bronze, and on top products in silver.

    Pass ``bronze`` when the raw lines are stored in a table outside the warehouse.
    """
    if bronze is None:
        bronze = warehouse.read(tables.TRANSACTIONS_CONCAT)
    top_products = checkpoint(sales.get_top_products(read_clean_lines(warehouse), 20))
    report_dfs = {
        reports.DATA_QUALITY: quality.null_profile(bronze),
        reports.COUNTRY_DISTRIBUTION: sales.country_distribution(bronze),
        reports.TOP_BY_REVENUE: top_products.where("ranked_by = 'revenue'"),
        reports.TOP_BY_QUANTITY: top_products.where("ranked_by = 'quantity'"),
    }
    return {
        report.name: warehouse.write_report(report, df)
        for report, df in report_dfs.items()
    }


def study_clusters(warehouse: Warehouse) -> Counts:
    """Report metrics for each k in the configured range, then save and profile the model for the configured k."""
    clustering = warehouse.settings.clustering
    scored_customers = warehouse.read(tables.RFM_TABLE)
    scaling = fit_scaling(scored_customers, clustering.scaler, clustering.log_transform)
    points = scaling.apply(scored_customers)

    fits_by_k = kmeans.fit_each_k(
        points, {*clustering.k_range, clustering.k}, clustering
    )
    metrics = validity.compare_cluster_counts(
        points, {k: fits_by_k[k] for k in clustering.k_range}
    )
    model_count = warehouse.write_report(
        reports.K_METRICS, metrics.withColumn("chosen", F.col("k") == clustering.k)
    )

    model = segmentation.build_labelled_model(
        scored_customers, scaling, fits_by_k[clustering.k].centres
    )
    customer_count = store_segments(warehouse, model, scored_customers)
    customers = warehouse.read(tables.CUSTOMER_SEGMENTS)
    warehouse.write_report(
        reports.CLUSTER_PROFILE, segmentation.cluster_profile(customers)
    )
    customer_view = profiling.build_customer_view(customers, scored_customers)
    warehouse.write_report(
        reports.SEGMENT_CROSSTAB, profiling.build_crosstab_wide(customer_view)
    )
    return {
        "compared": model_count,
        "k": len(model.centres),
        "customers": customer_count,
    }
