"""End-to-end warehouse jobs: ingestion, rebuild, recovery, reporting and serving."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.functions.numbers import total
from tillframe.operators import profiling
from tillframe.plans import rebuild, recovery, silver, stages
from tillframe.queries import common
from tillframe.queries.baskets import JOB_BASKET_SQL
from tillframe.queries.cleaning import NULL_PROFILE_SQL
from tillframe.queries.clustering import ASSIGN_SEGMENTS_SQL
from tillframe.queries.sales import COUNTRY_DISTRIBUTION_SQL, TOP_PRODUCTS_SQL
from tillframe.runtime import checkpoint
from tillframe.schemas import LINE_COLUMNS, MEASURES, MONEY
from tillframe.sources import inputs, reports, tables


def job_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the workbooks into bronze, clean them, and return the stored silver table."""
    warehouse = common.create_warehouse(spark, sf_dir)
    rebuild.run(warehouse, "ingest")
    return silver.read_clean_lines(warehouse)


def job_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild every layer from the workbooks, and return one row per customer with metrics from all gold tables."""
    warehouse = common.create_warehouse(spark, sf_dir)
    rebuild.run(warehouse)
    customers_df = profiling.build_customer_view(
        warehouse.read(tables.CUSTOMER_SEGMENTS), warehouse.read(tables.RFM_TABLE)
    )
    tier_sizes_df = warehouse.read(tables.SEGMENT_SUMMARY).selectExpr(
        "cluster_label", "customers AS tier_customers"
    )
    rule_count = (
        warehouse.read(tables.BASKET_RULES)
        .agg(F.count("*"))
        .scalar()
        .alias("rule_count")
    )
    return customers_df.join(tier_sizes_df, "cluster_label").select(
        "customer_id",
        *MEASURES,
        "rfm_score",
        "segment",
        "cluster",
        "cluster_label",
        "tier_customers",
        rule_count,
    )


def job_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a rebuild during the RFM stage, resume from that stage, and return a control total for each table."""
    warehouse = common.create_warehouse(spark, sf_dir)
    recovery.rebuild_until(warehouse, tables.RFM_TABLE)
    rebuild.run(warehouse, start_at="rfm")
    control_columns = {
        tables.TRANSACTIONS_CONCAT: "quantity",
        tables.TRANSACTIONS_CLEAN: "revenue",
        tables.RFM_TABLE: "recency",
        tables.CUSTOMER_SEGMENTS: "monetary",
        tables.BASKET_RULES: "confidence",
        tables.SEGMENT_SUMMARY: "customers",
    }
    control_totals = [
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(column).cast("double").alias("total"),
        )
        for table, column in control_columns.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def job_explore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the four exploratory CSV reports on the historical data, then read them back and union their rows."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    stages.explore(warehouse, bronze=inputs.invoice_lines(spark, sf_dir))
    report_columns = {
        reports.DATA_QUALITY: ("column_no", "column_name", "null_count", "null_pct"),
        reports.COUNTRY_DISTRIBUTION: ("rank", "country", "revenue", "revenue_pct"),
        reports.TOP_BY_REVENUE: ("rank", "description", "revenue", "NULL"),
        reports.TOP_BY_QUANTITY: ("rank", "description", "units", "NULL"),
    }
    report_dfs = [
        warehouse.read_report(report).selectExpr(
            f"'{report.name}' AS report",
            f"{row_no} AS row_no",
            f"{label} AS label",
            f"CAST({amount} AS {MONEY}) AS amount",
            f"CAST({pct} AS double) AS pct",
        )
        for report, (row_no, label, amount, pct) in report_columns.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


JOB_EXPLORE_SQL = f"""
SELECT 'data_quality' AS report, list_position({list(LINE_COLUMNS)}, column_name) AS row_no, column_name AS label,
       null_count::DECIMAL(33,3) AS amount, null_pct AS pct
FROM ({NULL_PROFILE_SQL})
UNION ALL SELECT 'country_distribution', rank, country, revenue, revenue_pct FROM ({COUNTRY_DISTRIBUTION_SQL})
UNION ALL SELECT 'top20_' || ranked_by, rank, description, if(ranked_by = 'revenue', revenue, units), NULL
FROM ({TOP_PRODUCTS_SQL})
"""


def overview_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute overview KPIs from the stored gold tables, before and after the basket rules table is created."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    warehouse.replace(
        tables.CUSTOMER_SEGMENTS,
        common.assign_preset_tiers(silver.read_clean_lines(warehouse)),
    )

    def compute_kpis(stage: str) -> DataFrame:
        customers_df = warehouse.read(tables.CUSTOMER_SEGMENTS)
        rules_df = warehouse.read_or_empty(tables.BASKET_RULES)
        return profiling.overview_kpis(customers_df, rules_df).select(
            F.lit(stage).alias("stage"), "*"
        )

    before_basket_df = checkpoint(compute_kpis("before_basket"))
    rebuild.run(warehouse, "basket")
    return before_basket_df.unionByName(compute_kpis("after_basket"))


OVERVIEW_KPIS_SQL = f"""
SELECT unnest(['before_basket', 'after_basket']) AS stage, count(*) AS customers,
       coalesce(sum(monetary), 0)::DECIMAL(33,3) AS net_revenue, avg(monetary) AS revenue_per_customer,
       count(DISTINCT cluster_label) AS segments, unnest([0, (SELECT count(*) FROM ({JOB_BASKET_SQL}))]) AS rule_count
FROM ({ASSIGN_SEGMENTS_SQL})
"""
