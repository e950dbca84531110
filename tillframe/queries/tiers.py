"""Queries that profile the customer value tiers defined by the preset centroids."""

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import profiling, rfm, segmentation
from tillframe.plans import rebuild
from tillframe.plans.customers import store_segments
from tillframe.queries import common
from tillframe.queries.cleaning import CLEAN_TRANSACTIONS_SQL, IS_ORDER
from tillframe.queries.clustering import (
    ASSIGN_SEGMENTS_SQL,
    MEANS,
    Z_SCORES,
    assign_segments,
)
from tillframe.queries.rfm import JOB_RFM_SQL, unpivot_measures_sql
from tillframe.queries.sales import REVENUE, histogram_sql
from tillframe.sources import tables

BEST_TIER = "Champions"

TIERED_ORDER_LINES_SQL = f"""
SELECT lines.*, cluster_label FROM ({CLEAN_TRANSACTIONS_SQL}) AS lines
JOIN ({ASSIGN_SEGMENTS_SQL}) USING (customer_id) WHERE {IS_ORDER}
"""


def job_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the profiling stage on stored preset tiers, and return the gold summary of each tier."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    rebuild.run(warehouse, "rfm")
    scored_df = warehouse.read(tables.RFM_TABLE)
    store_segments(warehouse, segmentation.build_preset_model(scored_df), scored_df)
    rebuild.run(warehouse, "profile")
    return warehouse.read(tables.SEGMENT_SUMMARY)


JOB_PROFILE_SQL = f"""
SELECT cluster_label, list_position(['Champions', 'Loyal', 'Potential', 'At Risk'], cluster_label) AS tier_rank,
       count(*) AS customers, 100 * customers / sum(customers) OVER () AS customer_pct, {MEANS},
       median(monetary::DOUBLE) AS monetary_median, sum(monetary)::DOUBLE AS revenue_total,
       100 * revenue_total / nullif(sum(sum(monetary)) OVER (), 0)::DOUBLE AS revenue_pct
FROM ({ASSIGN_SEGMENTS_SQL}) GROUP BY cluster_label
"""


def customer_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each customer's cluster and tier with their RFM scores and rule-based segment."""
    customers_df = assign_segments(spark, sf_dir)
    return profiling.build_customer_view(customers_df, rfm.score(customers_df))


CUSTOMER_VIEW_SQL = f"""
SELECT tiers.*, r_score, f_score, m_score, rfm_score, segment
FROM ({ASSIGN_SEGMENTS_SQL}) AS tiers JOIN ({JOB_RFM_SQL}) USING (customer_id)
"""


def segment_shares_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tier's customer share and revenue share in long format, one row per share."""
    return profiling.compute_shares_long(assign_segments(spark, sf_dir))


SEGMENT_SHARES_LONG_SQL = f"""
SELECT cluster_label, unnest(['% of customers', '% of revenue']) AS measure, unnest([customer_pct, revenue_pct]) AS pct
FROM ({JOB_PROFILE_SQL})
"""


def segment_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of recency, frequency and monetary value for each tier."""
    return profiling.compute_box_stats(assign_segments(spark, sf_dir))


SEGMENT_BOX_STATS_SQL = f"""
WITH boxed AS (
    SELECT cluster_label, measure, x, quantile_cont(x, 0.25) OVER tier AS low,
           quantile_cont(x, 0.5) OVER tier AS middle, quantile_cont(x, 0.75) OVER tier AS high
    FROM (SELECT *, (value * 1000)::DOUBLE AS x FROM ({unpivot_measures_sql(ASSIGN_SEGMENTS_SQL)}))
    WINDOW tier AS (PARTITION BY cluster_label, measure)
), whiskered AS (
    SELECT *, least(low, min(x) FILTER (x >= low - 1.5 * (high - low)) OVER tier) AS bottom,
           greatest(high, max(x) FILTER (x <= high + 1.5 * (high - low)) OVER tier) AS top
    FROM boxed WINDOW tier AS (PARTITION BY cluster_label, measure)
)
SELECT cluster_label, measure, bottom / 1000 AS whisker_low, low / 1000 AS q1, middle / 1000 AS median,
       high / 1000 AS q3, top / 1000 AS whisker_high, count(*) FILTER (x < bottom OR x > top) AS outliers
FROM whiskered GROUP BY ALL
"""


def approx_segment_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles of the RFM values, for tiers where a full sort is too expensive."""
    return profiling.approx_tier_quartiles(assign_segments(spark, sf_dir))


def segment_score_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean R, F and M quintile scores for each tier."""
    return profiling.compute_score_means(customer_view(spark, sf_dir))


SEGMENT_SCORE_MEANS_SQL = f"""
SELECT cluster_label, avg(r_score) AS r_mean, avg(f_score) AS f_mean, avg(m_score) AS m_mean
FROM ({CUSTOMER_VIEW_SQL}) GROUP BY cluster_label
"""


def segment_z_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute z-scores of each tier's mean RFM values, standardised across tiers."""
    return profiling.compute_z_profile(assign_segments(spark, sf_dir))


SEGMENT_Z_PROFILE_SQL = f"""
SELECT *, {Z_SCORES} FROM (SELECT cluster_label, {MEANS} FROM ({ASSIGN_SEGMENTS_SQL}) GROUP BY cluster_label)
"""


def segment_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate tiers against rule-based segments, with counts and row percentages."""
    return profiling.build_crosstab(customer_view(spark, sf_dir))


SEGMENT_CROSSTAB_SQL = f"""
WITH viewed AS ({CUSTOMER_VIEW_SQL})
SELECT cluster_label, occurring AS segment, count(*) FILTER (own = occurring) AS customers,
       100 * customers / count(*) AS row_pct
FROM (SELECT cluster_label, segment AS own, unnest((SELECT list(DISTINCT segment) FROM viewed)) AS occurring
      FROM viewed)
GROUP BY cluster_label, occurring
"""


def segment_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate purchase revenue, orders and active customers by tier and month."""
    lines = common.materialise_clean_lines(spark, sf_dir)
    return profiling.compute_monthly_revenue(lines, common.assign_preset_tiers(lines))


SEGMENT_MONTHLY_REVENUE_SQL = f"""
SELECT cluster_label, last_day(invoice_ts) AS month_end, {REVENUE} AS revenue,
       count(DISTINCT invoice) AS order_count, count(DISTINCT customer_id) AS customers
FROM ({TIERED_ORDER_LINES_SQL}) WHERE invoice_ts IS NOT NULL GROUP BY ALL
"""


def top_products_per_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products by purchase revenue in each tier."""
    lines = common.materialise_clean_lines(spark, sf_dir, "description")
    return profiling.get_top_products_per_tier(
        lines, common.assign_preset_tiers(lines), 10
    )


_RANKED_PRODUCTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY cluster_label ORDER BY revenue DESC, product)::INT AS rank
FROM (SELECT cluster_label, description AS product, {REVENUE} AS revenue
      FROM ({TIERED_ORDER_LINES_SQL}) WHERE description IS NOT NULL GROUP BY ALL)
"""

TOP_PRODUCTS_PER_SEGMENT_SQL = f"""
SELECT cluster_label, rank, product,
       round(revenue - if(abs(revenue) % 0.02 = 0.005, revenue % 0.02, 0), 2)::DECIMAL(33,2) AS revenue
FROM ({_RANKED_PRODUCTS_SQL}) WHERE rank <= 10
"""


def top_products_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the top products to one row per rank and one column per tier."""
    return profiling.top_products_pivot(top_products_per_segment(spark, sf_dir))


TOP_PRODUCTS_PIVOT_SQL = f"""
SELECT rank, max(product) FILTER (cluster_label = 'Champions') AS champions,
       max(product) FILTER (cluster_label = 'Loyal') AS loyal,
       max(product) FILTER (cluster_label = 'Potential') AS potential,
       max(product) FILTER (cluster_label = 'At Risk') AS at_risk
FROM ({TOP_PRODUCTS_PER_SEGMENT_SQL}) GROUP BY rank
"""


def segment_top_products(
    spark: SparkSession, sf_dir: str, tier: str = BEST_TIER
) -> DataFrame:
    """Return the top 15 products by purchase revenue for the given tier."""
    lines = common.materialise_clean_lines(spark, sf_dir, "description")
    return profiling.get_tier_top_products(
        lines, common.assign_preset_tiers(lines), tier, 15
    )


SEGMENT_TOP_PRODUCTS_SQL = f"""
SELECT rank, product, revenue FROM ({_RANKED_PRODUCTS_SQL}) WHERE cluster_label = '{BEST_TIER}' AND rank <= 15
"""


def segment_drilldown(
    spark: SparkSession, sf_dir: str, tier: str = BEST_TIER
) -> DataFrame:
    """Return the customer count, mean RFM values and RFM histograms for the given tier."""
    return profiling.build_tier_drilldown(assign_segments(spark, sf_dir), tier)


_BEST_TIER_MEASURES_SQL = f"SELECT * FROM ({unpivot_measures_sql(ASSIGN_SEGMENTS_SQL)}) WHERE cluster_label = '{BEST_TIER}'"

SEGMENT_DRILLDOWN_SQL = f"""
SELECT * FROM ({histogram_sql(_BEST_TIER_MEASURES_SQL, bins=40, count="customers")})
JOIN (SELECT measure, count(*) AS tier_customers, avg(value) AS tier_mean FROM ({_BEST_TIER_MEASURES_SQL}) GROUP BY measure)
USING (measure)
"""


def segment_customer_list(
    spark: SparkSession, sf_dir: str, tier: str = BEST_TIER
) -> DataFrame:
    """Rank all customers in the given tier by descending monetary value."""
    return profiling.rank_tier_customers(customer_view(spark, sf_dir), tier)


SEGMENT_CUSTOMER_LIST_SQL = f"""
SELECT customer_id, recency, frequency, monetary, rfm_score, segment,
       row_number() OVER (ORDER BY monetary DESC, customer_id) AS rank
FROM ({CUSTOMER_VIEW_SQL}) WHERE cluster_label = '{BEST_TIER}'
"""
