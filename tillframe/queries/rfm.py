"""Recency, frequency and monetary (RFM) queries: current scores, scores by country and monthly snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import (
    backtests,
    cleaning,
    distributions,
    rfm,
    rfm_history,
    sales,
)
from tillframe.plans import customers, rebuild
from tillframe.queries import common
from tillframe.queries.cleaning import CLEAN_TRANSACTIONS_SQL, IS_ORDER, clean_lines_sql
from tillframe.queries.sales import INVOICE_SIZES_SQL, REVENUE, histogram_sql
from tillframe.schemas import MEASURES
from tillframe.settings import CleaningRules
from tillframe.sources import inputs, tables

FIRST_SNAPSHOT = date(2010, 1, 1)
LAST_SNAPSHOT = date(2011, 12, 1)
BACKTEST_DAY = date(2011, 6, 1)


def rfm_values_sql(
    lines_sql: str, by: str = "", snapshot: str = "TIMESTAMP '2011-12-10'"
) -> str:
    """Build SQL for per-customer RFM values. ``by`` is empty or an extra grouping column with a trailing comma."""
    return f"""
SELECT {by} customer_id,
       floor((epoch_us({snapshot}) - epoch_us(max(invoice_ts) FILTER ({IS_ORDER}))) / 86400e6)::BIGINT AS recency,
       count(DISTINCT invoice) FILTER ({IS_ORDER}) AS frequency, {REVENUE} AS monetary
FROM ({lines_sql}) GROUP BY {by} customer_id HAVING recency IS NOT NULL
"""


def scores_sql(values_sql: str, group: str = "") -> str:
    """Build SQL that adds scores and a segment to RFM values. ``group`` is empty or a PARTITION BY clause."""
    recency, frequency, monetary = (
        f"""greatest(1, ceil(5 * (row_number() OVER ({group} ORDER BY {measure}, customer_id) - 1)
                             / greatest(count(*) OVER ({group}) - 1, 1)))::INT"""
        for measure in MEASURES
    )
    return f"""
SELECT *, concat(r_score, f_score, m_score) AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions' WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk' WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
            ELSE 'Hibernating' END AS segment
FROM (SELECT *, 6 - {recency} AS r_score, {frequency} AS f_score, {monetary} AS m_score FROM ({values_sql}))
"""


def unpivot_measures_sql(values_sql: str) -> str:
    """Build SQL that unpivots each RFM row into three rows with ``measure`` and ``value`` columns."""
    return f"""
SELECT *, unnest(['recency', 'frequency', 'monetary']) AS measure, unnest([recency, frequency, monetary]) AS value
FROM ({values_sql})
"""


def rfm_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each purchasing customer's recency, frequency and net monetary value as of the snapshot date."""
    return rfm.rfm_values(common.clean_lines(spark, sf_dir))


RFM_VALUES_SQL = rfm_values_sql(CLEAN_TRANSACTIONS_SQL)


def job_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the RFM stage on a stored silver table, and return the gold table of scores and segments."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    rebuild.run(warehouse, "rfm")
    return warehouse.read(tables.RFM_TABLE)


JOB_RFM_SQL = scores_sql(RFM_VALUES_SQL)


def rfm_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate customer count and net revenue per R, F and M score and per rule-based segment."""
    return rfm.compute_score_counts(rfm.score(rfm_values(spark, sf_dir)))


RFM_VALUE_COUNTS_SQL = f"""
SELECT dimension, label, count(*) AS customers, sum(monetary)::DECIMAL(33,3) AS net_revenue
FROM (SELECT monetary, unnest(['r_score', 'f_score', 'm_score', 'segment']) AS dimension,
             unnest([r_score::TEXT, f_score::TEXT, m_score::TEXT, segment]) AS label
      FROM ({JOB_RFM_SQL}))
GROUP BY ALL
"""


def rfm_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of each RFM measure across all customers."""
    return rfm.rfm_histograms(rfm_values(spark, sf_dir))


RFM_HISTOGRAMS_SQL = histogram_sql(
    unpivot_measures_sql(RFM_VALUES_SQL), bins=60, count="customers"
)


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for customer RFM values and invoice sizes."""
    lines = common.materialise_clean_lines(spark, sf_dir, "stock_code", "quantity")
    size_measures = ("products", "units")
    customer_measures_df = distributions.unpivot_measures(
        rfm.rfm_values(lines), MEASURES
    )
    invoice_measures_df = distributions.unpivot_measures(
        sales.invoice_sizes(lines), size_measures
    )
    return distributions.describe(
        customer_measures_df.unionByName(invoice_measures_df),
        (*MEASURES, *size_measures),
    )


SUMMARY_STATS_SQL = """avg(value) AS mean, stddev_samp(value::DOUBLE) AS std, min(value)::DOUBLE AS minimum,
    quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.5) AS median,
    quantile_cont(value::DOUBLE, 0.75) AS q3, max(value)::DOUBLE AS maximum"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT measure, count(value) AS n, {SUMMARY_STATS_SQL}
FROM (SELECT unnest(['recency', 'frequency', 'monetary', 'products', 'units']) AS measure)
LEFT JOIN (SELECT measure, value FROM ({unpivot_measures_sql(RFM_VALUES_SQL)})
           UNION ALL SELECT unnest(['products', 'units']), unnest([products, units]) FROM ({INVOICE_SIZES_SQL}))
USING (measure) GROUP BY measure
"""


def approx_rfm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score customers using approximate quintile boundaries, so equal values always get the same score."""
    return rfm.approx_score(rfm_values(spark, sf_dir))


def rfm_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RFM scores and segments, ranking customers within each country."""
    lines_with_country = inputs.invoice_lines(spark, sf_dir).where(
        "country IS NOT NULL"
    )
    lines = cleaning.clean_lines(lines_with_country, CleaningRules(country=None))
    return rfm.score(rfm.rfm_values(lines, by=["country"]), by=["country"])


_ALL_MARKETS_SQL = clean_lines_sql(
    "invoice_lines",
    kept="country IS NOT NULL AND (reason IS NULL OR reason = 'other_country')",
)
RFM_BY_COUNTRY_SQL = scores_sql(
    rfm_values_sql(_ALL_MARKETS_SQL, by="country,"), "PARTITION BY country"
)


def rfm_monthly_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill point-in-time RFM scores for the start of each month, using only lines before each snapshot."""
    warehouse = common.create_warehouse(spark, sf_dir)
    customers.backfill_scores(
        warehouse, common.clean_lines(spark, sf_dir), FIRST_SNAPSHOT, LAST_SNAPSHOT
    )
    return warehouse.read(tables.RFM_HISTORY)


_LINES_BY_SNAPSHOT_SQL = f"""
SELECT midnight::DATE AS snapshot_date, lines.*
FROM generate_series(TIMESTAMP '{FIRST_SNAPSHOT}', TIMESTAMP '{LAST_SNAPSHOT}', INTERVAL 1 MONTH) AS days(midnight)
JOIN ({CLEAN_TRANSACTIONS_SQL}) AS lines ON invoice_ts < midnight
"""
RFM_MONTHLY_BACKFILL_SQL = scores_sql(
    rfm_values_sql(
        _LINES_BY_SNAPSHOT_SQL, by="snapshot_date,", snapshot="snapshot_date::TIMESTAMP"
    ),
    "PARTITION BY snapshot_date",
)


def rfm_segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-over-month customer transitions between rule-based segments."""
    history_df = rfm_history.compute_monthly_scores(
        common.clean_lines(spark, sf_dir), FIRST_SNAPSHOT, LAST_SNAPSHOT
    )
    return rfm_history.compute_segment_migration(history_df, after=FIRST_SNAPSHOT)


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH history AS ({RFM_MONTHLY_BACKFILL_SQL})
SELECT now.snapshot_date, coalesce(earlier.segment, 'New') AS from_segment, now.segment AS to_segment,
       count(*) AS customers, sum(now.monetary)::DECIMAL(33,3) AS net_revenue
FROM history AS now LEFT JOIN history AS earlier
  ON earlier.customer_id = now.customer_id AND earlier.snapshot_date = now.snapshot_date - INTERVAL 1 MONTH
WHERE now.snapshot_date > DATE '{FIRST_SNAPSHOT}' GROUP BY ALL
"""


def segment_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the June 2011 rule-based segments against subsequent repeat orders and revenue."""
    return backtests.segment_backtest(
        common.materialise_clean_lines(spark, sf_dir), BACKTEST_DAY
    )


_PRE_BACKTEST_LINES_SQL = (
    f"SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE invoice_ts < DATE '{BACKTEST_DAY}'"
)

SEGMENT_BACKTEST_SQL = f"""
SELECT segment, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER ({IS_ORDER}) AS repeat_customers, {REVENUE} AS later_revenue,
       100 * repeat_customers / customers AS repeat_pct, later_revenue / customers AS later_revenue_per_customer
FROM ({scores_sql(rfm_values_sql(_PRE_BACKTEST_LINES_SQL, snapshot=f"TIMESTAMP '{BACKTEST_DAY}'"))})
LEFT JOIN (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE invoice_ts >= DATE '{BACKTEST_DAY}') USING (customer_id)
GROUP BY segment
"""
