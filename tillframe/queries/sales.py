"""Queries for sales by country, period and product, returns, and customer revenue distribution."""

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import customers, sales
from tillframe.queries import common
from tillframe.queries.cleaning import CLEAN_TRANSACTIONS_SQL, IS_RETURN, rounded_sql
from tillframe.sources import inputs

REVENUE = "coalesce(sum(revenue), 0)::DECIMAL(33,3)"
PURCHASE_VALUE = f"coalesce(sum(revenue) FILTER (NOT {IS_RETURN}), 0)::DECIMAL(33,3)"
RETURN_VALUE = f"coalesce(-sum(revenue) FILTER ({IS_RETURN}), 0)::DECIMAL(33,3)"
RETURN_RATE = "100 * return_value::DOUBLE / nullif(purchase_value, 0)::DOUBLE"

_UNITS = "coalesce(sum(quantity), 0)::BIGINT"
_PURCHASES_SQL = f"(SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE NOT {IS_RETURN})"


def monthly_totals_sql(lines_sql: str, predicate: str) -> str:
    """Build SQL for monthly revenue and invoice counts of lines matching ``predicate``, zero-filling gaps."""
    return f"""
WITH dated AS (SELECT *, date_trunc('month', invoice_ts) AS month FROM ({lines_sql}) WHERE {predicate}),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated)
SELECT last_day(month) AS month_end, {REVENUE} AS revenue, count(DISTINCT invoice) AS order_count
FROM months LEFT JOIN dated USING (month) GROUP BY month
"""


def histogram_sql(values_sql: str, bins: int, count: str) -> str:
    """Build SQL for an equal-width histogram of ``value`` per ``measure``, binning on integer thousandths."""
    return f"""
WITH exact AS (SELECT measure, (value::DECIMAL(33,3) * 1000)::HUGEINT AS x FROM ({values_sql})), edges AS (
    SELECT measure, min(x) - if(min(x) = max(x), 500, 0) AS lo, max(x) + if(min(x) = max(x), 500, 0) AS hi,
           unnest(range(1, {bins} + 1))::INT AS bin
    FROM exact GROUP BY measure
)
SELECT edges.measure, bin, (lo * {bins} + (bin - 1) * (hi - lo)) / {bins * 1000} AS lower_edge,
       (lo * {bins} + bin * (hi - lo)) / {bins * 1000} AS upper_edge,
       count(*) FILTER (bin = least({bins} * (x - lo) // (hi - lo) + 1, {bins})) AS {count}
FROM edges JOIN exact USING (measure) GROUP BY edges.measure, bin, lo, hi
"""


def country_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank countries by net revenue on the raw lines, with each country's revenue share and a top-10 flag."""
    return sales.country_distribution(inputs.invoice_lines(spark, sf_dir))


COUNTRY_DISTRIBUTION_SQL = f"""
SELECT country, row_number() OVER (ORDER BY revenue DESC, country)::INT AS rank, line_count, revenue,
       {rounded_sql("revenue", "sum(revenue) OVER ()", 2)} AS revenue_pct, rank <= 10 AS top_ten
FROM (SELECT country, count(*) AS line_count,
             coalesce(sum(quantity * price::DECIMAL(23,3)), 0)::DECIMAL(33,3) AS revenue
      FROM invoice_lines WHERE country IS NOT NULL GROUP BY country)
"""


def monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate gross purchase revenue and order count by calendar month, zero-filling gaps."""
    return sales.compute_monthly_trend(common.clean_lines(spark, sf_dir))


MONTHLY_TREND_SQL = monthly_totals_sql(CLEAN_TRANSACTIONS_SQL, f"NOT {IS_RETURN}")


def revenue_by_month_of_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate purchase revenue by month number across all years to show seasonality."""
    return sales.compute_revenue_by_month_of_year(common.clean_lines(spark, sf_dir))


REVENUE_BY_MONTH_OF_YEAR_SQL = f"""
SELECT month(invoice_ts)::INT AS month_no, {REVENUE} AS revenue
FROM {_PURCHASES_SQL} WHERE invoice_ts IS NOT NULL GROUP BY month_no
"""


def revenue_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate purchase revenue by day of week, including days with no sales."""
    return sales.revenue_by_weekday(common.clean_lines(spark, sf_dir))


REVENUE_BY_WEEKDAY_SQL = f"""
SELECT dow::INT AS dow, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][dow + 1] AS day_name, revenue
FROM range(7) AS week(dow)
LEFT JOIN (SELECT isodow(invoice_ts) - 1 AS dow, {REVENUE} AS revenue FROM {_PURCHASES_SQL} GROUP BY dow) USING (dow)
"""


def returns_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare returns with purchases by line count and by value."""
    return sales.returns_summary(common.clean_lines(spark, sf_dir))


RETURNS_SUMMARY_SQL = f"""
SELECT count(*) FILTER (NOT {IS_RETURN}) AS purchase_lines, count(*) FILTER ({IS_RETURN}) AS return_lines,
       {PURCHASE_VALUE} AS purchase_value, {RETURN_VALUE} AS return_value,
       100 * return_lines / nullif(count(*), 0) AS return_line_pct, {RETURN_RATE} AS return_value_pct
FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def monthly_return_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the value of each month's returns as a percentage of that month's purchases."""
    return sales.compute_monthly_return_rate(common.clean_lines(spark, sf_dir))


MONTHLY_RETURN_RATE_SQL = f"""
SELECT month_end, bought.revenue AS purchase_value, -returned.revenue AS return_value, {RETURN_RATE} AS rate_pct
FROM ({MONTHLY_TREND_SQL}) AS bought
FULL JOIN ({monthly_totals_sql(CLEAN_TRANSACTIONS_SQL, IS_RETURN)}) AS returned USING (month_end)
"""


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 products by purchase revenue and the top 20 by units sold."""
    return sales.get_top_products(common.clean_lines(spark, sf_dir), 20)


TOP_PRODUCTS_SQL = f"""
WITH products AS (
    SELECT description, {REVENUE} AS revenue, {_UNITS} AS units
    FROM {_PURCHASES_SQL} WHERE description IS NOT NULL GROUP BY description
)
SELECT * FROM (
    SELECT 'revenue' AS ranked_by, row_number() OVER (ORDER BY revenue DESC, description)::INT AS rank, *
    FROM products
    UNION ALL SELECT 'quantity', row_number() OVER (ORDER BY units DESC, description)::INT, * FROM products
) WHERE rank <= 20
"""


def product_return_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the value of each product's returns as a percentage of its purchase value."""
    return sales.product_return_rates(common.clean_lines(spark, sf_dir))


PRODUCT_RETURN_RATES_SQL = f"""
SELECT description, {PURCHASE_VALUE} AS purchase_value,
       coalesce(sum(quantity) FILTER (NOT {IS_RETURN}), 0)::BIGINT AS units_bought, {RETURN_VALUE} AS return_value,
       coalesce(-sum(quantity) FILTER ({IS_RETURN}), 0)::BIGINT AS units_returned, {RETURN_RATE} AS rate_pct
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE description IS NOT NULL GROUP BY description
"""


def invoice_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct stock codes and total units on each purchase invoice."""
    return sales.invoice_sizes(common.clean_lines(spark, sf_dir))


INVOICE_SIZES_SQL = f"""
SELECT invoice, count(DISTINCT stock_code) AS products, {_UNITS} AS units
FROM {_PURCHASES_SQL} WHERE invoice IS NOT NULL GROUP BY invoice
"""


def customer_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate purchase invoice count and gross revenue by customer."""
    return customers.customer_totals(common.clean_lines(spark, sf_dir))


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(DISTINCT invoice) AS invoices, {REVENUE} AS revenue FROM {_PURCHASES_SQL} GROUP BY customer_id
"""


def order_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 50-bin histograms of invoices per customer and products per invoice."""
    return customers.order_histograms(common.load_valid_lines(spark, sf_dir))


ORDER_HISTOGRAMS_SQL = histogram_sql(
    f"""SELECT 'invoices_per_customer' AS measure, invoices AS value FROM ({CUSTOMER_TOTALS_SQL})
        UNION ALL SELECT 'products_per_invoice', least(products, 100) FROM ({INVOICE_SIZES_SQL})""",
    bins=50,
    count="n",
)


def customer_revenue_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of customer revenue, with log-scale bins from GBP 1 to 1,000,000 to cover the long tail."""
    return customers.revenue_histogram(customer_totals(spark, sf_dir))


CUSTOMER_REVENUE_HISTOGRAM_SQL = f"""
SELECT bin, lower_edge, upper_edge, count(value) AS customers
FROM (SELECT bin::INT AS bin, pow(10, 6 * (bin - 1) / 49) AS lower_edge, pow(10, 6 * bin / 49) AS upper_edge
      FROM range(1, 50) AS bins(bin))
LEFT JOIN (SELECT greatest(revenue, 1) AS value FROM ({CUSTOMER_TOTALS_SQL}))
  ON value >= lower_edge AND (value < upper_edge OR bin = 49 AND value = 1000000)
GROUP BY ALL
"""


def pareto_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all customers by gross revenue and compute the cumulative revenue share."""
    return customers.pareto_curve(customer_totals(spark, sf_dir))


PARETO_CURVE_SQL = f"""
SELECT customer_id, row_number() OVER best AS rank, revenue,
       (sum(revenue) OVER best)::DECIMAL(33,3) AS cum_revenue,
       cum_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cum_share
FROM ({CUSTOMER_TOTALS_SQL}) WINDOW best AS (ORDER BY revenue DESC, customer_id)
"""


def top_customer_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of gross revenue from the top 20% of customers."""
    return customers.top_customer_share(customer_totals(spark, sf_dir))


TOP_CUSTOMER_SHARE_SQL = f"""
SELECT count(*) OVER () AS customers, rank AS top_customers, cum_revenue AS top_revenue,
       100 * cum_share AS share_pct
FROM ({PARETO_CURVE_SQL}) QUALIFY rank = customers // 5 + 1
"""
