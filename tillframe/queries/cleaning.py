"""Queries that clean the transaction history and measure data quality before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.operators import cleaning, quality
from tillframe.plans import silver
from tillframe.queries import common
from tillframe.schemas import LINE_COLUMNS
from tillframe.settings import SERVICE_CODES, CleaningRules
from tillframe.sources import inputs, tables

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
IS_RETURN = "coalesce(invoice[1] = 'C', false)"
IS_ORDER = "invoice[1] <> 'C'"

_TRIM_PATTERN = r"^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$"
_EXACT_CODES = ", ".join(
    f"'{code}'" for code in SERVICE_CODES if not code.endswith("*")
)


def with_reason_sql(source: str) -> str:
    """Build SQL that normalises ``source`` and tags each row with the first cleaning filter it fails."""
    return f"""
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
               WHEN price IS NULL OR price <= 0 THEN 'bad_price'
               WHEN stock_code IN ({_EXACT_CODES}) OR starts_with(stock_code, 'GIFT_') THEN 'excluded_code'
               WHEN country IS DISTINCT FROM 'United Kingdom' THEN 'other_country' END AS reason
FROM (SELECT * REPLACE (upper(regexp_replace(stock_code, '{_TRIM_PATTERN}', '', 'g')) AS stock_code,
                        upper(regexp_replace(description, '{_TRIM_PATTERN}', '', 'g')) AS description)
      FROM {source})
"""


def clean_lines_sql(source: str, kept: str = "reason IS NULL") -> str:
    """Build SQL that normalises ``source``, filters on the ``kept`` predicate, deduplicates and adds revenue."""
    return f"""
SELECT DISTINCT {LINE_COLUMNS_SQL}, CAST(quantity * CAST(price AS DECIMAL(23,3)) AS DECIMAL(23,3)) AS revenue
FROM ({with_reason_sql(source)}) WHERE {kept}
"""


def rounded_sql(numerator: str, denominator: str, decimal_places: int) -> str:
    """Build SQL for ``100 * numerator / denominator``, rounded half to even from a single division."""
    factor = 10**decimal_places
    return f"round_even(({numerator} * {100_000 * factor})::DOUBLE / nullif({denominator} * 1000, 0)::DOUBLE, 0) / {factor}"


def clean_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the silver table: deduplicated product lines of known domestic customers, with revenue."""
    return silver.read_clean_lines(common.create_warehouse_with_silver(spark, sf_dir))


CLEAN_TRANSACTIONS_SQL = clean_lines_sql("invoice_lines")


def clean_with_guests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean lines for shop-wide revenue reporting, retaining guest purchases and service charges."""
    rules = CleaningRules(excluded_codes=(), require_customer=False)
    return cleaning.clean_lines(inputs.invoice_lines(spark, sf_dir), rules)


CLEAN_WITH_GUESTS_SQL = clean_lines_sql(
    "invoice_lines", kept="price > 0 AND country = 'United Kingdom'"
)


def split_purchases_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write purchases and returns so they can be read separately, and return their union with a ``kind`` column."""
    warehouse = common.create_warehouse(spark, sf_dir)
    silver.store_by_kind(warehouse, common.clean_lines(spark, sf_dir))
    return silver.read_kind(warehouse, "purchase").unionByName(
        silver.read_kind(warehouse, "return")
    )


SPLIT_PURCHASES_RETURNS_SQL = f"""
SELECT if({IS_RETURN}, 'return', 'purchase') AS kind, * FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine every raw line that cleaning drops, with its rejection reason."""
    warehouse = common.create_warehouse(spark, sf_dir)
    silver.store_rejected(warehouse, inputs.invoice_lines(spark, sf_dir))
    return warehouse.read(tables.REJECTED_LINES)


REJECTED_LINES_SQL = f"""
SELECT coalesce(reason, 'duplicate') AS reason, {LINE_COLUMNS_SQL}
FROM (SELECT *, row_number() OVER (PARTITION BY {LINE_COLUMNS_SQL}) AS copy_no FROM ({with_reason_sql("invoice_lines")}))
WHERE reason IS NOT NULL OR copy_no > 1
"""


def dataset_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, date range and distinct counts of the raw (bronze) and clean (silver) lines."""
    bronze_overview, silver_overview = (
        quality.overview(lines).select(F.lit(layer).alias("layer"), "*")
        for layer, lines in (
            ("bronze", inputs.invoice_lines(spark, sf_dir)),
            ("silver", common.clean_lines(spark, sf_dir)),
        )
    )
    return bronze_overview.unionByName(silver_overview)


_OVERVIEW = """count(*) AS line_count, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
    count(DISTINCT invoice) AS invoices, count(DISTINCT stock_code) AS stock_codes,
    count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries"""

DATASET_OVERVIEW_SQL = f"""
SELECT 'bronze' AS layer, {_OVERVIEW} FROM invoice_lines
UNION ALL SELECT 'silver', {_OVERVIEW} FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the raw lines."""
    return quality.null_profile(inputs.invoice_lines(spark, sf_dir)).drop("column_no")


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        {rounded_sql("null_count", "count(*)", 2)} AS null_pct FROM invoice_lines"""
    for name in LINE_COLUMNS
)


def invalid_line_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count non-positive quantities, non-positive prices and returns in the raw lines."""
    return quality.count_invalid_lines(inputs.invoice_lines(spark, sf_dir))


INVALID_LINE_COUNTS_SQL = f"""
SELECT count(*) FILTER (quantity <= 0) AS nonpositive_quantity, count(*) FILTER (price <= 0) AS nonpositive_price,
       count(*) FILTER ({IS_RETURN}) AS return_lines
FROM invoice_lines
"""


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw lines remaining after each cleaning step."""
    return quality.cleaning_funnel(inputs.invoice_lines(spark, sf_dir))


CLEANING_FUNNEL_SQL = f"""
WITH lines AS (
    SELECT coalesce(list_position(['no_customer', 'bad_price', 'excluded_code', 'other_country'], reason), 5) AS reach
    FROM ({with_reason_sql("invoice_lines")})
), steps AS (
    SELECT step_no, step, (SELECT count(*) FROM lines WHERE reach >= step_no) AS line_count
    FROM (VALUES (1, 'raw'), (2, 'customer'), (3, 'price'), (4, 'code'), (5, 'country')) AS named(step_no, step)
    UNION ALL SELECT 6, 'dedupe', count(*) FROM ({CLEAN_TRANSACTIONS_SQL})
)
SELECT *, {rounded_sql("line_count", "max(line_count) OVER ()", 1)} AS pct_of_raw FROM steps
"""


def revenue_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile line counts and revenue from the raw table to the scored customers, itemising each difference."""
    return quality.revenue_reconciliation(inputs.invoice_lines(spark, sf_dir))


REVENUE_RECONCILIATION_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}), members AS (
    SELECT 'raw' AS item, quantity, price FROM invoice_lines
    UNION ALL SELECT reason, quantity, price FROM ({REJECTED_LINES_SQL})
    UNION ALL SELECT if({IS_RETURN}, 'returns', 'purchases'), quantity, price FROM clean
    UNION ALL SELECT if(customer_id IN (SELECT customer_id FROM clean WHERE {IS_ORDER} AND invoice_ts IS NOT NULL),
                        'scored', 'unscored'), quantity, price FROM clean
), items AS (
    SELECT unnest(['raw', 'no_customer', 'bad_price', 'excluded_code', 'other_country', 'duplicate',
                   'purchases', 'returns', 'scored', 'unscored']) AS item
)
SELECT item, count(members.item) AS line_count,
       coalesce(sum(quantity * price::DECIMAL(23,3)), 0)::DECIMAL(33,3) AS revenue
FROM items LEFT JOIN members USING (item) GROUP BY item
"""


def product_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stock codes with multiple descriptions, which rankings and baskets treat as separate products."""
    return quality.find_name_conflicts(common.clean_lines(spark, sf_dir))


PRODUCT_NAME_CONFLICTS_SQL = f"""
SELECT stock_code, count(*) AS descriptions, first(description ORDER BY n DESC, description) AS main_description,
       sum(n)::BIGINT AS line_count, 100 * (sum(n) - max(n)) / sum(n) AS other_lines_pct
FROM (SELECT stock_code, description, count(*) AS n FROM ({CLEAN_TRANSACTIONS_SQL})
      WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL)
GROUP BY stock_code HAVING descriptions > 1
"""


def approx_monthly_distincts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct invoice, customer and stock code counts in the raw lines, per month and overall."""
    return quality.approx_monthly_distincts(inputs.invoice_lines(spark, sf_dir))
