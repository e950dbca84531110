"""Sales aggregations by time, country and product, and return rates.

Unless stated otherwise, functions expect clean invoice lines and revenue means gross purchase revenue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.dates import DAY_NAMES
from tillframe.functions.lines import is_order, is_purchase, is_return, line_revenue
from tillframe.functions.numbers import percent, total
from tillframe.operators.cleaning import purchases
from tillframe.operators.ranking import unpartitioned_window, top_n, with_rank
from tillframe.runtime import create_literal_df


def country_distribution(lines: DataFrame) -> DataFrame:
    """Rank countries by net revenue and compute each one's share. Accepts raw or clean lines."""
    country_totals = (
        lines.where("country IS NOT NULL")
        .groupBy("country")
        .agg(F.expr("count(*) AS line_count"), total(line_revenue()).alias("revenue"))
    )
    return with_rank(
        country_totals, [F.desc("revenue"), "country"], running=["revenue"]
    ).select(
        "country",
        F.col("rank").cast("int"),
        "line_count",
        "revenue",
        F.bround(percent("revenue", "total_revenue"), 2).alias("revenue_pct"),
        F.expr("rank <= 10 AS top_ten"),
    )


def filter_dated_purchases(lines: DataFrame) -> DataFrame:
    """Return the purchase lines with a non-null ``invoice_ts``."""
    return purchases(lines).where("invoice_ts IS NOT NULL")


def fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Add a row of zeros for each month missing between the first and the last ``month_end``."""
    next_month_end = F.lead("month_end").over(
        unpartitioned_window().orderBy("month_end")
    )
    month_gap = F.coalesce(
        F.months_between(next_month_end, "month_end").cast("int"), F.lit(1)
    )
    exploded = monthly.withColumn(
        "steps", F.sequence(F.lit(0), month_gap - 1)
    ).withColumn("step", F.explode("steps"))
    fill_exprs = [
        f"CASE WHEN step = 0 THEN {name} ELSE 0 END AS {name}"
        for name in monthly.drop("month_end").columns
    ]
    return exploded.selectExpr(
        "last_day(add_months(month_end, step)) AS month_end", *fill_exprs
    )


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute revenue and distinct invoice count per calendar month, filling gaps with zeros."""
    by_month = filter_dated_purchases(lines).groupBy(
        F.expr("last_day(invoice_ts) AS month_end")
    )
    order_count = F.expr("count(DISTINCT invoice) AS order_count")
    return fill_missing_months(
        by_month.agg(total("revenue").alias("revenue"), order_count)
    )


def compute_revenue_by_month_of_year(lines: DataFrame) -> DataFrame:
    """Sum revenue by month number across all years. Months without purchases are omitted."""
    by_month = filter_dated_purchases(lines).groupBy(
        F.expr("month(invoice_ts) AS month_no")
    )
    return by_month.agg(total("revenue").alias("revenue"))


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Sum revenue for all seven days of the week (Monday is 0). Days without purchases have null revenue."""
    by_day = filter_dated_purchases(lines).groupBy(F.expr("weekday(invoice_ts) AS dow"))
    weekdays = create_literal_df(
        lines.sparkSession, list(enumerate(DAY_NAMES)), "dow int, day_name string"
    )
    return weekdays.join(by_day.agg(total("revenue").alias("revenue")), "dow", "left")


def purchase_return_value_exprs() -> list[Column]:
    """Build aggregate expressions for ``purchase_value`` and ``return_value`` (negated return revenue)."""
    return [
        total("revenue", is_purchase()).alias("purchase_value"),
        (-total("revenue", is_return())).alias("return_value"),
    ]


def return_rate() -> Column:
    """Compute ``return_value`` as a percentage of ``purchase_value``."""
    return percent("return_value", "purchase_value")


def _line_count_exprs() -> list[Column]:
    return [
        F.count_if(is_purchase()).alias("purchase_lines"),
        F.count_if(is_return()).alias("return_lines"),
    ]


def returns_summary(lines: DataFrame) -> DataFrame:
    """Summarise returns in one row: their share of all lines and their value as a share of purchase value."""
    return lines.agg(*_line_count_exprs(), *purchase_return_value_exprs()).withColumns(
        {
            "return_line_pct": percent(
                "return_lines", F.expr("purchase_lines + return_lines")
            ),
            "return_value_pct": return_rate(),
        }
    )


def compute_monthly_return_rate(lines: DataFrame) -> DataFrame:
    """Compute purchase value, return value and return rate per month.

    Each value is 0 for inactive months between its own first and last active month, and null outside that range.
    """
    by_month = lines.where("invoice_ts IS NOT NULL").groupBy(
        F.expr("last_day(invoice_ts) AS month_end")
    )
    monthly = fill_missing_months(
        by_month.agg(*_line_count_exprs(), *purchase_return_value_exprs())
    )

    def mask_outside_active_range(line_type: str) -> Column:
        active_month = F.expr(f"CASE WHEN {line_type}_lines > 0 THEN month_end END")
        in_range = F.col("month_end").between(
            F.min(active_month).over(unpartitioned_window()),
            F.max(active_month).over(unpartitioned_window()),
        )
        return F.when(in_range, F.col(f"{line_type}_value")).alias(f"{line_type}_value")

    return (
        monthly.select(
            "month_end",
            mask_outside_active_range("purchase"),
            mask_outside_active_range("return"),
        )
        .where("purchase_value IS NOT NULL OR return_value IS NOT NULL")
        .withColumn("rate_pct", return_rate())
    )


def get_top_products(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` product descriptions by revenue and the top ``n`` by units, labelled by ``ranked_by``."""
    products = (
        purchases(lines)
        .where("description IS NOT NULL")
        .groupBy("description")
        .agg(total("revenue").alias("revenue"), total("quantity").alias("units"))
    )

    def rank_products(ranked_by: str, metric_col: str) -> DataFrame:
        ranked = top_n(products, n, [F.desc(metric_col), "description"])
        return ranked.select(
            F.lit(ranked_by).alias("ranked_by"), "rank", *products.columns
        )

    return rank_products("revenue", "revenue").unionByName(
        rank_products("quantity", "units")
    )


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Compute purchased and returned value and units, and the return rate by value, per product description."""
    return (
        lines.where("description IS NOT NULL")
        .groupBy("description")
        .agg(
            *purchase_return_value_exprs(),
            total("quantity", is_purchase()).alias("units_bought"),
            (-total("quantity", is_return())).alias("units_returned"),
        )
        .select(
            "description",
            "purchase_value",
            "units_bought",
            "return_value",
            "units_returned",
        )
        .withColumn("rate_pct", return_rate())
    )


def invoice_sizes(lines: DataFrame) -> DataFrame:
    """Count distinct stock codes and total units per purchase invoice."""
    by_invoice = lines.where(is_order()).groupBy("invoice")
    return by_invoice.agg(
        F.expr("count(DISTINCT stock_code) AS products"),
        total("quantity").alias("units"),
    )
