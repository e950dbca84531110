"""Distribution of gross purchase revenue and orders across customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import percent, ratio, total
from tillframe.operators.cleaning import add_revenue, purchases
from tillframe.operators.distributions import histogram, log_histogram, unpivot_measures
from tillframe.operators.ranking import with_rank
from tillframe.operators.sales import invoice_sizes
from tillframe.schemas import MONEY


def customer_totals(lines: DataFrame) -> DataFrame:
    """Compute the distinct purchase invoice count and gross revenue per customer. Returns aren't subtracted."""
    by_customer = (
        purchases(lines).where("customer_id IS NOT NULL").groupBy("customer_id")
    )
    return by_customer.agg(
        F.expr("count(DISTINCT invoice) AS invoices"), total("revenue").alias("revenue")
    )


def _rank_by_revenue(totals: DataFrame) -> DataFrame:
    revenues = totals.select("customer_id", "revenue")
    return with_rank(revenues, [F.desc("revenue"), "customer_id"], running=["revenue"])


def pareto_curve(totals: DataFrame) -> DataFrame:
    """Rank all customers by descending revenue, with cumulative revenue and its share of the total."""
    return _rank_by_revenue(totals).select(
        "customer_id",
        "rank",
        "revenue",
        F.col("cum_revenue").cast(MONEY),
        ratio("cum_revenue", "total_revenue").alias("cum_share"),
    )


def top_customer_share(totals: DataFrame, top_pct: int = 20) -> DataFrame:
    """Return the cumulative revenue share at the first rank past ``top_pct`` percent (the top 3 of 10 for 20)."""
    is_cutoff_rank = (
        f"rank = least(ranked_rows * {int(top_pct)} div 100 + 1, ranked_rows)"
    )
    return (
        _rank_by_revenue(totals)
        .where(is_cutoff_rank)
        .select(
            F.col("ranked_rows").alias("customers"),
            F.col("rank").alias("top_customers"),
            F.col("cum_revenue").cast(MONEY).alias("top_revenue"),
            percent("cum_revenue", "total_revenue").alias("share_pct"),
        )
    )


def revenue_histogram(totals: DataFrame, decades: int = 6, bins: int = 49) -> DataFrame:
    """Count customers per logarithmic revenue bin, from one pound to ``10 ** decades``."""
    return log_histogram(totals, "revenue", decades, bins).withColumnRenamed(
        "n", "customers"
    )


def order_histograms(
    lines: DataFrame, bins: int = 50, max_invoice_size: int = 100
) -> DataFrame:
    """Compute histograms of invoices per customer and products per invoice.

    Products per invoice are capped at ``max_invoice_size`` to keep bins narrow.
    Both measures count distinct values, so ``lines`` need not be deduplicated.
    """
    with_revenue = add_revenue(lines)
    invoice_counts = customer_totals(with_revenue).selectExpr(
        "invoices AS invoices_per_customer"
    )
    sizes = invoice_sizes(with_revenue).selectExpr(
        f"least(products, {int(max_invoice_size)}) AS products_per_invoice"
    )
    return histogram(
        unpivot_measures(invoice_counts, invoice_counts.columns).unionByName(
            unpivot_measures(sizes, sizes.columns)
        ),
        bins,
    )
