"""Customer tier profiling: size, revenue, scores and top products.

``customers`` is any DataFrame of customers with RFM values and a ``cluster_label``, regardless of its source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.lines import is_order
from tillframe.functions.numbers import exact_mean, percent, ratio, total, z_score
from tillframe.functions.scores import SEGMENT_NAMES, TIER_NAMES, tier_rank
from tillframe.operators import distributions
from tillframe.operators.distributions import unpivot_measures
from tillframe.operators.joins import lookup_join
from tillframe.operators.ranking import unpartitioned_window, top_n, with_rank
from tillframe.operators.segmentation import measure_mean_exprs
from tillframe.schemas import MEASURES, MONEY, SCORES, SEGMENT_SUMMARY, column_names


def build_customer_view(customers: DataFrame, scored: DataFrame) -> DataFrame:
    """Left-join quintile scores and the rule-based segment onto each customer's cluster and tier."""
    return customers.join(
        scored.select("customer_id", *SCORES, "rfm_score", "segment"),
        "customer_id",
        "left",
    )


def filter_by_tier(customers: DataFrame, tier: str) -> DataFrame:
    """Return the customers in the given tier."""
    return customers.where(F.col("cluster_label") == tier)


def with_tier_rank(df: DataFrame) -> DataFrame:
    """Add ``tier_rank``, a sort key that orders tiers from best to worst."""
    return df.withColumn("tier_rank", tier_rank(F.col("cluster_label")))


def sort_by_tier(df: DataFrame, *secondary_cols: str) -> DataFrame:
    """Sort from the best tier to the worst, with unrecognised labels last."""
    return df.orderBy(
        tier_rank(F.col("cluster_label")).asc_nulls_last(),
        "cluster_label",
        *secondary_cols,
    )


def with_tier(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each row to its customer's tier, dropping unmatched rows."""
    return lookup_join(
        df, customers.select("customer_id", "cluster_label"), "customer_id"
    )


def _aggregate_tier_totals(customers: DataFrame) -> DataFrame:
    tier_totals = customers.groupBy("cluster_label").agg(
        F.expr("count(*) AS customers"),
        total("monetary").alias("revenue"),
        *measure_mean_exprs(),
    )
    return tier_totals.withColumns(
        {
            "customer_pct": percent(
                "customers", F.sum("customers").over(unpartitioned_window())
            ),
            "revenue_pct": percent(
                "revenue", F.sum("revenue").over(unpartitioned_window())
            ),
            "revenue_total": F.col("revenue").cast("double"),
        }
    )


def segment_summary(customers: DataFrame) -> DataFrame:
    """Summarise each tier: size, RFM means, median and total monetary value, and customer and revenue shares."""
    monetary_values = customers.selectExpr("cluster_label", "monetary AS value")
    medians = distributions.quartiles(monetary_values, ["cluster_label"]).selectExpr(
        "cluster_label", "CAST(median AS double) AS monetary_median"
    )
    summary = with_tier_rank(
        _aggregate_tier_totals(customers).join(medians, "cluster_label", "left")
    )
    return summary.select(*column_names(SEGMENT_SUMMARY))


def compute_shares_long(customers: DataFrame) -> DataFrame:
    """Return each tier's share of customers and of net revenue in long format, one row per share."""
    stack_expr = "stack(2, '% of customers', customer_pct, '% of revenue', revenue_pct) AS (measure, pct)"
    return _aggregate_tier_totals(customers).selectExpr("cluster_label", stack_expr)


def overview_kpis(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row of KPIs: customer count, total and per-customer net revenue, and tier and rule counts."""
    per_tier = customers.groupBy("cluster_label").agg(
        F.expr("count(*) AS n"), F.expr("sum(monetary) AS revenue")
    )
    counts = per_tier.unionByName(
        rules.selectExpr("count(*) AS rules"), allowMissingColumns=True
    )
    return counts.agg(
        total("n").alias("customers"),
        total("revenue").cast(MONEY).alias("net_revenue"),
        ratio(F.sum("revenue"), F.sum("n")).alias("revenue_per_customer"),
        F.count("cluster_label").alias("segments"),
        total("rules").alias("rule_count"),
    )


def compute_box_stats(customers: DataFrame) -> DataFrame:
    """Compute box plot statistics per tier and RFM measure."""
    unpivoted = unpivot_measures(customers, MEASURES, ["cluster_label"])
    return distributions.box_stats(unpivoted, ["cluster_label", "measure"])


def approx_tier_quartiles(customers: DataFrame) -> DataFrame:
    """Compute approximate quartiles per tier and RFM measure in a single pass, without sorting."""
    unpivoted = unpivot_measures(customers, MEASURES, ["cluster_label"])
    return distributions.approx_quartiles(
        unpivoted, ["cluster_label", "measure"]
    ).withColumnRenamed("n", "customers")


def compute_score_means(customer_view: DataFrame) -> DataFrame:
    """Compute each tier's mean R, F and M scores from the output of ``build_customer_view``."""
    mean_exprs = [F.avg(name).alias(name.replace("score", "mean")) for name in SCORES]
    return customer_view.groupBy("cluster_label").agg(*mean_exprs)


def compute_z_profile(customers: DataFrame) -> DataFrame:
    """Compute each tier's mean RFM values and their z-scores across tiers, weighting all tiers equally."""
    means = customers.groupBy("cluster_label").agg(*measure_mean_exprs())
    return means.withColumns(
        {
            f"{name}_z": z_score(f"{name}_mean", unpartitioned_window())
            for name in MEASURES
        }
    )


def build_crosstab(customer_view: DataFrame) -> DataFrame:
    """Cross-tabulate ``build_customer_view`` output by tier and segment: counts (including zeros) and row shares."""
    cell_counts = customer_view.groupBy("cluster_label", "segment").agg(
        F.expr("count(*) AS n")
    )
    tier_counts = (
        cell_counts.withColumn(
            "segments", F.collect_set("segment").over(unpartitioned_window())
        )
        .groupBy("cluster_label", "segments")
        .agg(
            F.expr("map_from_entries(collect_list(struct(segment, n))) AS counts"),
            F.expr("sum(n) AS size"),
        )
    )
    customer_count = F.expr("coalesce(try_element_at(counts, segment), 0)")
    return tier_counts.withColumn("segment", F.explode("segments")).select(
        "cluster_label",
        "segment",
        customer_count.alias("customers"),
        percent(customer_count, "size").alias("row_pct"),
    )


def build_crosstab_wide(customer_view: DataFrame) -> DataFrame:
    """Return the ``build_crosstab`` counts with one row per tier and one column per rule-based segment."""
    count_exprs = [
        F.count_if(F.col("segment") == name).alias(name) for name in SEGMENT_NAMES
    ]
    return with_tier_rank(
        customer_view.groupBy("cluster_label").agg(*count_exprs)
    ).select("cluster_label", "tier_rank", *SEGMENT_NAMES)


def compute_monthly_revenue(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate order revenue, order count and active customers by tier and month."""
    return (
        with_tier(lines.where(is_order() & F.isnotnull("invoice_ts")), customers)
        .groupBy("cluster_label", F.expr("last_day(invoice_ts) AS month_end"))
        .agg(
            total("revenue").alias("revenue"),
            F.expr("count(DISTINCT invoice) AS order_count"),
            F.expr("count(DISTINCT customer_id) AS customers"),
        )
    )


def _aggregate_product_revenue(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum order revenue by tier and product."""
    tier_lines = with_tier(
        lines.where(is_order() & F.isnotnull("description")), customers
    )
    return tier_lines.groupBy("cluster_label", F.expr("description AS product")).agg(
        total("revenue").alias("revenue")
    )


def get_top_products_per_tier(
    lines: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """Return each tier's top ``n`` products by order revenue. Revenue is rounded after ranking."""
    return top_n(
        _aggregate_product_revenue(lines, customers),
        n,
        [F.desc("revenue"), "product"],
        ["cluster_label"],
    ).selectExpr(
        "cluster_label",
        "rank",
        "product",
        "CAST(bround(revenue, 2) AS decimal(33,2)) AS revenue",
    )


def top_products_pivot(
    top_products: DataFrame, tiers: Sequence[str] = TIER_NAMES[:4]
) -> DataFrame:
    """Pivot ``get_top_products_per_tier`` output to one row per rank and a column per listed tier, e.g. ``at_risk``."""
    pivot_exprs = [
        F.max(F.when(F.col("cluster_label") == tier, F.col("product"))).alias(
            tier.lower().replace(" ", "_")
        )
        for tier in tiers
    ]
    return top_products.groupBy("rank").agg(*pivot_exprs)


def get_tier_top_products(
    lines: DataFrame, customers: DataFrame, tier: str, n: int = 15
) -> DataFrame:
    """Return the top ``n`` products by order revenue for the given tier."""
    products = _aggregate_product_revenue(lines, filter_by_tier(customers, tier))
    return top_n(products, n, [F.desc("revenue"), "product"]).select(
        "rank", "product", "revenue"
    )


def compute_tier_kpis(customers: DataFrame, tier: str) -> DataFrame:
    """Compute the given tier's customer count and mean for each RFM measure."""
    by_measure = unpivot_measures(filter_by_tier(customers, tier), MEASURES).groupBy(
        "measure"
    )
    return by_measure.agg(
        F.expr("count(*) AS tier_customers"), exact_mean("value").alias("tier_mean")
    )


def build_tier_drilldown(customers: DataFrame, tier: str, bins: int = 40) -> DataFrame:
    """Build RFM histograms for the given tier and join the three ``compute_tier_kpis`` rows onto the bins."""
    binned = distributions.histogram(
        unpivot_measures(filter_by_tier(customers, tier), MEASURES), bins
    )
    return binned.withColumnRenamed("n", "customers").join(
        F.broadcast(compute_tier_kpis(customers, tier)), "measure"
    )


def rank_tier_customers(customer_view: DataFrame, tier: str) -> DataFrame:
    """Rank the given tier's customers from ``build_customer_view`` by descending monetary value."""
    tier_customers = filter_by_tier(customer_view, tier).select(
        "customer_id", *MEASURES, "rfm_score", "segment"
    )
    return with_rank(tier_customers, [F.desc("monetary"), "customer_id"]).drop(
        "ranked_rows"
    )
