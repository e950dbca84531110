"""Backtests that evaluate segments and recommendations as of a cutoff date against later purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.lines import is_order
from tillframe.functions.numbers import percent, ratio, total
from tillframe.operators import rfm, rules
from tillframe.operators.baskets import basket_entries
from tillframe.operators.joins import lookup_join
from tillframe.runtime import Sized, checkpoint_to_parquet
from tillframe.schemas import MONEY
from tillframe.settings import RuleThresholds


def _is_before(cutoff: date) -> Column:
    """Check whether a line precedes ``cutoff``. Null for undated lines, which excludes them from both periods."""
    return F.col("invoice_ts") < F.lit(cutoff).cast("timestamp_ntz")


def segment_backtest(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the repeat customer count and subsequent net revenue for each rule-based segment as of ``cutoff``."""
    segments = rfm.score(
        rfm.rfm_values(lines.where(_is_before(cutoff)), cutoff)
    ).select("customer_id", "segment")
    outcomes = (
        lines.where(~_is_before(cutoff))
        .groupBy("customer_id")
        .agg(F.bool_or(is_order()).alias("ordered"), F.sum("revenue").alias("revenue"))
    )
    return (
        segments.join(outcomes, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(ordered) AS repeat_customers"),
            total("revenue").cast(MONEY).alias("later_revenue"),
        )
        .withColumns(
            {
                "repeat_pct": percent("repeat_customers", "customers"),
                "later_revenue_per_customer": ratio("later_revenue", "customers"),
            }
        )
    )


def suggestion_backtest(
    lines: DataFrame,
    cutoff: date,
    thresholds: RuleThresholds = RuleThresholds(),
    top_n: int = 3,
) -> DataFrame:
    """Return the hit rate per rank: how often a product recommended at ``cutoff`` was purchased afterwards.

    Rules and recommendations use only earlier lines, and only customers who purchased in both periods
    are counted. ``baseline_pct`` is the hit rate of recommending the same products to any such customer who
    had not yet purchased them, so the gap to ``hit_pct`` is the rules' uplift over a popularity baseline.
    """
    customer_items = checkpoint_to_parquet(
        basket_entries(
            lines.where("invoice_ts IS NOT NULL"),
            basket="customer_id",
            keep=["invoice_ts"],
        )
        .groupBy("basket", "item")
        .agg(
            F.bool_or(_is_before(cutoff)).alias("early"),
            F.bool_or(~_is_before(cutoff)).alias("later"),
        )
    )
    retention = customer_items.groupBy("basket").agg(
        F.expr("bool_or(early) AND bool_or(later) AS stayed")
    )
    retained_customers = Sized.of(retention.where("stayed").select("basket"))
    retained_items = lookup_join(customer_items, retained_customers.rows, "basket")

    mined_rules = rules.mine_unranked_rules(
        basket_entries(lines.where(_is_before(cutoff))), thresholds
    )
    recommendations = rules.recommend_products(
        retained_items.where("early"), mined_rules, top_n
    ).withColumnRenamed("product", "item")
    outcomes = (
        recommendations.join(
            customer_items.where("NOT early"), ["basket", "item"], "left"
        )
        .groupBy("rank", "item")
        .agg(F.expr("count(*) AS suggestions"), F.expr("count(later) AS hits"))
    )
    baseline_rate = F.expr(
        f"try_divide(count_if(NOT early), {retained_customers.count} - count_if(early)) AS chance"
    )
    return (
        outcomes.join(retained_items.groupBy("item").agg(baseline_rate), "item")
        .groupBy("rank")
        .agg(
            F.expr("sum(suggestions) AS suggestions"),
            F.expr("sum(hits) AS hits"),
            F.expr("100 * sum(hits) / sum(suggestions) AS hit_pct"),
            F.expr(
                "100 * sum(chance * suggestions) / sum(suggestions) AS baseline_pct"
            ),
        )
    )
