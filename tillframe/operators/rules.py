"""Association rule mining, reporting, holdout evaluation and product recommendations.

A rule X -> y states that baskets containing all items of X also contain y. Support is the fraction of all
baskets containing both, confidence is the fraction of baskets with X that contain y, and lift is the
confidence divided by the fraction of all baskets containing y.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import ratio_at_least, widen_to_decimal
from tillframe.operators.itemsets import (
    count_itemsets,
    mine_frequent_itemsets,
    join_contained_itemsets,
    collect_relevant_basket_items,
)
from tillframe.operators.ranking import top_n, with_rank
from tillframe.runtime import Sized, create_literal_df, checkpoint_to_parquet
from tillframe.schemas import RULE, column_names
from tillframe.settings import RuleThresholds

RULE_METRICS = ("support", "confidence", "lift")


def _round_metric(metric: str) -> Column:
    """Round a metric to nine decimal places so that floating-point error does not affect ordering."""
    return F.round(metric, 9)


def _rule_metric_exprs(prefix: str = "") -> dict[str, Column]:
    """Build metrics from ``freq``, ``antecedent_freq``, ``consequent_freq`` and ``baskets``; null if a divisor is 0."""
    lift = (
        "try_divide(double(freq) * baskets, double(antecedent_freq) * consequent_freq)"
    )
    return {
        f"{prefix}support": F.expr("try_divide(freq, baskets)"),
        f"{prefix}confidence": F.expr("try_divide(freq, antecedent_freq)"),
        f"{prefix}lift": F.expr(lift),
    }


def _meets_thresholds(thresholds: RuleThresholds) -> Column:
    """Check all three thresholds using exact ratios of the counts used by ``_rule_metric_exprs``."""
    lift_denominator = widen_to_decimal("antecedent_freq") * F.col("consequent_freq")
    return (
        F.expr("freq > 0")
        & ratio_at_least("freq", "baskets", thresholds.min_support)
        & ratio_at_least("freq", "antecedent_freq", thresholds.min_confidence)
        & ratio_at_least(
            widen_to_decimal("freq") * F.col("baskets"),
            lift_denominator,
            thresholds.min_lift,
        )
    )


def rules_from_itemsets(
    itemsets: DataFrame, thresholds: RuleThresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Generate unordered rules that meet the thresholds, trying each item of a frequent itemset as the consequent."""
    candidates = (
        itemsets.where("size(items) > 1")
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent_items", F.expr("array_remove(items, consequent)"))
    )
    antecedents = itemsets.selectExpr(
        *by, "items AS antecedent_items", "freq AS antecedent_freq"
    )
    consequents = itemsets.where("size(items) = 1").selectExpr(
        *by, "items[0] AS consequent", "freq AS consequent_freq"
    )
    return (
        candidates.join(antecedents, [*by, "antecedent_items"])
        .join(consequents, [*by, "consequent"])
        .where(_meets_thresholds(thresholds))
        .withColumns(
            {
                "antecedent": F.array_join("antecedent_items", ", "),
                **_rule_metric_exprs(),
            }
        )
    )


def mine_unranked_rules(
    entries: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine the basket entries for all rules that meet the thresholds. The result is unordered."""
    rules = rules_from_itemsets(
        mine_frequent_itemsets(entries, thresholds.min_support), thresholds
    )
    return rules.select("antecedent_items", "antecedent", "consequent", *RULE_METRICS)


def mine_rules(
    entries: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Run ``mine_unranked_rules`` and add a ``rank`` by lift, then confidence, then rule text."""
    metric_order = [_round_metric("lift").desc(), _round_metric("confidence").desc()]
    order_by = [*metric_order, "antecedent", "consequent", "antecedent_items"]
    return with_rank(mine_unranked_rules(entries, thresholds), order_by).select(
        *column_names(RULE)
    )


def mine_pair_rules(
    entries: DataFrame, scope: str, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine item-to-item rules that meet the thresholds within each ``scope`` group, such as each tier."""
    itemsets = mine_frequent_itemsets(
        entries, thresholds.min_support, scope, max_size=2
    )
    rules = rules_from_itemsets(itemsets, thresholds, [scope])
    return rules.select(
        scope,
        "antecedent",
        "consequent",
        *RULE_METRICS,
        F.col("freq").alias("pair_baskets"),
    )


def filter_by_min_lift(rules: DataFrame, min_lift: float) -> DataFrame:
    """Return the rules whose lift is at least ``min_lift``."""
    return rules.where(_round_metric("lift") >= min_lift)


def top_rules(
    rules: DataFrame, by: Sequence[str] = RULE_METRICS, n: int = 50
) -> DataFrame:
    """Return the top ``n`` ranked rules for each metric in ``by``, with a caption."""
    metrics = F.array(
        *[
            F.struct(
                F.lit(name).alias("ranked_by"), _round_metric(name).alias("figure")
            )
            for name in by
        ]
    )
    exploded = rules.withColumnRenamed("rank", "rule_rank").select(
        "*", F.inline(metrics)
    )
    caption = F.concat_ws("  =>  ", "antecedent", "consequent").alias("caption")
    return top_n(exploded, n, [F.desc("figure"), "rule_rank"], ["ranked_by"]).select(
        "ranked_by", "rank", "antecedent", "consequent", *RULE_METRICS, caption
    )


def rule_kpis(rules: DataFrame) -> DataFrame:
    """Compute the rule count, maximum lift and maximum confidence at ``min_lift`` thresholds of 1.0, 1.5, etc."""
    max_exprs = [
        F.expr("max(max_lift) AS max_lift"),
        F.expr("max(max_confidence) AS max_confidence"),
    ]
    lift_bins = (
        filter_by_min_lift(rules, 1.0)
        .withColumns({"max_lift": F.col("lift"), "max_confidence": F.col("confidence")})
        .groupBy(F.floor(_round_metric("lift") * 2).alias("halves"))
        .agg(F.expr("count(*) AS rule_count"), *max_exprs)
    )
    default_row = create_literal_df(
        rules.sparkSession, [(2, 0)], "halves bigint, rule_count bigint"
    )
    return (
        lift_bins.unionByName(default_row, allowMissingColumns=True)
        .withColumn("reached", F.expr("explode(sequence(2, halves))"))
        .groupBy(F.expr("CAST(reached / 2 AS decimal(12,1)) AS min_lift"))
        .agg(F.expr("sum(rule_count) AS rule_count"), *max_exprs)
    )


def evaluate_on_holdout(
    entries: DataFrame, cutoff: date, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine rules from baskets dated before ``cutoff`` and evaluate them on baskets dated on or after it.

    A basket's date is the earliest ``invoice_ts`` of its entries; baskets without a timestamp are excluded.
    ``holds`` indicates whether the rule also meets the thresholds on the holdout set.
    """
    # Deduplication bounds each basket by the number of distinct products, so a window can safely compute its date.
    deduplicated = entries.groupBy("basket", "item").agg(
        F.expr("min(invoice_ts) AS first_ts")
    )
    basket_date = F.expr("CAST(min(first_ts) OVER (PARTITION BY basket) AS date)")
    flagged_entries = checkpoint_to_parquet(
        deduplicated.select("basket", "item", (basket_date < cutoff).alias("early"))
    )
    train = flagged_entries.where("early")
    holdout = flagged_entries.where("NOT early")
    rules = mine_rules(train, thresholds)

    itemset_exprs = {
        "freq": "sort_array(array_append(antecedent_items, consequent))",
        "antecedent_freq": "antecedent_items",
        "consequent_freq": "array(consequent)",
    }
    map_args = ", ".join(f"'{name}', {expr}" for name, expr in itemset_exprs.items())
    rule_itemsets = rules.selectExpr("*", f"explode(map({map_args})) AS (part, items)")
    rule_cols = ["rank", "antecedent", "consequent", *RULE_METRICS]
    holdout_counts = (
        rule_itemsets.join(count_itemsets(holdout, rule_itemsets), "items", "left")
        .groupBy(*rule_cols)
        .agg(
            *[
                F.expr(
                    f"coalesce(max(freq) FILTER (WHERE part = '{name}'), 0) AS {name}"
                )
                for name in itemset_exprs
            ]
        )
        .withColumn("baskets", F.lit(holdout.select("basket").distinct().count()))
    )
    return holdout_counts.withColumns(
        {**_rule_metric_exprs("later_"), "holds": _meets_thresholds(thresholds)}
    ).drop(*itemset_exprs, "baskets")


def recommend_products(entries: DataFrame, rules: DataFrame, n: int = 3) -> DataFrame:
    """Recommend the top ``n`` products not already in each basket, ranked by highest rule confidence."""
    rule_lookup = Sized.of(
        rules.selectExpr(
            "antecedent_items AS items", "consequent AS product", "confidence"
        )
    )
    baskets = collect_relevant_basket_items(
        entries, rule_lookup.rows.selectExpr("array_append(items, product) AS items")
    )
    candidates = (
        join_contained_itemsets(baskets, rule_lookup)
        .where("NOT array_contains(content, product)")
        .groupBy("basket", "product")
        .agg(F.expr("max(confidence) AS confidence"))
    )
    recommendations = top_n(
        candidates, n, [_round_metric("confidence").desc(), "product"], ["basket"]
    )
    return recommendations.select("basket", "rank", "product", "confidence")
