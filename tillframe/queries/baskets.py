"""Market basket analysis queries: baskets, frequent itemsets and association rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import backtests, baskets, itemsets, profiling, rules
from tillframe.plans import rebuild, stages
from tillframe.queries import common
from tillframe.queries.cleaning import CLEAN_TRANSACTIONS_SQL, IS_ORDER, IS_RETURN
from tillframe.queries.rfm import SUMMARY_STATS_SQL
from tillframe.queries.tiers import TIERED_ORDER_LINES_SQL
from tillframe.settings import RuleThresholds
from tillframe.sources import tables

SECOND_YEAR = date(2010, 12, 1)


def entries_sql(
    lines_sql: str = CLEAN_TRANSACTIONS_SQL, item: str = "description"
) -> str:
    """Build SQL that selects the distinct items of each purchase invoice, one per row."""
    return f"SELECT DISTINCT invoice, {item} AS item FROM ({lines_sql}) WHERE {IS_ORDER} AND {item} IS NOT NULL"


def _itemsets_sql(entries: str, min_support: str) -> str:
    """Build SQL that mines frequent itemsets by recursively extending each occurrence by one item."""
    return f"""
WITH RECURSIVE entries AS MATERIALIZED ({entries}),
total AS MATERIALIZED (SELECT count(DISTINCT invoice) AS baskets FROM entries),
common AS MATERIALIZED (
    SELECT * FROM entries QUALIFY count(*) OVER (PARTITION BY item) >= {min_support} * (FROM total)
), occurrences AS (
    SELECT invoice, [item] AS items FROM common
    UNION ALL
    SELECT invoice, list_append(items, item) FROM occurrences JOIN common USING (invoice) WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= {min_support} * (FROM total)
)
SELECT items, count(*) AS freq, (FROM total) AS baskets FROM occurrences GROUP BY items
"""


def _rules_sql(entries: str, min_support: str = "0.02") -> str:
    return f"""
WITH sets AS MATERIALIZED ({_itemsets_sql(entries, min_support)}), strong AS (
    SELECT x.items AS antecedent_items, array_to_string(x.items, ', ') AS antecedent, consequent,
           xy.freq / xy.baskets AS support, xy.freq / x.freq AS confidence,
           confidence / (y.freq / xy.baskets) AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM sets) AS xy
    JOIN sets AS x ON x.items = list_filter(xy.items, lambda item: item <> consequent)
    JOIN sets AS y ON y.items = [consequent]
    WHERE xy.freq >= 0.3 * x.freq AND xy.freq * xy.baskets >= x.freq * y.freq
)
SELECT row_number() OVER (ORDER BY round(lift, 9) DESC, round(confidence, 9) DESC, antecedent, consequent,
                          antecedent_items) AS rank, *
FROM strong
"""


def _load_basket_entries(
    spark: SparkSession, sf_dir: str, **column_options
) -> DataFrame:
    return baskets.basket_entries(
        common.load_valid_lines(spark, sf_dir), **column_options
    )


def invoice_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one basket of distinct products per purchase invoice."""
    return baskets.build_baskets(common.load_valid_lines(spark, sf_dir))


INVOICE_BASKETS_SQL = f"""
SELECT invoice, list(item ORDER BY item) AS items, count(*)::INT AS n_items FROM ({entries_sql()}) GROUP BY invoice
"""


def basket_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the basket count and basket size statistics."""
    return baskets.basket_stats(_load_basket_entries(spark, sf_dir))


BASKET_STATS_SQL = f"""
SELECT count(*) AS baskets, count(*) FILTER (value = 1) AS single_item_baskets, {SUMMARY_STATS_SQL}
FROM (SELECT n_items AS value FROM ({INVOICE_BASKETS_SQL}))
"""


def frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all itemsets with at least 2% support, most frequent first."""
    return itemsets.rank_itemsets(
        itemsets.mine_frequent_itemsets(
            _load_basket_entries(spark, sf_dir), min_support=0.02
        )
    )


FREQUENT_ITEMSETS_SQL = f"""
SELECT row_number() OVER (ORDER BY freq DESC, itemset, items) AS rank, *
FROM (SELECT items, array_to_string(items, ', ') AS itemset, len(items)::INT AS n_items, freq
      FROM ({_itemsets_sql(entries_sql(), "0.02")}))
"""


def approx_frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an unranked preview of ``frequent_itemsets`` with supports only. The supports are exact."""
    return itemsets.compute_itemset_supports(
        _load_basket_entries(spark, sf_dir), min_support=0.02
    )


def job_basket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the basket stage on a stored silver table, and return the gold table of association rules."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    rebuild.run(warehouse, "basket")
    return warehouse.read(tables.BASKET_RULES)


JOB_BASKET_SQL = _rules_sql(entries_sql())


def filter_rules(spark: SparkSession, sf_dir: str, min_lift: float = 5.0) -> DataFrame:
    """Return the mined rules that meet ``min_lift``, preserving their ranks among all rules."""
    return rules.filter_by_min_lift(
        rules.mine_rules(_load_basket_entries(spark, sf_dir)), min_lift
    )


FILTER_RULES_SQL = f"SELECT * FROM ({JOB_BASKET_SQL}) WHERE round(lift, 9) >= 5"


def top_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 rules by lift, by confidence and by support. Also write the lift ranking as a report."""
    warehouse = common.create_warehouse(spark, sf_dir)
    warehouse.replace(
        tables.BASKET_RULES, rules.mine_rules(_load_basket_entries(spark, sf_dir))
    )
    stages.report_top_rules(warehouse)
    return rules.top_rules(warehouse.read(tables.BASKET_RULES), n=50)


TOP_RULES_SQL = f"""
SELECT ranked_by, row_number() OVER (PARTITION BY ranked_by ORDER BY round(figure, 9) DESC, rule_rank)::INT AS rank,
       antecedent, consequent, support, confidence, lift, antecedent || '  =>  ' || consequent AS caption
FROM (SELECT * RENAME (rank AS rule_rank), unnest(['lift', 'confidence', 'support']) AS ranked_by,
             unnest([lift, confidence, support]) AS figure
      FROM ({JOB_BASKET_SQL}))
QUALIFY rank <= 50
"""


def rule_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule count, maximum lift and maximum confidence at each minimum lift threshold."""
    return rules.rule_kpis(
        rules.mine_unranked_rules(_load_basket_entries(spark, sf_dir))
    )


RULE_KPIS_SQL = f"""
WITH mined AS MATERIALIZED ({JOB_BASKET_SQL})
SELECT min_lift, count(lift) AS rule_count, max(lift) AS max_lift, max(confidence) AS max_confidence
FROM (SELECT (unnest(generate_series(2, coalesce(floor(2 * max(round(lift, 9))), 2)::BIGINT)) / 2)::DECIMAL(12,1)
             AS min_lift FROM mined)
LEFT JOIN mined ON round(lift, 9) >= min_lift GROUP BY min_lift
"""


def stock_code_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules between stock codes at 1% minimum support, to cover renamed and slower-selling products."""
    entries = _load_basket_entries(spark, sf_dir, basket="invoice", item="stock_code")
    return rules.mine_rules(entries, RuleThresholds(min_support=0.01))


STOCK_CODE_RULES_SQL = _rules_sql(entries_sql(item="stock_code"), min_support="0.01")


def segment_pair_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules between product pairs within each preset tier."""
    lines = common.materialise_clean_lines(spark, sf_dir, "description")
    entries = profiling.with_tier(
        baskets.basket_entries(lines, keep=["customer_id"]),
        common.assign_preset_tiers(lines),
    )
    return rules.mine_pair_rules(entries, scope="cluster_label")


SEGMENT_PAIR_RULES_SQL = f"""
WITH entries AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY cluster_label, item) AS freq,
           count(DISTINCT invoice) OVER (PARTITION BY cluster_label) AS baskets
    FROM (SELECT DISTINCT cluster_label, invoice, description AS item FROM ({TIERED_ORDER_LINES_SQL})
          WHERE description IS NOT NULL)
)
SELECT cluster_label, x.item AS antecedent, y.item AS consequent, count(*) / baskets AS support,
       count(*) / x.freq AS confidence, confidence / (y.freq / baskets) AS lift, count(*) AS pair_baskets
FROM entries AS x JOIN entries AS y USING (cluster_label, invoice, baskets) WHERE x.item <> y.item
GROUP BY cluster_label, baskets, x.item, y.item, x.freq, y.freq
HAVING count(*) >= 0.02 * baskets AND count(*) >= 0.3 * x.freq AND count(*) * baskets >= x.freq * y.freq
"""


def rule_holdout_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate rules mined from the first trading year, using the second year as a holdout set."""
    return rules.evaluate_on_holdout(
        _load_basket_entries(spark, sf_dir, keep=["invoice_ts"]), SECOND_YEAR
    )


_DATED_BASKETS_SQL = f"""
SELECT invoice, list(DISTINCT description) AS content, min(invoice_ts) < DATE '{SECOND_YEAR}' AS early
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE {IS_ORDER} AND description IS NOT NULL GROUP BY invoice
"""

RULE_HOLDOUT_CHECK_SQL = f"""
WITH recounted AS (
    SELECT mined.* EXCLUDE (antecedent_items), count(content) AS baskets,
           count(*) FILTER (list_has_all(content, antecedent_items)) AS x,
           count(*) FILTER (list_contains(content, consequent)) AS y,
           count(*) FILTER (list_has_all(content, antecedent_items) AND list_contains(content, consequent)) AS xy
    FROM ({_rules_sql(f"SELECT invoice, unnest(content) AS item FROM ({_DATED_BASKETS_SQL}) WHERE early")}) AS mined
    LEFT JOIN ({_DATED_BASKETS_SQL}) ON NOT early GROUP BY ALL
)
SELECT * EXCLUDE (baskets, x, y, xy), xy / nullif(baskets, 0) AS later_support,
       xy / nullif(x, 0) AS later_confidence, later_confidence / (nullif(y, 0) / baskets) AS later_lift,
       xy > 0 AND xy >= 0.02 * baskets AND xy >= 0.3 * x AND xy * baskets >= x * y AS holds
FROM recounted
"""


def cross_sell_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use association rules to recommend up to three products that each customer hasn't bought."""
    purchase_history = _load_basket_entries(spark, sf_dir, basket="customer_id")
    suggestions = rules.recommend_products(
        purchase_history,
        rules.mine_unranked_rules(_load_basket_entries(spark, sf_dir)),
        n=3,
    )
    return suggestions.withColumnRenamed("basket", "customer_id")


CROSS_SELL_SUGGESTIONS_SQL = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(max(confidence), 9) DESC, consequent)::INT AS rank,
       consequent AS product, max(confidence) AS confidence
FROM (SELECT customer_id, list(DISTINCT description) AS bought FROM ({CLEAN_TRANSACTIONS_SQL})
      WHERE NOT {IS_RETURN} AND description IS NOT NULL GROUP BY customer_id)
JOIN (SELECT * EXCLUDE (rank) FROM ({JOB_BASKET_SQL}))
  ON list_has_all(bought, antecedent_items) AND NOT list_contains(bought, consequent)
GROUP BY customer_id, consequent QUALIFY rank <= 3
"""


def cross_sell_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the second-year hit rate of recommendations based on the first year against a baseline."""
    return backtests.suggestion_backtest(
        common.materialise_clean_lines(spark, sf_dir, "description"), SECOND_YEAR
    )


_FIRST_YEAR_LINES_SQL = (
    f"SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE invoice_ts < DATE '{SECOND_YEAR}'"
)

CROSS_SELL_BACKTEST_SQL = f"""
WITH stayers AS MATERIALIZED (
    SELECT customer_id, list(DISTINCT description) FILTER (invoice_ts < DATE '{SECOND_YEAR}') AS early,
           list(DISTINCT description) FILTER (invoice_ts >= DATE '{SECOND_YEAR}') AS later
    FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE NOT {IS_RETURN} AND description IS NOT NULL
    GROUP BY customer_id HAVING len(early) > 0 AND len(later) > 0
), offers AS (
    SELECT customer_id, consequent, list_contains(later, consequent)::INT AS hit,
           max(round(confidence, 9)) FILTER (list_has_all(early, antecedent_items)) AS best
    FROM stayers JOIN ({_rules_sql(entries_sql(_FIRST_YEAR_LINES_SQL))}) ON NOT list_contains(early, consequent) GROUP BY ALL
)
SELECT rank, count(*) AS suggestions, sum(hit)::BIGINT AS hits, 100 * avg(hit) AS hit_pct,
       100 * avg(chance) AS baseline_pct
FROM (SELECT *, avg(hit) OVER (PARTITION BY consequent) AS chance,
             row_number() OVER (PARTITION BY customer_id ORDER BY best DESC NULLS LAST, consequent)::INT AS rank
      FROM offers)
WHERE best IS NOT NULL AND rank <= 3 GROUP BY rank
"""
