"""Test frequent itemsets and association rules against hand-computed results, brute force and MLlib."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import SHOP_LINES, make_cleaned_df, line
from tests.comparing import assert_same_rows
from tillframe import runtime
from tillframe.operators import baskets, itemsets, rules
from tillframe.queries import baskets as queries
from tillframe.runtime import create_literal_df
from tillframe.settings import RuleThresholds

FIVE_BASKETS = ["ABC", "ABCC", "AB", "A", "C"]
LENIENT_THRESHOLDS = RuleThresholds(min_support=0.3)


def _make_basket_items_df(spark, transactions):
    rows = [
        (basket_id, str(item))
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    return create_literal_df(spark, rows, "basket int, item string")


def test_builds_baskets_from_shop_lines(spark):
    assert_same_rows(
        baskets.build_baskets(make_cleaned_df(spark, SHOP_LINES)),
        [
            ("1001", ["BLUE  PLATE", "RED MUG"], 2),
            ("1002", ["RED MUG"], 1),
            ("1004", ["BLUE  PLATE"], 1),
            ("1010", ["RED MUG"], 1),
        ],
    )


def test_mines_and_ranks_association_rules(spark):
    rules_df = rules.mine_rules(
        _make_basket_items_df(spark, FIVE_BASKETS), LENIENT_THRESHOLDS
    )
    ranked = sorted(rules_df.collect())
    rule_labels = [f"{row.antecedent} > {row.consequent}" for row in ranked]
    assert rule_labels == [
        "A, C > B",
        "B > A",
        "B, C > A",
        "A > B",
        "A, B > C",
        "B > C",
        "C > B",
    ]
    assert ranked[0][-3:] == pytest.approx((0.4, 1.0, 5 / 3))
    assert rules.filter_by_min_lift(rules_df, 1.25).count() == 4


@pytest.mark.parametrize("broadcast_limit", [0, runtime.BROADCAST_LIMIT_BYTES])
def test_itemsets_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = np.random.default_rng(7)
    products = ["", "A", "A, B", "B", "É", "星", "C", "D", "E"]
    transactions = [
        rng.choice(products, rng.integers(1, 12)).tolist() for _ in range(150)
    ]
    expected = brute_force.count_frequent_itemsets(transactions, "0.06")
    assert max(map(len, expected)) >= 4
    itemsets_df = itemsets.mine_frequent_itemsets(
        _make_basket_items_df(spark, transactions), 0.06
    )
    assert_same_rows(
        itemsets_df, [(list(items), 150, freq) for items, freq in expected.items()]
    )


def test_thresholds_are_exact_fractions(spark):
    # In floating point, 0.02 * 350 is slightly greater than 7.
    transactions = ["AB"] * 7 + ["CD"] * 6 + ["E"] * 337
    itemsets_df = itemsets.mine_frequent_itemsets(
        _make_basket_items_df(spark, transactions), 0.02
    )
    assert sorted("".join(row["items"]) for row in itemsets_df.collect()) == [
        "A",
        "AB",
        "B",
        "E",
    ]
    independent_transactions = ["XY"] * 3 + ["X"] * 7 + ["Y"] * 18 + ["Z"] * 42
    rules_df = rules.mine_unranked_rules(
        _make_basket_items_df(spark, independent_transactions)
    ).drop("antecedent_items")
    assert_same_rows(rules_df, [("X", "Y", 3 / 70, 0.3, 1.0)])


def test_oversized_basket_is_counted_without_combinatorial_explosion(spark):
    large_basket_df = spark.range(300_000).selectExpr(
        "-1 AS basket", "if(id < 2, chr(65 + id), string(id)) AS item"
    )
    itemsets_df = itemsets.mine_frequent_itemsets(
        _make_basket_items_df(spark, ["AB"] * 99).unionByName(large_basket_df), 0.02
    )
    assert_same_rows(
        itemsets_df, [(items, 100, 100) for items in (["A"], ["B"], ["A", "B"])]
    )


def test_approx_itemsets_match_exact_itemsets(spark, awkward_folder):
    n_baskets = queries.invoice_baskets(spark, awkward_folder).count()
    exact_df = queries.frequent_itemsets(spark, awkward_folder).select(
        "items", "n_items", F.col("freq") / n_baskets
    )
    assert_same_rows(queries.approx_frequent_itemsets(spark, awkward_folder), exact_df)


def test_itemset_supports_count_every_basket_in_large_input(spark):
    items_expr = "CASE WHEN id % 1000 < 25 THEN array('A', 'B') WHEN id % 1000 < 39 THEN array('C', 'D') ELSE array() END"
    padded_items_expr = f"array_append({items_expr}, string(id % 997))"
    basket_items_df = spark.range(400_000).selectExpr(
        "id AS basket", f"explode({padded_items_expr}) AS item"
    )
    supports_df = itemsets.compute_itemset_supports(basket_items_df, min_support=0.02)
    assert_same_rows(
        supports_df, [(["A"], 1, 0.025), (["B"], 1, 0.025), (["A", "B"], 2, 0.025)]
    )


def test_itemset_supports_are_empty_for_empty_input(spark):
    assert (
        itemsets.compute_itemset_supports(
            _make_basket_items_df(spark, []), 0.02
        ).collect()
        == []
    )


def test_rules_fail_validation_when_holdout_is_empty(spark):
    lines = [
        line("1", "A", "2010-11-30 23:59"),
        line("1", "B", None),
        line("2", "A", None),
    ]
    basket_items_df = baskets.basket_entries(
        make_cleaned_df(spark, lines), keep=["invoice_ts"]
    )
    assert_same_rows(
        rules.evaluate_on_holdout(basket_items_df, date(2010, 12, 1)),
        [
            (1, "A", "B", 1.0, 1.0, 1.0, None, None, None, False),
            (2, "B", "A", 1.0, 1.0, 1.0, None, None, None, False),
        ],
    )


def test_recommendations_exclude_purchased_items_and_use_best_rule(spark):
    rules_df = rules.mine_unranked_rules(
        _make_basket_items_df(spark, FIVE_BASKETS), LENIENT_THRESHOLDS
    )
    recommendations_df = rules.recommend_products(
        _make_basket_items_df(spark, ["ACZ", "B", "ABC", "Z"]), rules_df
    )
    assert_same_rows(
        recommendations_df, [(0, 1, "B", 1.0), (1, 1, "A", 1.0), (1, 2, "C", 2 / 3)]
    )
