"""Frequent itemset mining and counting over basket entries.

MLlib's FP-Growth builds a tree of all baskets containing an item in the memory of a single task. This module
uses level-wise count distribution instead (Agrawal and Shafer 1996): each task counts itemsets in its own
partition of baskets, and only the counts are shuffled.

Each itemset row has the sorted ``items``, the number of baskets containing them all (``freq``), and the total
number of ``baskets``.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import ratio_at_least
from tillframe.operators.joins import lookup_join
from tillframe.operators.ranking import with_rank
from tillframe.runtime import Sized, checkpoint, checkpoint_with_metrics


def mine_frequent_itemsets(
    entries_df: DataFrame,
    min_support: float,
    scope_col: str | None = None,
    max_size: int | None = None,
) -> DataFrame:
    """Return all itemsets with support of at least ``min_support``, using an exact comparison.

    ``scope_col`` optionally names a low-cardinality column, such as tier, whose groups are mined separately.
    Only frequent itemsets are extended, and only with candidate items that sort after them in the same basket.
    Baskets with the same candidate items are deduplicated and weighted by their count.
    Items are encoded as integer IDs, distinct for each scope, and decoded at the end.
    """
    if scope_col is None:
        return mine_frequent_itemsets(
            entries_df.withColumn("scope", F.lit(0)), min_support, "scope", max_size
        ).drop("scope")

    candidates = _find_candidate_items(entries_df, min_support, scope_col)
    encoded_df = lookup_join(entries_df, candidates, "item", scope_col).selectExpr(
        scope_col, "baskets", "basket", "item_no AS item"
    )
    baskets_df = checkpoint(
        collect_basket_items(encoded_df, [scope_col, "baskets"])
        .groupBy("baskets", "content")
        .agg(F.expr("count(*) AS weight"))
    )

    def count_frequent(occurrences_df: DataFrame, items_expr: str) -> Sized:
        counts_df = occurrences_df.groupBy(
            F.expr(f"{items_expr} AS items"), "baskets"
        ).agg(F.expr("sum(weight) AS freq"))
        return Sized.of(
            counts_df.where(ratio_at_least("freq", "baskets", min_support)).drop(
                "baskets"
            )
        )

    levels = [
        count_frequent(
            baskets_df.withColumn("item", F.explode("content")), "array(item)"
        )
    ]
    # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
    while len(levels) != max_size and levels[-1].count > len(levels):
        next_item = F.expr("explode(slice(content, place + 2, size(content)))")
        levels.append(
            count_frequent(
                join_contained_itemsets(baskets_df, levels[-1]).withColumn(
                    "item", next_item
                ),
                "concat(items, array(item))",
            )
        )

    frequent_df = reduce(DataFrame.unionByName, [level.rows for level in levels])
    decoded_df = lookup_join(
        frequent_df.selectExpr("items AS numbers", "freq", "explode(items) AS item_no"),
        candidates,
        "item_no",
    )
    itemsets_df = decoded_df.groupBy(scope_col, "numbers", "baskets", "freq").agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )
    return checkpoint(itemsets_df.select(scope_col, "items", "baskets", "freq"))


def _find_candidate_items(
    entries_df: DataFrame, min_support: float, scope_col: str
) -> Sized:
    """Return items with enough entries to be frequent, each with an ``item_no`` and its scope's ``baskets`` count.

    Counting entries rather than baskets allows a few false positives but avoids shuffling the entries. There
    are at most (entries per basket) / ``min_support`` candidates, regardless of the number of baskets.
    """
    # One scan produces a row per item and a row per basket (with a null item). The basket rows are then counted.
    counts_df, metrics = checkpoint_with_metrics(
        entries_df.groupingSets(
            [[scope_col, "item"], [scope_col, "basket"]], scope_col, "item", "basket"
        )
        .agg(F.expr("count(*) AS n"))
        .groupBy(scope_col, "item")
        .agg(F.expr("sum(if(item IS NULL, 1, n)) AS n")),
        totals=F.collect_list(F.when(F.isnull("item"), F.struct(scope_col, "n"))),
    )
    basket_count = F.lit(None).cast("bigint")
    for scope_value, count in metrics["totals"]:
        basket_count = F.when(F.col(scope_col) == scope_value, count).otherwise(
            basket_count
        )
    items_df = counts_df.where("item IS NOT NULL").withColumn("baskets", basket_count)
    candidates_df = items_df.where(ratio_at_least("n", "baskets", min_support)).drop(
        "n"
    )
    return Sized.of(
        candidates_df.withColumn("item_no", F.monotonically_increasing_id())
    )


def collect_basket_items(
    entries_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each basket's sorted distinct items as ``content``. Filter the entries to the relevant items first."""
    return entries_df.groupBy(*group_cols, "basket").agg(
        F.expr("sort_array(collect_set(item)) AS content")
    )


def join_contained_itemsets(baskets_df: DataFrame, itemsets: Sized) -> DataFrame:
    """Join each basket with the itemsets that are subsets of its ``content``.

    This is an equi-join on the itemset's last item, whose zero-based index in ``content`` is added as ``place``.
    """
    keyed_itemsets = replace(
        itemsets,
        rows=itemsets.rows.withColumn("anchor", F.expr("element_at(items, -1)")),
    )
    joined_df = lookup_join(
        baskets_df.selectExpr("*", "posexplode(content) AS (place, anchor)"),
        keyed_itemsets,
        "anchor",
    )
    return joined_df.where(
        "size(items) = 1 OR size(array_except(items, content)) = 0"
    ).drop("anchor")


def collect_relevant_basket_items(
    entries_df: DataFrame, itemsets_df: DataFrame
) -> DataFrame:
    """Run ``collect_basket_items`` on only the items in ``itemsets_df``, which bounds the size of every basket."""
    return collect_basket_items(
        lookup_join(
            entries_df,
            itemsets_df.selectExpr("explode(items) AS item").distinct(),
            "item",
        )
    )


def count_itemsets(entries_df: DataFrame, itemsets_df: DataFrame) -> DataFrame:
    """Count the baskets containing each given itemset as ``freq``. Itemsets with no matches are omitted."""
    target_itemsets = Sized.of(itemsets_df.select("items").distinct())
    matches_df = join_contained_itemsets(
        collect_relevant_basket_items(entries_df, target_itemsets.rows), target_itemsets
    )
    return matches_df.groupBy("items").agg(F.expr("count(*) AS freq"))


def rank_itemsets(itemsets_df: DataFrame) -> DataFrame:
    """Rank itemsets by descending frequency, adding their label and size."""
    labelled_df = itemsets_df.selectExpr(
        "items", "array_join(items, ', ') AS itemset", "size(items) AS n_items", "freq"
    )
    return with_rank(labelled_df, [F.desc("freq"), "itemset", "items"]).select(
        "rank", *labelled_df.columns
    )


def compute_itemset_supports(entries_df: DataFrame, min_support: float) -> DataFrame:
    """Return unranked frequent itemsets with their size and ``support``, using all baskets without sampling."""
    itemsets_df = mine_frequent_itemsets(entries_df, min_support)
    return itemsets_df.selectExpr(
        "items", "size(items) AS n_items", "freq / baskets AS support"
    )
