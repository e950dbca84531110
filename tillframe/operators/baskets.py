"""Build market baskets of items purchased together.

Mining operates on *entries*, (``basket``, ``item``) rows that may contain duplicates, rather than on one array
per basket. This allows infrequent items to be filtered out before any basket is collected, however large it is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.lines import is_purchase
from tillframe.operators.distributions import (
    describe_counts,
    unpivot_measures,
    value_counts,
)
from tillframe.runtime import checkpoint


def basket_entries(
    lines: DataFrame,
    basket: str = "invoice",
    item: str = "description",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return (basket, item) entries for purchase lines where both columns are non-null."""
    valid_lines = lines.where(is_purchase() & F.isnotnull(basket) & F.isnotnull(item))
    return valid_lines.select(
        F.col(basket).alias("basket"), F.col(item).alias("item"), *keep
    )


def build_baskets(
    lines: DataFrame, basket: str = "invoice", item: str = "description"
) -> DataFrame:
    """Return one row per basket with its sorted distinct ``items`` and ``n_items``.

    Items are deduplicated map-side before the shuffle, so row size is bounded by the number of distinct products.
    """
    by_basket = basket_entries(lines, basket, item).groupBy(
        F.col("basket").alias(basket)
    )
    return by_basket.agg(F.expr("sort_array(collect_set(item)) AS items")).withColumn(
        "n_items", F.size("items")
    )


def basket_stats(entries: DataFrame) -> DataFrame:
    """Return one row with the basket count, single-item basket count and basket size distribution."""
    sizes = entries.groupBy("basket").agg(F.expr("count(DISTINCT item) AS n_items"))
    counts = checkpoint(value_counts(unpivot_measures(sizes, ["n_items"]), ["measure"]))
    single_item_counts = counts.where("value = 1").selectExpr("measure", "n AS singles")
    stats = describe_counts(counts, ["n_items"])
    return stats.join(single_item_counts, "measure", "left").selectExpr(
        "n AS baskets",
        "coalesce(singles, 0) AS single_item_baskets",
        *stats.drop("measure", "n").columns
    )
