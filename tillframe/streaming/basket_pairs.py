"""Incremental product co-occurrence counts for invoices that may span several micro-batches.

A pair can only be frequent if both its products are, so only pairs of currently frequent products are
*tracked*. The stateful aggregation emits the full contents of each basket that a micro-batch updates, so the
stored history is read only when a product has just become frequent. Its pair counts are then backfilled, so an
initially infrequent pair still gets its full count.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.operators import cleaning
from tillframe.operators.baskets import basket_entries
from tillframe.operators.itemsets import mine_frequent_itemsets
from tillframe.operators.joins import likely_matches, lookup_join
from tillframe.runtime import Sized, checkpoint
from tillframe.sources.tables import Table
from tillframe.sources.warehouse import Warehouse
from tillframe.streaming.running import Job, for_each_batch

# Each basket also has one sentinel entry with a null item, so the null item's count is the number of baskets.
BASKET_ENTRIES = Table("silver", "basket_entries", "basket string, item string")
ITEM_COUNTS = Table("gold", "item_counts", "item string, freq bigint")
PAIR_COUNTS = Table(
    "gold", "pair_counts", "item_a string, item_b string, pair_baskets bigint"
)

# With few baskets every product is frequent, so without this floor one huge invoice would have all its pairs stored.
_MIN_TRACKED_BASKETS = 3


def count_pairs(warehouse: Warehouse, feed: DataFrame) -> Job:
    """Store each invoice's distinct products and update the product and pair counts."""

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        entries_table = warehouse.revised(BASKET_ENTRIES)
        item_counts_table = warehouse.revised(ITEM_COUNTS)
        batch_entries = checkpoint(
            batch_df.selectExpr("basket", "latest", "inline(sightings)")
            .groupBy("basket", "item")
            .agg(F.expr("min(seen) = max(latest) AS arrived"))
        )
        entries_table.upsert(batch_entries.where("arrived"), revision)
        counts = item_counts_table.read(revision - 1).unionByName(
            entries_table.changes(revision).selectExpr("item", "1L AS freq")
        )
        item_counts_table.replace(
            counts.groupBy("item").agg(F.expr("sum(freq) AS freq")), revision
        )
        warehouse.revised(PAIR_COUNTS).replace(
            _compute_updated_pair_counts(warehouse, batch_entries, revision), revision
        )

    # The timestamp is constant within a micro-batch, so a basket's state gains at most one entry per product and batch.
    entries = basket_entries(
        cleaning.filter_valid_lines(feed, warehouse.settings.cleaning)
    )
    basket_state = (
        entries.selectExpr(
            "basket",
            "explode(array(item, NULL)) AS item",
            "current_timestamp() AS seen",
        )
        .groupBy("basket")
        .agg(
            F.expr("collect_set(struct(item, seen)) AS sightings"),
            F.expr("max(seen) AS latest"),
        )
    )
    return [for_each_batch(warehouse, PAIR_COUNTS.name, basket_state, write_batch)]


def read_frequent_pairs(warehouse: Warehouse) -> DataFrame:
    """Return pairs that meet the minimum support, mining them directly if there are too few baskets to track them all."""
    revision = warehouse.revised(PAIR_COUNTS).latest_revision()
    basket_count, min_count = _get_basket_count_and_threshold(warehouse, revision)
    if min_count >= _MIN_TRACKED_BASKETS:
        pairs = (
            warehouse.revised(PAIR_COUNTS)
            .read(revision)
            .where(F.col("pair_baskets") >= min_count)
        )
    else:
        entries = (
            warehouse.revised(BASKET_ENTRIES).read(revision).where("item IS NOT NULL")
        )
        itemsets = mine_frequent_itemsets(
            entries, warehouse.settings.basket.min_support, max_size=2
        ).where("size(items) = 2")
        pairs = itemsets.selectExpr(
            "items[0] AS item_a", "items[1] AS item_b", "freq AS pair_baskets"
        )
    return pairs.withColumn(
        "support", F.try_divide("pair_baskets", F.lit(basket_count))
    )


def _get_basket_count_and_threshold(
    warehouse: Warehouse, revision: int
) -> tuple[int, int]:
    """Return the basket count and the minimum support count as of a revision."""
    basket_count = sum(
        row.freq
        for row in warehouse.revised(ITEM_COUNTS)
        .read(revision)
        .where("item IS NULL")
        .collect()
    )
    return basket_count, math.ceil(
        Fraction(str(warehouse.settings.basket.min_support)) * basket_count
    )


def _read_tracked_items(warehouse: Warehouse, revision: int) -> DataFrame:
    min_count = max(
        _get_basket_count_and_threshold(warehouse, revision)[1], _MIN_TRACKED_BASKETS
    )
    return (
        warehouse.revised(ITEM_COUNTS)
        .read(revision)
        .where(f"item IS NOT NULL AND freq >= {min_count}")
        .select("item")
    )


def _compute_updated_pair_counts(
    warehouse: Warehouse, batch_entries: DataFrame, revision: int
) -> DataFrame:
    """Combine the previous counts of pairs that are still tracked with all occurrences not yet counted.

    An entry is flagged ``fresh`` if it is new in this batch or its product is newly tracked. A pair occurrence
    is uncounted if and only if at least one of its entries is fresh. Baskets are built from tracked
    products only, of which there are at most (products per basket) / (minimum support).
    """
    previous_items = _read_tracked_items(warehouse, revision - 1).withColumn(
        "known", F.lit(True)
    )
    current_items = _read_tracked_items(warehouse, revision).join(
        previous_items, "item", "left"
    )
    tracked_items = Sized.of(
        current_items.selectExpr("item", "known IS NULL AS promoted")
    )

    candidate_entries = batch_entries
    if revision and not tracked_items.rows.where("promoted").isEmpty():
        history = (
            warehouse.revised(BASKET_ENTRIES)
            .read(revision - 1)
            .where("item IS NOT NULL")
        )
        backfill_baskets = Sized.of(
            lookup_join(history, tracked_items, "item")
            .where("promoted")
            .select("basket")
            .distinct()
        )
        candidate_entries = batch_entries.unionByName(
            likely_matches(history, backfill_baskets, ["basket"]).withColumn(
                "arrived", F.lit(False)
            )
        )
    new_occurrences = (
        lookup_join(candidate_entries, tracked_items, "item")
        .groupBy("basket")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(item, arrived OR promoted AS fresh))) AS content"
            )
        )
        .selectExpr("content", "posexplode(content) AS (place, a)")
        .selectExpr("a", "explode(slice(content, place + 2, size(content))) AS b")
        .where("a.fresh OR b.fresh")
        .selectExpr("a.item AS item_a", "b.item AS item_b", "1L AS pair_baskets")
    )
    previous_counts = warehouse.revised(PAIR_COUNTS).read(revision - 1)
    for item_col in ("item_a", "item_b"):
        previous_counts = previous_counts.join(
            tracked_items.for_join.select(F.col("item").alias(item_col)),
            item_col,
            "left_semi",
        )
    return (
        previous_counts.unionByName(new_occurrences)
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(pair_baskets) AS pair_baskets"))
    )
