"""Streaming jobs that maintain clean lines, feed quality, sales and customer metrics from the line feed.

Lines can be resent after more than a year and must still be deduplicated, so these jobs set no watermark.
Their results don't depend on arrival order, batch boundaries or restarts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe import schemas
from tillframe.functions.lines import is_order
from tillframe.functions.numbers import total
from tillframe.operators import cleaning, sales
from tillframe.operators.rfm import with_recency
from tillframe.schemas import LINE_COLUMNS, MEASURES, MONEY
from tillframe.sources.tables import CUSTOMER_SEGMENTS, Table
from tillframe.sources.warehouse import Warehouse
from tillframe.streaming.running import (
    Job,
    accumulate_into,
    deduplicate_stream,
    upsert_into,
)

LATE_AFTER_HOURS = 168
NO_TIER = "Unassigned"

FEED_LINES = Table("silver", "feed_lines", schemas.CLEAN_LINE)
LATE_LINES = Table("silver", "late_lines", f"reason string, {schemas.FEED_LINE}")
FEED_QUALITY = Table(
    "gold",
    "feed_quality",
    "batch_id bigint, line_count bigint, no_customer bigint, bad_price bigint, excluded_code bigint, "
    "other_country bigint, passed bigint, late_lines bigint",
    key=("batch_id",),
)
MONTHLY_SALES = Table(
    "gold",
    "monthly_sales",
    f"month_end date, revenue {MONEY}, order_count bigint",
    key=("month_end",),
)
DAILY_RETURNS = Table(
    "gold",
    "daily_returns",
    f"invoice_day date, purchase_value {MONEY}, return_value {MONEY}",
    key=("invoice_day",),
)
CUSTOMER_ACTIVITY = Table(
    "gold",
    "customer_activity",
    f"customer_id bigint, frequency bigint, monetary {MONEY}, last_purchase_ts timestamp_ntz",
    key=("customer_id",),
)
TIER_REVENUE = Table(
    "gold",
    "tier_revenue",
    f"invoice_day date, cluster_label string, line_count bigint, net_revenue {MONEY}",
    key=("invoice_day", "cluster_label"),
)


def _is_late(hours: int) -> Column:
    """Check whether a line was received more than ``hours`` after its invoice time. Null for undated lines."""
    return F.expr(f"received_ts > invoice_ts + INTERVAL {int(hours)} HOURS")


def _invoice_day() -> Column:
    return F.expr("CAST(invoice_ts AS date) AS invoice_day")


def _deduplicate_clean_lines(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return the clean lines, deduplicated across micro-batches."""
    valid_lines = cleaning.filter_valid_lines(feed, warehouse.settings.cleaning)
    return cleaning.add_revenue(deduplicate_stream(valid_lines.select(*LINE_COLUMNS)))


def _deduplicate_lines_and_orders(valid_lines: DataFrame, key: str) -> DataFrame:
    """Deduplicate lines and orders per ``key``, emitting each order as a row with only the key and ``order_no``.

    Streaming doesn't support distinct counts, and a set of invoices per key would grow unbounded. After
    this single deduplication, counting ``order_no`` is exact, and every line and order has its own state row.
    """
    line_struct = F.when(F.col("is_line"), F.struct(*LINE_COLUMNS)).alias("line")
    facts = valid_lines.withColumn("is_line", F.explode(F.lit([True, False]))).where(
        F.col("is_line") | is_order()
    )
    new_facts = deduplicate_stream(
        facts.select(key, line_struct, F.expr("if(is_line, NULL, invoice) AS order_no"))
    )
    line_cols = [
        F.col("line")[name].alias(name) for name in LINE_COLUMNS if name != key
    ]
    return cleaning.add_revenue(new_facts.select(key, "order_no", *line_cols))


def clean_lines(warehouse: Warehouse, feed: DataFrame) -> Job:
    """Write the feed's cleaned, deduplicated lines to a silver table."""
    return [
        upsert_into(warehouse, FEED_LINES, _deduplicate_clean_lines(warehouse, feed))
    ]


def feed_quality(
    warehouse: Warehouse, feed: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> Job:
    """Count each delivery's rejected lines (by first failed cleaning check), valid lines and late lines."""
    rules = warehouse.settings.cleaning
    counts = (
        cleaning.with_rejection_reason(feed, rules)
        .groupBy("batch_id")
        .agg(
            F.expr("count(*) AS line_count"),
            *[
                F.count_if(F.col("reason") == check.reason).alias(check.reason)
                for check in cleaning.build_checks(rules)
            ],
            F.expr("count_if(reason IS NULL) AS passed"),
            F.count_if(_is_late(late_after_hours)).alias("late_lines"),
        )
    )
    return [upsert_into(warehouse, FEED_QUALITY, counts)]


def monthly_sales(warehouse: Warehouse, feed: DataFrame) -> Job:
    """Maintain monthly purchase revenue and order counts. A late line updates its invoice month."""

    def aggregate_by_month(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("month_end").agg(
            total("revenue").alias("revenue"), F.count("order_no").alias("order_count")
        )

    purchases = sales.filter_dated_purchases(
        cleaning.filter_valid_lines(feed, warehouse.settings.cleaning)
    )
    facts = _deduplicate_lines_and_orders(
        purchases.withColumn("month_end", F.last_day("invoice_ts")), "month_end"
    )
    return [accumulate_into(warehouse, MONTHLY_SALES, facts, aggregate_by_month)]


def read_monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Read the ``monthly_sales`` output with missing months filled in."""
    return sales.fill_missing_months(warehouse.revised(MONTHLY_SALES).read())


def daily_returns(
    warehouse: Warehouse, feed: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> Job:
    """Maintain daily purchase and return totals, and quarantine late and undated rows.

    Lateness depends on a row's own invoice and received timestamps, not on a watermark advanced by other rows.
    """

    def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(_invoice_day()).agg(
            *sales.purchase_return_value_exprs()
        )

    reason = F.when(F.isnull("invoice_ts"), "undated").when(
        _is_late(late_after_hours), "late"
    )
    return [
        accumulate_into(
            warehouse,
            DAILY_RETURNS,
            _deduplicate_clean_lines(warehouse, feed.where(reason.isNull())),
            aggregate_by_day,
        ),
        upsert_into(
            warehouse,
            LATE_LINES,
            feed.withColumn("reason", reason).where("reason IS NOT NULL"),
        ),
    ]


def read_daily_returns(warehouse: Warehouse) -> DataFrame:
    """Read the ``daily_returns`` output and add each day's return rate."""
    return (
        warehouse.revised(DAILY_RETURNS)
        .read()
        .withColumn("rate_pct", sales.return_rate())
    )


def customer_activity(warehouse: Warehouse, feed: DataFrame) -> Job:
    """Maintain each customer's last purchase time, order count and net revenue.

    Customers with only returns are stored too, since those returns count once they make their first purchase.
    """

    def aggregate_by_customer(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("customer_id").agg(
            F.count("order_no").alias("frequency"),
            total("revenue").alias("monetary"),
            F.max(F.when(is_order(), F.col("invoice_ts"))).alias("last_purchase_ts"),
        )

    valid_lines = cleaning.filter_valid_lines(feed, warehouse.settings.cleaning).where(
        "customer_id IS NOT NULL"
    )
    facts = _deduplicate_lines_and_orders(valid_lines, "customer_id")
    return [
        accumulate_into(
            warehouse,
            CUSTOMER_ACTIVITY,
            facts,
            aggregate_by_customer,
            latest=["last_purchase_ts"],
        )
    ]


def read_customer_rfm(warehouse: Warehouse) -> DataFrame:
    """Read RFM values from the ``customer_activity`` output. Recency changes over time, so it is computed on read."""
    activity = warehouse.revised(CUSTOMER_ACTIVITY).read()
    buyers = with_recency(activity, F.lit(warehouse.settings.snapshot_date))
    return buyers.select("customer_id", *MEASURES, "last_purchase_ts")


def tier_revenue(warehouse: Warehouse, feed: DataFrame) -> Job:
    """Maintain net revenue per day and tier, attributing each line to its customer's stored tier at arrival time.

    Customers without a tier are labelled 'Unassigned'. New lines are pre-aggregated by customer and day before
    joining to the tiers, which avoids join key skew.
    """

    def aggregate_by_day_and_tier(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(_invoice_day(), "customer_id")
            .agg(F.expr("count(*) AS line_count"), F.expr("sum(revenue) AS revenue"))
            .join(warehouse.read(CUSTOMER_SEGMENTS), "customer_id", "left")
            .groupBy(
                "invoice_day",
                F.coalesce("cluster_label", F.lit(NO_TIER)).alias("cluster_label"),
            )
            .agg(
                F.expr("sum(line_count) AS line_count"),
                total("revenue").alias("net_revenue"),
            )
        )

    dated_lines = _deduplicate_clean_lines(
        warehouse, feed.where("invoice_ts IS NOT NULL")
    )
    return [
        accumulate_into(warehouse, TIER_REVENUE, dated_lines, aggregate_by_day_and_tier)
    ]
