"""Point-in-time RFM scores at the start of each month, and migration between segments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.dates import month_number, month_start
from tillframe.functions.lines import is_order
from tillframe.functions.numbers import total
from tillframe.operators.rfm import score, with_recency
from tillframe.schemas import MEASURES, MONEY

NEW_CUSTOMER = "New"


def _snapshot_months(start: date, end: date) -> range:
    """Validate the snapshot date range and return its month numbers."""
    if start.day != 1 or end.day != 1 or end < start:
        raise ValueError(
            f"snapshots must run forward from one first of a month to another: {start}, {end}"
        )
    return range(start.year * 12 + start.month - 1, end.year * 12 + end.month)


def snapshot_dates(start: date, end: date) -> list[date]:
    """Return the first day of every month from ``start`` to ``end``, inclusive."""
    return [
        date(month // 12, month % 12 + 1, 1) for month in _snapshot_months(start, end)
    ]


def compute_monthly_scores(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Score customers as of each date in ``snapshot_dates``, using clean lines dated strictly before it.

    The lines are scanned once and aggregated into monthly increments per customer. Every snapshot comes from
    running totals over those few rows, so line-level processing doesn't grow with the number of snapshots.
    """
    months = _snapshot_months(start, end)
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = _compute_monthly_increments(lines, months).select(
        "customer_id",
        F.max("last_purchase_ts").over(customer_window).alias("last_purchase_ts"),
        F.sum("new_orders").over(customer_window).alias("frequency"),
        F.sum("revenue").over(customer_window).cast(MONEY).alias("monetary"),
        F.sequence(
            "month", F.lead("month", default=months.stop).over(customer_window) - 1
        ).alias("months"),
    )
    snapshots = running_totals.withColumn("month", F.explode("months"))
    dated_snapshots = snapshots.withColumn("snapshot_date", month_start(F.col("month")))
    rfm = with_recency(dated_snapshots, F.col("snapshot_date")).select(
        "snapshot_date", "customer_id", *MEASURES
    )
    return score(rfm, by=["snapshot_date"])


def _compute_monthly_increments(lines: DataFrame, months: range) -> DataFrame:
    """Compute incremental revenue, new orders and latest order timestamp per customer and snapshot ``month``."""
    first_snapshot_month = F.greatest(
        month_number(F.col("invoice_ts")) + 1, F.lit(months.start)
    )
    order_month_totals = (
        lines.where("customer_id IS NOT NULL AND invoice_ts IS NOT NULL")
        .withColumns(
            {
                "month": first_snapshot_month,
                "order_no": F.when(is_order(), F.col("invoice")),
            }
        )
        .where(F.col("month") < months.stop)
        .groupBy("customer_id", "order_no", "month")
        .agg(F.expr("max(invoice_ts) AS latest_ts"), F.expr("sum(revenue) AS revenue"))
    )
    # An invoice whose lines span multiple months counts as one order, in its earliest month.
    order_start_month = F.min("month").over(
        Window.partitionBy("customer_id", "order_no")
    )
    return (
        order_month_totals.withColumn("first_seen", order_start_month)
        .groupBy("customer_id", "month")
        .agg(
            F.expr(
                "max(latest_ts) FILTER (WHERE order_no IS NOT NULL) AS last_purchase_ts"
            ),
            F.expr("count(order_no) FILTER (WHERE month = first_seen) AS new_orders"),
            total("revenue").alias("revenue"),
        )
    )


def compute_segment_migration(history: DataFrame, after: date) -> DataFrame:
    """Aggregate customers and net revenue by previous and current segment for each snapshot later than ``after``."""
    prev_segment = F.lag("segment", default=NEW_CUSTOMER).over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    return (
        history.withColumn("from_segment", prev_segment)
        .where(F.col("snapshot_date") > after)
        .groupBy("snapshot_date", "from_segment", F.col("segment").alias("to_segment"))
        .agg(
            F.expr("count(*) AS customers"),
            total("monetary").cast(MONEY).alias("net_revenue"),
        )
    )
