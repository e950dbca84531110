"""Customer recency, frequency and monetary (RFM) values, quintile scores and segments."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.dates import whole_days_before
from tillframe.functions.lines import is_order
from tillframe.functions.numbers import total
from tillframe.functions.scores import quintile, rule_segment
from tillframe.operators.distributions import histogram, unpivot_measures
from tillframe.operators.ranking import with_rank
from tillframe.runtime import checkpoint
from tillframe.schemas import MEASURES, MONEY, SCORES
from tillframe.settings import SNAPSHOT_DATE


def rfm_values(
    lines: DataFrame, snapshot_date: date = SNAPSHOT_DATE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RFM values from clean lines for each customer with a timestamped order, per ``by`` group.

    Recency is the whole days from the latest order to the snapshot, frequency is the number of distinct
    purchase invoices, and monetary is revenue net of returns. Spark aggregates by invoice before it
    aggregates by customer, so the lines of a skewed customer key are distributed across tasks.
    """
    is_order_line = is_order()
    activity = (
        lines.where("customer_id IS NOT NULL")
        .groupBy(*by, "customer_id")
        .agg(
            F.max(F.when(is_order_line, F.col("invoice_ts"))).alias("last_purchase_ts"),
            F.count_distinct(F.when(is_order_line, F.col("invoice"))).alias(
                "frequency"
            ),
            total("revenue").alias("monetary"),
        )
    )
    return with_recency(activity, F.lit(snapshot_date)).select(
        *by, "customer_id", *MEASURES
    )


def with_recency(activity: DataFrame, snapshot_date: Column) -> DataFrame:
    """Add ``recency`` as of the snapshot date, dropping customers with a null ``last_purchase_ts``."""
    recency = whole_days_before(F.col("last_purchase_ts"), snapshot_date)
    return activity.where("last_purchase_ts IS NOT NULL").withColumn("recency", recency)


def score(rfm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add quintile scores (5 is best) and the rule-based segment, scoring each ``by`` group independently.

    Ties are broken by ascending customer ID, so the quintiles are evenly sized and equal
    values may score differently. All three measures are ranked in one distributed sort.
    """
    key_cols = [*by, "customer_id"]
    # Doubles compare much faster than wide decimals, so the decimal is only a tiebreaker for monetary values.
    stacked = rfm.selectExpr(
        *key_cols,
        """stack(3, 0, double(recency), NULL, 1, double(frequency), NULL, 2, double(monetary), monetary)
           AS (measure, value, money)""",
    )
    ranked = with_rank(stacked, ["value", "money", "customer_id"], [*by, "measure"])
    quintiles = {
        name: F.expr(f"max(fifth) FILTER (WHERE measure = {index})")
        for index, name in enumerate(MEASURES)
    }
    return _with_segment(
        ranked.withColumn("fifth", quintile("rank", "ranked_rows"))
        .groupBy(*key_cols)
        .agg(
            F.expr("bigint(max(value) FILTER (WHERE measure = 0)) AS recency"),
            F.expr("bigint(max(value) FILTER (WHERE measure = 1)) AS frequency"),
            F.expr("max(money) AS monetary"),
            *_scores_from_quintiles(quintiles),
        )
    )


def approx_score(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``score`` without sorting, using quintile boundaries from a quantile sketch.

    Equal values always get equal scores. A boundary's rank error is at most ``customers / accuracy``.
    """
    rfm = checkpoint(rfm)
    measure_cols = {name: F.col(name).cast("double") for name in MEASURES}
    percentile_exprs = [
        F.percentile_approx(column, [0.2, 0.4, 0.6, 0.8], accuracy)
        for column in measure_cols.values()
    ]
    quintiles = {
        name: sum(
            ((column > boundary).cast("int") for boundary in boundaries or ()), F.lit(1)
        )
        for (name, column), boundaries in zip(
            measure_cols.items(), rfm.agg(*percentile_exprs).first()
        )
    }
    return _with_segment(rfm.select("*", *_scores_from_quintiles(quintiles)))


def _scores_from_quintiles(quintiles: Mapping[str, Column]) -> list[Column]:
    """Convert ascending quintiles to scores. Lower recency is better, so its quintile is reversed."""
    scores = (6 - quintiles["recency"], quintiles["frequency"], quintiles["monetary"])
    return [column.alias(name) for name, column in zip(SCORES, scores)]


def _with_segment(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {"rfm_score": F.concat_ws("", *SCORES), "segment": rule_segment()}
    )


def compute_score_counts(scored: DataFrame) -> DataFrame:
    """Aggregate customer count and net revenue for each R, F and M score value and each segment."""
    dimensions = (*SCORES, "segment")
    labels = scored.select(
        "monetary", *[F.col(name).cast("string") for name in dimensions]
    )
    return (
        labels.unpivot("monetary", dimensions, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            F.expr("count(*) AS customers"),
            total("monetary").cast(MONEY).alias("net_revenue"),
        )
    )


def rfm_histograms(rfm: DataFrame, bins: int = 60) -> DataFrame:
    """Count customers per equal-width bin of recency, frequency and monetary value."""
    return histogram(unpivot_measures(rfm, MEASURES), bins).withColumnRenamed(
        "n", "customers"
    )
