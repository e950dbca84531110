"""Volume and data quality metrics for invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.lines import is_order, is_return
from tillframe.functions.numbers import percent, total
from tillframe.operators.cleaning import (
    DUPLICATE,
    add_revenue,
    build_checks,
    deduplicate_with_counts,
    with_rejection_reason,
)
from tillframe.runtime import create_literal_df
from tillframe.schemas import LINE_COLUMNS, MONEY
from tillframe.settings import CleaningRules

_IDENTIFIERS = {
    "invoices": "invoice",
    "customers": "customer_id",
    "stock_codes": "stock_code",
}

# HyperLogLog sketches with 2 ** 14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def overview(lines: DataFrame) -> DataFrame:
    """Return one row with the line count, timestamp range and exact distinct counts."""
    return lines.selectExpr(
        "count(*) AS line_count",
        "min(invoice_ts) AS first_ts",
        "max(invoice_ts) AS last_ts",
        "count(DISTINCT invoice) AS invoices",
        "count(DISTINCT stock_code) AS stock_codes",
        "count(DISTINCT customer_id) AS customers",
        "count(DISTINCT country) AS countries",
    )


def approx_monthly_distincts(lines: DataFrame) -> DataFrame:
    """Estimate distinct invoice, customer and stock code counts per month and overall (period 'all').

    Only fixed-size HyperLogLog sketches are shuffled, and the overall counts come from their union.
    Values are hashed first because the sketch would ignore empty strings.
    """
    monthly_sketches = lines.groupBy(F.expr("last_day(invoice_ts) AS month_end")).agg(
        F.expr("count(*) AS line_count"),
        *[
            F.hll_sketch_agg(
                F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
            ).alias(name)
            for name, column in _IDENTIFIERS.items()
        ],
    )
    periods = F.expr(
        "explode(array_compact(array(left(CAST(month_end AS string), 7), 'all')))"
    )
    default_row = create_literal_df(
        lines.sparkSession, [("all", 0)], "period string, line_count bigint"
    )
    return (
        monthly_sketches.withColumn("period", periods)
        .unionByName(default_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _IDENTIFIERS
            ],
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's position (``column_no``), null count and null percentage."""
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    null_counts = df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    return (
        null_counts.selectExpr("inline(columns)", "row_count")
        .withColumn("null_pct", F.bround(percent("null_count", "row_count"), 2))
        .drop("row_count")
    )


def count_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return one row with counts of non-positive quantities, non-positive prices and return lines."""
    return lines.agg(
        F.expr("count_if(quantity <= 0) AS nonpositive_quantity"),
        F.expr("count_if(price <= 0) AS nonpositive_price"),
        F.count_if(is_return()).alias("return_lines"),
    )


def find_name_conflicts(lines: DataFrame) -> DataFrame:
    """Find stock codes with multiple descriptions, reporting the most frequent and the share of lines using others."""
    description_counts = (
        lines.dropna(subset=["stock_code", "description"])
        .groupBy("stock_code", "description")
        .count()
    )
    return (
        description_counts.groupBy("stock_code")
        .agg(
            F.expr("count(*) AS descriptions"),
            F.expr(
                "min_by(description, struct(-count, description)) AS main_description"
            ),
            F.expr("sum(count) AS line_count"),
            percent(F.sum("count") - F.max("count"), F.sum("count")).alias(
                "other_lines_pct"
            ),
        )
        .where("descriptions > 1")
    )


def _funnel_count_exprs(rules: CleaningRules) -> list[Column]:
    """Build counts over ``with_rejection_reason`` output: all lines, then lines left per filter, aliased by step."""
    count_exprs = [F.expr("count(*) AS raw")]
    applied_reasons = []
    for check in build_checks(rules):
        applied_reasons.append(check.reason)
        count_exprs.append(
            (F.count("*") - F.count_if(F.col("reason").isin(applied_reasons))).alias(
                check.step
            )
        )
    return count_exprs


def compute_funnel_counts(
    lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return one row with a count column per funnel step except deduplication, the only step that needs a shuffle."""
    return with_rejection_reason(lines, rules).agg(*_funnel_count_exprs(rules))


def cleaning_funnel(
    lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the count and percentage of raw lines remaining after each cleaning step."""
    dedupe_count = deduplicate_with_counts(lines, rules).agg(
        F.expr("count(*) AS dedupe")
    )
    combined = compute_funnel_counts(lines, rules).unionByName(
        dedupe_count, allowMissingColumns=True
    )
    counts = combined.agg(*[F.max(step).alias(step) for step in combined.columns])
    stack_args = ", ".join(
        f"{step_no}, '{step}', {step}"
        for step_no, step in enumerate(counts.columns, start=1)
    )
    return (
        counts.selectExpr(
            f"stack({len(counts.columns)}, {stack_args}) AS (step_no, step, line_count)",
            "raw",
        )
        .withColumn("pct_of_raw", F.bround(percent("line_count", "raw"), 1))
        .drop("raw")
    )


def revenue_reconciliation(
    lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Reconcile line counts and revenue between the raw table and the customers' monetary values.

    'raw' equals the five rejection reasons plus 'purchases' and 'returns'. Those two together equal
    'scored' plus 'unscored', the clean lines of customers with and without a timestamped order.
    """
    # Rejected lines need no deduplication, so partial aggregation reduces them to one row per reason in each task.
    rejected_totals = (
        add_revenue(with_rejection_reason(lines, rules))
        .where("reason IS NOT NULL")
        .groupBy("reason")
        .agg(F.expr("count(*) AS copies"), total("revenue").alias("copies_revenue"))
    )
    valid = add_revenue(deduplicate_with_counts(lines, rules)).withColumn(
        "copies_revenue", F.expr("revenue * copies")
    )
    combined = valid.unionByName(rejected_totals, allowMissingColumns=True)
    is_valid = F.isnull("reason")
    customer_totals = combined.groupBy("reason", "customer_id").agg(
        F.expr("sum(copies) AS raw_lines"),
        F.expr("sum(copies_revenue) AS raw_revenue"),
        F.count_if(is_valid).alias("clean_lines"),
        total("revenue").alias("clean_revenue"),
        F.count_if(is_return()).alias("return_lines"),
        total("revenue", is_return()).alias("return_revenue"),
        F.bool_or(
            is_order() & F.isnotnull("invoice_ts") & F.isnotnull("customer_id")
        ).alias("scored"),
    )
    # Map each item to (expression to sum, filter condition). {0} is a placeholder for 'lines' or 'revenue'.
    item_specs = {
        "raw": ("raw_{0}", "true"),
        **{
            check.reason: ("raw_{0}", f"reason = '{check.reason}'")
            for check in build_checks(rules)
        },
        DUPLICATE: ("raw_{0} - clean_{0}", "reason IS NULL"),
        "purchases": ("clean_{0} - return_{0}", "true"),
        "returns": ("return_{0}", "true"),
        "scored": ("clean_{0}", "scored"),
        "unscored": ("clean_{0}", "NOT scored"),
    }
    structs_sql = ", ".join(
        f"struct('{item}' AS item, "
        f"sum({template.format('lines')}) FILTER (WHERE {condition}) AS line_count, "
        f"sum({template.format('revenue')}) FILTER (WHERE {condition}) AS revenue)"
        for item, (template, condition) in item_specs.items()
    )
    return customer_totals.selectExpr(f"inline(array({structs_sql}))").selectExpr(
        "item",
        "coalesce(line_count, 0) AS line_count",
        f"CAST(coalesce(revenue, 0) AS {MONEY}) AS revenue",
    )
