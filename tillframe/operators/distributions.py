"""Exact quartiles, summary statistics, box plot statistics and histograms.

Input is in long format: a ``value`` column plus grouping columns, as produced by ``unpivot_measures``.
Spark's exact ``percentile`` holds all of a group's distinct values in one task, so quartiles are computed
from a distributed cumulative count instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import ratio
from tillframe.operators.ranking import with_rank
from tillframe.runtime import Sized, checkpoint, create_literal_df
from tillframe.schemas import MONEY

QUARTILES = ("q1", "median", "q3")


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot count or monetary ``measures`` into rows of ``id_cols``, ``measure`` and ``value``."""
    stack_args = ", ".join(f"'{name}', CAST(`{name}` AS {MONEY})" for name in measures)
    return df.select(
        *id_cols, F.expr(f"stack({len(measures)}, {stack_args}) AS (measure, value)")
    )


def value_counts(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each non-null value per group as ``n``. Partial aggregation reduces skew before any shuffle."""
    return (
        values_df.where("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(F.expr("count(*) AS n"))
    )


def _quartile_columns() -> list[Column]:
    """Build quartile aggregates over cumulative value counts, interpolating linearly at positions p * (n - 1)."""
    columns = []
    for quartile, name in enumerate(QUARTILES, start=1):
        position = f"{quartile} * (total_n - 1)"
        lower = f"min(CASE WHEN cum_n > ({position}) div 4 THEN value END)"
        upper = f"min(CASE WHEN cum_n > ({position} + 3) div 4 THEN value END)"
        fraction = f"CAST(max({position}) % 4 / 4 AS decimal(2,2))"
        columns.append(F.expr(f"{lower} + {fraction} * ({upper} - {lower}) AS {name}"))
    return columns


def quartiles(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ``q1``, ``median`` and ``q3`` per group. For example, the median of 0, 2, 10, 14 is 6."""
    cumulative_df = with_rank(
        value_counts(values_df, group_cols), ["value"], group_cols, running=["n"]
    )
    return cumulative_df.groupBy(*group_cols).agg(*_quartile_columns())


def approx_quartiles(
    values_df: DataFrame, group_cols: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Return each group's count ``n`` and quartiles from a mergeable sketch with rank error ``n / accuracy``."""
    percentiles = F.percentile_approx(
        F.col("value").cast("double"), [0.25, 0.5, 0.75], accuracy
    )
    stats_df = values_df.groupBy(*group_cols).agg(
        F.count("value").alias("n"), percentiles.alias("cuts")
    )
    return stats_df.select(
        *group_cols,
        "n",
        *[F.col("cuts")[i].alias(name) for i, name in enumerate(QUARTILES)],
    )


def describe(values_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles for every listed measure."""
    return describe_counts(value_counts(values_df, ["measure"]), measures)


def describe_counts(counts_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics from ``value_counts`` output grouped by measure."""
    weighted_df = counts_df.withColumn("mass", F.expr("value * n"))
    cumulative_df = with_rank(
        weighted_df, ["value"], ["measure"], running=["n", "mass"]
    )
    stats_df = (
        cumulative_df.withColumn("mean", ratio("total_mass", "total_n"))
        .groupBy("measure")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(mean) AS mean"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1)) AS std"
            ),
            F.expr("min(value) AS minimum"),
            *_quartile_columns(),
            F.expr("max(value) AS maximum"),
        )
    )
    measures_df = create_literal_df(
        counts_df.sparkSession, [(name,) for name in measures], "measure string"
    )
    stat_exprs = [
        f"CAST({name} AS double) AS {name}"
        for name in ("mean", "std", "minimum", *QUARTILES, "maximum")
    ]
    return measures_df.join(stats_df, "measure", "left").selectExpr(
        "measure", "coalesce(n, 0) AS n", *stat_exprs
    )


def box_stats(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the furthest values within 1.5 IQR of the box) and outlier counts per group."""
    cumulative_df = with_rank(
        value_counts(values_df, group_cols), ["value"], group_cols, running=["n"]
    )
    group_quartiles = Sized.of(
        cumulative_df.groupBy(*group_cols).agg(*_quartile_columns())
    )
    within_fences = "value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    stat_cols = ("whisker_low", *QUARTILES, "whisker_high")
    return (
        cumulative_df.select(*group_cols, "value", "n")
        .join(group_quartiles.for_join, list(group_cols))
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.expr(
                f"least(q1, min(CASE WHEN {within_fences} THEN value END)) AS whisker_low"
            ),
            F.expr(
                f"greatest(q3, max(CASE WHEN {within_fences} THEN value END)) AS whisker_high"
            ),
            F.expr(f"sum(CASE WHEN {within_fences} THEN 0 ELSE n END) AS outliers"),
        )
        .select(
            *group_cols, *[F.col(name).cast("double") for name in stat_cols], "outliers"
        )
    )


def histogram(values_df: DataFrame, bins: int) -> DataFrame:
    """Return ``bins`` equal-width bins per measure with their count ``n``, including empty bins.

    The bins span the measure's values, or one unit around them if all are equal. The last bin includes
    its upper edge. Binning uses decimal arithmetic to avoid floating-point errors at bin edges.
    """
    counts_df = checkpoint(value_counts(values_df, ["measure"]))
    margin = "CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0.0 END"
    bounds_df = counts_df.groupBy("measure").agg(
        F.expr(f"min(value) - {margin} AS low"),
        F.expr(f"max(value) + {margin} AS high"),
    )
    bin_expr = F.expr(
        f"CAST(least(({bins} * (value - low)) div (high - low) + 1, {bins}) AS int) AS bin"
    )
    # Safe to broadcast: the bounds have one row per measure and the bin counts one row per bin.
    bin_counts_df = (
        counts_df.join(F.broadcast(bounds_df), "measure")
        .groupBy("measure", bin_expr)
        .agg(F.expr("sum(n) AS n"))
    )
    all_bins_df = bounds_df.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
    return all_bins_df.join(
        F.broadcast(bin_counts_df), ["measure", "bin"], "left"
    ).selectExpr(
        "measure",
        "bin",
        f"CAST(low * {bins} + (bin - 1) * (high - low) AS double) / {bins} AS lower_edge",
        f"CAST(low * {bins} + bin * (high - low) AS double) / {bins} AS upper_edge",
        "coalesce(n, 0) AS n",
    )


def log_histogram(df: DataFrame, column: str, decades: int, bins: int) -> DataFrame:
    """Return ``bins`` logarithmic bins from 1 to ``10 ** decades`` with their count ``n``, including empty bins.

    Values below the range are clamped to 1. Values above it are excluded.
    """
    bin_expr = f"floor(log10(greatest(`{column}`, 1)) * {bins} / {decades}) + 1"
    bin_counts_df = (
        df.where(F.col(column) <= 10**decades)
        .groupBy(F.expr(f"CAST(least({bin_expr}, {bins}) AS int) AS bin"))
        .agg(F.expr("count(*) AS n"))
    )
    all_bins_df = df.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "CAST(id AS int) AS bin"
    )
    return all_bins_df.join(bin_counts_df, "bin", "left").selectExpr(
        "bin",
        f"pow(10, {decades} * (bin - 1) / {bins}) AS lower_edge",
        f"pow(10, {decades} * bin / {bins}) AS upper_edge",
        "coalesce(n, 0) AS n",
    )
