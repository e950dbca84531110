"""Test ranks, running totals, quartiles and histograms on multi-partition data against NumPy."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_queries_concurrently
from tillframe import runtime
from tillframe.operators import distributions, ranking
from tillframe.runtime import create_literal_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def _make_values_df(spark, **measures):
    rows = [
        (name, Decimal(str(value)))
        for name, values in measures.items()
        for value in values
    ]
    return create_literal_df(spark, rows, "measure string, value decimal(33,3)")


@pytest.mark.parametrize("broadcast_limit", [0, runtime.BROADCAST_LIMIT_BYTES])
def test_ranks_and_running_totals_span_partitions(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = np.random.default_rng(1)
    markets = rng.choice(
        ["dominant", "small", "tiny", None], 3000, p=[0.8, 0.15, 0.001, 0.049]
    )
    rows = list(zip(range(3000), markets, rng.integers(-2, 3, 3000).tolist()))
    df = create_literal_df(spark, rows, "id bigint, market string, amount bigint")

    expected = pd.DataFrame(rows, columns=df.columns).sort_values(
        ["amount", "id"], ascending=[False, True]
    )
    amounts = expected.groupby("market", dropna=False)["amount"]
    expected = expected.assign(
        rank=amounts.cumcount() + 1,
        n=amounts.transform("size"),
        cum=amounts.cumsum(),
        total=amounts.transform("sum"),
    )
    ranked_df = ranking.with_rank(
        df, [F.desc("amount"), "id"], ["market"], running=["amount"]
    )
    assert_same_rows(ranked_df, expected.itertuples(index=False))


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_handles_small_and_large_n(spark, n):
    df = spark.range(4000).selectExpr("id", "id % 2 AS parity")
    top_df = ranking.top_n(df, n, [F.desc("id")], ["parity"])
    assert_same_rows(top_df, [(3999 - i, 1 - i % 2, i // 2 + 1) for i in range(2 * n)])


def test_describe_matches_numpy_across_sample_sizes(spark):
    rng = np.random.default_rng(2)
    samples = {
        f"n{size}": (rng.integers(-40, 40, size) / 8).tolist()
        for size in (2, 3, 4, 5, 6, 7, 8, 500)
    }
    expected = [
        (
            name,
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        )
        for name, values in samples.items()
    ]
    expected += [("one", 1, 2.0, None, *[2.0] * 5), ("none", 0, *[None] * 7)]
    stats_df = distributions.describe(
        _make_values_df(spark, one=[2], **samples), [*samples, "one", "none"]
    )
    assert_same_rows(stats_df, expected)


def test_box_plot_whiskers_end_within_iqr_fences(spark):
    df = _make_values_df(
        spark,
        on_fence=[0, 1, 2, 3, 6],
        beyond=[-50, 1, 2, 3, 6.001],
        gap=[0, 0, 0, 100],
        one=[5],
    )
    assert_same_rows(
        distributions.box_stats(df, ["measure"]),
        [
            ("on_fence", 0.0, 1.0, 2.0, 3.0, 6.0, 0),
            ("beyond", 1.0, 1.0, 2.0, 3.0, 3.0, 2),
            ("gap", 0.0, 0.0, 0.0, 25.0, 25.0, 1),
            ("one", 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    )


def test_histogram_keeps_edge_values_and_empty_bins(spark):
    histogram_df = distributions.histogram(
        _make_values_df(spark, tenths=[0, 0.1, 0.3, 0.3, 0.4], equal=[7, 7]), bins=4
    )
    assert_same_rows(
        histogram_df,
        [("tenths", i + 1, i / 10, (i + 1) / 10, n) for i, n in enumerate([1, 1, 0, 3])]
        + [
            ("equal", i + 1, 6.5 + i / 4, 6.75 + i / 4, n)
            for i, n in enumerate([0, 0, 2, 0])
        ],
    )


def test_log_histogram_matches_numpy(spark):
    values = [-5, 0, 1, 1.325, 1.326, 999, 1_000_000, 1_000_000.001]
    counts, edges = np.histogram(np.maximum(values, 1), 10 ** (np.arange(50) * 6 / 49))
    histogram_df = distributions.log_histogram(
        _make_values_df(spark, revenue=values), "value", decades=6, bins=49
    )
    assert_same_rows(histogram_df, zip(range(1, 50), edges, edges[1:], counts))


def test_approx_quartiles_are_within_one_percent_rank_error(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "'all' AS measure", "id * 7919 % 200000 AS value"
    )
    quartiles = distributions.approx_quartiles(df, ["measure"]).first()
    assert quartiles.n == 200_000
    assert quartiles[2:] == pytest.approx((50_000, 100_000, 150_000), abs=2_000)


def test_approx_segment_quartiles_are_within_rank_tolerance(spark, awkward_folder):
    results = collect_queries_concurrently(
        spark, awkward_folder, "assign_segments", "approx_segment_quartiles"
    )
    assert len(results["approx_segment_quartiles"]) == 12
    for tier, measure, n, *estimates in results["approx_segment_quartiles"]:
        values = sorted(
            float(row[measure])
            for row in results["assign_segments"]
            if row.cluster_label == tier
        )
        assert n == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )
