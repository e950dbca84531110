"""Test RFM values, quintile scores and monthly snapshots."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import SHOP_LINES, make_cleaned_df, line
from tests.comparing import assert_same_rows
from tillframe.functions.scores import quintile
from tillframe.operators import rfm, rfm_history
from tillframe.plans.customers import backfill_scores
from tillframe.queries.rfm import approx_rfm_scores, rfm_values
from tillframe.sources.tables import RFM_HISTORY


def test_rfm_scores_for_sample_data(spark, as_on_a_cluster):
    assert_same_rows(
        rfm.score(rfm.rfm_values(make_cleaned_df(spark, SHOP_LINES))),
        [
            (1, 0, 2, Decimal("16.5"), 4, 5, 5, "455", "Champions"),
            (2, 39, 1, Decimal("-8"), 1, 1, 1, "111", "Lost"),
            (4, 8, 1, Decimal("3"), 2, 2, 4, "224", "Hibernating"),
            (6, -1, 1, Decimal("2.5"), 5, 4, 2, "542", "Champions"),
        ],
    )


def test_recency_counts_full_days_and_ignores_dst(spark):
    timestamps = [
        "2011-12-10 00:00",
        "2011-12-09 00:00",
        "2011-12-09 00:00:00.000001",
        "2011-12-11 00:00",
    ]
    timestamps += ["2011-12-10 00:00:01", "2011-07-01 00:30", "2011-03-27 01:30"]
    lines_df = make_cleaned_df(
        spark, [line(when=ts, customer_id=i) for i, ts in enumerate(timestamps)]
    )
    expected = [
        (i, (datetime(2011, 12, 10) - datetime.fromisoformat(ts)).days)
        for i, ts in enumerate(timestamps)
    ]
    assert_same_rows(
        rfm.rfm_values(lines_df).select("customer_id", "recency"), expected
    )


def test_quintiles_match_pandas_qcut(spark):
    ranks_df = spark.range(1, 120).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS rank"
    )
    expected = [(1, 1, 1)]
    for n in range(2, 120):
        expected += [
            (n, i + 1, bucket + 1)
            for i, bucket in enumerate(pd.qcut(range(1, n + 1), 5, labels=False))
        ]
    assert_same_rows(ranks_df.withColumn("fifth", quintile("rank", "n")), expected)


def test_single_customer_scores_511(spark):
    assert (
        rfm.score(rfm.rfm_values(make_cleaned_df(spark, [line()]))).first().rfm_score
        == "511"
    )


def test_approx_scores_are_within_tolerance_of_exact_quintiles(spark, awkward_folder):
    rows = approx_rfm_scores(spark, awkward_folder).collect()
    assert_same_rows([row[:4] for row in rows], rfm_values(spark, awkward_folder))
    n = len(rows)
    rank_tolerance = math.ceil(n / 100) + 1

    def get_quintile(rank: int) -> int:
        return max(1, math.ceil(5 * (min(rank, n) - 1) / (n - 1)))

    for pairs in (
        sorted((row.recency, 6 - row.r_score) for row in rows),
        sorted((row.frequency, row.f_score) for row in rows),
        sorted((row.monetary, row.m_score) for row in rows),
    ):
        values, buckets = zip(*pairs)
        assert list(buckets) == sorted(buckets)
        assert len(set(pairs)) == len(set(values))
        for value, bucket in pairs:
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                get_quintile(min_rank - rank_tolerance)
                <= bucket
                <= get_quintile(max_rank + rank_tolerance)
            )


def test_invoice_spanning_months_counts_as_one_order(spark):
    lines_df = make_cleaned_df(
        spark,
        [
            line(when="2011-01-31 23:00"),
            line(when="2011-03-01 00:00"),
            line("2", when=None),
        ],
    )
    history_df = rfm_history.compute_monthly_scores(
        lines_df, date(2011, 1, 1), date(2011, 4, 1)
    )
    assert_same_rows(
        history_df.select(F.month("snapshot_date"), "recency", "frequency", "monetary"),
        [(2, 0, 1, Decimal("2.5")), (3, 28, 1, Decimal("2.5")), (4, 31, 1, 5)],
    )


def test_backfill_overwrites_only_requested_snapshots(spark, warehouse):
    initial_df = make_cleaned_df(spark, [line(when="2010-12-05 10:00")])
    backfill_scores(warehouse, initial_df, date(2011, 1, 1), date(2011, 4, 1))
    corrected_df = make_cleaned_df(
        spark, [line(when="2011-02-05 10:00", customer_id=2)]
    )
    backfill_scores(warehouse, corrected_df, date(2011, 2, 1), date(2011, 3, 1))
    history_df = warehouse.read(RFM_HISTORY)
    assert_same_rows(
        history_df.select(F.month("snapshot_date"), "customer_id"),
        [(1, 1), (3, 2), (4, 1)],
    )


def test_snapshot_dates_must_be_first_of_month():
    with pytest.raises(ValueError, match="first of a month"):
        rfm_history.snapshot_dates(date(2011, 1, 2), date(2011, 3, 1))
