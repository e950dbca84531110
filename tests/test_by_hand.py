"""Test queries against hand-computed results on small inputs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.building import (
    SHOP_LINES,
    make_cleaned_df,
    make_feed_row,
    make_source_df,
    line,
    write_sources,
)
from tests.comparing import assert_same_rows
from tillframe.operators import backtests
from tillframe.plans import rebuild, silver
from tillframe.queries import get_query_catalogue
from tillframe.settings import Clustering, Settings
from tillframe.sources import reports
from tillframe.sources.warehouse import Warehouse

MUG = "RED MUG"
PLATE = "BLUE  PLATE"
HOME = "United Kingdom"
WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
OCTOBER = date(2011, 10, 31)
NOVEMBER = date(2011, 11, 30)
DECEMBER = date(2011, 12, 31)

# The feed replays all of SHOP_LINES, then adds a large order from customer 2 and an order from new customer 7.
FEED = [make_feed_row(1 + i % 2, row) for i, row in enumerate(SHOP_LINES)] + [
    make_feed_row(3, line("1011", when="2011-12-09 10:00", quantity=10, customer_id=2)),
    make_feed_row(3, line("1012", price="3", customer_id=7)),
]
CELLS = {
    "invoice": "7",
    "quantity": "6",
    "invoice_date": "2010-12-01 09:30",
    "price": "6.65",
    "customer_ref": "5",
}
SHEET_ROWS = [
    CELLS | {"row_id": 1, "sheet_name": "Year 2009-2010"},
    CELLS
    | {
        "row_id": 2,
        "sheet_name": "Year 2010-2011",
        "quantity": "6.0",
        "price": "6.6500000000000004",
    },
    CELLS
    | {
        "row_id": 3,
        "sheet_name": "Year 2010-2011",
        "invoice_date": "2010-12-01 09:30:00",
    },
    CELLS | {"row_id": 4, "sheet_name": "Year 2010-2011", "invoice": "7 "},
    CELLS | {"row_id": 5, "sheet_name": "Notes"},
]

# Customers 1, 6, 4 and 2 are the only members of the Champions, Loyal, Potential and At Risk tiers, respectively.
EXPECTED_SHOP_RESULTS = {
    "revenue_reconciliation": [
        ("raw", 15, 47),
        ("no_customer", 1, 2.5),
        ("bad_price", 1, 0),
        ("excluded_code", 2, 28),
        ("other_country", 1, 2.5),
        ("duplicate", 1, 5),
        ("purchases", 6, 28.5),
        ("returns", 3, -19.5),
        ("scored", 8, 14),
        ("unscored", 1, -5),
    ],
    "sheet_overlap": [
        (
            "7",
            None,
            None,
            6,
            datetime(2010, 12, 1, 9, 30),
            Decimal("6.65"),
            5,
            None,
            1,
            2,
        )
    ],
    "country_distribution": [
        (HOME, 1, 14, 44.5, 94.68, True),
        ("France", 2, 1, 2.5, 5.32, True),
    ],
    "revenue_by_weekday": list(
        zip(range(7), WEEKDAYS, [13, None, None, 3, 10, 2.5, None])
    ),
    "product_return_rates": [
        (MUG, 17.5, 7, 7.5, 3, 300 / 7),
        (PLATE, 8, 2, 12, 3, 150.0),
    ],
    "invoice_sizes": [
        ("1001", 2, 3),
        ("1002", 1, 4),
        ("1004", 1, 1),
        ("1008", 1, 3),
        ("1010", 1, 1),
    ],
    "stream_monthly_trend": [(OCTOBER, 13, 2), (NOVEMBER, 0, 0), (DECEMBER, 43.5, 5)],
    "rfm_by_country": [
        (HOME, 1, 0, 2, 16.5, 4, 5, 5, "455", "Champions"),
        (HOME, 2, 39, 1, -8, 1, 1, 1, "111", "Lost"),
        (HOME, 4, 8, 1, 3, 2, 2, 4, "224", "Hibernating"),
        (HOME, 6, -1, 1, 2.5, 5, 4, 2, "542", "Champions"),
        ("France", 5, 7, 1, 2.5, 5, 1, 1, "511", "Hibernating"),
    ],
    "feature_moments": [
        *[
            ("standard", log, name, 0.0, 1.0)
            for log in (True, False)
            for name in ("recency", "frequency", "monetary")
        ],
        ("robust", False, "recency", 0.469, 1.016),
        ("robust", False, "frequency", 1.0, 1.732),
        ("robust", False, "monetary", 0.115, 1.338),
        ("robust", True, "recency", 0.073, 0.636),
        ("robust", True, "frequency", 1.0, 1.732),
        ("robust", True, "monetary", -0.362, 1.36),
    ],
    "rfm_segment_migration": [
        (date(2011, 11, 1), "New", "Lost", 1, 9),
        (date(2011, 11, 1), "New", "Champions", 1, 4),
        (date(2011, 12, 1), "Lost", "Lost", 1, 9),
        (date(2011, 12, 1), "Champions", "Champions", 1, -8),
    ],
    "segment_monthly_revenue": [
        ("Champions", OCTOBER, 9, 1, 1),
        ("Champions", DECEMBER, 10, 1, 1),
        ("Loyal", DECEMBER, 2.5, 1, 1),
        ("Potential", DECEMBER, 3, 1, 1),
        ("At Risk", OCTOBER, 4, 1, 1),
    ],
    "top_products_pivot": [(1, MUG, MUG, None, PLATE), (2, PLATE, None, None, None)],
    "segment_rescore": [
        (1, 2, "Champions", "Champions", False),
        (2, 2, "At Risk", "Champions", True),
        (4, 3, "Potential", "Potential", False),
        (6, 1, "Loyal", "Loyal", False),
        (7, 3, None, "Potential", False),
    ],
    "segment_pair_rules": [
        ("Champions", PLATE, MUG, 0.5, 1.0, 1.0, 1),
        ("Champions", MUG, PLATE, 0.5, 0.5, 1.0, 1),
    ],
}

FIVE_BASKETS = [
    line(str(i), item)
    for i, items in enumerate(["ABC", "ABC", "AB", "A", "C"])
    for item in items
]
EXPECTED_RULES = [
    ("A, C", "B", 0.4, 1.0, 5 / 3, "A, C  =>  B"),
    ("B", "A", 0.6, 1.0, 1.25, "B  =>  A"),
    ("B, C", "A", 0.4, 1.0, 1.25, "B, C  =>  A"),
    ("A", "B", 0.6, 0.75, 1.25, "A  =>  B"),
    ("A, B", "C", 0.4, 2 / 3, 10 / 9, "A, B  =>  C"),
    ("B", "C", 0.4, 2 / 3, 10 / 9, "B  =>  C"),
    ("C", "B", 0.4, 2 / 3, 10 / 9, "C  =>  B"),
]
EXPECTED_BASKET_RESULTS = {
    "basket_stats": [(5, 2, 2.0, 1.0, 1.0, 1.0, 2.0, 3.0, 3.0)],
    "top_rules": [
        (ranked_by, rank, *EXPECTED_RULES[i])
        for ranked_by, order in {
            "lift": range(7),
            "confidence": range(7),
            "support": (1, 3, 0, 2, 4, 5, 6),
        }.items()
        for rank, i in enumerate(order, start=1)
    ],
    "rule_kpis": [(Decimal("1.0"), 7, 5 / 3, 1.0), (Decimal("1.5"), 1, 5 / 3, 1.0)],
    "product_name_conflicts": [("A1", 3, "A", 10, 60.0)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    shop_folder = write_sources(
        tmp_path_factory.mktemp("shop"),
        invoice_lines=SHOP_LINES,
        line_feed=FEED,
        sheet_rows=SHEET_ROWS,
    )
    baskets_folder = write_sources(
        tmp_path_factory.mktemp("five"), invoice_lines=FIVE_BASKETS
    )

    def run_query(name: str) -> list:
        return get_query_catalogue()[name](
            spark.newSession(),
            shop_folder if name in EXPECTED_SHOP_RESULTS else baskets_folder,
        ).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in EXPECTED_SHOP_RESULTS | EXPECTED_BASKET_RESULTS
        }


@pytest.mark.parametrize("name", EXPECTED_SHOP_RESULTS | EXPECTED_BASKET_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(
        results[name].result(), (EXPECTED_SHOP_RESULTS | EXPECTED_BASKET_RESULTS)[name]
    )


def test_holdout_lines_change_backtest_outcomes_but_not_segments(spark):
    cutoff = date(2011, 11, 1)
    extra_lines = [line(f"9{i}", when="2011-11-01 00:00") for i in range(4)]
    champions_row = ("Champions", 1, 0, -12, 0.0, -12.0)
    baseline_df = backtests.segment_backtest(make_cleaned_df(spark, SHOP_LINES), cutoff)
    assert_same_rows(baseline_df, [champions_row, ("Lost", 1, 1, 7.5, 100.0, 7.5)])
    updated_df = backtests.segment_backtest(
        make_cleaned_df(spark, SHOP_LINES + extra_lines), cutoff
    )
    assert_same_rows(updated_df, [champions_row, ("Lost", 1, 1, 17.5, 100.0, 17.5)])


@pytest.mark.parametrize("newcomers", [{}, dict.fromkeys(range(10, 30), "AY")], ids=len)
def test_holdout_baskets_do_not_leak_into_backtest_rules(spark, newcomers):
    # B is recommended to customers 3 and 4, and 3 buys it. Baseline: one of the three returning customers without B buys it.
    purchases_by_day = {
        "2010-06-01": {1: "AB", 2: "AB", 3: "A", 4: "A", 5: "Z", 6: "Z"},
        "2010-12-01": {1: "Z", 3: "B", 4: "Z", 5: "A", **newcomers},
    }
    lines = [
        line(f"{day}/{customer}", item, day, customer_id=customer)
        for day, baskets in purchases_by_day.items()
        for customer, items in baskets.items()
        for item in items
    ]
    backtest_df = backtests.suggestion_backtest(
        make_cleaned_df(spark, lines), date(2010, 12, 1)
    )
    assert_same_rows(backtest_df, [(1, 2, 1, 50.0, 100 / 3)])


def test_rules_report_round_trips_in_rank_order(spark, warehouse):
    silver.store_clean_lines(warehouse, make_source_df(spark, FIVE_BASKETS))
    rebuild.run(warehouse, "basket")
    report_rows = warehouse.read_report(reports.TOP_RULES).collect()
    assert [row.rank for row in report_rows] == list(range(1, 8))
    assert_same_rows(
        report_rows,
        [(rank, *rule) for rank, rule in enumerate(EXPECTED_RULES, start=1)],
    )


def test_cluster_profile_report_round_trips(spark, warehouse):
    warehouse = Warehouse(
        spark, Settings(warehouse.settings.folders, clustering=Clustering(k_range=(2,)))
    )
    silver.store_clean_lines(warehouse, make_source_df(spark, SHOP_LINES))
    rebuild.run(warehouse, "rfm")
    rebuild.run(warehouse, "cluster_study")
    assert_same_rows(
        warehouse.read_report(reports.CLUSTER_PROFILE).drop("cluster", "value_score"),
        [
            ("Champions", 1, 0.0, 2.0, 16.5),
            ("Loyal", 1, -1.0, 1.0, 2.5),
            ("Potential", 1, 8.0, 1.0, 3.0),
            ("At Risk", 1, 39.0, 1.0, -8.0),
        ],
    )
