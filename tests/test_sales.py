"""Test sales and return metrics on a small sample dataset against hand-calculated values."""

from datetime import date
from decimal import Decimal

from tests.building import SHOP_LINES, make_cleaned_df, line
from tests.comparing import assert_same_rows
from tillframe.operators import customers, sales


def test_monthly_trend_zero_fills_months_without_purchases(spark):
    assert_same_rows(
        sales.compute_monthly_trend(make_cleaned_df(spark, SHOP_LINES)),
        [
            (date(2011, 10, 31), 13, 2),
            (date(2011, 11, 30), 0, 0),
            (date(2011, 12, 31), Decimal("15.5"), 3),
        ],
    )


def test_returns_summary_computes_totals_and_rates(spark):
    expected = (6, 3, Decimal("28.5"), Decimal("19.5"), 100 / 3, 100 * 19.5 / 28.5)
    assert_same_rows(
        sales.returns_summary(make_cleaned_df(spark, SHOP_LINES)), [expected]
    )


def test_return_rate_is_null_without_purchases_or_outside_date_range(spark):
    assert_same_rows(
        sales.compute_monthly_return_rate(make_cleaned_df(spark, SHOP_LINES)),
        [
            (date(2011, 10, 31), 13, None, None),
            (date(2011, 11, 30), 0, 12, None),
            (date(2011, 12, 31), Decimal("15.5"), Decimal("7.5"), 100 * 7.5 / 15.5),
        ],
    )


def test_return_rate_omits_months_between_purchase_and_return_ranges(spark):
    lines_df = make_cleaned_df(
        spark,
        [
            line("1", when="2011-01-31 10:00"),
            line("C2", when="2011-04-01 10:00", quantity=-2),
        ],
    )
    expected = [
        (date(2011, 1, 31), Decimal("2.5"), None, None),
        (date(2011, 4, 30), None, 5, None),
    ]
    assert_same_rows(sales.compute_monthly_return_rate(lines_df), expected)


def test_top_products_breaks_ties_by_name(spark):
    top_df = sales.get_top_products(
        make_cleaned_df(
            spark, [line(description=name) for name in ("É", "B", "", "Z")]
        ),
        n=3,
    )
    ranked_df = top_df.where("ranked_by = 'revenue'").select("rank", "description")
    assert_same_rows(ranked_df, [(1, ""), (2, "B"), (3, "Z")])


def test_top_quintile_of_ten_customers_includes_three(spark):
    lines_df = make_cleaned_df(
        spark, [line(price="1", quantity=i, customer_id=i) for i in range(1, 11)]
    )
    assert_same_rows(
        customers.top_customer_share(customers.customer_totals(lines_df)),
        [(10, 3, 27, 100 * 27 / 55)],
    )
