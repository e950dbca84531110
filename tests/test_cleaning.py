"""Tests for cleaning rules, dropped-line counts and type casting of exported cells."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import SHOP_LINES, make_cleaned_df, make_source_df, line
from tests.comparing import assert_same_rows, run_sql
from tillframe.functions.text import WHITE_SPACE
from tillframe.operators import cleaning, quality, sheets
from tillframe.queries.cleaning import approx_monthly_distincts
from tillframe.settings import CleaningRules


def test_strips_only_leading_and_trailing_whitespace(spark):
    texts = [f"{space}a{space}b{space}" for space in WHITE_SPACE] + [
        "",
        " ",
        "~x",
        "x~",
        "é",
        "straße",
        "\u200bx",
    ]
    normalised_df = cleaning.normalise(
        make_source_df(spark, [line(description=text) for text in texts])
    )
    assert [row.description for row in normalised_df.collect()] == [
        text.strip().upper() for text in texts
    ]


def test_only_trailing_asterisk_is_a_wildcard(spark):
    codes = ["POST", "POSTER7", "gift_1", "GIFT_", "GIFTX", "A*B", "AXB", None]
    rules = CleaningRules(excluded_codes=("post", "Gift_*", "A*B"))
    valid_df = cleaning.filter_valid_lines(
        make_source_df(spark, [line(stock_code=code) for code in codes]), rules
    )
    assert [row.stock_code for row in valid_df.collect()] == [
        "POSTER7",
        "GIFTX",
        "AXB",
        None,
    ]


def test_cleaning_is_idempotent(spark):
    cleaned_df = make_cleaned_df(spark, SHOP_LINES)
    assert_same_rows(cleaning.clean_lines(cleaned_df), cleaned_df)


def test_returns_are_identified_by_invoice_prefix_only(spark):
    lines_df = make_cleaned_df(
        spark,
        [line(invoice, quantity=-1) for invoice in ("c1", " C1", "", None)]
        + [line("C1")],
    )
    assert [row.invoice for row in cleaning.returns(lines_df).collect()] == ["C1"]
    assert cleaning.purchases(lines_df).count() == 4


def test_funnel_counts_each_step(spark):
    funnel = (
        quality.cleaning_funnel(make_source_df(spark, SHOP_LINES))
        .orderBy("step_no")
        .collect()
    )
    assert [row.line_count for row in funnel] == [15, 14, 13, 11, 10, 9]
    assert list(
        quality.compute_funnel_counts(make_source_df(spark, SHOP_LINES)).first()
    ) == [15, 14, 13, 11, 10]


def test_percentages_are_rounded_half_to_even(spark):
    lines_df = make_source_df(
        spark, [line(invoice=None)] + [line(country=None)] * 3 + [line()] * 796
    )
    null_pcts = dict(
        quality.null_profile(lines_df).select("column_name", "null_pct").collect()
    )
    assert (null_pcts["invoice"], null_pcts["country"]) == (0.12, 0.38)


def test_rejected_duplicates_of_one_line_span_multiple_partitions(spark):
    duplicates_df = (
        make_source_df(spark, [line()])
        .selectExpr("*", "explode(sequence(1, 450001)) AS copy")
        .drop("copy")
    )
    partition_counts_df = (
        cleaning.rejected_lines(duplicates_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 450_000
    assert len(partition_sizes) > 1


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_folder):
    _, exact = run_sql(
        awkward_folder,
        """SELECT period, count(*), count(DISTINCT invoice), count(DISTINCT customer_id), count(DISTINCT stock_code)
           FROM (SELECT *, unnest([strftime(invoice_ts, '%Y-%m'), 'all']) AS period FROM invoice_lines)
           WHERE period IS NOT NULL GROUP BY period ORDER BY period""",
    )
    estimated = sorted(approx_monthly_distincts(spark, awkward_folder).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_distinct_counts_include_empty_strings_but_not_nulls(spark):
    edge_case_df = make_source_df(spark, [line("", when=None, customer_id=None)])
    assert_same_rows(
        quality.approx_monthly_distincts(edge_case_df), [("all", 1, 1, 0, 1)]
    )
    assert_same_rows(
        quality.approx_monthly_distincts(make_source_df(spark, [])),
        [("all", 0, 0, 0, 0)],
    )


INVALID = object()

# The invalid cell values below are synthetic test data.
CELL_PARSING_CASES = {
    ("quantity", "quantity"): {
        " 6.0 ": 6,
        "-0": 0,
        "0" * 50 + "7": 7,
        "-2147483648": -(2**31),
        "nAn": None,
        "  ": None,
        **dict.fromkeys(
            (
                "2147483648",
                "2.5",
                "6.",
                "+6",
                "1e3",
                "1,200",
                "six",
                "6\n",
                "\t6",
                "\u0666",
            ),
            INVALID,
        ),
    },
    ("customer_ref", "customer_id"): {
        "9223372036854775807.000": 2**63 - 1,
        None: None,
        **dict.fromkeys(
            ("9223372036854775808", "1." + "0" * 45 + "1", "#N/A"), INVALID
        ),
    },
    ("price", "price"): {
        "6.6500000000000004": Decimal("6.65"),
        "0.0005": Decimal("0"),
        "0.0015": Decimal("0.002"),
        "-0.0025" + "0" * 50: Decimal("-0.002"),
        "0.0025" + "0" * 50 + "1": Decimal("0.003"),
        "0.0014" + "9" * 50: Decimal("0.001"),
        "999999999.9994": Decimal("999999999.999"),
        **dict.fromkeys(
            ("999999999.9995", "9" * 50, ".5", "£3.40", "Infinity"), INVALID
        ),
    },
    ("invoice_date", "invoice_ts"): {
        "2011-03-27 01:30": datetime(2011, 3, 27, 1, 30),
        "2012-02-29 23:59:59": datetime(2012, 2, 29, 23, 59, 59),
        "": None,
        **dict.fromkeys(
            ("2011-02-29 10:15", "2011-01-01 24:00", "2011-01-01", "2011-1-1 10:00"),
            INVALID,
        ),
        **dict.fromkeys(
            (
                "2011-01-01T10:00",
                "2011-01-01 10:00:60",
                "0000-01-01 10:00",
                "14/03/2011 09:30",
            ),
            INVALID,
        ),
    },
}


@pytest.mark.parametrize(("cell", "column"), CELL_PARSING_CASES)
def test_casts_cells_and_distinguishes_missing_from_invalid(spark, cell, column):
    cases = CELL_PARSING_CASES[cell, column]
    raw_df = make_source_df(
        spark, [{"row_id": i, cell: text} for i, text in enumerate(cases)], "sheet_rows"
    )
    typed_rows = (
        sheets.cast_to_line_schema(raw_df)
        .orderBy("row_id")
        .select(column, "bad_cells")
        .collect()
    )
    assert dict(zip(cases, map(tuple, typed_rows))) == {
        text: (None, 1) if value is INVALID else (value, 0)
        for text, value in cases.items()
    }


def test_batches_are_appended_by_column_name(spark):
    full_df = make_source_df(spark, [line()])
    reordered_df = full_df.select(*reversed(full_df.columns)).drop("country")
    expected_df = make_source_df(spark, [line(), line(), line(country=None)])
    assert_same_rows(
        sheets.append_batches([reordered_df, full_df, full_df]), expected_df
    )
