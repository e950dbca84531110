"""Tests for views served from warehouse tables and for the CLI."""

from decimal import Decimal

import pytest

from tests.building import SHOP_LINES, make_feed_row, make_source_df, line
from tests.comparing import assert_same_rows
from tillframe import cli
from tillframe.operators import profiling, segmentation
from tillframe.plans import customers, rebuild, silver
from tillframe.plans.views import VIEWS, Views
from tillframe.runtime import create_literal_df
from tillframe.sources import tables
from tillframe.streaming import lines


@pytest.fixture
def settings_file(tmp_path) -> str:
    """Write a settings file matching the ``warehouse`` fixture and return its path."""
    path = tmp_path / "settings.toml"
    path.write_text(f'[folders]\nroot = "{tmp_path}"\n')
    return str(path)


def test_views_are_served_with_and_without_rules_table(spark, warehouse):
    warehouse.replace(tables.TRANSACTIONS_CONCAT, make_source_df(spark, SHOP_LINES))
    silver.store_clean_lines(warehouse, make_source_df(spark, SHOP_LINES))
    rebuild.run(warehouse, "rfm")
    rfm_df = warehouse.read(tables.RFM_TABLE)
    customers.store_segments(warehouse, segmentation.fit_model(rfm_df), rfm_df)
    warehouse.replace(
        tables.SEGMENT_SUMMARY,
        profiling.segment_summary(warehouse.read(tables.CUSTOMER_SEGMENTS)),
    )

    results = {name: view(Views(warehouse)).collect() for name, view in VIEWS.items()}
    assert [name for name, rows in results.items() if not rows] == [
        "tier_moves",
        "basket_rules",
    ]
    assert_same_rows(results["overview"], [(4, 14, 3.5, 4, 0)])
    assert_same_rows(
        results["drilldown_customers"],
        [(1, 0, 2, Decimal("16.5"), "455", "Champions", 1)],
    )
    assert [row.itemset for row in results["top_itemsets"]] == [
        "RED MUG",
        "BLUE  PLATE",
        "BLUE  PLATE, RED MUG",
    ]
    assert [row.customer_id for row in results["pareto_curve"]] == [1, 2, 4, 6]
    for name in ("tiers", "tier_scores", "tier_z_profile"):
        assert [row.cluster_label for row in results[name]] == [
            "Champions",
            "Loyal",
            "Potential",
            "At Risk",
        ]

    rules = [(1, ["A"], "A", "B", 0.1, 0.4, 3.0), (2, ["C"], "C", "B", 0.1, 0.9, 1.5)]
    warehouse.replace(
        tables.BASKET_RULES, create_literal_df(spark, rules, tables.BASKET_RULES.schema)
    )
    assert_same_rows(Views(warehouse, min_lift=2.0).basket_kpis(), [(1, 3.0, 0.4)])


def test_cli_commands_update_tables(spark, warehouse, settings_file, tmp_path):
    silver.store_clean_lines(warehouse, make_source_df(spark, SHOP_LINES))
    feed_dir = str(tmp_path / "feed")
    make_source_df(
        spark,
        [make_feed_row(1, SHOP_LINES[0]), make_feed_row(1, line("77"))],
        "line_feed",
    ).write.parquet(feed_dir)
    cli.main(["merge", "--settings", settings_file, "--feed", feed_dir])
    assert silver.read_clean_lines(warehouse).count() == 10
    cli.main(["refresh", "--settings", settings_file, "--feed", feed_dir])
    assert (
        warehouse.revised(tables.CUSTOMER_RFM)
        .read()
        .where("customer_id = 1")
        .first()
        .frequency
        == 3
    )
    cli.main(["backfill", "2011-11-01", "2011-12-01", "--settings", settings_file])
    assert warehouse.read(tables.RFM_HISTORY).count() == 4
    cli.main(
        ["stream", "clean_lines", "--settings", settings_file, "--landing", feed_dir]
    )
    assert warehouse.revised(lines.FEED_LINES).read().count() == 2


def test_cli_prints_or_writes_query_result(spark, small_folder, tmp_path, capsys):
    cli.main(["query", "null_profile", "--source", small_folder])
    assert "customer_id" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "null_profile",
            "--source",
            small_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 8


def test_cli_exits_with_name_of_missing_table(spark, settings_file):
    with pytest.raises(SystemExit, match="customer_segments"):
        cli.main(["show", "overview", "--settings", settings_file])
