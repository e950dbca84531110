"""Test duplicate detection on inputs too large for a single task."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import SHOP_LINES, make_source_df, line, write_sources
from tests.comparing import assert_matches_sql, assert_same_rows
from tillframe.operators import copies, glossary
from tillframe.plans import silver
from tillframe.queries import cleaning
from tillframe.sources.warehouse import Warehouse


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _has_map_side_aggregation(df) -> bool:
    """Return whether the plan aggregates invoice lines with no shuffle between the scan and the aggregate."""
    return bool(
        re.search(
            r"Aggregate\(keys=[^\n]*description((?!Exchange).)*Scan",
            _get_executed_plan(df),
            re.DOTALL,
        )
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 250)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write enough invoice lines for twenty tasks, covering duplicates, nulls and every rejection reason."""
    bulk_lines = [line(quantity=i % 4_500) for i in range(4_900)]
    edge_cases = [
        line(None, None, None, quantity=None),
        line(customer_id=None),
        line(description=" red mug"),
    ]
    return write_sources(
        tmp_path_factory.mktemp("many"),
        invoice_lines=[*SHOP_LINES, *bulk_lines, *edge_cases * 3],
    )


@pytest.fixture
def sales(spark):
    """Return 2,000 distinct lines, two per invoice, for forty products with typical-length names."""
    base_df = make_source_df(spark, [line()]).withColumn(
        "quantity", F.expr("explode(sequence(0, 1999))")
    )
    return base_df.withColumns(
        {
            "invoice": F.expr("string(quantity DIV 2)"),
            "description": F.expr(
                "concat('HAND PAINTED MUG, PATTERN ', quantity % 40)"
            ),
        }
    )


def _count_line_copies(lines_df):
    return copies.count_copies(
        lines_df, at_most=2_500, texts=["stock_code", "description"], group="invoice"
    )


def _shuffled_bytes(df) -> int:
    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("dataSize")
        children = node.children()
        node_bytes = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_product_names_are_not_shuffled(sales, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    long_names_df = sales.withColumn("description", F.repeat("description", 4))
    raw_bytes = _shuffled_bytes(copies.count_copies(sales, at_most=2_500))
    assert (
        _shuffled_bytes(_count_line_copies(long_names_df))
        == _shuffled_bytes(_count_line_copies(sales))
        < raw_bytes
    )


def test_large_load_keeps_each_invoice_in_one_file(warehouse, sales, monkeypatch):
    monkeypatch.setattr(silver, "_LINES_FOR_OWN_FILES", 0)
    assert silver.store_clean_lines(warehouse, sales) == 2_000
    invoice_files_df = (
        silver.read_clean_lines(warehouse)
        .select("invoice", F.input_file_name())
        .distinct()
    )
    assert invoice_files_df.count() == 1_000


@pytest.mark.parametrize("most_listed", [1, 1_000])
def test_skewed_invoices_are_spread_across_partitions(sales, monkeypatch, most_listed):
    monkeypatch.setattr(copies, "_MOST_LISTED", most_listed)
    skewed_invoice = F.expr(
        "CASE WHEN quantity < 800 THEN NULL WHEN quantity < 1500 THEN '1' ELSE invoice END"
    )
    counts_df = _count_line_copies(sales.withColumn("invoice", skewed_invoice))
    partition_sizes = [
        row["count"]
        for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000
    assert max(partition_sizes) < 1.3 * copies.ROWS_PER_TASK


@pytest.mark.parametrize("most_entries", [30, 1_000])
def test_encoding_preserves_edge_case_and_out_of_dictionary_strings(
    spark, sales, monkeypatch, most_entries
):
    monkeypatch.setattr(glossary, "_MOST_ENTRIES", most_entries)
    names = [None, "", " ", "É星", "mug", "MUG", "LONG " * 500]
    edge_cases = [
        line(None, name, None, stock_code=code)
        for name in names
        for code in (None, "", "7")
    ]
    df = sales.union(sales.where("quantity < 100")).union(
        make_source_df(spark, edge_cases * 3 + [line()] * 100 + SHOP_LINES)
    )
    counts_df = _count_line_copies(df)
    assert "_entry" in _get_executed_plan(counts_df)
    assert_same_rows(counts_df, df.groupBy(*df.columns).count())


def test_encoding_dictionary_limits_entry_count_and_length(sales, monkeypatch):
    monkeypatch.setattr(glossary, "_MOST_ENTRIES", 5)
    df = sales.union(sales.withColumn("description", F.lit("LONG " * 500)))
    entries = glossary.EncodingDictionary.of(df, ["description"]).entries.collect()
    assert len(entries) == 5
    assert all(len(entry.description) < 30 for entry in entries)


def test_skips_dictionary_encoding_when_it_would_not_shrink_rows(sales):
    unique_names_df = sales.withColumn(
        "description", F.concat("description", "quantity")
    )
    null_names_df = sales.withColumn("description", F.lit(None).cast("string"))
    for df in (
        unique_names_df,
        null_names_df,
        sales.where("quantity < 0"),
        sales.limit(0),
    ):
        counts_df = _count_line_copies(df)
        assert "Join" not in _get_executed_plan(counts_df)
        assert_same_rows(counts_df, df.groupBy(*df.columns).count())


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark):
    frequent_lines = [line(quantity=None), line(None, None)]
    df = make_source_df(
        spark, frequent_lines * 1_000 + [line(quantity=i % 400) for i in range(500)]
    )
    counts_df = copies.count_copies(df, at_most=2_500)
    assert_same_rows(
        df.where(copies._is_heavily_duplicated(df)).distinct(),
        make_source_df(spark, frequent_lines),
    )
    assert _has_map_side_aggregation(counts_df)
    assert_same_rows(counts_df, df.groupBy(*df.columns).count())


def test_partition_count_scales_with_row_count(spark):
    counts_df = copies.count_copies(
        spark.range(10_000, numPartitions=1), at_most=10_000
    )
    partition_sizes = [
        row["count"]
        for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000
    assert max(partition_sizes) < 1.3 * copies.ROWS_PER_TASK


def test_cleaning_funnel_avoids_map_side_aggregation(spark, folder):
    funnel_df = cleaning.cleaning_funnel(spark, folder)
    assert not _has_map_side_aggregation(funnel_df)
    assert_matches_sql(funnel_df, folder, cleaning.CLEANING_FUNNEL_SQL)


def test_revenue_reconciliation_avoids_map_side_aggregation(spark, folder):
    reconciliation_df = cleaning.revenue_reconciliation(spark, folder)
    assert not _has_map_side_aggregation(reconciliation_df)
    assert_matches_sql(reconciliation_df, folder, cleaning.REVENUE_RECONCILIATION_SQL)


def test_cleaning_avoids_map_side_aggregation(spark, folder):
    clean_df = cleaning.clean_with_guests(spark, folder)
    assert not _has_map_side_aggregation(clean_df)
    assert _get_executed_plan(clean_df).count("Exchange") == 1
    assert_matches_sql(clean_df, folder, cleaning.CLEAN_WITH_GUESTS_SQL)


def test_quarantine_avoids_map_side_aggregation(spark, folder, monkeypatch):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_replace = Warehouse.replace

    def inspect_and_replace(warehouse, table, rows):
        assert not _has_map_side_aggregation(rows)
        assert (
            int(spark.conf.get(max_writers_key))
            > rows.select("reason").distinct().count()
            == 5
        )
        return original_replace(warehouse, table, rows)

    monkeypatch.setattr(Warehouse, "replace", inspect_and_replace)
    assert_matches_sql(
        cleaning.rejected_lines(spark, folder), folder, cleaning.REJECTED_LINES_SQL
    )
    assert spark.conf.get(max_writers_key, None) is None
