"""Test full, single-stage and resumed warehouse rebuilds from workbooks."""

from pathlib import Path

import pytest

from tests.building import (
    SHOP_LINES,
    make_cleaned_df,
    write_sources,
    make_yearly_workbook,
)
from tests.comparing import assert_same_rows, collect_queries_concurrently, run_sql
from tillframe import cli
from tillframe.plans import rebuild, recovery, silver
from tillframe.queries import warehouse as queries
from tillframe.queries.baskets import JOB_BASKET_SQL
from tillframe.queries.cleaning import CLEAN_TRANSACTIONS_SQL
from tillframe.queries.loading import workbook_ingest
from tillframe.queries.rfm import JOB_RFM_SQL
from tillframe.sources import reports, tables
from tillframe.sources.warehouse import MissingTableError, UnfinishedTableError


@pytest.fixture
def stocked(warehouse):
    """Return a warehouse whose source folder holds overlapping sample workbooks and one corrupt file."""
    folder = Path(warehouse.settings.folders.workbooks, "agent")
    folder.mkdir(parents=True)
    (folder / "a.xlsx").write_bytes(
        make_yearly_workbook(SHOP_LINES[:6], SHOP_LINES[4:10])
    )
    (folder / "b.xlsx").write_bytes(
        make_yearly_workbook(SHOP_LINES[10:], SHOP_LINES[:1], inline=True)
    )
    (folder / "broken.xlsx").write_bytes(b"not a workbook")
    return warehouse


@pytest.fixture(scope="module")
def uploaded_lines(spark, small_folder, tmp_path_factory) -> str:
    """Return a source folder whose invoice_lines table holds the rows of the workbooks in `small_folder`."""
    rows = [row.asDict() for row in workbook_ingest(spark, small_folder).collect()]
    return write_sources(tmp_path_factory.mktemp("uploaded"), invoice_lines=rows)


@pytest.fixture(scope="module")
def results(spark, small_folder) -> dict:
    return collect_queries_concurrently(
        spark, small_folder, "job_ingest", "job_all", "job_resume"
    )


def test_ingest_reports_step_counts_and_overwrites_tables(spark, stocked, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f'[folders]\nroot = "{tmp_path}"\n')
    cli.main(["run", "ingest", "--settings", str(settings_path)])
    assert list(rebuild.run(stocked, "ingest")["ingest"].items()) == [
        ("failed_workbooks", 1),
        ("raw_lines", 18),
        ("after_customer", 17),
        ("after_price", 16),
        ("after_code", 14),
        ("after_country", 13),
        ("clean_lines", 9),
    ]
    assert_same_rows(
        silver.read_clean_lines(stocked), make_cleaned_df(spark, SHOP_LINES)
    )
    (failed_workbook,) = stocked.read(tables.FAILED_WORKBOOKS).collect()
    assert (Path(failed_workbook.file_name).name, failed_workbook.status) == (
        "broken.xlsx",
        "unreadable",
    )
    assert rebuild.run(stocked, "sort_lines") == {
        "sort_lines": {"sorted_lines": 9, "rejected_lines": 9}
    }


@pytest.mark.parametrize(
    ("stage", "start_at"), [("everything", None), ("all", "explore"), ("rfm", "rfm")]
)
def test_rejects_invalid_stage_arguments(warehouse, stage, start_at):
    with pytest.raises(ValueError):
        rebuild.run(warehouse, stage, start_at)


@pytest.mark.parametrize(
    ("stage", "needed"),
    [
        ("rfm", "transactions_clean"),
        ("segment", "rfm_table"),
        ("profile", "customer_segments"),
    ],
)
def test_stage_error_names_missing_input_table(warehouse, stage, needed):
    with pytest.raises(MissingTableError, match=needed):
        rebuild.run(warehouse, stage)


def test_resumed_rebuild_does_not_rewrite_upstream_layers(stocked):
    def get_upstream_mtimes() -> dict:
        layers = stocked.settings.folders.bronze, stocked.settings.folders.silver
        return {
            path: path.stat().st_mtime_ns
            for layer in layers
            for path in Path(layer).rglob("*")
        }

    recovery.rebuild_until(stocked, tables.RFM_TABLE)
    mtimes_before = get_upstream_mtimes()
    with pytest.raises(UnfinishedTableError, match="rfm_table"):
        rebuild.run(stocked, start_at="segment")
    assert rebuild.run(stocked, start_at="rfm") == {
        "rfm": {"customers": 4},
        "segment": {"k": 4, "customers": 4},
        "basket": {"rules": 0},
        "profile": {"tiers": 4},
    }
    assert get_upstream_mtimes() == mtimes_before
    assert stocked.read(tables.BASKET_RULES).collect() == []
    assert_same_rows(
        stocked.read_report(reports.SEGMENT_SUMMARY),
        stocked.read(tables.SEGMENT_SUMMARY),
    )
    assert tuple(stocked.read_report(reports.SEGMENT_CROSSTAB).first()) == (
        "Champions",
        1,
        1,
        0,
        0,
        0,
        0,
    )
    assert tuple(stocked.read_report(reports.TOP_PRODUCTS_PER_SEGMENT).first()) == (
        "Champions",
        1,
        1,
        "RED MUG",
        15,
    )


def test_ingest_cleans_workbook_lines(results, uploaded_lines):
    assert_same_rows(
        results["job_ingest"], run_sql(uploaded_lines, CLEAN_TRANSACTIONS_SQL)[1]
    )


def test_full_and_resumed_rebuilds_match_reference_sql(results, uploaded_lines):
    rows = results["job_all"]
    _, expected_scores = run_sql(
        uploaded_lines,
        f"SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({JOB_RFM_SQL})",
    )
    assert_same_rows([row[:6] for row in rows], expected_scores)

    _, control_totals = run_sql(
        uploaded_lines,
        f"""SELECT 'basket_rules', count(*), coalesce(sum(confidence), 0) FROM ({JOB_BASKET_SQL})
            UNION ALL SELECT 'transactions_concat', count(*), sum(quantity) FROM invoice_lines
            UNION ALL SELECT 'transactions_clean', count(*), sum(revenue) FROM ({CLEAN_TRANSACTIONS_SQL})
            UNION ALL SELECT 'rfm_table', count(*), sum(recency) FROM ({JOB_RFM_SQL})
            UNION ALL SELECT 'customer_segments', count(*), sum(monetary) FROM ({JOB_RFM_SQL})
            UNION ALL SELECT 'segment_summary', 4, count(*) FROM ({JOB_RFM_SQL})
            ORDER BY 1""",
    )
    labels = [row.cluster_label for row in rows]
    assert [row.tier_customers for row in rows] == [
        labels.count(label) for label in labels
    ]
    assert {row.rule_count for row in rows} == {control_totals[0][1]}
    assert_same_rows(results["job_resume"], control_totals)


def test_rebuild_without_workbooks_writes_empty_tables(spark, empty_folder):
    assert {
        tuple(row[1:]) for row in queries.job_resume(spark, empty_folder).collect()
    } == {(0, 0.0)}
