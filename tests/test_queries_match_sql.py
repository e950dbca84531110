"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillframe.queries import get_query_catalogue, get_query_sql

QUERIES_WITH_SQL = {
    name: (query, get_query_sql(query))
    for name, query in get_query_catalogue().items()
    if get_query_sql(query)
}

# Queries that return rows even on empty input, or that run a fitting step first.
EMPTY_INPUT_QUERIES = (
    "basket_stats",
    "cleaning_funnel",
    "cluster_quality",
    "cluster_silhouette",
    "customer_revenue_histogram",
    "dataset_overview",
    "describe_numeric",
    "feature_moments",
    "job_explore",
    "overview_kpis",
    "returns_summary",
    "revenue_by_weekday",
    "revenue_reconciliation",
    "rfm_monthly_backfill",
    "rule_holdout_check",
    "rule_kpis",
    "segment_rescore",
    "stream_monthly_trend",
    "top_customer_share",
)

CASES = [(name, "awkward") for name in QUERIES_WITH_SQL] + [
    (name, "empty") for name in EMPTY_INPUT_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_folder, empty_folder):
    """Yield a future for each selected case. Cases run concurrently because each uses only one core."""
    folders = {"awkward": awkward_folder, "empty": empty_folder}

    def compare_with_sql(name: str, dataset: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark.newSession(), folders[dataset]), folders[dataset], sql
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
