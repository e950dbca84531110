"""Tests for cross-document line deduplication and the salted join it uses."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.helpers import sort_nulls_last, make_docs_df, fetch_sql_rows, table
from tillframe import runtime
from tillframe.llm import queries
from tillframe.llm.line_dedup import drop_common_lines
from tillframe.llm.skew import salted_join


@pytest.mark.parametrize("broadcast_limit", [0, runtime.BROADCAST_LIMIT_BYTES])
def test_threshold_counts_documents_not_line_occurrences(
    spark, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    texts = ["Menu\nown\nown\nown\n\nÉ\nmenu", " \tMENU\r\n\né\n", "menu", "\né"]
    assert [
        row[1:]
        for row in sort_nulls_last(
            drop_common_lines(make_docs_df(spark, texts), min_documents=3)
        )
    ] == [
        ("own\nown\nown\n\nÉ", 7, 2),
        ("\né\n", 4, 1),
        ("", 1, 1),
        ("\né", 2, 0),
    ]


def test_handles_edge_case_rows(spark):
    unique_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, None),
        (2, ""),
        *[(3, "again")] * 3,
        (4, "\nad\n".join(unique_lines)),
        (None, "ad"),
        (None, "ad\nad"),
    ]
    docs = table(
        spark,
        [(*row, "mine", -1) for row in rows],
        "doc_id long, text string, lines string, n_lines int",
    )
    actual = sort_nulls_last(drop_common_lines(docs, min_documents=3))
    assert [row.text for row in actual] == [
        "",
        "",
        *["again"] * 3,
        "\n".join(unique_lines),
        "",
        "",
    ]
    assert [(row.lines, row.n_lines, row.n_dropped) for row in actual[:5]] == [
        ("mine", 1, 0)
    ] * 5
    assert drop_common_lines(docs.limit(0)).collect() == []


def test_salted_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    key_counts_df = runtime.checkpoint(
        skewed_df.where("key != 1").groupBy("key").count()
    )
    joined_df = salted_join(
        skewed_df, key_counts_df, "key", "count", F.col("id"), "left"
    )
    assert dict(joined_df.groupBy(F.col("count").alias("n")).count().collect()) == {
        15_000: 15_000,
        1: 14_999,
        None: 1,
    }
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )


def test_query_matches_reference_sql(spark, small_folder):
    expected = fetch_sql_rows(small_folder, "documents", queries.DEDUPLICATED_LINES_SQL)
    assert_same_rows(queries.deduplicated_lines(spark, small_folder), expected)
