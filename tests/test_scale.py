"""Test query plan properties that matter only for large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import SHOP_LINES, make_feed_row, make_source_df, line
from tillframe import runtime
from tillframe.operators import itemsets, joins, ranking
from tillframe.plans import silver
from tillframe.queries import get_query_catalogue
from tillframe.sources.warehouse import Warehouse
from tillframe.streaming import running


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record an (input, checkpointed) DataFrame pair for each checkpoint call during the test."""
    calls, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        calls.append((df, original_checkpoint(df)))
        return calls[-1][1]

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return calls


def test_ranking_spreads_skewed_group_of_ties_across_partitions(
    spark, as_on_a_cluster, checkpointed
):
    df = spark.range(40_000).selectExpr(
        "id", "if(id < 36000, 'home', 'abroad') AS market", "1 AS value"
    )
    ranking.with_rank(df, ["value", "id"], ["market"])
    assert _max_partition_fraction(checkpointed[0][1]) < 0.25


def test_ranks_are_correct_after_shuffle_file_loss(spark, as_on_a_cluster, monkeypatch):
    spark_env = spark.sparkContext._jsc.sc().env()

    def checkpoint_and_lose_executor(df):
        checkpointed_df = runtime.checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    monkeypatch.setattr(ranking, "checkpoint", checkpoint_and_lose_executor)
    ranked_df = ranking.with_rank(
        spark.range(50_000).repartition(8), ["id"], running=["id"]
    )
    assert (
        ranked_df.where("rank = id + 1 AND cum_id = id * (id + 1) / 2").count()
        == 50_000
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, as_on_a_cluster, configure, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(64_000, numPartitions=32).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 1000, 3)) AS key"
    )
    joined_df = joins.lookup_join(
        df, spark.range(999).selectExpr("id AS key", "-id AS found"), "key"
    )
    assert joined_df.where("found = -key").count() == 64_000 - 2 * 64
    assert _max_partition_fraction(joined_df) < 0.15


def test_itemset_join_spreads_hot_product_across_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    baskets_df = spark.range(32_000, numPartitions=16).selectExpr(
        "array(0L, id + 1) AS content"
    )
    joined_df = itemsets.join_contained_itemsets(
        baskets_df, runtime.Sized.of(spark.range(3).selectExpr("array(id) AS items"))
    )
    assert joined_df.count() == 32_002
    assert _max_partition_fraction(joined_df) < 0.4


def test_merge_prefilters_stored_lines_to_likely_matches(
    spark, warehouse, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    history_df = make_source_df(spark, [line(description=None)]).withColumn(
        "quantity", F.expr("explode(sequence(1, 50000))")
    )
    silver.store_clean_lines(warehouse, history_df)
    candidate_dfs = []

    def record_likely_matches(*args):
        candidate_dfs.append(joins.likely_matches(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(silver, "likely_matches", record_likely_matches)
    shifted_quantity = F.col("quantity") - 100
    batch_df = history_df.where("quantity <= 1000").withColumns(
        {"quantity": shifted_quantity, "batch_id": F.lit(1)}
    )
    assert silver.merge_delivery(warehouse, batch_df) == 100
    assert 900 <= candidate_dfs[0].count() < 1500


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, small_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = _get_executed_plan(get_query_catalogue()["rfm_values"](spark, small_folder))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)
    assert all(
        part in pushed_filters
        for part in ("IsNotNull(customer_id)", "GreaterThan(price", "EqualTo(country")
    )
    first_shuffle, map_side_plan = plan[plan.rindex("Exchange") :].split("\n", 1)
    assert "country" not in first_shuffle and "HashAggregate" in map_side_plan


def test_baskets_prune_columns_and_normalise_descriptions_once(
    spark, small_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = _get_executed_plan(
        get_query_catalogue()["invoice_baskets"](spark, small_folder)
    )
    assert not re.search(r"ReadSchema: .*(quantity|invoice_ts)", plan)
    assert plan.count("Exchange") == plan.count("trim(description") == 1


def test_stream_aggregates_duplicates_before_shuffle(spark, warehouse, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "landing"))
    deduplicated_df = running.deduplicate_stream(
        running.read_landing(spark, str(tmp_path / "landing"), "id bigint")
    )
    writer = running.for_each_batch(
        warehouse, "copies", deduplicated_df, lambda batch_df, _: batch_df.count()
    )
    (query,) = running.start(spark, [writer], availableNow=True)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "HashAggregate" in plan[plan.rindex("Exchange") :]


@pytest.mark.parametrize(("lines_for_own_files", "shuffles"), [(0, 1), (1000, 2)])
def test_only_small_loads_are_repartitioned_by_time(
    spark, warehouse, monkeypatch, lines_for_own_files, shuffles
):
    monkeypatch.setattr(silver, "_LINES_FOR_OWN_FILES", lines_for_own_files)
    assert silver.store_clean_lines(warehouse, make_source_df(spark, SHOP_LINES)) == 9
    monkeypatch.setattr(
        Warehouse, "replace", lambda _warehouse, _table, rows: _get_executed_plan(rows)
    )
    assert (
        silver.store_clean_lines(warehouse, make_source_df(spark, SHOP_LINES)).count(
            "Exchange"
        )
        == shuffles
    )


def test_load_counts_raw_lines_once(spark, warehouse, monkeypatch):
    raw_df = make_source_df(spark, SHOP_LINES)
    counts = []

    def record_count():
        counts.append(len(SHOP_LINES))
        return counts[-1]

    monkeypatch.setattr(raw_df, "count", record_count)
    assert silver.store_clean_lines(warehouse, raw_df) == 9
    assert len(counts) == 1


def test_merge_prunes_partitions_to_affected_months(
    spark, warehouse, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    silver.store_clean_lines(warehouse, make_source_df(spark, SHOP_LINES))
    monkeypatch.setattr(
        Warehouse, "append", lambda _warehouse, _table, rows: _get_executed_plan(rows)
    )
    plan = silver.merge_delivery(
        warehouse, make_source_df(spark, [make_feed_row(1, line())], "line_feed")
    )
    assert "201112" in re.search(r"PartitionFilters: \[(.*?)\]", plan).group(1)


@pytest.mark.parametrize(
    "name",
    [
        "pareto_curve",
        "rfm_histograms",
        "cluster_quality",
        "segment_crosstab",
        "cross_sell_suggestions",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(
    spark, small_folder, checkpointed, name
):
    result_df = get_query_catalogue()[name](spark, small_folder)
    for df in [result_df, *[input_df for input_df, _ in checkpointed]]:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas",
            _get_executed_plan(df),
        )
