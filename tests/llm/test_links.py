"""Tests for how the near-duplicate joins partition an oversized region into blocks."""

from collections import Counter

import pytest

from tillframe.llm.links import assign_blocks
from tillframe.runtime import Sized


def collect_block_assignments(spark, n_core, n_non_core):
    members_df = spark.range(n_core + n_non_core).selectExpr(
        "array(7L) AS region",
        "id AS node",
        "1 AS weight",
        f"{n_core + n_non_core}L AS overweight",
    )
    cores = Sized.of(
        spark.range(n_core).selectExpr("id AS node", "1L AS copies", "0L AS core")
    )
    return assign_blocks(members_df, cores, 100).collect()


@pytest.mark.parametrize("n_core", [1000, 20_000])
def test_core_members_are_shuffled_once_regardless_of_core_size(spark, n_core):
    rows = collect_block_assignments(spark, n_core, 50)
    core_rows = [row for row in rows if row.node < n_core]
    non_core_rows = [row for row in rows if row.node >= n_core]
    assert [row.n_partners for row in core_rows] == [1] * n_core
    assert [(row.block, row.n_partners) for row in non_core_rows] == [
        (0, n_core // 100 + 1)
    ] * 50
    block_sizes = Counter(row.block for row in core_rows)
    assert (
        set(block_sizes) == set(range(1, n_core // 100 + 1))
        and max(block_sizes.values()) < 150
    )


def test_region_with_only_core_members_is_not_shuffled(spark):
    assert collect_block_assignments(spark, 1000, 0) == []


def test_region_without_core_compares_all_block_pairs(spark):
    rows = collect_block_assignments(spark, 0, 1000)
    assert {row.block for row in rows} == set(range(10)) and [
        row.n_partners for row in rows
    ] == [10] * 1000
