"""Synthetic text generators and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Callable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillframe.runtime import create_literal_df


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return create_literal_df(spark, rows, schema).repartition(3)


def make_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, list(enumerate(texts)))


def sort_nulls_last(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows and sort them by ``key``, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ren tu sha be dor in at",
) -> str:
    """Generate text of random words with one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    nodes: Sequence, has_edge: Callable[..., bool]
) -> tuple[list[int], list[int]]:
    """Return each node's root (the smallest index in its connected component) and its degree."""
    adjacency = [
        [j for j, dst in enumerate(nodes) if i != j and has_edge(src, dst)]
        for i, src in enumerate(nodes)
    ]
    roots = list(range(len(nodes)))
    while (
        new_roots := [
            min([root, *(roots[j] for j in adjacency[i])])
            for i, root in enumerate(roots)
        ]
    ) != roots:
        roots = new_roots
    return roots, [len(neighbours) for neighbours in adjacency]


def fetch_sql_rows(folder: str, table_name: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against one table in a source folder and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).fetchall()
