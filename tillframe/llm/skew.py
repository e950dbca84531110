"""Salted join of a DataFrame to its per-key counts, for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.runtime import task_count

# A key is hot if it exceeds this fraction of the total count, so there are at most 10,000 hot keys.
_HOT_KEY_FRACTION = 1e-4
_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame,
    counts_df: DataFrame,
    join_key: str,
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialised table with one row per ``join_key`` and that key's frequency in ``count_col``.

    Hot keys are salted with a hash of ``salt_by`` to spread their rows across tasks, and the matching row of
    ``counts_df`` is replicated for each salt. Only the hot keys, whose number is bounded, are broadcast.
    """
    total_count, max_count = (
        value or 0
        for value in counts_df.agg(F.sum(count_col), F.max(count_col)).first()
    )
    hot_threshold = max(total_count * _HOT_KEY_FRACTION, _ROWS_PER_SALT)
    if max_count <= hot_threshold:
        return df.join(counts_df, join_key, how)
    n_hot_salts = F.least(
        F.ceil(F.col(count_col) / _ROWS_PER_SALT), F.lit(task_count(df.sparkSession))
    )
    hot_keys = F.broadcast(
        counts_df.where(F.col(count_col) > hot_threshold).select(
            join_key, n_hot_salts.alias("_salts")
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = counts_df.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
