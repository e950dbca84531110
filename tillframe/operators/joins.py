"""Joins against tables of any size, optimised for skewed keys and low match rates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.runtime import Sized, task_count

# Keys with at least this fraction of the rows are salted. There are at most 1,000 such keys.
_HOT_KEY_FRACTION = 0.001

# Maximum Bloom filter size in 64-bit words. Four keys per word give a false positive rate of about 0.5%.
_MAX_FILTER_WORDS = 2**22
_KEYS_PER_WORD = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame | Sized, join_key: str, *extra_keys: str
) -> DataFrame:
    """Inner join ``df`` with a ``lookup`` table that has one or a few rows per key.

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise, a scan of the first join key finds
    the hot keys. Their rows are salted across all tasks, and the matching lookup rows are replicated per salt.
    """
    sized_lookup = lookup if isinstance(lookup, Sized) else Sized.of(lookup)
    if sized_lookup.is_small:
        return df.join(sized_lookup.for_join, [join_key, *extra_keys])
    is_hot_key = F.col(join_key).isin(
        df.dropna(subset=join_key).freqItems([join_key], _HOT_KEY_FRACTION).first()[0]
    )
    n_salts = F.when(is_hot_key, task_count(df.sparkSession)).otherwise(1)
    # Salt by partition ID rather than a random number so that a retried task assigns the same salt.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = sized_lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, *extra_keys, "_salt"]).drop("_salt")


def likely_matches(df: DataFrame, lookup: Sized, join_keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` with a null-safe Bloom filter of the keys in ``lookup``, without shuffling ``df``.

    All matches and a few false positives are kept. The filter size is bounded, so the false positive rate rises
    gradually beyond about 16 million lookup keys. The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(
        key_hash, F.lit(min(lookup.count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS))
    )
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = lookup.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def semi_join(df: DataFrame, lookup: Sized, join_keys: Sequence[str]) -> DataFrame:
    """Left semi join ``df`` with ``lookup``, using a broadcast or Bloom filter to shuffle few unmatched rows."""
    candidates_df = df if lookup.is_small else likely_matches(df, lookup, join_keys)
    return candidates_df.join(lookup.for_join, list(join_keys), "left_semi")
