"""Deterministic, size-limited sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1000


def class_sizes(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count per label, sorted by label. Raises if there are more than ``MAX_CLASSES`` labels."""
    counts = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    return dict(sorted(map(tuple, counts)))


def balanced_sample(
    df: DataFrame, label_col: str, sizes: dict[str, int], rand: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, about equally per class. Classes below the quota are kept in full.

    ``rand`` is a uniform random value per row. Rows are downsampled before any shuffle.
    """
    size_by_label = F.create_map(
        *(F.lit(part) for pair in sizes.items() for part in pair)
    )
    approx_rank = rand * size_by_label[F.col(label_col)]
    return (
        df.where(approx_rank < max_rows / len(sizes))
        .distinct()
        .orderBy(approx_rank, label_col)
        .limit(max_rows)
    )
