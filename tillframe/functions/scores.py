"""Quintile scores, rule-based segments and value tier names.

Segments and tiers share some names but are different classifications: a segment is derived from a
customer's own scores, and a tier from the rank of their cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names from the most to the least valuable cluster. Additional clusters are named 'Segment 7' onward.
TIER_NAMES = ("Champions", "Loyal", "Potential", "At Risk", "Hibernating", "Lost")

# The rule-based segments, from the most to the least engaged.
SEGMENT_NAMES = ("Champions", "Loyal", "At Risk", "Hibernating", "Lost")


def quintile(rank_col: str, count_col: str) -> Column:
    """Return the quintile (1 to 5) of a rank within the range 1..count.

    Unlike ``ntile``, this bins by interpolated quantiles: seven ranks give 1, 1, 2, 3, 4, 5, 5.
    """
    ceiling_sql = f"(5 * (`{rank_col}` - 1) + `{count_col}` - 2) div greatest(`{count_col}` - 1, 1)"
    return F.expr(f"CAST(greatest(1, {ceiling_sql}) AS int)")


def rule_segment() -> Column:
    """Assign a customer segment from ``r_score`` and ``f_score``. The first matching rule wins."""
    return F.expr("""CASE WHEN least(r_score, f_score) >= 4 THEN 'Champions'
                WHEN least(r_score, f_score) >= 3 THEN 'Loyal'
                WHEN f_score >= 3 THEN 'At Risk'
                WHEN greatest(r_score, f_score) = 1 THEN 'Lost'
                ELSE 'Hibernating' END""")


def tier_name(rank: Column) -> Column:
    """Return the tier name for a 1-based rank."""
    predefined_name = F.try_element_at(F.lit(list(TIER_NAMES)), rank)
    return F.coalesce(predefined_name, F.concat(F.lit("Segment "), rank.cast("string")))


def tier_rank(name: Column) -> Column:
    """Return the rank for a tier name, or null if it is not recognised. Inverse of ``tier_name``."""
    predefined_rank = F.nullif(
        F.array_position(F.lit(list(TIER_NAMES)), name), F.lit(0)
    ).cast("int")
    return F.coalesce(
        predefined_rank,
        F.regexp_extract(name, r"\ASegment ([0-9]+)\z", 1).try_cast("int"),
    )
