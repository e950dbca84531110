"""Normalisation and pattern matching for product text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)


def normalise_text(col_name: str) -> Column:
    """Trim surrounding whitespace and convert to uppercase, preserving inner spaces and nulls.

    Trimming by a character list is the most expensive cleaning step, so it is skipped for text that starts
    and ends with a visible ASCII character.
    """
    text = F.col(col_name)
    is_trimmed = F.expr(
        f"`{col_name}` >= '!' AND `{col_name}` < '~' "
        f"AND substring(CAST(`{col_name}` AS binary), -1) BETWEEN X'21' AND X'7E'"
    )
    normalised = F.upper(
        F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))
    )
    # Explicit null handling lets Spark evaluate downstream null checks without normalising the text.
    return F.when(text.isNull(), None).otherwise(F.coalesce(normalised, F.lit("")))


def matches_code(col_name: str, patterns: Iterable[str]) -> Column:
    """Check whether the normalised column matches any pattern, exactly or by prefix (trailing ``*``). Never null."""
    upper_patterns = [pattern.upper() for pattern in patterns]
    exact_codes = [pattern for pattern in upper_patterns if not pattern.endswith("*")]
    prefixes = [
        pattern.removesuffix("*") for pattern in upper_patterns if pattern.endswith("*")
    ]
    code = normalise_text(col_name)
    matches = reduce(or_, map(code.startswith, prefixes), code.isin(exact_codes))
    # Most codes start with a digit. Skip normalisation for codes that sort before every pattern and so can't match.
    sorts_before_patterns = (F.col(col_name) >= "!") & (
        F.col(col_name) < min(["a", *exact_codes, *prefixes])[:1]
    )
    return F.coalesce(~sorts_before_patterns & matches, F.lit(False))
