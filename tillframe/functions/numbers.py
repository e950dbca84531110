"""Sums, ratios and comparisons that minimise rounding error and guard against division by zero."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``condition``. Nulls are ignored and an empty sum is 0."""
    filtered_amount = (
        amount if condition is None else F.when(condition, _to_column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def ratio(
    numerator: Column | str, denominator: Column | str, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` as a double, or null if the denominator is 0.

    Intended for counts and monetary amounts. Decimal division would keep only six places, so both operands
    are scaled to integer thousandths instead. The division is then the only rounding step, and equal
    fractions give equal doubles. Adding 0.0 normalises negative zero.
    """
    scaled_numerator = (_to_column(numerator) * (1000 * factor)).cast("double")
    return (
        F.try_divide(scaled_numerator, (_to_column(denominator) * 1000).cast("double"))
        + 0.0
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if the denominator is 0."""
    return ratio(numerator, denominator, factor=100)


def exact_mean(col_name: str) -> Column:
    """Aggregate counts or monetary amounts into a mean that is independent of row order."""
    return ratio(F.sum(col_name), F.count(col_name))


def widen_to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that the product of two counts cannot overflow."""
    return _to_column(count).cast("decimal(38,0)")


def ratio_at_least(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    """Check whether ``numerator / denominator`` is at least ``threshold`` using exact integer arithmetic."""
    fraction = Fraction(str(threshold))
    return (
        widen_to_decimal(numerator) * fraction.denominator
        >= widen_to_decimal(denominator) * fraction.numerator
    )


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses long tails and is defined for negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def z_score(col_name: str, window: WindowSpec) -> Column:
    """Return the z-score using the window's population standard deviation, or null if all its values are equal."""
    has_variance = F.min(col_name).over(window) < F.max(col_name).over(window)
    centred = F.col(col_name) - F.avg(col_name).over(window)
    return F.when(
        has_variance, F.try_divide(centred, F.stddev_pop(col_name).over(window))
    )
