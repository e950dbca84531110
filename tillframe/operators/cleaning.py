"""Clean raw invoice lines and report the rejected rows."""

from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.lines import is_purchase, is_return, line_revenue
from tillframe.functions.text import matches_code, normalise_text
from tillframe.operators.copies import count_copies
from tillframe.runtime import task_count
from tillframe.schemas import LINE_COLUMNS
from tillframe.settings import CleaningRules

DUPLICATE = "duplicate"

_COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class CleaningCheck:
    """A data quality check: its step name, rejection reason and the predicate that valid lines satisfy."""

    step: str
    reason: str
    passes: Column


def build_checks(rules: CleaningRules) -> list[CleaningCheck]:
    """Build the cleaning checks in reporting order. A null result counts as a failure."""
    customer_filter = (
        F.col("customer_id").isNotNull() if rules.require_customer else F.lit(True)
    )
    country_filter = (
        F.lit(True) if rules.country is None else F.col("country") == rules.country
    )
    return [
        CleaningCheck("customer", "no_customer", customer_filter),
        CleaningCheck("price", "bad_price", F.col("price") > 0),
        CleaningCheck(
            "code", "excluded_code", ~matches_code("stock_code", rules.excluded_codes)
        ),
        CleaningCheck("country", "other_country", country_filter),
    ]


def normalise(lines: DataFrame) -> DataFrame:
    """Normalise case and trim whitespace in stock codes and descriptions."""
    return lines.withColumns(
        {name: normalise_text(name) for name in ("stock_code", "description")}
    )


def with_rejection_reason(
    lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Normalise lines and add the ``reason`` for the first failed check, or null if all checks pass."""
    failures = [
        F.when(check.passes, None).otherwise(check.reason)
        for check in build_checks(rules)
    ]
    return normalise(lines.withColumn("reason", F.coalesce(*failures)))


def filter_valid_lines(
    lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the normalised lines that pass every check, including duplicates.

    This requires no shuffle, and is sufficient when duplicates can't affect the result.
    """
    return normalise(
        lines.where(reduce(and_, [check.passes for check in build_checks(rules)]))
    )


def deduplicate_with_counts(
    lines: DataFrame, rules: CleaningRules = CleaningRules(), at_most: int | None = None
) -> DataFrame:
    """Return the distinct valid lines, with each line's occurrence count in ``copies``.

    ``at_most`` is the upper bound on the row count used to size the job. If omitted, ``lines`` is counted, so it
    should come from a materialised table.
    """
    valid_lines = filter_valid_lines(lines, rules).select(*LINE_COLUMNS)
    at_most = lines.count() if at_most is None else at_most
    deduplicate = partial(
        count_copies,
        at_most=at_most,
        texts=("stock_code", "description"),
        group="invoice",
    )
    if rules.country is None:
        return deduplicate(valid_lines)
    # The country is constant after filtering, so drop it before the shuffle and add it back afterwards.
    return deduplicate(valid_lines.drop("country")).withColumn(
        "country", F.lit(rules.country)
    )


def clean_lines(
    lines: DataFrame, rules: CleaningRules = CleaningRules(), at_most: int | None = None
) -> DataFrame:
    """Return the distinct valid lines with their revenue, including both purchases and returns.

    Handles large tables and heavily duplicated lines without overloading a task; see ``count_copies``.
    """
    return add_revenue(
        deduplicate_with_counts(lines, rules, at_most).select(*LINE_COLUMNS)
    )


def add_revenue(lines: DataFrame) -> DataFrame:
    """Add the signed ``revenue`` of each line."""
    return lines.withColumn("revenue", line_revenue())


def purchases(lines: DataFrame) -> DataFrame:
    """Filter to lines that aren't on a return invoice."""
    return lines.where(is_purchase())


def returns(lines: DataFrame) -> DataFrame:
    """Filter to lines on return invoices."""
    return lines.where(is_return())


def with_kind(lines: DataFrame) -> DataFrame:
    """Add ``kind``: 'purchase' or 'return'."""
    return lines.withColumn("kind", F.when(is_return(), "return").otherwise("purchase"))


def rejected_lines(
    lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return every raw line that ``clean_lines`` drops, normalised and with its rejection ``reason``."""
    invalid_lines = (
        with_rejection_reason(lines, rules)
        .where("reason IS NOT NULL")
        .select("reason", *LINE_COLUMNS)
    )
    return invalid_lines.unionByName(
        _expand_duplicates(deduplicate_with_counts(lines, rules))
    )


def _expand_duplicates(lines: DataFrame) -> DataFrame:
    """Expand each line from ``deduplicate_with_counts`` into its ``copies - 1`` duplicate rows.

    Duplicates are counted rather than row-numbered, then regenerated in chunks repartitioned across the
    cluster, so no task reads or produces all duplicates of one line.
    """
    duplicates = lines.selectExpr(*LINE_COLUMNS, "copies - 1 AS surplus").where(
        "surplus > 0"
    )
    chunks = duplicates.withColumn(
        "done", F.expr(f"explode(sequence(0, surplus - 1, {_COPIES_PER_CHUNK}))")
    )
    chunk_size = f"CAST(least(surplus - done, {_COPIES_PER_CHUNK}) AS int)"
    return chunks.repartition(
        task_count(lines.sparkSession), "done", *LINE_COLUMNS
    ).selectExpr(
        f"explode(array_repeat('{DUPLICATE}', {chunk_size})) AS reason", *LINE_COLUMNS
    )
