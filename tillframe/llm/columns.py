"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
PASSTHROUGH_COLUMN = "carried"

_SCAN_BLOCK = 256


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def decodable_text(col_name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(col_name))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using ``combine``, starting from 0.

    The array is scanned in blocks to avoid quadratic cost on long inputs.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(_last(acc), x)),
        )

    def scan_array(array: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        block_scans = F.aggregate(
            block_starts,
            F.array(F.array(F.lit(0))),
            lambda acc, start: F.array_append(
                acc, scan_block(F.slice(array, start, _SCAN_BLOCK), _last(_last(acc)))
            ),
        )
        return F.flatten(
            F.transform(block_scans, lambda scan: F.slice(scan, 1, F.size(scan) - 1))
        )

    return let(values, scan_array)


def _last(array: Column) -> Column:
    return F.element_at(array, -1)


def pack_passthrough(
    rows: DataFrame, columns: Sequence[str] | None = None, **inputs: Column
) -> DataFrame:
    """Select ``inputs`` and pack the caller's columns into a struct to avoid collisions with intermediate columns."""
    quoted_names = [
        "`" + name.replace("`", "``") + "`"
        for name in (rows.columns if columns is None else columns)
    ]
    return rows.select(
        F.struct(*quoted_names).alias(PASSTHROUGH_COLUMN),
        *(value.alias(name) for name, value in inputs.items())
    )


def restore(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Unpack the columns saved by ``pack_passthrough`` and append ``outputs``, replacing columns of the same name."""
    passthrough_names = [
        name
        for name in rows.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in outputs
    ]
    return rows.select(
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough_names),
        *(value.alias(name) for name, value in outputs.items())
    )
