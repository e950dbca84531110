"""Line-level deduplication: remove boilerplate lines that occur in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    pack_passthrough,
    let,
    restore,
    text_or_empty,
)
from tillframe.llm.skew import salted_join
from tillframe.runtime import Sized, temporary_table


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove from ``text`` every line whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A to Z
    lowercased. Lines with keys shorter than ``min_length`` code points are always kept. Adds ``n_lines``,
    counted before dropping, and ``n_dropped``.

    Only 128-bit hashes and positions of lines are shuffled. The texts are not shuffled if the positions to
    drop are small enough to broadcast, and are shuffled once otherwise.

    A null or empty text counts as one empty line and is returned empty, as is a text with all its lines dropped.
    Rows with the same ``doc_id`` count as one document, and so do rows with a null id and the same text; each
    of them is returned. Texts are never truncated.
    """
    text = text_or_empty()
    rows = pack_passthrough(
        docs, doc_id=F.col("doc_id"), text=text, text_hash=F.xxhash64(text)
    )
    with temporary_table(_hash_lines(rows, min_length)) as lines:
        with temporary_table(
            _find_common_hashes(lines, min_documents)
        ) as common_hashes:
            common_lines = salted_join(
                lines,
                common_hashes,
                "line_hash",
                "occurrences",
                F.struct("doc_id", "position"),
            )
            by_document = common_lines.groupBy(
                F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")
            )
            drop_positions = Sized.of(
                by_document.agg(F.collect_set("position").alias("positions"))
            )

    same_document = F.col("doc_id").eqNullSafe(F.col("of_id")) & (
        F.col("text_hash") == F.col("of_text")
    )
    joined = rows.join(drop_positions.for_join, same_document, "left").withColumns(
        {
            "lines": F.split("text", "\n"),
            "positions": F.coalesce("positions", F.array().cast("array<int>")),
        }
    )
    return restore(
        joined,
        text=let(
            F.col("lines"), lambda lines: _reassemble_text(lines, F.col("positions"))
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size("positions").cast("long"),
    )


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    lines = rows.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.md5(ascii_lower(stripped))).alias("line_hash")
    return lines.where(F.length(stripped) >= min_length).select(
        "doc_id", "text_hash", "position", line_hash
    )


def _find_common_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    """Find frequent line hashes with a two-stage aggregation, so one task never gets all of a line's documents."""
    fallback_key = F.when(F.col("doc_id").isNull(), F.col("text_hash"))
    per_document = lines.groupBy("line_hash", "doc_id", fallback_key).count()
    counts = per_document.groupBy("line_hash").agg(
        F.count("*").alias("documents"), F.sum("count").alias("occurrences")
    )
    return counts.where(F.col("documents") >= min_documents).drop("documents")


def _reassemble_text(lines: Column, drop_positions: Column) -> Column:
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
    )
    return F.array_join(
        F.transform(keep_positions, lambda position: lines[position]), "\n"
    )
