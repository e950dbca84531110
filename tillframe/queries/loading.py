"""Queries that ingest invoice lines from workbooks and spreadsheet exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.operators import sheets
from tillframe.runtime import checkpoint_to_parquet
from tillframe.schemas import LINE_COLUMNS
from tillframe.settings import YEARLY_SHEETS
from tillframe.sources import inputs, workbooks

_LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)


def workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the yearly sheets of every valid workbook into typed, uncleaned invoice lines."""
    return workbooks.get_loaded_lines(
        checkpoint_to_parquet(
            workbooks.parse_workbooks(inputs.workbooks(spark, sf_dir), YEARLY_SHEETS)
        )
    )


def workbook_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each upload can be loaded, what it contains and whether it duplicates an earlier one."""
    return workbooks.audit_uploads(inputs.workbooks(spark, sf_dir), YEARLY_SHEETS)


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast exported text cells to the invoice line schema and count the invalid cells in each row."""
    return sheets.cast_to_line_schema(inputs.sheet_rows(spark, sf_dir))


CONFORM_SCHEMA_SQL = rf"""
WITH texts AS (
    SELECT *, trim(quantity, ' ') AS q, trim(invoice_date, ' ') AS d, trim(price, ' ') AS p,
           trim(customer_ref, ' ') AS c
    FROM sheet_rows
), prices AS (
    SELECT *, TRY_CAST(regexp_extract(p, '^-?([0-9]+(\.[0-9]{{1,3}})?)', 1) AS DECIMAL(18,3)) AS cut,
           rtrim(regexp_extract(p, '\.[0-9]{{3}}([0-9]+)', 1), '0') AS beyond
    FROM texts
), typed AS (
    SELECT row_id, sheet_name, invoice, stock_code, description, country, q, d, p, c,
           CASE WHEN regexp_full_match(q, '-?[0-9]+(\.0+)?')
                THEN TRY_CAST(split_part(q, '.', 1) AS INT) END AS quantity,
           CASE WHEN regexp_full_match(d, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                 AND d >= '0001' THEN TRY_CAST(d AS TIMESTAMP) END AS invoice_ts,
           CASE WHEN regexp_full_match(p, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(if(p[1] = '-', -1, 1) * (
                    cut + if(beyond > '5' OR beyond = '5' AND cut * 1000 % 2 = 1, 0.001, 0)
                ) AS DECIMAL(12,3)) END AS price,
           CASE WHEN regexp_full_match(c, '-?[0-9]+(\.0+)?')
                THEN TRY_CAST(split_part(c, '.', 1) AS BIGINT) END AS customer_id
    FROM prices
)
SELECT row_id, sheet_name, {_LINE_COLUMNS_SQL},
       if(lower(q) NOT IN ('', 'nan') AND quantity IS NULL, 1, 0)
       + if(lower(d) NOT IN ('', 'nan') AND invoice_ts IS NULL, 1, 0)
       + if(lower(p) NOT IN ('', 'nan') AND price IS NULL, 1, 0)
       + if(lower(c) NOT IN ('', 'nan') AND customer_id IS NULL, 1, 0) AS bad_cells
FROM typed
"""


def sheet_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines present on both yearly sheets. A union of the sheets double-counts them until deduplication."""
    return sheets.find_overlapping_lines(conform_schema(spark, sf_dir), YEARLY_SHEETS)


SHEET_OVERLAP_SQL = f"""
SELECT {_LINE_COLUMNS_SQL},
       count(*) FILTER (sheet_name = 'Year 2009-2010') AS first_rows,
       count(*) FILTER (sheet_name = 'Year 2010-2011') AS second_rows
FROM ({CONFORM_SCHEMA_SQL})
GROUP BY ALL HAVING first_rows > 0 AND second_rows > 0
"""


def union_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the historical lines, exported yearly sheets and feed into one raw table, keeping duplicates."""
    exported_df = conform_schema(spark, sf_dir).where(
        F.col("sheet_name").isin(*YEARLY_SHEETS)
    )
    return sheets.append_batches(
        [
            inputs.invoice_lines(spark, sf_dir),
            exported_df,
            inputs.line_feed(spark, sf_dir),
        ]
    )


UNION_BATCHES_SQL = f"""
SELECT {_LINE_COLUMNS_SQL} FROM invoice_lines
UNION ALL SELECT {_LINE_COLUMNS_SQL} FROM ({CONFORM_SCHEMA_SQL}) WHERE sheet_name IN ('Year 2009-2010', 'Year 2010-2011')
UNION ALL SELECT {_LINE_COLUMNS_SQL} FROM line_feed
"""
