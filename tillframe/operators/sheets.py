"""Cast spreadsheet exports to the line schema and combine the yearly sheets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions import cells
from tillframe.runtime import create_literal_df
from tillframe.schemas import LINE, LINE_COLUMNS
from tillframe.settings import YEARLY_SHEETS


def cast_to_line_schema(sheet_df: DataFrame) -> DataFrame:
    """Parse exported cells into typed columns. ``bad_cells`` counts non-empty cells that fail to parse.

    Invalid and missing values both become null and never fail the job.
    """
    source_cols = {
        "quantity": "quantity",
        "invoice_ts": "invoice_date",
        "price": "price",
        "customer_id": "customer_ref",
    }
    text_df = sheet_df.withColumns(
        {
            f"{name}_text": cells.trim_to_null(F.col(src))
            for name, src in source_cols.items()
        }
    )
    typed_df = text_df.withColumns(
        {
            "quantity": cells.parse_integer(F.col("quantity_text"), "int"),
            "invoice_ts": cells.parse_text_timestamp(F.col("invoice_ts_text")),
            "price": cells.parse_unit_price(F.col("price_text")),
            "customer_id": cells.parse_integer(F.col("customer_id_text"), "bigint"),
        }
    )
    bad_cells_sql = " + ".join(
        f"CAST({name}_text IS NOT NULL AND {name} IS NULL AS int)"
        for name in source_cols
    )
    return typed_df.selectExpr(
        "row_id", "sheet_name", *LINE_COLUMNS, f"{bad_cells_sql} AS bad_cells"
    )


def append_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches of lines by column name, filling missing columns with null and keeping duplicates."""
    empty_df = create_literal_df(batches[0].sparkSession, [], LINE)
    union_df = reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True),
        batches,
        empty_df,
    )
    return union_df.select(*LINE_COLUMNS)


def find_overlapping_lines(
    typed_df: DataFrame, sheet_names: tuple[str, str] = YEARLY_SHEETS
) -> DataFrame:
    """Return the distinct lines present in both sheets, with their row count in each."""
    in_first_sheet, in_second_sheet = (
        F.col("sheet_name") == name for name in sheet_names
    )
    return (
        typed_df.where(in_first_sheet | in_second_sheet)
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.count_if(in_first_sheet).alias("first_rows"),
            F.count_if(in_second_sheet).alias("second_rows"),
        )
        .where("first_rows > 0 AND second_rows > 0")
    )
