"""Explicit schemas as DDL strings. Nothing in the library relies on schema inference.

Timestamps are local times without a time zone. Monetary values are decimals, so totals don't depend on
partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema. Fields must be separated by a comma and a space."""
    return tuple(field.split()[0] for field in schema.split(", "))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. A missing column raises an error."""
    struct_type = StructType.fromDDL(schema)
    return df.select(*struct_type.names).to(struct_type)


MONEY = "decimal(33,3)"

LINE = (
    "invoice string, stock_code string, description string, quantity int, "
    "invoice_ts timestamp_ntz, price decimal(12,3), customer_id bigint, country string"
)
CLEAN_LINE = f"{LINE}, revenue decimal(23,3)"
FEED_LINE = f"batch_id bigint, received_ts timestamp_ntz, {LINE}"

WORKBOOK = (
    "workbook_id bigint, file_name string, uploaded_ts timestamp_ntz, content binary"
)
WORKBOOK_LINE = f"workbook_id bigint, sheet_name string, row_no int, {LINE}"
FAILED_WORKBOOK = "workbook_id bigint, file_name string, status string"
SHEET_ROW = (
    "row_id bigint, sheet_name string, invoice string, stock_code string, description string, "
    "quantity string, invoice_date string, price string, customer_ref string, country string"
)

RFM = f"customer_id bigint, recency bigint, frequency bigint, monetary {MONEY}"
SCORED_RFM = (
    f"{RFM}, r_score int, f_score int, m_score int, rfm_score string, segment string"
)
CUSTOMER_SEGMENT = f"{RFM}, cluster int, cluster_label string"
SEGMENT_MODEL = (
    "cluster int, cluster_label string, centre array<double>, "
    "log_transform boolean, offsets array<double>, scales array<double>"
)
SEGMENT_SUMMARY = (
    "cluster_label string, tier_rank int, customers bigint, customer_pct double, recency_mean double, "
    "frequency_mean double, monetary_mean double, monetary_median double, revenue_total double, "
    "revenue_pct double"
)
RULE = (
    "rank bigint, antecedent_items array<string>, antecedent string, consequent string, "
    "support double, confidence double, lift double"
)

LINE_COLUMNS = column_names(LINE)
MEASURES = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
FEATURES = ("recency_scaled", "frequency_scaled", "monetary_scaled")
