"""Warehouse table definitions: raw data in bronze, cleaned data in silver and results in gold."""

from dataclasses import dataclass

from tillframe import schemas


@dataclass(frozen=True)
class Table:
    """A Parquet table's location, schema and partitioning. ``key`` applies only to versioned tables."""

    layer: str
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return schemas.column_names(self.schema)


TRANSACTIONS_CONCAT = Table("bronze", "transactions_concat", schemas.LINE)
FAILED_WORKBOOKS = Table("bronze", "failed_workbooks", schemas.FAILED_WORKBOOK)

# Each load or merge writes its own partition, so that downstream jobs can read incrementally.
TRANSACTIONS_CLEAN = Table(
    "silver",
    "transactions_clean",
    f"{schemas.CLEAN_LINE}, first_batch bigint, write_no bigint, invoice_month int",
    partition_by=("write_no", "invoice_month"),
)
LINES_BY_KIND = Table(
    "silver",
    "lines_by_kind",
    f"kind string, {schemas.CLEAN_LINE}",
    partition_by=("kind",),
)
REJECTED_LINES = Table(
    "silver",
    "rejected_lines",
    f"reason string, {schemas.LINE}",
    partition_by=("reason",),
)

RFM_TABLE = Table("gold", "rfm_table", schemas.SCORED_RFM)
RFM_HISTORY = Table(
    "gold",
    "rfm_history",
    f"snapshot_date date, {schemas.SCORED_RFM}",
    partition_by=("snapshot_date",),
)
CUSTOMER_RFM = Table("gold", "customer_rfm", schemas.RFM, key=("customer_id",))
CUSTOMER_TOTALS = Table(
    "gold",
    "customer_totals",
    f"customer_id bigint, last_purchase_ts timestamp_ntz, frequency bigint, monetary {schemas.MONEY}",
    key=("customer_id",),
)
CUSTOMER_ORDERS = Table("gold", "customer_orders", "customer_id bigint, invoice string")
CUSTOMER_PROGRESS = Table("gold", "customer_progress", "write_no bigint")
CUSTOMER_SEGMENTS = Table("gold", "customer_segments", schemas.CUSTOMER_SEGMENT)
SEGMENT_MODEL = Table("gold", "segment_model", schemas.SEGMENT_MODEL)
SEGMENT_SUMMARY = Table("gold", "segment_summary", schemas.SEGMENT_SUMMARY)
BASKET_RULES = Table("gold", "basket_rules", schemas.RULE)
