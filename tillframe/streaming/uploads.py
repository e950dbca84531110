"""Streaming ingestion of uploaded workbooks into the bronze layer."""

from pyspark.sql import DataFrame

from tillframe import schemas
from tillframe.sources import workbooks
from tillframe.sources.tables import Table
from tillframe.sources.warehouse import Warehouse
from tillframe.streaming.running import Job, for_each_batch

UPLOADED_LINES = Table("bronze", "uploaded_lines", schemas.WORKBOOK_LINE)
FAILED_UPLOADS = Table("bronze", "failed_uploads", schemas.FAILED_WORKBOOK)


def load_workbooks(warehouse: Warehouse, uploads: DataFrame) -> Job:
    """Append each upload's lines exactly once, and record the uploads that fail to load."""

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        batch_df.persist()
        try:
            warehouse.revised(UPLOADED_LINES).upsert(
                workbooks.get_loaded_lines(batch_df), revision
            )
            warehouse.revised(FAILED_UPLOADS).upsert(
                workbooks.failed_workbooks(batch_df), revision
            )
        finally:
            batch_df.unpersist()

    parsed_df = workbooks.parse_workbooks(uploads, warehouse.settings.sheet_names)
    return [for_each_batch(warehouse, UPLOADED_LINES.name, parsed_df, write_batch)]
