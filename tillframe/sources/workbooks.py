"""Load invoice lines from Excel workbooks in parallel.

Small files are distributed across tasks while still compressed, then validated and parsed there. Large files
are validated and split into chunks first, so even a single large workbook is parsed by many tasks. The Python
workers only extract cell text; Spark casts it to the invoice line schema.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillframe import schemas
from tillframe.functions import cells
from tillframe.operators.joins import lookup_join
from tillframe.runtime import (
    Sized,
    checkpoint,
    create_literal_df,
    register_pickle_by_value,
    task_count,
)
from tillframe.settings import YEARLY_SHEETS
from tillframe.sources import xlsx

register_pickle_by_value(xlsx.__name__)

# Sheet headers in invoice line column order, each mapped to whether the column is numeric-only.
HEADERS = {
    "Invoice": False,
    "StockCode": False,
    "Description": False,
    "Quantity": True,
    "InvoiceDate": True,
    "Price": True,
    "Customer ID": True,
    "Country": False,
}

CHUNK_BYTES = 2 * 1024 * 1024
# Approximate ratio of a workbook's uncompressed XML size to its file size.
_COMPRESSION_RATIO = 8

_SOURCE_SCHEMA = (
    "workbook_id bigint, file_name string, status string, sheet_name string"
)
_CHUNK_SCHEMA = f"{_SOURCE_SCHEMA}, rows_xml binary, strings_xml binary, whole_file binary, piece_no int"
_RAW_ROW_SCHEMA = ", ".join(
    [_SOURCE_SCHEMA, "row_no int", *[f"{name} string" for name in schemas.LINE_COLUMNS]]
)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read workbooks from a Parquet table of uploads, or recursively from the .xlsx files at ``path``.

    Standalone files are identified by a hash of their path. Spark lists zero-byte files but doesn't scan them,
    so they are added back from the file listing.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.WORKBOOK).parquet(path)
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    # Normalize the URIs, since the listing and the scan differ in how many slashes follow the scheme.
    join_key = F.regexp_replace("address", "^([^/]*:)/+", "$1/").alias("key")
    listed_df = create_literal_df(
        spark, [(uri,) for uri in files_df.inputFiles()], "address string"
    ).select("*", join_key)
    scanned_df = files_df.selectExpr("_metadata.file_path AS address").select(join_key)
    empty_files_df = listed_df.join(scanned_df, "key", "left_anti").selectExpr(
        "url_decode(replace(address, '+', '%2B')) AS path"
    )
    return files_df.unionByName(empty_files_df, allowMissingColumns=True).selectExpr(
        "xxhash64(path) AS workbook_id",
        "path AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS uploaded_ts",
        "coalesce(content, X'') AS content",
    )


def parse_workbooks(
    uploads_df: DataFrame,
    sheet_names: Sequence[str] = YEARLY_SHEETS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Parse workbooks into typed invoice lines, plus file or sheet ``status`` rows with a null ``row_no``.

    A single pass feeds both ``get_loaded_lines`` and ``failed_workbooks``, and a corrupt file never blocks the
    others. Materialize the result before calling either function. ``uploads_df`` may be a streaming DataFrame.
    """
    unique_sheet_names = list(dict.fromkeys(sheet_names))

    def split_workbook(content: bytes) -> Iterator[tuple]:
        status, chunks = xlsx.split_sheets(content, unique_sheet_names, piece_bytes)
        return (
            (status, *chunk)
            for chunk in (chunks if status == xlsx.OK else [(None, None, None)])
        )

    def create_input_splits(
        workbook_id: int, file_name: str, content: bytes | None
    ) -> Iterator[list[tuple]]:
        if len(content or b"") * _COMPRESSION_RATIO <= piece_bytes:
            yield [(workbook_id, file_name, None, None, None, None, content or b"", 0)]
        else:
            yield from (
                [(workbook_id, file_name, *chunk, None, chunk_index)]
                for chunk_index, chunk in enumerate(split_workbook(content))
            )

    def parse_input_split(
        workbook_id: int, file_name: str, *input_split: str | bytes | None
    ) -> Iterator[list[tuple]]:
        *chunk, whole_file = input_split
        null_row = (None,) * (1 + len(HEADERS))
        for status, sheet_name, *xml_parts in (
            [chunk] if whole_file is None else split_workbook(whole_file)
        ):
            rows = []
            if status == xlsx.OK:
                status, rows = xlsx.read_rows(
                    xlsx.Piece(sheet_name, *xml_parts), HEADERS
                )
            yield [
                (workbook_id, file_name, status, sheet_name, *row)
                for row in (*rows, null_row)
            ]

    splits_df = _flat_map_in_arrow(
        uploads_df.select("workbook_id", "file_name", "content"),
        create_input_splits,
        _CHUNK_SCHEMA,
    )
    repartitioned_df = splits_df.repartition(
        task_count(uploads_df.sparkSession), "workbook_id", "sheet_name", "piece_no"
    )
    return _flat_map_in_arrow(
        repartitioned_df.drop("piece_no"), parse_input_split, _RAW_ROW_SCHEMA
    ).withColumns(
        {
            "quantity": cells.parse_integer(F.col("quantity"), "int"),
            "invoice_ts": cells.parse_serial_timestamp(F.col("invoice_ts")),
            "price": cells.parse_unit_price(F.col("price")),
            "customer_id": cells.parse_integer(F.col("customer_id"), "bigint"),
        }
    )


def _flat_map_in_arrow(
    df: DataFrame, func: Callable[..., Iterator[list[tuple]]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit every list of rows it yields as one Arrow batch."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                for output_rows in func(*[value.as_py() for value in values]):
                    yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(flat_map_batches, struct_type)


def get_loaded_lines(parsed_df: DataFrame) -> DataFrame:
    """Return raw lines with their workbook, sheet and row number, excluding workbooks with any failed chunk."""
    failed_ids = Sized.of(failed_workbooks(parsed_df).select("workbook_id"))
    lines_df = parsed_df.where("row_no IS NOT NULL").join(
        failed_ids.for_join, "workbook_id", "left_anti"
    )
    return lines_df.select(*schemas.column_names(schemas.WORKBOOK_LINE))


def failed_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed to load because they are unreadable or missing a sheet."""
    failed_df = parsed_df.where(
        F.col("status").isin(xlsx.UNREADABLE, xlsx.MISSING_SHEET)
    )
    return failed_df.select(*schemas.column_names(schemas.FAILED_WORKBOOK)).distinct()


def audit_uploads(
    uploads_df: DataFrame, sheet_names: Sequence[str] = YEARLY_SHEETS
) -> DataFrame:
    """Return each upload's status, line count, timestamp range and the earlier upload it duplicates, if any.

    Duplicates are detected by the SHA-256 digest of their content, so only digests are grouped.
    """
    # 'unreadable' sorts last among chunk error statuses, so max() gives it precedence.
    status = F.coalesce(
        F.max(F.nullif(F.col("status"), F.lit(xlsx.OK))), F.lit(xlsx.OK)
    )
    is_readable = status != xlsx.UNREADABLE
    summary_df = (
        parse_workbooks(uploads_df, sheet_names)
        .groupBy("workbook_id", "file_name")
        .agg(
            status.alias("status"),
            F.when(is_readable, F.count("row_no")).otherwise(0).alias("line_count"),
            F.when(is_readable, F.min("invoice_ts")).alias("first_ts"),
            F.when(is_readable, F.max("invoice_ts")).alias("last_ts"),
        )
    )
    digests_df = checkpoint(
        uploads_df.selectExpr("workbook_id", "sha2(content, 256) AS digest")
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("workbook_id").alias("copy_of"), F.count("*").alias("n")
    )
    duplicates_df = lookup_join(
        digests_df, originals_df.where("n > 1"), "digest"
    ).where("workbook_id <> copy_of")
    return summary_df.join(
        duplicates_df.select("workbook_id", "copy_of"), "workbook_id", "left"
    )
