"""Builders for small test inputs. All customers, products and files are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillframe.operators.cleaning import clean_lines
from tillframe.schemas import LINE_COLUMNS
from tillframe.sources.workbooks import HEADERS

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_LINE_FIELDS = list(
    zip(
        LINE_COLUMNS,
        (
            _TEXT,
            _TEXT,
            _TEXT,
            pa.int32(),
            _TIME,
            pa.decimal128(12, 3),
            pa.int64(),
            _TEXT,
        ),
    )
)
_CELL_COLUMNS = "sheet_name invoice stock_code description quantity invoice_date price customer_ref country".split()

SCHEMAS = {
    "invoice_lines": pa.schema(_LINE_FIELDS),
    "line_feed": pa.schema(
        [("batch_id", pa.int64()), ("received_ts", _TIME), *_LINE_FIELDS]
    ),
    "sheet_rows": pa.schema(
        [("row_id", pa.int64()), *[(name, _TEXT) for name in _CELL_COLUMNS]]
    ),
    "workbooks": pa.schema(
        [
            ("workbook_id", pa.int64()),
            ("file_name", _TEXT),
            ("uploaded_ts", _TIME),
            ("content", pa.binary()),
        ]
    ),
}


def line(
    invoice="1",
    description="RED MUG",
    when="2011-12-01 10:00",
    price="2.5",
    **overrides,
) -> dict:
    """Build a raw invoice line whose default values pass cleaning."""
    return {
        "invoice": invoice,
        "stock_code": "A1",
        "description": description,
        "quantity": 1,
        "invoice_ts": when and datetime.fromisoformat(when),
        "price": price and Decimal(price),
        "customer_id": 1,
        "country": "United Kingdom",
    } | overrides


def make_feed_row(batch_id: int, raw_line: dict, received="2011-12-01 10:05") -> dict:
    """Build a ``line_feed`` row from a raw invoice line."""
    return raw_line | {
        "batch_id": batch_id,
        "received_ts": datetime.fromisoformat(received),
    }


def make_upload_row(workbook_id: int, content: bytes) -> dict:
    """Build a ``workbooks`` row for an uploaded file."""
    return {
        "workbook_id": workbook_id,
        "file_name": "a.xlsx",
        "uploaded_ts": datetime(2011, 1, 1),
        "content": content,
    }


def make_source_df(
    spark: SparkSession, rows: Sequence[dict], table: str = "invoice_lines"
) -> DataFrame:
    """Create a DataFrame from rows using a source table's schema."""
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), schema
    )


def make_cleaned_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a cleaned DataFrame from raw invoice lines."""
    return clean_lines(make_source_df(spark, rows))


def write_sources(folder: Path, **table_rows: Sequence[dict]) -> str:
    """Write the source tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(table_rows.get(name, ())), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


# Minimal retail dataset with one case for each cleaning and scoring rule.
SHOP_LINES = [
    line("1001", " red mug ", "2011-10-03 09:00", stock_code="a1", quantity=2),
    line("1001", "RED MUG", "2011-10-03 09:00", quantity=2),
    line("1001", "BLUE  PLATE", "2011-10-03 09:00", "4", stock_code="B2"),
    line("1002", "RED MUG", "2011-12-09 12:50", quantity=4),
    line("C1003", "RED MUG", "2011-12-09 15:00", quantity=-1),
    line(
        "1004", "BLUE  PLATE", "2011-10-31 23:59", "4", stock_code="B2", customer_id=2
    ),
    line(
        "C1005",
        "BLUE  PLATE",
        "2011-11-15 10:00",
        "4",
        stock_code="B2",
        quantity=-3,
        customer_id=2,
    ),
    line("C1006", quantity=-2, customer_id=3),
    line("1007", customer_id=None),
    line("1008", price="0", customer_id=4),
    line("1008", "POSTAGE", price="18", stock_code=" post ", customer_id=4),
    line("1008", "VOUCHER", price="10", stock_code="gift_0001", customer_id=4),
    line("1008", None, price="1", stock_code="GIFTX", quantity=3, customer_id=4),
    line("1009", when="2011-12-02 10:00", customer_id=5, country="France"),
    line("1010", when="2011-12-10 01:00", customer_id=6),
]


def make_edge_case_lines(base_rows: Sequence[dict]) -> list[dict]:
    """Build boundary-case lines and sampled base rows with one column set to null. Every row is duplicated."""
    rows_with_nulls = [
        row | {LINE_COLUMNS[i % 8]: None} for i, row in enumerate(base_rows[::23])
    ]
    edge_cases = [
        *SHOP_LINES,
        *[line(invoice, customer_id=11) for invoice in ("", " C1", "c1", "C", None)],
        *[
            line("2001", text, quantity=90_000, customer_id=12)
            for text in ("", " \t", 'a,"b"\\', "x\r\ny", "\u2003é")
        ],
        *[
            line("2002", country=country)
            for country in ("", " United Kingdom", "a,b", "#1", 'say "x"')
        ],
        line("2003", when="2011-12-10 00:00", customer_id=13),
        line("2004", when="2011-03-27 01:30", customer_id=14),
        line("2005", when="2010-12-01 00:00", customer_id=15),
        line("2005", when="2009-08-31 23:59:59.999999", customer_id=15),
        line("2006", when=None, customer_id=16),
        line(None, customer_id=17),
        line("2007", quantity=None, customer_id=18),
        line("2008", price="1000", quantity=1000, customer_id=19),
        line("2009", price="1000.001", quantity=1000, customer_id=20),
        line("C2010", when="2012-04-01 08:00", quantity=3, customer_id=19),
        dict.fromkeys(LINE_COLUMNS),
    ]
    return (rows_with_nulls + edge_cases) * 2


def make_edge_case_feed_rows(base_rows: Sequence[dict]) -> list[dict]:
    """Assign edge-case lines to batches round-robin, and add one line on each side of the late-arrival threshold."""
    lines = make_edge_case_lines(
        [{name: row[name] for name in LINE_COLUMNS} for row in base_rows]
    )
    return [make_feed_row(1 + i % 7, row) for i, row in enumerate(lines)] + [
        make_feed_row(
            9, line("3001", when="2011-10-24 10:00"), received="2011-10-31 10:00"
        ),
        make_feed_row(
            9, line("3002", when="2011-10-24 10:00"), received="2011-10-31 10:00:01"
        ),
    ]


class RawCell(str):
    """Raw XML following a cell's reference attribute, for cells that plain values can't represent."""


def _cell_xml(cell_ref: str, value, shared_strings: list[str] | None) -> str:
    if isinstance(value, RawCell):
        return f'<c r="{cell_ref}" {value}</c>'
    if isinstance(value, datetime):
        value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
    if not isinstance(value, str):
        return f'<c r="{cell_ref}"><v>{value}</v></c>'
    text_xml = "<t>" + escape(value, {"\r": "&#13;"}) + "</t>"
    if shared_strings is None:
        return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
    shared_strings.append(f"<si>{text_xml}</si>")
    return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    """Build an .xlsx file from a mapping of sheet names to rows. Cells set to None are omitted."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = None if inline else []
    parts = {}
    sheet_tags = []
    rels = []
    for sheet_no, (name, rows) in enumerate(sheets.items(), start=1):
        rows_xml = ""
        for row_no, row in enumerate(rows, start=1):
            cells = [
                (f"{chr(65 + i)}{row_no}", value)
                for i, value in enumerate(row)
                if value is not None
            ]
            rows_xml += f'<row r="{row_no}">{"".join(_cell_xml(*cell, shared_strings) for cell in cells)}</row>'
        parts[f"xl/worksheets/s{sheet_no}.xml"] = (
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_tags.append(
            f'<sheet name="{name}" sheetId="{sheet_no}" r:id="r{sheet_no}"/>'
        )
        rels.append(
            f'<Relationship Id="r{sheet_no}" Type="{rel_ns}/worksheet" Target="worksheets/s{sheet_no}.xml"/>'
        )
    if shared_strings:
        parts["xl/strings.xml"] = f"<sst {main_ns}>{''.join(shared_strings)}</sst>"
        rels.append(
            f'<Relationship Id="r0" Type="{rel_ns}/sharedStrings" Target="/xl/strings.xml"/>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook {main_ns} xmlns:r="{rel_ns}"><sheets>{"".join(sheet_tags)}</sheets></workbook>'
    )
    package_ns = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships {package_ns}>{''.join(rels)}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def replace_in_sheet_xml(content: bytes, old: str, new: str) -> bytes:
    """Return a copy of the workbook with ``old`` replaced by ``new`` in each worksheet's XML."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            xml = source.read(name).decode()
            target.writestr(
                name, xml.replace(old, new) if "worksheets/" in name else xml
            )
    return buffer.getvalue()


def make_yearly_workbook(
    first_year: Sequence[dict] = (),
    second_year: Sequence[dict] = (),
    inline: bool = False,
) -> bytes:
    """Build a valid workbook with the given invoice lines on its two yearly sheets."""
    first_rows, second_rows = (
        [list(HEADERS), *[[row[name] for name in LINE_COLUMNS] for row in rows]]
        for rows in (first_year, second_year)
    )
    return make_workbook(
        {"Year 2009-2010": first_rows, "Year 2010-2011": second_rows}, inline
    )
