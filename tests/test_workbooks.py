"""Tests for reading Excel workbooks. The corrupt files and invalid cells are synthetic test data."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import (
    SHOP_LINES,
    RawCell,
    make_source_df,
    line,
    replace_in_sheet_xml,
    make_upload_row,
    make_workbook,
    make_yearly_workbook,
)
from tests.comparing import assert_same_rows
from tillframe.queries.loading import workbook_audit, workbook_ingest
from tillframe.schemas import LINE_COLUMNS
from tillframe.settings import YEARLY_SHEETS
from tillframe.sources import workbooks, xlsx
from tillframe.sources.workbooks import HEADERS

FIRST, SECOND = YEARLY_SHEETS


def _make_uploads_df(spark, *contents):
    return make_source_df(
        spark,
        [
            make_upload_row(workbook_id, content)
            for workbook_id, content in enumerate(contents, start=1)
        ],
        "workbooks",
    )


def _lines(spark, *contents, **options):
    return workbooks.get_loaded_lines(
        workbooks.parse_workbooks(_make_uploads_df(spark, *contents), **options)
    )


def _read_locally(
    content: bytes, chunk_bytes: int = workbooks.CHUNK_BYTES
) -> tuple[str, list[tuple]]:
    status, chunks = xlsx.split_sheets(content, YEARLY_SHEETS, chunk_bytes)
    return status, [
        row for chunk in chunks for row in xlsx.read_rows(chunk, HEADERS)[1]
    ]


def test_workbook_round_trip_preserves_lines(spark, small_folder):
    sample_lines = pq.read_table(f"{small_folder}/invoice_lines.parquet").to_pylist()
    files = make_yearly_workbook(sample_lines, SHOP_LINES), make_yearly_workbook(
        SHOP_LINES, sample_lines, inline=True
    )
    assert_same_rows(
        _lines(spark, *files).select(*LINE_COLUMNS),
        make_source_df(spark, (sample_lines + SHOP_LINES) * 2),
    )


def test_large_workbook_is_split_across_partitions(spark):
    lines_df = _lines(
        spark, make_yearly_workbook(SHOP_LINES * 200, inline=True), piece_bytes=10_000
    )
    assert sorted(row.row_no for row in lines_df.collect()) == list(range(2, 3002))
    assert (
        lines_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


@pytest.mark.parametrize(
    "hidden",
    ["", '<!-- <row r="9"> -->', '<![CDATA[<row r="9">]]>', "x" * 200_000],
    ids=len,
)
def test_parsed_rows_are_independent_of_chunk_size(hidden):
    edge_case_line = line(
        description=RawCell(f't="inlineStr"><is><t>é &lt;row r= {hidden}</t></is>')
    )
    content = make_yearly_workbook(
        [*SHOP_LINES[:4], edge_case_line] * 3, SHOP_LINES, inline=True
    )
    status, rows = _read_locally(content)
    assert (status, len(rows)) == (xlsx.OK, 30)
    for chunk_bytes in range(500, 1500, 37):
        assert _read_locally(content, chunk_bytes) == (status, rows)


def test_splits_sheet_with_xml_comments_and_extra_row_attributes():
    content = replace_in_sheet_xml(
        make_yearly_workbook(SHOP_LINES * 5, inline=True),
        "<row r=",
        '<!-- a note --><row ht="9" r=',
    )
    assert len(list(xlsx.split_sheets(content, YEARLY_SHEETS, 2000)[1])) > 10
    assert _read_locally(content, 2000) == _read_locally(
        make_yearly_workbook(SHOP_LINES * 5, inline=True)
    )


def test_parse_failure_rejects_whole_file_without_affecting_others(spark):
    valid_workbook = make_yearly_workbook(SHOP_LINES)
    bad_namespace_workbook = replace_in_sheet_xml(
        valid_workbook, "2006/main", "2006/ma}in"
    )
    deeply_nested_line = line(
        description=RawCell(f't="inlineStr"><is>{"<r>" * 5000}{"</r>" * 5000}</is>')
    )
    uploads_df = _make_uploads_df(
        spark,
        valid_workbook,
        bad_namespace_workbook,
        make_yearly_workbook([*SHOP_LINES * 9, deeply_nested_line], SHOP_LINES),
    )
    parsed = workbooks.parse_workbooks(uploads_df, piece_bytes=2000)
    assert_same_rows(
        workbooks.get_loaded_lines(parsed).groupBy("workbook_id").count(), [(1, 15)]
    )
    assert_same_rows(
        workbooks.failed_workbooks(parsed),
        [(2, "a.xlsx", "unreadable"), (3, "a.xlsx", "unreadable")],
    )
    audit_df = workbooks.audit_uploads(uploads_df).select(
        "status", "line_count", F.isnull("first_ts")
    )
    assert_same_rows(
        audit_df, [("ok", 15, False), ("unreadable", 0, True), ("unreadable", 0, True)]
    )


def test_empty_files_in_directory_are_reported_as_unreadable(spark, tmp_path):
    (tmp_path / "good 1+1%.xlsx").write_bytes(make_yearly_workbook(SHOP_LINES))
    (tmp_path / "empty 1+1%.xlsx").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"")
    parsed = workbooks.parse_workbooks(workbooks.read_uploads(spark, str(tmp_path)))
    (failed,) = workbooks.failed_workbooks(parsed).collect()
    assert (
        failed.file_name.endswith("/empty 1+1%.xlsx") and failed.status == "unreadable"
    )
    assert workbooks.get_loaded_lines(parsed).count() == 15


def test_headers_resolve_to_leftmost_exact_match(spark):
    rows = [
        ["Note", "Price", "invoice", "Invoice", "Price"],
        ["x", 1.5, "no", "7", 9],
        [],
        ["only a note", None, "no", None, 9],
        [None, "tbc"],
    ]
    lines_df = _lines(
        spark, make_workbook({"Other": rows, "Sales": rows}), sheet_names=["Sales"]
    )
    assert_same_rows(
        lines_df.select("sheet_name", "row_no", "invoice", "price", "country"),
        [("Sales", 2, "7", Decimal("1.5"), None), ("Sales", 5, None, None, None)],
    )


def test_cells_are_converted_to_column_type(spark):
    cases = [
        ("invoice", 7.0, "7"),
        ("invoice", 1e21, "1" + "0" * 21),
        ("invoice", RawCell("><v>1.8999999999999999</v>"), "1.9"),
        ("invoice", RawCell("><v>-1.5E-7</v>"), "-0.00000015"),
        ("invoice", RawCell('t="e"><v>#REF!</v>'), None),
        ("invoice", RawCell('t="str"><f>A1</f><v>C7</v>'), "C7"),
        (
            "invoice",
            RawCell(
                't="inlineStr"><is><r><t>a </t></r><r><t>b</t></r><rPh><t>c</t></rPh></is>'
            ),
            "a b",
        ),
        ("invoice", RawCell('t="s"><v>99999</v>'), None),
        ("quantity", -6.0, -6),
        ("quantity", 2.5, None),
        ("quantity", 2**31, None),
        ("quantity", "6", None),
        ("customer_id", 5.01554e5, 501554),
        ("customer_id", 1e19, None),
        ("price", 2.5556, Decimal("2.556")),
        ("price", 1e9, None),
        ("invoice_ts", 40629.0625 + 0.6 / 86400, datetime(2011, 3, 27, 1, 30, 1)),
        ("invoice_ts", 1e300, None),
        ("invoice_ts", "2011-03-14 09:30", None),
    ]
    content = make_yearly_workbook(
        [line() | {column: cell} for column, cell, _ in cases]
    )
    parsed_rows = _lines(spark, content).orderBy("row_no").collect()
    assert [row[column] for row, (column, _, _) in zip(parsed_rows, cases)] == [
        expected for _, _, expected in cases
    ]


def test_audit_reports_status_of_each_file(spark):
    valid_workbook = make_yearly_workbook(SHOP_LINES[:2], SHOP_LINES[3:4])
    files = [
        valid_workbook,
        valid_workbook[: len(valid_workbook) // 2],
        b"",
        make_workbook({FIRST: [list(HEADERS), ["1"]]}),
        make_workbook({FIRST: [["Invoice"], ["1"]], SECOND: [list(HEADERS)]}),
        make_yearly_workbook(),
        make_yearly_workbook(SHOP_LINES, [line(invoice=RawCell("><v>7"))]),
        valid_workbook,
        b"",
    ]
    ts_range = datetime(2011, 10, 3, 9), datetime(2011, 12, 9, 12, 50)
    assert_same_rows(
        workbooks.audit_uploads(_make_uploads_df(spark, *files)).drop("file_name"),
        [
            (1, "ok", 3, *ts_range, None),
            (2, "unreadable", 0, None, None, None),
            (3, "unreadable", 0, None, None, None),
            (4, "missing_sheet", 0, None, None, None),
            (5, "missing_column", 1, None, None, None),
            (6, "ok", 0, None, None, None),
            (7, "unreadable", 0, None, None, None),
            (8, "ok", 3, *ts_range, 1),
            (9, "unreadable", 0, None, None, 3),
        ],
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_corrupt_file_returns_all_rows_or_none(data):
    content = bytearray(make_yearly_workbook(SHOP_LINES[:3], SHOP_LINES[3:5]))
    _, all_rows = _read_locally(bytes(content))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    assert _read_locally(bytes(content)) in ((xlsx.OK, all_rows), (xlsx.UNREADABLE, []))


def _extract_lines_with_regex(content: bytes) -> list[tuple]:
    """Extract invoice lines from a sample workbook using regular expressions instead of an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    rel_ids = dict(
        re.findall(r'<sheet name="([^"]+)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"])
    )
    shared_strings = re.findall(
        r"<t\b[^>]*>([^<]*)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    numeric_parsers = {
        "Quantity": int,
        "Customer ID": int,
        "Price": lambda text: round(Decimal(text), 3),
        "InvoiceDate": lambda text: datetime(1899, 12, 30)
        + timedelta(seconds=round(float(text) * 86400)),
    }
    lines = []
    for sheet in YEARLY_SHEETS if set(YEARLY_SHEETS) <= set(rel_ids) else ():
        cells = re.findall(
            r'<c r="(\D+)(\d+)"([^>]*)>(?:<v>|<is><t[^>]*>)([^<]*)',
            parts[f"xl/{targets[rel_ids[sheet]]}"],
        )
        headers, rows = {}, {}
        for column_letter, row_no, attrs, text in cells:
            value = html.unescape(
                shared_strings[int(text)] if 't="s"' in attrs else text
            )
            header = headers.setdefault(column_letter, value)
            if row_no != "1" and header in HEADERS:
                if header in numeric_parsers:
                    value = None if "t=" in attrs else numeric_parsers[header](value)
                rows.setdefault(int(row_no), {})[header] = value
        lines += [
            (sheet, row_no, *map(row.get, HEADERS)) for row_no, row in rows.items()
        ]
    return lines


def test_sample_workbooks_match_reference_parser(spark, small_folder):
    files = pq.read_table(f"{small_folder}/workbooks.parquet").to_pylist()
    lines_by_workbook = {
        file["workbook_id"]: _extract_lines_with_regex(file["content"])
        for file in files
    }
    expected = [
        (workbook_id, *row)
        for workbook_id, rows in lines_by_workbook.items()
        for row in rows
    ]
    assert expected
    assert_same_rows(workbook_ingest(spark, small_folder), expected)
    line_counts_df = workbook_audit(spark, small_folder).select(
        "workbook_id", "line_count"
    )
    assert dict(line_counts_df.collect()) == {
        workbook_id: len(rows) for workbook_id, rows in lines_by_workbook.items()
    }
