"""Executor-side .xlsx parsing: splitting sheets into chunks and extracting cell text."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

OK = "ok"
MISSING_COLUMN = "missing_column"
MISSING_SHEET = "missing_sheet"
UNREADABLE = "unreadable"

# Errors raised by the ZIP and XML readers for truncated, encrypted, corrupt or non-xlsx files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_BLOCK_BYTES = 1 << 20
_NUMBERED_ROW = re.compile(rb"<(\w+:)?row(\s+[\w:]+=\"[^\"]*\")*?\s+r=")
_ROW_END = re.compile(rb"</(\w+:)?row\s*>")
# Comments, CDATA and processing instructions, which can contain tag-like text. The last match may be unterminated.
_UNPARSED_SECTION = re.compile(
    rb"<(?:!--.*?(-->|\Z)|!\[CDATA\[.*?(\]\]>|\Z)|\?.*?(\?>|\Z))", re.DOTALL
)


class Piece(NamedTuple):
    """Consecutive rows of a sheet, prefixed with its header row, plus the workbook's shared strings table."""

    sheet_name: str
    rows_xml: bytes
    strings_xml: bytes


def split_sheets(
    content: bytes, sheet_names: Sequence[str], chunk_bytes: int
) -> tuple[str, Iterator[Piece]]:
    """Return the file's status and the requested sheets as independently parsable chunks.

    The whole file is validated first, so any corruption or a missing sheet results in no chunks.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheet_members, strings_xml = _read_workbook_parts(archive)
        requested_members = [sheet_members.get(name) for name in sheet_names]
        for other_member in set(archive.namelist()) - set(requested_members):
            with archive.open(other_member) as stream:
                while stream.read(_BLOCK_BYTES):
                    pass
        if None in requested_members:
            return MISSING_SHEET, iter(())
        for member in requested_members:
            _validate_xml_member(archive, member)
    except _CORRUPT_FILE_ERRORS:
        return UNREADABLE, iter(())
    # Every chunk carries a copy of the shared strings, so scale the chunk size with them.
    chunk_size = max(chunk_bytes, 4 * len(strings_xml))
    return OK, (
        Piece(name, rows_xml, strings_xml)
        for name, member in zip(sheet_names, requested_members)
        for rows_xml in _split_sheet_xml(archive.open(member), chunk_size)
    )


def read_rows(chunk: Piece, headers: Mapping[str, bool]) -> tuple[str, list[tuple]]:
    """Return the sheet's status and, for each non-blank row, its row number and one text value per header.

    ``headers`` maps each requested header to whether its column accepts only numbers. A chunk that passed
    validation but still fails to parse is reported as unreadable, with no rows.
    """
    try:
        return _read_rows(chunk, headers)
    except _CORRUPT_FILE_ERRORS:
        return UNREADABLE, []


def _read_rows(chunk: Piece, headers: Mapping[str, bool]) -> tuple[str, list[tuple]]:
    shared_strings = [
        _join_text_runs(item) for item in _iter_elements(chunk.strings_xml, "si")
    ]
    col_numbers, rows = [None] * len(headers), []
    for row_no, cells in _iter_row_cells(chunk.rows_xml, shared_strings):
        if row_no == 1:
            first_col_by_header = {
                text: col_no
                for col_no, (text, _) in sorted(cells.items(), reverse=True)
            }
            col_numbers = [first_col_by_header.get(header) for header in headers]
        elif any(selected_cells := [cells.get(col_no) for col_no in col_numbers]):
            rows.append(
                (row_no, *map(_get_cell_text, selected_cells, headers.values()))
            )
    return MISSING_COLUMN if None in col_numbers else OK, rows


def _get_cell_text(
    cell: tuple[str | None, bool] | None, numbers_only: bool
) -> str | None:
    text, is_number = cell or (None, False)
    return text if is_number or not numbers_only else None


def _validate_xml_member(archive: zipfile.ZipFile, member: str) -> None:
    """Raise if the member is corrupt or malformed. Uses the parser that later reads it, without building a tree."""
    parser = ElementTree.XMLParser(target=object())
    with archive.open(member) as stream:
        while block := stream.read(_BLOCK_BYTES):
            parser.feed(block)
    parser.close()


def _read_workbook_parts(archive: zipfile.ZipFile) -> tuple[dict[str, str], bytes]:
    """Return a mapping of sheet names to archive members, and the shared strings XML."""

    def read_validated(member: str) -> bytes:
        _validate_xml_member(archive, member)
        return archive.read(member)

    targets, sheet_members, strings_xml = {}, {}, b""
    for rel in _iter_elements(
        read_validated("xl/_rels/workbook.xml.rels"), "Relationship"
    ):
        targets[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("xl", rel.attrib["Target"])
        ).lstrip("/")
        if rel.attrib["Type"].endswith("/sharedStrings"):
            strings_xml = read_validated(targets[rel.attrib["Id"]])
    for sheet in _iter_elements(read_validated("xl/workbook.xml"), "sheet"):
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        sheet_members[attributes["name"]] = targets[attributes["id"]]
    return sheet_members, strings_xml


def _split_sheet_xml(sheet: BinaryIO, chunk_size: int) -> Iterator[bytes]:
    """Split before a numbered row about every ``chunk_size`` bytes. Each chunk repeats the XML through the first row."""
    chunk = sheet.read(chunk_size)
    header_end = _ROW_END.search(chunk)
    prefix = (
        header_end
        and _ends_outside_unparsed_section(chunk[: header_end.end()])
        and chunk[: header_end.end()]
    )
    while block := sheet.read(chunk_size):
        if (
            prefix
            and (boundary := _NUMBERED_ROW.search(block))
            and _ends_outside_unparsed_section(chunk + block[: boundary.start()])
        ):
            yield chunk + block[: boundary.start()]
            chunk = prefix + block[boundary.start() :]
        else:
            chunk += block
    yield chunk


def _ends_outside_unparsed_section(xml: bytes) -> bool:
    """Return whether the XML ends outside any comment, CDATA section or processing instruction."""
    return all(any(section.groups()) for section in _UNPARSED_SECTION.finditer(xml))


def _iter_elements(xml: bytes, tag: str) -> Iterator[ElementTree.Element]:
    """Yield complete elements with the given tag, in any namespace. Accepts truncated XML, such as a chunk."""
    parser = ElementTree.XMLPullParser()
    suffix = "}" + tag
    for start in range(0, len(xml), 1 << 16):
        parser.feed(xml[start : start + (1 << 16)])
        parser.flush()
        for _, element in parser.read_events():
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _iter_row_cells(
    xml: bytes, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
    """Yield each row's number and ``(text, is_number)`` by column number. Text is None for error or invalid cells."""
    row_no = 0
    for row in _iter_elements(xml, "row"):
        row_no = (
            int(row.get("r"))
            if re.fullmatch("[0-9]{1,9}", row.get("r", ""))
            else row_no + 1
        )
        cell_tag, value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("c", "v", "is")
        )
        col_no, cells = 0, {}
        for cell in row.findall(cell_tag):
            col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            try:
                if cell_type == "inlineStr":
                    cells[col_no] = (
                        "".join(map(_join_text_runs, cell.findall(inline_tag))),
                        False,
                    )
                elif value and cell_type == "s":
                    cells[col_no] = shared_strings[int(value)], False
                elif value and cell_type == "n":
                    cells[col_no] = _format_decimal(value), True
                elif value:
                    cells[col_no] = None if cell_type == "e" else value, False
            except (IndexError, ValueError):
                cells[col_no] = None, False
        yield row_no, cells


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's column number: 1 for A7, 27 for AA7, or 0 if it has no column letters."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("@")
    return number


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate a string item's rich text runs, skipping phonetic hints."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        _join_text_runs(child) for child in item if child.tag.endswith(("}t", "}r"))
    )


def _format_decimal(number: str) -> str:
    """Format a number as the shortest equivalent decimal without an exponent, e.g. '7.0' becomes '7'."""
    if number.isdigit():
        return number.lstrip("0") or "0"
    return format(Decimal(repr(float(number) + 0.0)).normalize(), "f")
