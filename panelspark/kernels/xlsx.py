"""Extract the cells of an XLSX file as strings. Interpreting the values is left to Spark."""

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

SHEETS_SCHEMA = """array<struct<name: string, headers: array<string>,
    rows: array<struct<sheet_row: int, cells: array<string>>>>>"""
UNPACKED_BYTES = 1 << 20

_STRING_LIST_TYPE = pa.list_(pa.string())
_ROWS_ARROW_TYPE = pa.list_(
    pa.struct({"sheet_row": pa.int32(), "cells": _STRING_LIST_TYPE})
)
_SHEETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"name": pa.string(), "headers": _STRING_LIST_TYPE, "rows": _ROWS_ARROW_TYPE}
    )
)
_TEXT_CELL_TYPES = ("s", "inlineStr", "str")
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
_XML_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


def _get_namespace(element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _read_relationships(archive, part_path: str) -> dict[str, str]:
    """Return the paths of the parts that ``part_path`` references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _extract_text(item, ns: str) -> str:
    """Return the plain or rich text of a string item, excluding phonetic hints."""
    return "".join(
        node.text or ""
        for run in (item, *item.findall(f"{ns}r"))
        for node in run.findall(f"{ns}t")
    )


def _parse_column_number(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"Bad cell reference {reference!r}")
    return number


def _parse_cells(
    row, ns: str, shared_strings: list[str], text_only: bool
) -> list[str | None]:
    """Return a row's values up to its last non-empty cell. With ``text_only``, non-text values become empty strings."""
    values, column_number, value_tag = {}, 0, f"{ns}v"
    for cell in row.findall(f"{ns}c"):
        reference = cell.get("r")
        cell_type = cell.get("t")
        value = cell.findtext(value_tag)
        column_number = (
            _parse_column_number(reference) if reference else column_number + 1
        )
        if cell_type == "inlineStr":
            value = "".join(_extract_text(item, ns) for item in cell.findall(f"{ns}is"))
        elif value and cell_type == "s":
            value = shared_strings[int(value)]
        elif value and cell_type == "b":
            value = "TRUE" if value == "1" else "FALSE"
        if value:
            values[column_number] = (
                "" if text_only and cell_type not in _TEXT_CELL_TYPES else value
            )
    return [
        values.get(column_number)
        for column_number in range(1, max(values, default=0) + 1)
    ]


def _parse_sheet(name: str, xml: bytes, shared_strings: list[str]) -> tuple:
    root = ElementTree.fromstring(xml)
    ns, rows, row_number = _get_namespace(root), {}, 0
    for row in root.iterfind(f"{ns}sheetData/{ns}row"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_ROWS:
            raise ValueError(f"Bad row number {row_number}")
        if cells := _parse_cells(row, ns, shared_strings, text_only=row_number == 1):
            rows[row_number] = cells
    num_columns = max(map(len, rows.values()), default=0)
    headers = [header or "" for header in rows.pop(1, [])]
    return name, headers + [""] * (num_columns - len(headers)), list(rows.items())


def read_sheets(content: bytes | None) -> list[tuple] | None:
    """Return each sheet's name, headers (one per column) and data rows, or None if the file is not a valid workbook."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if archive.testzip():
                return None
            workbook_path = _read_relationships(archive, "")["officeDocument"]
            part_paths, shared_strings, sheets = (
                _read_relationships(archive, workbook_path),
                [],
                [],
            )
            if "sharedStrings" in part_paths:
                string_table = ElementTree.fromstring(
                    archive.read(part_paths["sharedStrings"])
                )
                shared_strings = [
                    _extract_text(item, _get_namespace(string_table))
                    for item in string_table
                ]
            for sheet in ElementTree.fromstring(archive.read(workbook_path)).iterfind(
                "{*}sheets/{*}sheet"
            ):
                (rel_id,) = [
                    value for name, value in sheet.items() if name.endswith("}id")
                ]
                sheets.append(
                    _parse_sheet(
                        sheet.attrib["name"],
                        archive.read(part_paths[rel_id]),
                        shared_strings,
                    )
                )
            return sheets or None
    except (*_ZIP_ERRORS, *_XML_ERRORS):
        return None


def unpack_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with the ``sheets`` from ``read_sheets``, flushing whenever they reach ``UNPACKED_BYTES``.

    Each workbook is converted to Arrow immediately to limit the number of live Python objects.
    """
    for batch in batches:
        passthrough = batch.drop_columns("content")
        buffer = []
        buffer_bytes = 0
        for end, content in enumerate(batch["content"], 1):
            buffer.append(pa.array([read_sheets(content.as_py())], _SHEETS_ARROW_TYPE))
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= UNPACKED_BYTES or end == len(batch):
                yield passthrough[end - len(buffer) : end].append_column(
                    "sheets", pa.concat_arrays(buffer)
                )
                buffer, buffer_bytes = [], 0
