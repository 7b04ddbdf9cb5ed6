"""Helpers for writing small XLSX files and parsing the sample workbooks with regular expressions."""

import html
import io
import re
import zipfile
from dataclasses import dataclass

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def _cell(reference: str, value) -> str:
    if isinstance(value, str):
        value = RawCell(
            "inlineStr", f'<is><t xml:space="preserve">{html.escape(value)}</t></is>'
        )
    elif not isinstance(value, RawCell):
        value = RawCell("n", "" if value is None else f"<v>{value}</v>")
    return f'<c r="{reference}" t="{value.kind}">{value.xml}</c>'


def _sheet(rows) -> str:
    body = ""
    for row_number, row in enumerate(rows, 1):
        cells = "".join(
            _cell(f"{chr(65 + i)}{row_number}", value) for i, value in enumerate(row)
        )
        body += f'<row r="{row_number}">{cells}</row>'
    return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'


def _relationships(rel_type: str, targets) -> str:
    entries = [
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for i, path in enumerate(targets)
    ]
    return f"<Relationships>{''.join(entries)}</Relationships>"


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build an uncompressed workbook whose worksheet files are numbered in reverse sheet order."""
    paths = [f"xl/worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    entries = "".join(
        f'<sheet name="{html.escape(name)}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", _relationships("officeDocument", ["xl/workbook.xml"])
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            _relationships("worksheet", [f"/{path}" for path in paths]),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{entries}</sheets></workbook>',
        )
        for path, rows in zip(paths, sheets.values()):
            archive.writestr(path, _sheet(rows))
    return buffer.getvalue()


def _extract_text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))


def read_grids(
    content: bytes | None,
) -> dict[str, dict[tuple[int, int], object]] | None:
    """Return each sheet's cells keyed by (row, column): a string, a float, or ``...`` for an error or boolean."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        targets = dict(
            re.findall(
                r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]+)"',
                parts["xl/_rels/workbook.xml.rels"],
            )
        )
    except (zipfile.BadZipFile, KeyError):
        return None
    shared_strings = [
        _extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    grids = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        grid = grids[html.unescape(name)] = {}
        cells = re.findall(
            r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
            re.S,
        )
        for column_letter, row, cell_type, xml in cells:
            raw_value = "".join(re.findall(r"<v>(.*)</v>", xml)) or _extract_text(xml)
            if raw_value:
                converters = {
                    "s": lambda i: shared_strings[int(i)],
                    "": float,
                    "n": float,
                    "inlineStr": str,
                    "str": str,
                }
                grid[int(row), ord(column_letter) - 64] = (
                    converters[cell_type](raw_value) if cell_type in converters else ...
                )
    return grids
