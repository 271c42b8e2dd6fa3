"""Helpers for building .xlsx files and parsing them independently of the library's reader."""

from __future__ import annotations

import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _build_relationships_xml(relationships):
    elements = (
        f'<Relationship Id="r{n}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def build_workbook(sheets, strings="", styles="", properties=""):
    """Build a workbook from XML fragments. Sheet parts are numbered in reverse to simulate reordered sheets."""
    parts = {
        f"worksheets/sheet{len(sheets) - n}.xml": data
        for n, data in enumerate(sheets.values())
    }
    relationships = [
        *(("worksheet", part) for part in parts),
        ("sharedStrings", "/xl/strings.xml"),
        ("styles", "styles.xml"),
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    files = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{OFFICE_RELS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/strings.xml": f"<sst {MAIN_XMLNS}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{styles}</styleSheet>",
        **{
            f"xl/{part}": f"<worksheet {MAIN_XMLNS}><sheetData>{data}</sheetData></worksheet>"
            for part, data in parts.items()
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def build_sheet_xml(rows, first_row=1):
    def build_cell_xml(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{html.escape(text)}</t></is></c>'
        )

    return "".join(
        f'<row r="{n}">{"".join(map(build_cell_xml, row))}</row>'
        for n, row in enumerate(rows, first_row)
    )


def build_export_workbook(market, lines, headers=None):
    """Build a workbook in the export format of ``market``. ``lines`` are dicts keyed by export column."""
    headers = headers or market.headers
    rows = [
        list(headers.values()),
        *([line.get(name) for name in headers] for line in lines),
    ]
    return build_workbook(
        {market.sheet or "Sheet1": build_sheet_xml(rows, market.header_row)}
    )


def drop(landing_dir, platform, uploaded_at, file_name, content):
    """Write a file to its platform and upload time partition in a landing directory."""
    path = Path(
        landing_dir,
        f"platform={quote(platform)}",
        f"uploaded_at={quote(uploaded_at.isoformat())}",
        quote(file_name),
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def parse_workbook_with_regex(content, market):
    """Parse a workbook into (status, missing headers, {row number: {column: text}}). Only handles simple XML."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable", None, {}
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheets = dict(
        re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    )
    rel_id = sheets.get(market.sheet or next(iter(sheets)))
    if rel_id is None:
        return "no_sheet", None, {}

    def extract_text(xml):
        return html.unescape(re.sub("<.*?>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    sheet_xml = parts[
        "xl/"
        + re.search(
            f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    column_names, rows = {}, {}
    for column_ref, row_number, attributes, xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', sheet_xml
    ):
        value = (
            shared_strings[int(extract_text(xml))]
            if 't="s"' in attributes
            else extract_text(xml)
        )
        if 's="1"' in attributes:
            value = f"{datetime(1899, 12, 30) + timedelta(days=float(value), milliseconds=500):%Y-%m-%d %H:%M:%S}"
        if int(row_number) == market.header_row:
            unmapped = [
                name
                for name, header in market.headers.items()
                if header == value and name not in column_names.values()
            ]
            column_names.update((column_ref, name) for name in unmapped)
        elif value and column_ref in column_names:
            rows.setdefault(int(row_number), {})[column_names[column_ref]] = value
    missing = sorted(
        header
        for name, header in market.headers.items()
        if name not in column_names.values()
    )
    return ("missing_headers", missing, {}) if missing else ("accepted", [], rows)
