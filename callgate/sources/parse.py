"""Decoding of submitted file bytes into header and text records.

These helpers run inside Spark tasks (see :mod:`callgate.sources.readers`), one
file at a time. They only turn the bytes of a single file into rows; every
decision that spans files (matching, validation, counting) is made by Spark.

Delimited text (CSV, TSV)
    * UTF-8, with each invalid byte sequence replaced by U+FFFD and a leading
      byte-order mark dropped.
    * A field that starts with a double quote is quoted: ``""`` inside it is a
      literal quote, and delimiters and line breaks inside it are data.
    * Records end at LF or CRLF; empty lines are skipped.
    * Record 1 is the header; empty fields of data records are NULL.

Workbooks (XLSX)
    The first sheet in workbook order is decoded with the standard library
    (``zipfile`` plus ``xml.etree``): shared and inline strings, booleans,
    date serials in the 1900 and 1904 systems, and numbers as the shortest
    text that reads back to the same double.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from dataclasses import dataclass, field

import pyarrow as pa

csv.field_size_limit(2**31 - 1)

BOM = "\ufeff"
REPLACEMENT = "\ufffd"
# Delimiters considered when sniffing a .csv file, in tie-break order.
SNIFF_CANDIDATES = (",", ";", "\t", "|")
RECORDS_PACKED = 4096  # at a time


class PackedRecords:
    """The records of a file as Arrow arrays, which take little more memory than
    their text. Python lists of the same values take about ten times as much."""

    def __init__(self):
        self._packed, self._open = [], []

    def append(self, record: list) -> None:
        self._open.append(record)
        if len(self._open) == RECORDS_PACKED:
            self._pack()

    def _pack(self) -> None:
        self._packed.append(pa.array(self._open, pa.list_(pa.string())))
        self._open = []

    def arrays(self) -> list[pa.Array]:
        if self._open:
            self._pack()
        return self._packed


@dataclass
class ParsedFile:
    """Outcome of decoding one file."""

    header: list | None = None
    records: list | PackedRecords = field(default_factory=list)
    record_count: int = 0
    ragged: int = 0
    replaced: int = 0
    corrupt: bool = False
    delimiter: str | None = None


def decode_text(content: bytes) -> tuple[str, int]:
    """Decode UTF-8 leniently; return the text (BOM dropped) and the number
    of replacement characters the decoding produced."""
    text = content.decode("utf-8", errors="replace")
    replaced = text.count(REPLACEMENT) - content.count(b"\xef\xbf\xbd")
    if text.startswith(BOM):
        text = text[1:]
    return text, replaced


def first_record(text: str) -> str:
    """Text up to the first line break that is not inside double quotes."""
    in_quotes = False
    for i, ch in enumerate(text):
        if ch == '"':
            in_quotes = not in_quotes
        elif ch == "\n" and not in_quotes:
            return text[:i]
    return text


def sniff_delimiter(text: str) -> str:
    """Pick the candidate delimiter that occurs most often outside quotes in
    the first record; ties go to the earlier candidate; default ','."""
    counts = dict.fromkeys(SNIFF_CANDIDATES, 0)
    in_quotes = False
    for ch in first_record(text):
        if ch == '"':
            in_quotes = not in_quotes
        elif not in_quotes and ch in counts:
            counts[ch] += 1
    best = max(SNIFF_CANDIDATES, key=lambda c: (counts[c], -SNIFF_CANDIDATES.index(c)))
    return best if counts[best] > 0 else ","


_LONE_CR = re.compile(r"\r(?!\n)")


def _no_records(packed: bool) -> ParsedFile:
    return ParsedFile(records=PackedRecords()) if packed else ParsedFile()


def parse_delimited(content: bytes, delimiter: str | None, keep_records: bool, packed: bool = False) -> ParsedFile:
    """Parse CSV/TSV bytes. ``delimiter=None`` sniffs it from the header."""
    text, replaced = decode_text(content)
    if delimiter is None:
        delimiter = sniff_delimiter(text)
    out = _no_records(packed)
    out.replaced, out.delimiter = replaced, delimiter
    # Only LF and CRLF end a record, but the reader also stops at a lone CR, so a
    # character that the text does not hold stands in for it meanwhile.
    stand_in = None
    if _LONE_CR.search(text):
        stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        text = _LONE_CR.sub(stand_in, text)
    reader = csv.reader(
        io.StringIO(text, newline=""),
        delimiter=delimiter,
        quotechar='"',
        doublequote=True,
        strict=False,
    )
    width = None
    try:
        for row in reader:
            if not row:
                continue
            if stand_in:
                row = [v.replace(stand_in, "\r") for v in row]
            if width is None:
                out.header = row
                width = len(row)
                continue
            out.record_count += 1
            if len(row) != width:
                out.ragged += 1
            elif keep_records:
                out.records.append([v if v != "" else None for v in row])
    except csv.Error:
        out.corrupt = True
    if out.ragged or out.corrupt:
        out.records = _no_records(packed).records
    return out


_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show a calendar date (ECMA-376 18.8.30 and the
# East Asian date formats).
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 50, 51, 52, 53, 54, 55, 56, 57, 58])
_CELL_REF = re.compile(r"([A-Za-z]+)")


def _column_index(ref: str | None) -> int | None:
    if not ref:
        return None
    m = _CELL_REF.match(ref)
    if not m:
        return None
    idx = 0
    for ch in m.group(1).upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return "y" in stripped or "d" in stripped


def _text_of(node) -> str:
    """The text of a string item: its own and that of its runs, without the
    phonetic guides beside them."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.findall(path, _NS))


def format_number(value: float) -> str:
    """Shortest decimal text that reads back to the same double."""
    if value.is_integer():
        return str(int(value))
    return repr(value)


def parse_xlsx(content: bytes, keep_records: bool, packed: bool = False) -> ParsedFile:
    """Decode the first sheet of a workbook. Whatever goes wrong while decoding
    one file makes that file corrupt and nothing else."""
    out = _no_records(packed)
    width = 0
    try:
        for number, cells in _xlsx_rows(content):
            if out.header is None:
                # The header is sheet row 1; a sheet that starts further down has none.
                head = cells if number == 1 else {}
                width = max((i + 1 for i, v in head.items() if v is not None), default=0)
                out.header = [head.get(i) for i in range(width)]
                if number == 1:
                    continue
            out.record_count += 1
            if keep_records:
                out.records.append([cells.get(i) for i in range(width)])
    except Exception:
        out = _no_records(packed)
        out.corrupt = True
        return out
    out.header = out.header or []
    return out


def _sheet_rows(sheet):
    """The rows of a sheet's XML, each emptied before the next one is used."""
    depth, inside = 0, False
    for event, node in ET.iterparse(sheet, ("start", "end")):
        if event == "start":
            depth += 1
            inside = inside or (depth == 2 and node.tag == f"{{{_NS['m']}}}sheetData")
            continue
        depth -= 1
        if inside and depth == 2:
            if node.tag == f"{{{_NS['m']}}}row":
                yield node
            node.clear()


def _xlsx_rows(content: bytes):
    zf = zipfile.ZipFile(io.BytesIO(content))
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = workbook.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904", "").lower() in ("1", "true")
    first_sheet = workbook.find("m:sheets", _NS)[0]
    rid = first_sheet.get(_REL_ID)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
    sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target

    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
    date_styles: set[int] = set()
    if "xl/styles.xml" in names:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {}
        fmts = styles.find("m:numFmts", _NS)
        if fmts is not None:
            for f in fmts.findall("m:numFmt", _NS):
                custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
        xfs = styles.find("m:cellXfs", _NS)
        if xfs is not None:
            for i, xf in enumerate(xfs.findall("m:xf", _NS)):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                    date_styles.add(i)
    epoch = _dt.date(1904, 1, 1) if date1904 else _dt.date(1899, 12, 30)

    number = 0
    for row in _sheet_rows(zf.open(sheet_path)):
        number = int(row.get("r", number + 1))
        cells: dict[int, str | None] = {}
        nxt = 0
        for c in row.findall("m:c", _NS):
            col = _column_index(c.get("r"))
            if col is None:
                col = nxt
            nxt = col + 1
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                text = _text_of(node) if node is not None else None
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "true" if v.text.strip() in ("1", "true") else "false"
            elif kind in ("str", "e", "d"):
                text = v.text
            else:
                value = float(v.text)
                if int(c.get("s", "0")) in date_styles:
                    text = (epoch + _dt.timedelta(days=int(value // 1))).isoformat()
                else:
                    text = format_number(value)
            cells[col] = text if text != "" else None
        yield number, cells


def parse_file(content: bytes | None, fmt: str | None, keep_records: bool, packed: bool = False) -> ParsedFile:
    """Dispatch on the reader format ('csv', 'tsv' or 'xlsx'). Records are kept as
    lists, or ``packed``."""
    if content is None or len(content) == 0 or fmt is None:
        return _no_records(packed)
    if fmt == "xlsx":
        return parse_xlsx(content, keep_records, packed)
    return parse_delimited(content, "\t" if fmt == "tsv" else None, keep_records, packed)
