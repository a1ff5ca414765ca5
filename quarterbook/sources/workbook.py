"""Reading spreadsheet workbooks (.xlsx) in parallel into one typed table.

Files are listed and read by Spark's ``binaryFile`` source, one whole file per
row, and decoded on the executors by an Arrow batch function: a workbook is
never split, and many workbooks decode in parallel. Only the first sheet is
read; its first row is the header. Declared columns are looked up by header
name (extra sheet columns are ignored, a missing one is an error) and cells are
converted to the declared types. ``_file`` (file name) and ``_row`` (1-based
data row within the sheet) are added.

The decoder covers what spreadsheet tools write for tabular data: shared and
inline strings, numbers, booleans, sparse cells and serial dates in both the
1900 and 1904 systems. A date cell is a number whose format shows a date; where
text is declared it reads as ``dd/mm/yyyy``, the way people type dates in the
same columns.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import itertools
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % NS["m"]
# Rows decoded together.
ROWS_AT_ONCE = 5_000
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Built-in number formats that show a date.
_DATE_FORMATS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)}
# Parts of a format that are shown as they stand, or set a colour or condition.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|_.|\*.')


class WorkbookError(ValueError):
    """A workbook lacks a declared column or cannot be decoded."""


def column_index(letters: str) -> int:
    """0-based index of a column reference such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text(node) -> str:
    """Concatenated text runs of a string item (<si> or <is>)."""
    parts = [t.text or "" for t in node.iter(_M + "t")]
    return _unescape("".join(parts))


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = wb.find("m:sheets/m:sheet", NS)
    if sheet is None:
        raise WorkbookError("workbook has no sheet")
    rid = sheet.get("{%s}id" % NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            return path, date1904
    raise WorkbookError("first sheet not found in workbook relationships")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text(si) for si in ET.fromstring(data).findall("m:si", NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """The cell styles whose number format shows a date."""
    try:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    dated = {f.get("numFmtId") for f in styles.findall("m:numFmts/m:numFmt", NS)
             if re.search("[dy]", _FORMAT_TEXT.sub("", f.get("formatCode", "")).lower().replace("general", ""))}
    dated |= {str(k) for k in _DATE_FORMATS}
    return {str(k) for k, xf in enumerate(styles.findall("m:cellXfs/m:xf", NS)) if xf.get("numFmtId") in dated}


def iter_rows(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, dict[int, object]]]:
    """Yields (sheet row number, {column index: raw value}) of the first sheet.

    Raw values are str, bool, :class:`Number` or, for cells that hold an ISO date, a
    datetime. The caller converts them by declared type. Once ``wanted`` holds column
    indices, which may be after the header row, cells of other columns may be left out; a
    row keeps at least one of its values.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path, _ = _first_sheet(zf)
        shared, date_styles = _shared_strings(zf), _date_styles(zf)
        row, cell, content_tag, text_tag, value_tag = (_M + tag for tag in ("row", "c", "is", "t", "v"))
        index_of: dict[str, int] = {}
        with zf.open(path) as sheet:
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != row:
                    continue
                cells: dict[int, object] = {}
                for c in elem.iterfind(cell):
                    ref = c.get("r")
                    if ref:
                        letters = ref.rstrip("0123456789")
                        idx = index_of.get(letters)
                        if idx is None:
                            idx = index_of[letters] = column_index(letters)
                    else:
                        idx = len(cells)
                    if wanted and ref and cells and idx not in wanted:
                        continue
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        node = c.find(content_tag)
                        if node is None:
                            continue
                        if len(node) == 1 and node[0].tag == text_tag:
                            text = node[0].text or ""
                            cells[idx] = _unescape(text) if "_x" in text else text
                        else:
                            cells[idx] = _text(node)
                        continue
                    v = c.find(value_tag)
                    if v is None or v.text is None:
                        continue
                    if kind == "s":
                        value = shared[int(v.text)]
                    elif kind in ("str", "e"):
                        value = _unescape(v.text)
                    elif kind == "b":
                        value = v.text == "1"
                    elif kind == "d":
                        value = dt.datetime.fromisoformat(v.text.strip()).replace(tzinfo=None)
                    else:
                        value = Number(v.text)
                        value.text = v.text.strip()
                        value.dated = c.get("s") in date_styles
                    cells[idx] = value
                yield int(elem.get("r") or 0), cells
                elem.clear()


class Number(float):
    """A numeric cell; ``text`` keeps the digits that a float may not hold, ``dated`` tells a date cell."""

    text: str
    dated: bool


def workbook_date1904(content: bytes) -> bool:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        return _first_sheet(zf)[1]


def serial_to_datetime(serial: float, date1904: bool) -> dt.datetime:
    """Spreadsheet serial day number to a naive datetime, to the millisecond.

    The 1900 system counts a 29 February 1900, so days before it are one further on.
    """
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30 if serial >= 60 else 31)
    return epoch + dt.timedelta(milliseconds=round(serial * 86_400_000))


def _number_text(value: float) -> str:
    return str(int(value)) if value.is_integer() else repr(value)


def _convert(value, dtype, date1904: bool):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        if isinstance(value, bool):
            return "TRUE" if value else "FALSE"
        if getattr(value, "dated", False):
            value = serial_to_datetime(value, date1904)
        if isinstance(value, dt.datetime):
            return value.strftime("%d/%m/%Y")
        return _number_text(value) if isinstance(value, float) else value
    if isinstance(dtype, DecimalType):
        if isinstance(value, str):
            value = value.strip()
            if not value:
                return None
        q = decimal.Decimal(1).scaleb(-dtype.scale)
        text = value.text if isinstance(value, Number) else str(value)
        return decimal.Decimal(text).quantize(q, rounding=decimal.ROUND_HALF_EVEN)
    if isinstance(dtype, (LongType, IntegerType)):
        return int(float(value))
    if isinstance(dtype, DoubleType):
        return float(value)
    if isinstance(dtype, BooleanType):
        return bool(value)
    if isinstance(dtype, (TimestampNTZType, DateType)):
        if isinstance(value, float):
            stamp = serial_to_datetime(value, date1904)
        elif isinstance(value, dt.datetime):
            stamp = value
        else:
            stamp = dt.datetime.fromisoformat(value)
        return stamp.date() if isinstance(dtype, DateType) else stamp
    raise WorkbookError(f"unsupported declared type {dtype}")


def decode_pieces(name: str, content: bytes, schema: StructType, rows_at_once: int = ROWS_AT_ONCE) -> Iterator[dict[str, list]]:
    """Columns of one workbook's data rows under ``schema`` plus _file and _row, some rows at a time."""
    date1904 = workbook_date1904(content)
    wanted: set[int] = set()
    rows = iter_rows(content, wanted)
    header_r, header = next(rows, (0, {}))
    positions = {str(v): i for i, v in sorted(header.items(), reverse=True)}
    missing = [f.name for f in schema.fields if f.name not in positions]
    if missing:
        raise WorkbookError(f"{name}: declared column(s) missing: {', '.join(missing)}")
    wanted.update(positions[f.name] for f in schema.fields)
    fields = [(positions[f.name], f.dataType, isinstance(f.dataType, StringType)) for f in schema.fields]
    filled = ((r, cells) for r, cells in rows if cells)
    first = True
    while (piece := list(itertools.islice(filled, rows_at_once))) or first:
        first = False
        out: dict[str, list] = {}
        for f, (at, dtype, is_text) in zip(schema.fields, fields):
            values = [cells.get(at) for _, cells in piece]
            out[f.name] = [v if v is None or is_text and type(v) is str else _convert(v, dtype, date1904) for v in values]
        out["_file"], out["_row"] = [name] * len(piece), [r - header_r for r, _ in piece]
        yield out


def decode_workbook(name: str, content: bytes, schema: StructType) -> dict[str, list]:
    """All of :func:`decode_pieces` at once."""
    return next(decode_pieces(name, content, schema, sys.maxsize))


def with_source_columns(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("_file", StringType(), False),
                                             StructField("_row", LongType(), False)])


def read_workbooks(spark: SparkSession, location: str, schema: StructType,
                   pattern: str = "*.xlsx", recursive: bool = True) -> DataFrame:
    """Every workbook under ``location`` whose name matches ``pattern``, decoded
    in parallel under ``schema``, with ``_file`` and ``_row``."""
    from quarterbook.session import ship_package

    ship_package(spark)
    out_schema = with_source_columns(schema)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for columns in decode_pieces(posixpath.basename(path.as_py()), content.as_buffer(), schema):
                    yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", str(recursive).lower()).load(location).select("path", "content"))
    return files.mapInArrow(decode, out_schema)


def _arrow_type(dtype):
    if isinstance(dtype, StringType):
        return pa.string()
    if isinstance(dtype, DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    if isinstance(dtype, LongType):
        return pa.int64()
    if isinstance(dtype, IntegerType):
        return pa.int32()
    if isinstance(dtype, DoubleType):
        return pa.float64()
    if isinstance(dtype, BooleanType):
        return pa.bool_()
    if isinstance(dtype, DateType):
        return pa.date32()
    if isinstance(dtype, TimestampNTZType):
        return pa.timestamp("us")
    raise WorkbookError(f"unsupported declared type {dtype}")
