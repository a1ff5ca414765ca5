"""Writing one formatted workbook (.xlsx) per group of rows.

Spark brings each group's rows together in order, and an Arrow function on an executor
encodes them as they come, so workbooks are written in parallel, no data passes through
the driver, and no group has to fit into memory. Groups above a workbook's row limit are refused before anything is
written. A workbook is written under a temporary name and renamed into place,
so a file appears whole or not at all, also when a task is retried.

Formatting: one sheet ``Sheet1``, a header row, no index column, every column
20 wide, money columns as ``R$ #,##0.00`` and date columns as ``dd/mm/yyyy``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import io
import itertools
import re
import shutil
import tempfile
import time
import unicodedata
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Data rows a worksheet can hold below its header row.
MAX_DATA_ROWS = 1_048_575
MONEY_FORMAT = "R$ #,##0.00"
DATE_FORMAT = "dd/mm/yyyy"
COLUMN_WIDTH = 20
# Rows encoded together, and bytes of a sheet that are held in memory before a temporary file takes them.
ROWS_AT_ONCE = 5_000
SHEET_IN_MEMORY = 64 << 20

_INVALID_XML = re.compile("[\x00-\x08\x0b-\x1f￾￿]")
_LOOKS_ESCAPED = re.compile(r"_(x[0-9A-Fa-f]{4}_)")
# Text that either of them changes, as Arrow writes patterns.
_TO_ESCAPE = r"[\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]|_x[0-9A-Fa-f]{4}_"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/></Relationships>')
# Cell styles: 0 general, 1 money, 2 date.
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    f'<numFmts count="2"><numFmt numFmtId="164" formatCode="{escape(MONEY_FORMAT)}"/>'
    f'<numFmt numFmtId="165" formatCode="{DATE_FORMAT}"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="165" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>'
    '</styleSheet>')
_EPOCH = dt.datetime(1899, 12, 30)
# The first day from which spreadsheet programs agree on serial dates.
_FIRST_DATE = dt.date(1900, 3, 1)
_TYPED_DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def column_letters(index: int) -> str:
    """Column reference (``A``, ``B``, ..., ``AA``) of a 0-based index."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _xml_text(value: str) -> str:
    value = _LOOKS_ESCAPED.sub(r"_x005F_\1", value)
    value = _INVALID_XML.sub(lambda m: "_x%04X_" % ord(m.group(0)), value)
    return escape(value)


def _string_cell(ref: str, value: str, style: int = 0) -> str:
    s = f' s="{style}"' if style else ""
    return f'<c r="{ref}" t="inlineStr"{s}><is><t xml:space="preserve">{_xml_text(value)}</t></is></c>'


def typed_date(text: str) -> dt.date | None:
    """The day that ``d/m/yyyy`` text names, if a date cell can hold it."""
    parts = _TYPED_DATE.fullmatch(text)
    try:
        day = dt.date(*(int(x) for x in reversed(parts.groups()))) if parts else None
    except ValueError:
        return None
    return day if day and day >= _FIRST_DATE else None


def _cell(ref: str, value, style: int) -> str:
    if value is None:
        return ""
    if style == 2 and isinstance(value, str):
        value = typed_date(value) or value
    s = f' s="{style}"' if style else ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"{s}><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)):
        return f'<c r="{ref}"{s}><v>{value}</v></c>'
    if isinstance(value, dt.datetime):
        serial = (value.replace(tzinfo=None) - _EPOCH) / dt.timedelta(days=1)
        return f'<c r="{ref}"{s}><v>{serial!r}</v></c>'
    if isinstance(value, dt.date):
        return f'<c r="{ref}"{s}><v>{(value - _EPOCH.date()).days}</v></c>'
    return _string_cell(ref, str(value), style)


def _text_cells(before: pa.Array, values: pa.Array, style: int) -> pa.Array:
    """Cells of a text column; ``before`` starts each with its reference."""
    if pc.any(pc.match_substring_regex(values, _TO_ESCAPE)).as_py():
        values = pa.array([None if v is None else _xml_text(v) for v in values.to_pylist()], values.type)
    else:
        for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            values = pc.replace_substring(values, sign, name)
    s = f' s="{style}"' if style else ""
    return _joined(before, f'" t="inlineStr"{s}><is><t xml:space="preserve">', values, "</t></is></c>")


def _joined(*parts) -> pa.Array:
    """The parts of each row as one text, null where one of them is."""
    return pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts],
                                       pa.scalar("", pa.large_string()))


def _cells(letters: str, rows: pa.Array, column: pa.Array, style: int) -> pa.Array:
    """A column's cells, null where it has no value."""
    kind, before = column.type, _joined(f'<c r="{letters}', rows)
    if pa.types.is_string(kind) and style != 2:
        return _text_cells(before, column.cast(pa.large_string()), style)
    if pa.types.is_integer(kind) or pa.types.is_decimal(kind) and 0 <= kind.scale <= 6:
        return _joined(before, f'" s="{style}"><v>' if style else '"><v>', column.cast(pa.large_string()), "</v></c>")
    # Dates and other values repeat, so each distinct one is written once.
    distinct = column.dictionary_encode()
    written = [_cell("", v, style).removeprefix('<c r="') or None for v in distinct.dictionary.to_pylist()]
    return _joined(before, pa.array(written, pa.large_string()).take(distinct.indices))


def write_workbook(target: BinaryIO, names: Sequence[str], batches: Iterable[pa.RecordBatch | pa.Table],
                   money: Sequence[str] = (), dates: Sequence[str] = ()) -> int:
    """Writes an .xlsx file with the rows of ``batches`` on Sheet1 below a header row; returns their number.

    Rows are encoded some thousand at a time, and a long sheet waits in a temporary file,
    so memory doesn't grow with it. The file ends with a newline. Text in ``dates``
    columns becomes a date cell where it is a ``d/m/yyyy`` date.
    """
    styles = [1 if n in money else 2 if n in dates else 0 for n in names]
    letters = [column_letters(i) for i in range(len(names))]
    cols = "".join(f'<col min="{i + 1}" max="{i + 1}" width="{COLUMN_WIDTH}" customWidth="1"'
                   + (f' style="{st}"' if st else "") + "/>" for i, st in enumerate(styles))
    count = 0
    with tempfile.SpooledTemporaryFile(SHEET_IN_MEMORY) as sheet:
        sheet.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                     '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                     f"<cols>{cols}</cols><sheetData>"
                     '<row r="1">' + "".join(_string_cell(f"{letters[i]}1", n) for i, n in enumerate(names)) + "</row>").encode())
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = pa.table(batch.slice(at, ROWS_AT_ONCE)).combine_chunks()
                numbers = pa.array(range(count + 2, count + 2 + piece.num_rows)).cast(pa.large_string())
                cells = [_cells(letters[i], numbers, piece[n].combine_chunks(), styles[i]) for i, n in enumerate(names)]
                text = pa.large_string()
                rows = pc.binary_join_element_wise(
                    pa.scalar('<row r="', text), numbers, pa.scalar('">', text), *cells, pa.scalar("</row>", text), pa.scalar("", text),
                    null_handling="replace", null_replacement="")
                sheet.write("".join(rows.to_pylist()).encode())
                count += piece.num_rows
        sheet.write(b"</sheetData></worksheet>")
        entry = zipfile.ZipInfo("xl/worksheets/sheet1.xml", time.localtime()[:6])
        entry.compress_type, entry.file_size = zipfile.ZIP_DEFLATED, sheet.tell()
        sheet.seek(0)
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.comment = b"\n"
            zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
            zf.writestr("_rels/.rels", _ROOT_RELS)
            zf.writestr("xl/workbook.xml", _WORKBOOK)
            zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
            zf.writestr("xl/styles.xml", _STYLES)
            with zf.open(entry, "w") as stored:
                shutil.copyfileobj(sheet, stored, 1 << 20)
    return count


def encode_workbook(table: pa.Table, money: Sequence[str] = (), dates: Sequence[str] = ()) -> bytes:
    """The .xlsx file of :func:`write_workbook` with the rows of ``table``."""
    out = io.BytesIO()
    write_workbook(out, table.column_names, [table], money, dates)
    return out.getvalue()


def runs_of(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """``value, batches`` of each run of rows that are equal in ``column``, as they come."""
    def pieces():
        for batch in batches:
            ends = pc.run_end_encode(batch.column(column)) if batch.num_rows else None
            begin = 0
            for end, value in zip(ends.run_ends.to_pylist(), ends.values.to_pylist()) if ends is not None else ():
                yield value, batch.slice(begin, end - begin)
                begin = end

    for value, run in itertools.groupby(pieces(), key=lambda piece: piece[0]):
        yield value, (piece for _, piece in run)


def workbook_name(prefix: str, group) -> str:
    """File name unique per group value: readable part plus a hash of the value."""
    text = "null" if group is None else str(group)
    ascii_text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    slug = re.sub(r"[^A-Za-z0-9]+", "_", ascii_text).strip("_")[:40] or "group"
    digest = hashlib.sha1(repr(group).encode("utf-8")).hexdigest()[:10]
    return f"{prefix}_{slug}_{digest}.xlsx"


@contextmanager
def new_file(directory: str, name: str) -> Iterator[BinaryIO]:
    """A stream whose content becomes ``directory/name`` at the end (temporary name, then rename)."""
    fs, base = pafs.FileSystem.from_uri(directory)
    fs.create_dir(base, recursive=True)
    tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as stream:
        yield stream
    fs.move(tmp, f"{base}/{name}")


def put_file(directory: str, name: str, payload: bytes) -> None:
    """Writes ``payload`` to ``directory/name`` atomically."""
    with new_file(directory, name) as stream:
        stream.write(payload)


MANIFEST_SCHEMA = "group string, rows long, file_name string"


def write_workbooks(df: DataFrame, group_col: str, directory: str, money: Sequence[str] = (),
                    dates: Sequence[str] = (), prefix: str = "workbook",
                    max_rows: int = MAX_DATA_ROWS, order_by: Sequence[str] = (),
                    name_for=None) -> DataFrame:
    """One workbook per value of ``group_col`` (null is its own group) under
    ``directory``; returns the manifest (group, rows, file_name) of files written.

    The group column itself is not written. Rows keep ``order_by`` order.
    ``name_for`` maps a group value to its file name (default: a readable part
    plus a hash of the value).
    """
    from quarterbook.session import ship_package

    ship_package(df.sparkSession)
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"))
    if sizes.where(F.col("n") > max_rows).limit(1).count():
        raise ValueError(f"a group of {group_col} holds more than {max_rows} rows, over a worksheet's limit")
    data_cols = [c for c in df.columns if c != group_col]
    money, dates = tuple(money), tuple(dates)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in runs_of(batches, group_col):
            name = name_for(group) if name_for is not None else workbook_name(prefix, group)
            # Zip files need a stream that can go back, which storage may not offer.
            with tempfile.SpooledTemporaryFile(SHEET_IN_MEMORY) as workbook:
                count = write_workbook(workbook, data_cols, rows, money, dates)
                workbook.seek(0)
                with new_file(directory, name) as stream:
                    shutil.copyfileobj(workbook, stream, 1 << 20)
            yield pa.RecordBatch.from_arrays([pa.array([None if group is None else str(group)], pa.string()), pa.array([count], pa.int64()),
                                              pa.array([name], pa.string())], names=["group", "rows", "file_name"])

    return df.repartition(group_col).sortWithinPartitions(group_col, *order_by).mapInArrow(encode, MANIFEST_SCHEMA)
