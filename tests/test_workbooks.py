"""Workbook codec: round trips through Spark, hand-written XML, refusals."""

from __future__ import annotations

import datetime as dt
import decimal
import io
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterbook.plans import exports
from quarterbook.plans.reports import PeriodFrames, published_project_report
from quarterbook.sinks.workbook import encode_workbook, write_workbooks
from quarterbook.sources.inputs import PORTFOLIO, read_table
from quarterbook.sources.workbook import WorkbookError, decode_workbook, read_workbooks


def test_unit_workbooks_read_back_as_the_groups_rows(spark, sf001, tmp_path):
    report = published_project_report(PeriodFrames.read(spark, sf001).report)
    manifest = exports.unit_workbooks(report, str(tmp_path / "wb")).collect()
    sizes = {r["embrapii_02_nome_ict"]: r["count"] for r in report.groupBy("embrapii_02_nome_ict").count().collect()}
    assert {m.unit: m.rows for m in manifest} == sizes
    assert len({m.file_name for m in manifest}) == len(manifest)
    files = sorted(p.name for p in (tmp_path / "wb").iterdir())
    assert files == sorted(m.file_name for m in manifest)
    back = read_workbooks(spark, str(tmp_path / "wb"), report.drop("embrapii_02_nome_ict").schema)
    expected = report.drop("embrapii_02_nome_ict")
    assert back.drop("_file", "_row").exceptAll(expected).count() == 0
    assert expected.exceptAll(back.drop("_file", "_row")).count() == 0
    rerun = exports.unit_workbooks(report, str(tmp_path / "wb")).collect()
    assert sorted(p.name for p in (tmp_path / "wb").iterdir()) == files and len(rerun) == len(manifest)


def test_workbook_formats_are_set(spark):
    import pyarrow as pa

    table = pa.table({"v": pa.array([decimal.Decimal("1.50")], pa.decimal128(18, 2)),
                      "d": pa.array([dt.date(2024, 7, 1)], pa.date32()), "t": ["x"]})
    payload = encode_workbook(table, money=["v"], dates=["d"])
    with zipfile.ZipFile(io.BytesIO(payload)) as zf:
        styles = zf.read("xl/styles.xml").decode()
        sheet = zf.read("xl/worksheets/sheet1.xml").decode()
        workbook = zf.read("xl/workbook.xml").decode()
    assert 'formatCode="R$ #,##0.00"' in styles and 'formatCode="dd/mm/yyyy"' in styles
    assert 'width="20"' in sheet and 'name="Sheet1"' in workbook
    assert '<c r="B2" s="2"><v>45474</v></c>' in sheet


def test_decoder_reads_shared_strings_sparse_cells_and_1904_dates():
    """A hand-written workbook (made up for the test) in the shape other tools write."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    files = {
        "xl/workbook.xml": f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                           'relationships"><workbookPr date1904="1"/><sheets><sheet name="Dados" sheetId="1" '
                           'r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      'relationships"><Relationship Id="rId7" Target="worksheets/dados.xml" '
                                      'Type="x"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {ns}><si><t>name</t></si><si><t>when</t></si><si><r><t>Sã</t></r>'
                                '<r><t>o Paulo</t></r></si><si><t>amount</t></si></sst>',
        "xl/worksheets/dados.xml": f'<worksheet {ns}><sheetData>'
                                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>'
                                   '<c r="D1" t="s"><v>3</v></c></row>'
                                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>0</v></c>'
                                   '<c r="D2"><v>12.5</v></c></row>'
                                   '<row r="4"><c r="D4" t="str"><v>7</v></c></row>'
                                   '</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

    schema = StructType([StructField("name", StringType()), StructField("when", DateType()),
                         StructField("amount", DecimalType(18, 2))])
    out = decode_workbook("x.xlsx", buf.getvalue(), schema)
    assert out["name"] == ["São Paulo", None]
    assert out["when"] == [dt.date(1904, 1, 1), None]
    assert out["amount"] == [decimal.Decimal("12.50"), decimal.Decimal("7.00")]
    assert out["_row"] == [1, 3]
    with pytest.raises(WorkbookError):
        decode_workbook("x.xlsx", buf.getvalue(), StructType([StructField("missing", StringType())]))


def test_date_cells_read_as_text_where_text_is_declared():
    """Date cells, told by their number format, in a text column (a workbook made up for the test)."""
    import pyarrow as pa
    from pyspark.sql.types import StringType, StructField, StructType

    typed = ["1/7/2024", "31/02/2024", "28/02/1900", "2024-07-01", " 01/07/2024", None, "12/2024"]
    payload = encode_workbook(pa.table({"day": typed, "code": ["45474"] * 7}), dates=["day"])
    schema = StructType([StructField("day", StringType()), StructField("code", StringType())])
    assert decode_workbook("x.xlsx", payload, schema)["day"] == ["01/07/2024", *typed[1:]]
    with zipfile.ZipFile(io.BytesIO(payload)) as zf:
        parts = {name: zf.read(name) for name in zf.namelist()}
    formats = {b"dd/mm/yyyy": "01/07/2024", b"[$-416]d\\-mmm": "01/07/2024", b"General": "45474", b"0.00&quot;d&quot;": "45474", b"[Red]0": "45474"}
    for code, expected in formats.items():
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for name, data in parts.items():
                zf.writestr(name, data.replace(b"dd/mm/yyyy", code))
        assert decode_workbook("x.xlsx", buf.getvalue(), schema)["day"][0] == expected, code


def test_serial_dates_before_march_1900():
    from quarterbook.sources.workbook import serial_to_datetime

    assert serial_to_datetime(1, False) == dt.datetime(1900, 1, 1) and serial_to_datetime(61, False) == dt.datetime(1900, 3, 1)
    moment = dt.datetime(2024, 9, 30, 13, 37, 21)
    assert serial_to_datetime((moment - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1), False) == moment


def test_text_with_control_characters_and_escapes_round_trips(spark, tmp_path):
    """Made-up awkward text: control characters, markup and escape look-alikes."""
    from pyspark.sql.types import StringType, StructField, StructType

    rows = [("a\x01b", "<&>"), ("_x0041_", "  padded  "), ("Ções", None), ("line\r\nbreak\r", "")]
    df = spark.createDataFrame(rows, "x string, y string").withColumn("g", F.lit("all"))
    write_workbooks(df, "g", str(tmp_path / "w")).collect()
    schema = StructType([StructField("x", StringType()), StructField("y", StringType())])
    back = sorted((r.x, r.y) for r in read_workbooks(spark, str(tmp_path / "w"), schema).collect())
    assert back == sorted(rows)


def test_oversized_group_is_refused_before_writing(spark, tmp_path):
    df = spark.range(30).withColumn("g", F.lit("one"))
    with pytest.raises(ValueError):
        write_workbooks(df, "g", str(tmp_path / "w"), max_rows=20)
    assert not (tmp_path / "w").exists()


def test_portfolio_workbooks_round_trip(spark, sf001, tmp_path):
    portfolio = read_table(spark, sf001, "portfolio")
    write_workbooks(portfolio.withColumn("_g", F.lit(0)), "_g", str(tmp_path / "p"),
                    name_for=lambda g: f"portfolio_{g:03d}.xlsx").collect()
    back = read_workbooks(spark, str(tmp_path / "p"), PORTFOLIO)
    assert back.drop("_file", "_row").exceptAll(portfolio).count() == 0
    assert portfolio.exceptAll(back.drop("_file", "_row")).count() == 0
    assert sorted(r._row for r in back.select("_row").collect()) == list(range(1, portfolio.count() + 1))


def test_reports_are_delivered_in_key_order(spark, sf001, tmp_path):
    from quarterbook.plans.publishing import ORDER_KEYS, publish_reports

    reports = publish_reports(spark, PeriodFrames.read(spark, sf001), str(tmp_path / "published"))
    reports["unit"] = reports["unit"].limit(0)
    folder = exports.deliver_reports(reports, str(tmp_path / "out"), "202409", rows=150)
    found = exports.read_delivery(spark, folder).orderBy("report", "part").collect()
    for key, report in reports.items():
        files, total = [r for r in found if r.report == key], report.count()
        assert [r.part for r in files] == list(range(1, len(files) + 1))
        assert [r.rows for r in files] == [150] * (total // 150) + ([total % 150] if total % 150 or not total else [])
        keys = [k for r in files if r.rows for k in (r.first_key, r.last_key)]
        assert keys == sorted(keys) and (not total or keys[0] == report.agg(F.min(ORDER_KEYS[key][0])).first()[0])
        back = read_workbooks(spark, folder, report.schema, f"{key}_*.xlsx").drop("_file", "_row")
        assert back.exceptAll(report).count() == 0 == report.exceptAll(back).count()
    assert sorted(p.name for p in Path(folder).iterdir() if not p.name.startswith(".")) == ["_SUCCESS", *sorted(r.file_name for r in found)]


def test_a_failed_delivery_leaves_nothing(spark, tmp_path):
    from quarterbook.sinks.delivery import deliver

    files = spark.range(4).selectExpr("concat('f', id) file_name", "cast(if(id = 3, raise_error('stop'), 'text ') as binary) content")
    with pytest.raises(Exception, match="stop"):
        deliver(files.repartition(4), str(tmp_path), "202409")
    folder = Path(deliver(files.where("file_name < 'f2'"), str(tmp_path), "202409"))
    assert {p.name: p.read_text() for p in folder.glob("f*")} == {"f0": "text\n", "f1": "text\n"}
    assert list((tmp_path / "dt_ref=202409").glob("run_ts*")) == [folder]


def test_a_group_that_comes_in_many_batches_is_one_workbook(spark, tmp_path):
    """Rows are encoded as they come, so no group is held as a whole."""
    from quarterbook.sinks.workbook import runs_of, write_workbook

    import pyarrow as pa

    batches = [pa.RecordBatch.from_pydict({"g": ["a", "a"], "n": [1, 2]}), pa.RecordBatch.from_pydict({"g": ["a", None, None], "n": [3, 4, 5]})]
    assert [(g, [b["n"].to_pylist() for b in run]) for g, run in runs_of(batches, "g")] == [("a", [[1, 2], [3]]), (None, [[4, 5]])]
    taken = []

    def long_report():
        for at in range(3):
            taken.append(at)
            yield pa.RecordBatch.from_pydict({"n": [at * 10, at * 10 + 1]})

    out = io.BytesIO()
    assert write_workbook(out, ["n"], long_report()) == 6 and taken == [0, 1, 2]
    from pyspark.sql.types import LongType, StructField, StructType

    assert decode_workbook("x.xlsx", out.getvalue(), StructType([StructField("n", LongType())]))["n"] == [0, 1, 10, 11, 20, 21]


def test_a_workbook_is_read_some_rows_at_a_time():
    """Pieces follow one another, and only declared columns are kept."""
    import pyarrow as pa
    from pyspark.sql.types import StringType, StructField, StructType

    from quarterbook.sources.workbook import decode_pieces, iter_rows

    payload = encode_workbook(pa.table({"a": list("vwxyz"), "b": ["1", None, "3", "4", "5"], "c": ["6"] * 5}))
    pieces = list(decode_pieces("x.xlsx", payload, StructType([StructField("b", StringType())]), rows_at_once=2))
    assert [p["b"] for p in pieces] == [["1", None], ["3", "4"], ["5"]] and [p["_row"] for p in pieces] == [[1, 2], [3, 4], [5]]
    assert all(2 not in cells for _, cells in iter_rows(payload, {0, 1}))


def test_large_reports_are_sorted_in_as_many_parts_as_shuffles_have(spark, monkeypatch):
    from quarterbook.sinks import delivery

    parts, numbered = [], delivery.numbered
    monkeypatch.setattr(delivery, "numbered", lambda df, keys, files: parts.append(files) or numbered(df, keys, files))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        files = delivery.encode_report(spark.range(40).selectExpr("cast(id as string) k"), "k", ["k"], [], [], rows=15)
        assert files.count() == 3 and parts == [11]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
