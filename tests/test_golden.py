"""A small hand-worked period (all rows made up) through the three reports.

Cases covered: name folding and aliases, a municipality the lookup misses, an
industry code the classification lacks, a company registered twice, a repeated
project-company pair, a missing tax id, the private label for a missing
institution type, the cut-off and quarter boundaries with unpadded and invalid
dates, a project without companies, an unregistered company, filings after the
cut-off and filings credited to another unit than the project's.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from quarterbook.plans.reports import PeriodFrames, published_project_report
from quarterbook.sources.inputs import SCHEMAS, Inputs


@pytest.fixture(scope="module")
def golden_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")

    def ts(text: str) -> dt.datetime:
        return dt.datetime.strptime(text, "%d/%m/%Y")

    tables = {
        "ibge_municipios": [("3550308", "São Paulo", "SP", "35"), ("3304557", "Rio de Janeiro", "RJ", "33"),
                            ("3530706", "Mogi Guaçu", "SP", "35")],
        "cnae_ibge": [("K1", "Software"), ("K2", "Motores")],
        "informacoes_empresas": [("C1", "Alfa", "são paulo", "SP", "Micro", "K1"),
                                 ("C2", "Beta", "Mogi-Guaçu", "SP", "Grande", "K2"),
                                 ("C3", "Gama", None, "SP", "Micro", "K9"),
                                 ("C5", "Delta", "São Paulo", "SP", "Micro", "K1"),
                                 ("C5", "Delta", "São Paulo", "SP", "Micro", "K1")],
        "info_unidades_embrapii": [("U1", "Botafogo", "RJ", "Instituição Privada"),
                                   ("U2", "São Paulo", "SP", "Universidade Federal"),
                                   ("U3", "São Paulo", "SP", None),
                                   ("U4", "São Paulo", "SP", "Instituto Federal")],
        "portfolio": [
            ("P1", "U1", "t1", "15/03/2024", None, "a", "b", "c", D(100), D(50), D(25), D(0)),
            ("P2", "U1", "t2", "1/7/2024", None, "a", "b", "c", D(200), D(100), D(50), D(10)),
            ("P3", "U2", "t3", "30/09/2024", None, "a", "b", "c", D(300), D(100), D(100), None),
            ("P4", "U2", "t4", "01/10/2024", None, "a", "b", "c", D(1), D(1), D(1), D(1)),
            ("P5", "U2", "t5", "31/02/2024", None, "a", "b", "c", D(1), D(1), D(1), D(1)),
            ("P6", "U2", "t6", "10/01/2024", None, "a", "b", "c", D(1), D(1), D(1), D(1)),
            ("P7", "U3", "t7", "30/06/2024", None, "a", "b", "c", D(10), D(10), D(10), D(10)),
            ("P8", "U5", "t8", "02/09/2024", "01/09/2026", "a", "b", "c", D("0.10"), D("0.20"), D("0.30"), D("0.41")),
        ],
        "projetos_empresas": [(p, c, i + 1) for i, (p, c) in enumerate(
            [("P1", "C2"), ("P1", "C1"), ("P2", "C1"), ("P3", "C3"), ("P3", "C1"), ("P4", "C1"), ("P5", "C1"),
             ("P7", "C4"), ("P9", "C1"), ("P8", "C5"), ("P8", None), ("P8", "C5")])],
        "pedidos_pi": [("P1", "U1", ts("01/05/2024"), ts("02/05/2024")), ("P1", "U1", ts("01/08/2024"), ts("02/08/2024")),
                       ("P1", "U1", ts("01/10/2024"), ts("02/10/2024")), ("P4", "U2", ts("30/09/2024"), ts("30/09/2024")),
                       ("P9", "U4", ts("01/08/2024"), ts("02/08/2024"))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def golden(spark, golden_folder):
    return PeriodFrames(Inputs.read(spark, golden_folder), "202409")


def test_project_report(golden):
    rows = {r.embrapii_01_cod_projeto: r for r in published_project_report(golden.report).collect()}
    assert sorted(rows) == ["P1", "P2", "P3", "P7", "P8"]
    want = {
        "P1": ("3304557", "RIO DE JANEIRO", "33", "Privada", "3530706; 3550308", "MOGI GUACU; SAO PAULO",
               "Beta; Alfa", "Motores; Software", D(175), D(100), 2),
        "P2": ("3304557", "RIO DE JANEIRO", "33", "Privada", "3550308", "SAO PAULO", "Alfa", "Software",
               D(360), D(200), 0),
        "P3": ("3550308", "SAO PAULO", "35", "Pública", "nan; 3550308", "NAN; SAO PAULO", "Gama; Alfa",
               "nan; Software", None, D(300), 0),
        "P7": ("3550308", "SAO PAULO", "35", "Privada", None, None, None, None, D(40), D(10), 0),
        # Two entries of the pair times two of the company, around the missing tax id.
        "P8": (None, None, None, "Privada", "3550308; 3550308; nan; 3550308; 3550308",
               "SAO PAULO; SAO PAULO; nan; SAO PAULO; SAO PAULO", "Delta; Delta; nan; Delta; Delta",
               "Software; Software; nan; Software; Software", D("1.01"), D("0.10"), 0),
    }
    for code, w in want.items():
        r = rows[code]
        got = (r.cod_ibge, r.nome, r.uf, r.embrapii_03_tipo_ict, r.embrapii_04_cod_ibge_empresa,
               r.embrapii_05_nome_municipio_empresa, r.embrapii_06_nome_empresa, r.embrapii_08_nome_cnae_empresa,
               r.embrapii_15_val_total, r.embrapii_16_val_aporte_embrapii, r.embrapii_17_pedidos_pi)
        assert got == w, code
    assert rows["P2"].embrapii_10_dt_contrato == dt.date(2024, 7, 1)
    assert rows["P1"].dt_ref == "202409" and rows["P1"].dt_geracao == dt.date(2024, 11, 5)


def test_unit_indicators(golden):
    rows = {r.ind_embrapii_01_nome_ict: r for r in golden.unit_report.collect()}
    assert sorted(rows) == ["U1", "U2", "U3", "U5"]
    want = {
        "U1": ("Privada", 2, 1, D(535), D(360), D(300), D(200), 2, 1, 2, 1),
        "U2": ("Pública", 1, 1, D(0), D(0), D(300), D(300), 2, 2, 1, 1),
        "U3": ("Privada", 1, 0, D(40), D(0), D(10), D(0), 1, 0, 0, 0),
        "U5": ("Privada", 1, 1, D("1.01"), D("1.01"), D("0.10"), D("0.10"), 1, 1, 0, 0),
    }
    for unit, w in want.items():
        assert tuple(rows[unit])[6:] == w, unit


def test_company_report(golden):
    rows = sorted((((r.embrapii_emp_06_cod_proj, r.embrapii_emp_01_cnpj_empresa or ""), r)
                   for r in golden.company_report.collect()), key=lambda pair: pair[0])
    got = [(k[0], r.embrapii_emp_01_cnpj_empresa, r.cod_ibge, r.nome, r.uf, r.embrapii_emp_05_num_proj_empresa,
            r.embrapii_emp_07_uf_ict, r.embrapii_emp_12_cooperativo, r.embrapii_emp_13_num_empresas_projeto,
            r.embrapii_emp_20_val_total) for k, r in rows]
    assert got == [
        ("P1", "C1", "3550308", "SAO PAULO", "35", 3, "33", "Sim", 2, D(175)),
        ("P1", "C2", "3530706", "MOGI GUACU", "35", 1, "33", "Sim", 2, D(175)),
        ("P2", "C1", "3550308", "SAO PAULO", "35", 3, "33", "Não", 1, D(360)),
        ("P3", "C1", "3550308", "SAO PAULO", "35", 3, "35", "Sim", 2, None),
        ("P3", "C3", None, "NAN", None, 1, "35", "Sim", 2, None),
        ("P7", None, None, None, None, 1, "35", "Não", 1, D(40)),
        ("P8", None, None, None, None, None, None, "Sim", 9, D("1.01")),
        *[("P8", "C5", "3550308", "SAO PAULO", "35", 8, None, "Sim", 9, D("1.01"))] * 8,
    ]


def write_sheets(spark, folder, directory, leave_out=(), dates=("data_contrato", "data_termino", "data_pedido", "data_registro")):
    """The example's tables as workbooks: two each, in row order, with a column nobody asked for."""
    from pyspark.sql import functions as F
    from quarterbook.sinks.workbook import write_workbooks
    from quarterbook.sources.inputs import REPORT_INPUTS, read_table

    for name in REPORT_INPUTS:
        rows = read_table(spark, folder, name).coalesce(1).withColumn("_n", F.monotonically_increasing_id())
        if "_row" in rows.columns:
            rows = rows.withColumn("_n", F.col("_row")).drop("_row")
        half = rows.count() // 2
        rows = rows.withColumn("_part", F.when(F.col("_n") <= half, "1").otherwise("2")).withColumn("notes", F.lit("x"))
        write_workbooks(rows.drop(*leave_out), "_part", directory, dates=[c for c in dates if c in rows.columns], order_by=["_n"],
                        name_for=lambda part, name=name: f"{name}_{part}.xlsx").collect()


@pytest.mark.parametrize("dates", [("data_contrato", "data_termino"), ()])
def test_workbooks_give_the_same_reports(spark, golden, golden_folder, tmp_path, dates):
    from quarterbook.plans.publishing import reports_from_workbooks

    write_sheets(spark, golden_folder, str(tmp_path / "in"), dates=dates)
    found = reports_from_workbooks(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = {"project": published_project_report(golden.report), "unit": golden.unit_report, "company": golden.company_report}
    for key, report in expected.items():
        assert found[key].columns == report.columns
        assert found[key].exceptAll(report).count() == 0 == report.exceptAll(found[key]).count()


def test_nothing_is_published_from_incomplete_workbooks(spark, golden_folder, tmp_path):
    from quarterbook.plans.publishing import reports_from_workbooks
    from quarterbook.sources.extracts import MissingWorkbookError

    write_sheets(spark, golden_folder, str(tmp_path / "lacking"), leave_out=["data_registro"])
    with pytest.raises(Exception, match="data_registro"):
        reports_from_workbooks(spark, str(tmp_path / "lacking"), str(tmp_path / "out"))
    (tmp_path / "none").mkdir()
    with pytest.raises(MissingWorkbookError):
        reports_from_workbooks(spark, str(tmp_path / "none"), str(tmp_path / "out"))
    assert not (tmp_path / "out/published").exists()
