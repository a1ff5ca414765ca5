"""Breakdowns of the quarter's reports against reference SQL."""

from __future__ import annotations

import pytest

from quarterbook.plans import breakdowns as b
from quarterbook.plans import company_value

QUERIES = [
    ("indicators_by_state", b.indicators_by_state),
    ("indicators_by_theme", b.indicators_by_theme),
    ("indicators_by_mission", b.indicators_by_mission),
    ("indicators_by_industry", b.indicators_by_industry),
    ("indicators_by_company_size", b.indicators_by_company_size),
    ("company_participation", b.company_participation),
    ("top_companies", b.top_companies),
    ("cooperative_share_by_unit", b.cooperative_share_by_unit),
    ("unit_company_pairs", b.unit_company_pairs),
    ("funding_mix_by_unit", b.funding_mix_by_unit),
    ("cross_state_partnerships", b.cross_state_partnerships),
    ("active_projects_by_unit", b.active_projects_by_unit),
    ("value_by_execution_quarter", b.value_by_execution_quarter),
    ("new_companies_by_unit", b.new_companies_by_unit),
    ("top_units_quarter", b.top_units_quarter),
    ("multi_company_projects", b.multi_company_projects),
    ("companies_per_project", b.companies_per_project),
    ("filing_reconciliation", b.filing_reconciliation),
    ("company_value_apportionment", company_value.company_value_apportionment),
    ("company_retention", company_value.company_retention),
]


def test_explode_published_lists_round_trips(spark, odd):
    """Rejoining exploded items in position order restores the published lists."""
    from pyspark.sql import functions as F

    from quarterbook.plans.reports import PeriodFrames, published_project_report

    exploded = b.explode_published_lists(spark, odd)
    cols = ["cod_ibge_empresa", "nome_municipio_empresa", "nome_empresa", "cnae_empresa", "nome_cnae_empresa"]
    rejoined = exploded.groupBy("cod_projeto").agg(*[
        F.nullif(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", c))),
                                          lambda x: x[c]), "; ", "nan"), F.lit("nan")).alias(c)
        for c in cols])
    published = published_project_report(PeriodFrames.read(spark, odd).report).select(
        F.col("embrapii_01_cod_projeto").alias("cod_projeto"),
        *[F.col(src).alias(dst) for src, dst in zip(
            ["embrapii_04_cod_ibge_empresa", "embrapii_05_nome_municipio_empresa", "embrapii_06_nome_empresa",
             "embrapii_07_cnae_empresa", "embrapii_08_nome_cnae_empresa"], cols)])
    assert rejoined.exceptAll(published).count() == 0
    assert published.exceptAll(rejoined).count() == 0
    assert exploded.groupBy("cod_projeto", "position").count().where("count > 1").count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_rows_cover_list_items(spark, request, which):
    """Company-report rows are at least the list items, and equal to them where
    no listed company has more than one registry row."""
    from pyspark.sql import functions as F

    from quarterbook.plans.reports import TAX_ID_LIST, PeriodFrames

    folder = request.getfixturevalue(which)
    counts = b.companies_per_project(spark, folder)
    assert counts.where("report_rows < list_items").count() == 0
    frames = PeriodFrames.read(spark, folder)
    multi = (frames.companies.groupBy("cnpj").count().where("count > 1")
             .select(F.col("cnpj").alias("_m")))
    touched = (frames.report.select(F.col("embrapii_01_cod_projeto").alias("cod_projeto"),
                                    F.explode(TAX_ID_LIST).alias("c"))
               .join(multi, F.col("c") == F.col("_m")).select("cod_projeto").distinct())
    clean = counts.join(touched, "cod_projeto", "left_anti")
    assert clean.where("report_rows != list_items").count() == 0


def test_money_due_by_quarter_adds_up_to_the_report(spark, odd):
    from quarterbook.plans.reports import PeriodFrames

    due = b.value_by_execution_quarter(spark, odd).selectExpr("sum(value)", "sum(funder)").first()
    report = PeriodFrames.read(spark, odd).report.selectExpr("sum(embrapii_15_val_total)", "sum(embrapii_16_val_aporte_embrapii)").first()
    assert tuple(due) == tuple(report)
