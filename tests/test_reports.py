"""The three quarterly reports and their building blocks against reference SQL."""

from __future__ import annotations

import pytest

from quarterbook.plans import quarterly, reports
from tests.oracle import assert_matches_sql

CORE = [
    ("enriched_companies", reports.enriched_companies),
    ("enriched_units", reports.enriched_units),
    ("project_company_fact", reports.project_company_fact),
    ("project_report", quarterly.project_report),
    ("unit_indicators", quarterly.unit_indicators),
    ("company_report", quarterly.company_report),
]


@pytest.mark.parametrize("name,query", CORE, ids=[n for n, _ in CORE])
def test_core_reports_match_reference_sql(spark, sf01, name, query):
    assert assert_matches_sql(query(spark, sf01), sf01, name) > 0


@pytest.mark.parametrize("name,query", CORE, ids=[n for n, _ in CORE])
def test_core_reports_on_odd_rows(spark, odd, name, query):
    assert_matches_sql(query(spark, odd), odd, name)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_unit_quarter_figures_never_exceed_cumulative(spark, request, which):
    from quarterbook.plans.reports import PeriodFrames

    ind = PeriodFrames.read(spark, request.getfixturevalue(which)).unit_report
    pairs = [("03_proj_contrat_acum", "04_proj_contrat_trim"), ("09_emp_contrat_acum", "10_emp_contrat_trim"),
             ("11_prop_intelec_acum", "12_prop_intelec_trim")]
    for acum, trim in pairs:
        assert ind.where(f"ind_embrapii_{trim} > ind_embrapii_{acum}").count() == 0
    assert ind.where("ind_embrapii_01_nome_ict is null").count() == 0
    assert ind.groupBy("ind_embrapii_01_nome_ict").count().where("count > 1").count() == 0


def test_project_texts_are_not_copied_to_each_company(spark, sf001):
    """The company lists are collected before the projects' texts are joined to them."""
    from quarterbook.plans.reports import PeriodFrames

    plan = PeriodFrames.read(spark, sf001).report._jdf.queryExecution().optimizedPlan().toString()
    collected = [line for line in plan.splitlines() if "Aggregate" in line and "collect_list(" in line]
    assert collected and not any("titulo_publico" in line for line in collected)
