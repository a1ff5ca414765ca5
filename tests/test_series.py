"""Quarterly series: the one-pass unit series against per-quarter report
builds, programme totals against reference SQL, and the report diff."""

from __future__ import annotations

import pytest

from quarterbook.plans import series
from quarterbook.plans.reports import PeriodFrames
from quarterbook.sources.inputs import Inputs
from tests.oracle import normalised


@pytest.fixture(scope="module")
def series_odd(spark, odd):
    return series.unit_quarter_series(spark, odd).cache()


@pytest.mark.parametrize("dt_ref", ["201203", "201612", "202306", "202406", "202409", "202506"])
def test_unit_series_equals_per_quarter_indicators(spark, odd, series_odd, dt_ref):
    per_quarter = series.indicators_as_series(PeriodFrames(Inputs.read(spark, odd), dt_ref).unit_report)
    got = series_odd.where(series_odd.dt_ref == dt_ref)
    assert normalised(got.collect()) == normalised(per_quarter.collect())


def test_unit_series_is_keyed_and_decreases_only_where_a_project_changes_unit(spark, odd, series_odd):
    """Cumulative figures only fall at a unit that loses a project re-entered
    later under another unit; filings never fall; quarter <= cumulative."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quarterbook.plans.reports import build_facts

    assert series_odd.groupBy("dt_ref", "unit").count().where("count > 1").count() == 0
    w = Window.partitionBy("unit").orderBy("dt_ref")
    prev = series_odd.select("unit", "dt_ref", *[F.lag(c).over(w).alias("p_" + c) for c in
                                                  ("projects", "filings")], "projects", "filings")
    assert prev.where("filings < p_filings").count() == 0
    falling = {r.unit for r in prev.where("projects < p_projects").collect()}
    from quarterbook.plans.reports import parsed_projects

    inputs = Inputs.read(spark, odd)
    versions = series.project_versions(build_facts(inputs, None), parsed_projects(inputs),
                                       series.Period.of(series.SERIES_FIRST), 54)
    nxt = F.lead("unit").over(Window.partitionBy("codigo_projeto").orderBy("start"))
    losing = {r.unit for r in versions.withColumn("next_unit", nxt)
              .where("next_unit is not null and not (unit <=> next_unit)").collect()}
    assert falling <= losing
    assert series_odd.where("projects_quarter > projects or companies_quarter > companies "
                            "or filings_quarter > filings").count() == 0


def test_project_report_diff_brute_force(spark, odd):
    inputs = Inputs.read(spark, odd)
    before = {r.embrapii_01_cod_projeto: r for r in PeriodFrames(inputs, "202406").report.collect()}
    after = {r.embrapii_01_cod_projeto: r for r in PeriodFrames(inputs, "202409").report.collect()}
    cols = ["embrapii_15_val_total", "embrapii_16_val_aporte_embrapii", "embrapii_17_pedidos_pi"]
    want = set()
    for code in set(before) | set(after):
        b, a = before.get(code), after.get(code)
        if b is None:
            status = "new"
        elif a is None:
            status = "removed"
        else:
            status = "same" if all(b[c] == a[c] for c in cols) else "changed"
        want.add((code, status, b and b.embrapii_17_pedidos_pi, a and a.embrapii_17_pedidos_pi))
    got = {tuple(r) for r in series.project_report_diff(spark, odd).collect()}
    assert got == want
