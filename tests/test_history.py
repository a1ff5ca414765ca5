"""Histories and series over all quarters against reports built for single quarters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarterbook.plans import breakdowns, history, series
from quarterbook.plans.reports import PeriodFrames
from quarterbook.sources.inputs import Inputs
from tests.oracle import assert_matches_sql, normalised

QUARTERS = ["201203", "201612", "202306", "202409", "202506"]


@pytest.fixture(scope="module")
def figures(spark, odd):
    return history.project_report_history(spark, odd)


@pytest.fixture(scope="module")
def by_state(spark, odd):
    return series.unit_quarter_series_by_state(spark, odd).cache()


@pytest.mark.parametrize("dt_ref", QUARTERS)
def test_history_holds_each_quarters_figures(spark, odd, figures, dt_ref):
    report = PeriodFrames.read(spark, odd, dt_ref).report.select(
        "embrapii_01_cod_projeto", "embrapii_02_nome_ict", "embrapii_10_dt_contrato", "embrapii_15_val_total",
        "embrapii_16_val_aporte_embrapii", "embrapii_17_pedidos_pi")
    got = history.figures_at(figures, dt_ref).drop("valid_from", "valid_to")
    assert normalised(got.collect()) == normalised(report.collect())


def test_neighbouring_runs_differ(figures):
    from pyspark.sql import Window

    w = Window.partitionBy("cod_projeto").orderBy("valid_from")
    state = F.struct("unit", "dt_contrato", "val_total", "val_aporte", "pedidos_pi")
    assert figures.withColumn("same", state.eqNullSafe(F.lag(state).over(w))).where("same").count() == 0


@pytest.mark.parametrize("dt_ref", QUARTERS)
def test_state_series_equals_single_quarters(spark, odd, by_state, dt_ref):
    frames = PeriodFrames.read(spark, odd, dt_ref)
    got = by_state.where(F.col("dt_ref") == dt_ref)
    shared = ["uf", "projects", "projects_quarter", "value", "value_quarter", "companies", "companies_quarter"]
    assert normalised(got.select(shared).collect()) == normalised(
        breakdowns.indicators_by_state(spark, odd, dt_ref).select(shared).collect())
    # Every state in the units' indicators has a project there, so no filing is lost.
    filings = frames.unit_report.groupBy("uf").agg(
        F.sum("ind_embrapii_11_prop_intelec_acum").alias("a"), F.sum("ind_embrapii_12_prop_intelec_trim").alias("b"))
    assert normalised(got.where("filings > 0").select("uf", "filings", "filings_quarter").collect()) == normalised(
        filings.where("a > 0").collect())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rebuild_scope_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    name = "incremental_unit_indicators_rebuild_scope"
    assert_matches_sql(history.incremental_unit_indicators_rebuild_scope(spark, folder), folder, name)


def test_filings_change_nothing_outside_their_scope(spark, odd):
    inputs = Inputs.read(spark, odd)
    fewer = inputs.replace(filings=inputs.filings.where(F.crc32("codigo_projeto") % 7 != 0))
    removed = inputs.replace(filings=inputs.filings.where(
        F.coalesce(F.crc32("codigo_projeto") % 7 == 0, F.lit(True))))
    first, last = series.Period.of("201203"), series.Period.of("202506")
    scope = history.rebuild_scope(removed, first, last).where("source = 'pedidos_pi'").groupBy("unit").agg(
        F.min("first_dt_ref").alias("since"))
    changed = series.unit_series(inputs, first, last).exceptAll(series.unit_series(fewer, first, last))
    assert changed.count() > 0
    assert changed.join(scope, "unit", "left").where("since is null or dt_ref < since").count() == 0
