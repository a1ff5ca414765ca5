"""Physical-plan checks and partition independence."""

from __future__ import annotations

import pytest

from quarterbook.plans import library
from quarterbook.plans.reports import PeriodFrames, published_project_report
from tests.oracle import normalised


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("which", ["report", "unit_report", "company_report"])
def test_reports_run_without_python_and_broadcast_reference_tables(spark, sf001, capsys, which):
    frames = PeriodFrames.read(spark, sf001)
    df = published_project_report(frames.report) if which == "report" else getattr(frames, which)
    plan = plan_text(df, capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "FlatMapGroupsInArrow"):
        assert node not in plan
    if which == "report":
        assert plan.count("BroadcastHashJoin") >= 3
        assert "PushedFilters: [IsNotNull(codigo_projeto)" in plan


def test_report_scan_reads_only_declared_columns(spark, sf001, capsys):
    plan = plan_text(PeriodFrames.read(spark, sf001).report, capsys)
    assert "ReadSchema: struct<codigo_projeto:string,cnpj:string,_row:bigint>" in plan


def test_projects_are_not_shuffled_to_their_units(spark, sf001, capsys):
    plan = plan_text(PeriodFrames.read(spark, sf001).report, capsys)
    assert "hashpartitioning(codigo_projeto" in plan and "hashpartitioning(unidade_embrapii" not in plan


def test_later_periods_join_the_stored_bridge_without_shuffling_it(spark, odd, capsys):
    from quarterbook.plans.publishing import frames_of_periods
    from quarterbook.sources.inputs import Inputs

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frames, = frames_of_periods(spark, Inputs.read(spark, odd), ["202406"])
        facts = frames.facts
        facts.explain()
        plan = capsys.readouterr().out.split("\n")
        scan = next(k for k, line in enumerate(plan) if "Bucketed: true" in line)
        join = max(k for k, line in enumerate(plan[:scan]) if "SortMergeJoin" in line)
        assert "codigo_projeto" in plan[join] and not any("Exchange" in line for line in plan[join:scan])
        assert normalised(facts.collect()) == normalised(PeriodFrames.read(spark, odd, "202406").facts.select(facts.columns).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_latest_files_limits_each_folder_before_the_shuffle(spark, sf001, capsys):
    plan = plan_text(library.latest_files(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            frames = PeriodFrames.read(spark, odd)
            results.append((normalised(published_project_report(frames.report).collect()),
                            normalised(frames.unit_report.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_later_periods_take_the_stored_portfolio_without_shuffling_it(spark, sf001, capsys):
    from quarterbook.plans.publishing import frames_of_periods
    from quarterbook.sources.inputs import Inputs

    for frames in frames_of_periods(spark, Inputs.read(spark, sf001), ["202406", "202409"]):
        frames.report.explain()
        plan = capsys.readouterr().out
        # Only filings are counted by project in a shuffle of their own.
        assert plan.count("Exchange hashpartitioning(codigo_projeto") == 1 and plan.count("Bucketed: true") == 2
