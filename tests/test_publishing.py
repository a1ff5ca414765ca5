"""Publishing: period partitions, run history, catalog loads, indicator merge."""

from __future__ import annotations

from contextlib import nullcontext

import pytest

from quarterbook.period import Period
from quarterbook.plans import publishing, series
from quarterbook.plans.reports import PeriodFrames, build_company_report
from quarterbook.session import run_dir
from quarterbook.sinks import tables
from quarterbook.sinks.catalog import ensure_database, point_table
from quarterbook.sinks.tables import list_runs, read_published
from tests.oracle import normalised


def test_publish_period_replaces_only_its_period(spark, sf001):
    got = {r.dt_ref: (r.rows, r.history_runs) for r in publishing.publish_period(spark, sf001).collect()}
    n409 = PeriodFrames.read(spark, sf001, "202409").report.count()
    n406 = PeriodFrames.read(spark, sf001, "202406").report.count()
    assert got == {"202409": (n409, 2), "202406": (n406, 1)}


def test_merge_history_equals_series_for_its_periods(spark, sf001):
    history = publishing.merge_indicator_history(spark, sf001)
    s = series.unit_quarter_series(spark, sf001)
    expected = s.where(s.dt_ref.isin("202406", "202409"))
    assert normalised(history.collect()) == normalised(expected.collect())


def test_load_tables_append_doubles_and_overwrite_replaces(spark, sf001):
    frames = PeriodFrames.read(spark, sf001, "202409")
    n = {"202409_embrapii_dados": frames.report.count(),
         "202409_ind_embrapii_dados": frames.unit_report.count(),
         "202409_embrapii_emp_dados": frames.company_report.count()}
    got = {(r.table_name, r.mode): r.rows for r in publishing.load_tables(spark, sf001).collect()}
    assert got == {**{(t, "append"): 2 * v for t, v in n.items()}, **{(t, "overwrite"): v for t, v in n.items()}}


def test_stored_reports_load_without_being_built_again(spark, sf001):
    frames = PeriodFrames.read(spark, sf001, "202409")
    reports = publishing.store_period(spark, frames, run_dir(spark, "stored"))
    for report in reports.values():
        assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
    assert normalised(reports["company"].collect()) == normalised(frames.company_report.collect())


def test_company_report_shuffles_project_texts_once_for_each_project(spark, sf001):
    plan = PeriodFrames.read(spark, sf001, "202409").company_report._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    window = next(k for k, line in enumerate(plan) if "Window [" in line)
    below = []
    for line in plan[window + 1 :]:
        if depth(line) <= depth(plan[window]):
            break
        below.append(line)
    assert below and not any("Project [" in line and "titulo_projeto" in line for line in below)


def test_company_report_is_put_in_order_before_project_texts_are_copied(spark, odd):
    frames = PeriodFrames.read(spark, odd, "202409")
    report = build_company_report(frames.stored_report, frames.companies, files=5)
    plan = report._jdf.queryExecution().optimizedPlan().toString().split("\n")
    dealt = next(k for k, line in enumerate(plan) if "RepartitionByExpression" in line)
    assert not any("Join" in line for line in plan[:dealt])
    rows = report.collect()
    codes = [r.embrapii_emp_06_cod_proj for r in rows]
    assert codes == sorted(codes)
    assert normalised(rows) == normalised(frames.company_report.collect())


def test_emptied_tables_are_loaded_again(spark, sf001):
    frames = PeriodFrames.read(spark, sf001, "202409")
    n = {"202409_embrapii_dados": frames.report.count(),
         "202409_ind_embrapii_dados": frames.unit_report.count(),
         "202409_embrapii_emp_dados": frames.company_report.count()}
    got = {r.table_name: tuple(r)[1:] for r in publishing.reload_emptied_tables(spark, sf001).collect()}
    assert got == {table: (2 * rows, 0, rows) for table, rows in n.items()}


def test_period_run_is_repeatable(spark, sf001, tmp_path):
    root = str(tmp_path / "run")
    first = sorted(tuple(r) for r in publishing.run_period(spark, sf001, "202409", root).collect())
    second = sorted(tuple(r) for r in publishing.run_period(spark, sf001, "202409", root).collect())
    assert first == second
    assert [(t, c) for t, _, _, c in first] == sorted([("202409_embrapii_dados", 22),
                                                      ("202409_ind_embrapii_dados", 17),
                                                      ("202409_embrapii_emp_dados", 27)])
    history = list_runs(spark, f"{root}/published/embrapii_dados").collect()
    assert [r.dt_ref for r in history] == ["202409"] * 2 and len({r.run_ts for r in history}) == 2


def test_published_files_follow_one_another_by_key(spark, sf01):
    from quarterbook.sinks.tables import in_key_order

    files = sorted(publishing.key_ordered_report(spark, sf01).collect(), key=lambda r: r.first_project)
    total = PeriodFrames.read(spark, sf01, "202409").report.count()
    assert sum(r.rows for r in files) == total and max(r.rows for r in files) <= total / 4
    assert all(a.last_project < b.first_project for a, b in zip(files, files[1:]))
    rows = in_key_order(spark.range(1000).selectExpr("pmod(xxhash64(id), 300) k"), 4, "k").collect()
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_restored_reports_equal_the_first_run(spark, sf001, tmp_path):
    root, database = str(tmp_path / "runs"), "restored_in_test"
    ensure_database(spark, database, str(tmp_path / "catalog"))
    frames = PeriodFrames.read(spark, sf001, "202409")
    first = publishing.publish_reports(spark, frames, root, database, "1-first")
    wanted = {key: df.collect() for key, df in first.items()}
    publishing.publish_reports(spark, PeriodFrames.read(spark, sf001, "202406"), root, database, "0-other")
    before = Period.of("202406")
    publishing.publish_reports(spark, PeriodFrames(frames.inputs, Period("202409", before.start, before.end, before.generated)),
                               root, database, "2-wrong")
    with pytest.raises(tables.MissingRunError):
        publishing.restore_reports(spark, root, "202409", "0-other", database)
    assert spark.table(f"{database}.202409_embrapii_dados").count() < len(wanted["project"])
    for _ in range(2):
        publishing.restore_reports(spark, root, "202409", "1-first", database)
        for key, table in publishing.REPORT_TABLES.items():
            published = read_published(spark, f"{root}/published/{table}", first[key].schema, "202409")
            assert normalised(published.collect()) == normalised(wanted[key])
            assert normalised(spark.table(f"{database}.202409_{table}").collect()) == normalised(wanted[key])
            assert len([r for r in tables.complete_runs(spark, f"{root}/published/{table}") if r[0] == "202409"]) == 3


def test_old_and_stopped_runs_expire(spark, tmp_path):
    root, rows = str(tmp_path / "table"), spark.range(3)
    folders = {n: tmp_path / f"table/dt_ref={p}/run_ts={n}" for n, p in enumerate("ababbb")}
    for n, period in enumerate("ababbb"):
        tables.publish_period(rows, root, period, run=str(n))
    # Stopped before its end, and written by someone else.
    (folders[5] / "_SUCCESS").unlink()
    rows.write.parquet(f"{root}/dt_ref=b/run_ts=00")
    for _ in range(2):
        with tables.being_read(spark, str(folders[1])) if folders[1].exists() and not (folders[1] / "_EXPIRED").exists() else nullcontext():
            tables.expire_runs(spark, root, keep=2)
            assert [run for _, run, _ in tables.complete_runs(spark, root)] == ["0", "2", "3", "4"]
    # The run that was read went once its reader had ended; another process's files stay, but hidden.
    assert {n for n, folder in folders.items() if folder.exists()} == {0, 2, 3, 4}
    assert (tmp_path / "table/dt_ref=b/run_ts=00/_EXPIRED").exists()
    with pytest.raises(tables.MissingRunError):
        with tables.being_read(spark, f"{root}/dt_ref=b/run_ts=00"):
            pass


def test_a_table_shows_the_files_it_is_pointed_at(spark, tmp_path):
    ensure_database(spark, "pointed_in_test", str(tmp_path / "catalog"))
    for number, columns in enumerate(["id", "id + 1 as id", "id, 'x' as more"]):
        df, folder = spark.range(3 + number).selectExpr(*columns.split(", ")), str(tmp_path / f"run{number}")
        df.write.parquet(folder)
        point_table(spark, "pointed_in_test", "t", df.schema, folder)
        assert normalised(spark.table("pointed_in_test.t").collect()) == normalised(df.collect())
    assert sorted(p.name for p in tmp_path.iterdir() if p.name.startswith("run")) == ["run0", "run1", "run2"]


def test_only_complete_runs_count_and_an_empty_one_replaces_the_last(spark, tmp_path):
    root, rows = str(tmp_path / "table"), spark.createDataFrame([("202409", 1), ("202409", 2)], "dt_ref string, n int")
    assert read_published(spark, root, rows.schema).count() == 0
    tables.publish_period(rows, root, "202409")
    tables.publish_period(rows, root, "202406")
    # A run that was stopped: its files are there, but not the mark of completion.
    tables.publish_period(rows.limit(1), root, "202409", run="9999")
    (tmp_path / "table/dt_ref=202409/run_ts=9999/_SUCCESS").unlink()
    assert read_published(spark, root, rows.schema, "202409").count() == 2
    tables.publish_period(rows.limit(0), root, "202409")
    assert read_published(spark, root, rows.schema, "202409").count() == 0
    assert read_published(spark, root, rows.schema).count() == 2


def test_export_keeps_blanks_and_skipped_hours(spark, tmp_path):
    from quarterbook.sinks.csv import export

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.sql("select ' lead ' a, timestamp'2018-11-04T00:30:00Z' b, timestamp_ntz'2018-11-04 00:30:00' c")
        assert tuple(export(spark, df, str(tmp_path / "csv")).first()) == (" lead ", "2018-11-04T00:30:00Z", "2018-11-04T00:30:00Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("label", ["2024-09", "202413", "202408", "", "abcdef"])
def test_period_rejects_bad_labels(label):
    with pytest.raises(ValueError):
        Period.of(label)


def test_period_from_text_rejects_unparseable_dates():
    with pytest.raises(ValueError):
        Period.from_text("202409", "01/07/2024", "31/09/2024", "05/11/2024")
    p = Period.of("202409")
    assert (p.start.isoformat(), p.end.isoformat(), p.generated.isoformat()) == (
        "2024-07-01", "2024-09-30", "2024-11-05")
    assert Period.of("202412").generated.isoformat() == "2025-02-05"


def test_catalog_column_names_lose_non_ascii_characters(spark):
    from quarterbook.operators.conform import ascii_columns

    df = spark.createDataFrame([(1, 2)], "`Município` int, `código` int")
    assert ascii_columns(df).columns == ["Municpio", "cdigo"]
    with pytest.raises(ValueError):
        ascii_columns(spark.createDataFrame([(1,)], "`çã` int"))
    with pytest.raises(ValueError):
        ascii_columns(spark.createDataFrame([(1, 2)], "`aé` int, `a` int"))


def test_drop_column_refuses_an_absent_column(spark):
    from quarterbook.operators.conform import drop_column

    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_column(df, "a").columns == ["b"]
    with pytest.raises(ValueError):
        drop_column(df, "missing")
