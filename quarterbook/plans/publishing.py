"""Publishing a period: partitioned report tables, run history, catalog loads
and the upsert of unit indicators into their history.

A period run is restartable. The project report with its tax-id lists is
written once to a folder of this run (cutting the lineage), and the unit and company
reports are built from that copy. Each report becomes the period's current one when
its write is complete, and earlier runs stay as history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators.conform import ascii_columns
from quarterbook.period import Period, resolve_period
from quarterbook.plans.quarterly import COMPANY_TABLE, PROJECT_TABLE, UNIT_TABLE
from quarterbook.plans.reports import (
    PeriodFrames,
    bridge_with_companies,
    build_company_report,
    build_unit_indicators,
    published_project_report,
)
from quarterbook.plans.series import SERIES_COLUMNS, indicators_as_series
from quarterbook.session import run_concurrently, run_dir, shared_dir
from quarterbook.sinks.catalog import COMPRESSION, clear_table, ensure_database, load_table, point_table, store_in_buckets, table_rows
from quarterbook.sinks import tables
from quarterbook.sinks.tables import (
    PERIOD_COLUMN,
    RUN_COLUMN,
    MissingRunError,
    complete_runs,
    in_key_order,
    list_runs,
    read_published,
    restore_run,
    run_folder,
    run_timestamp,
)
from quarterbook.sources.extracts import store_workbooks
from quarterbook.sources.inputs import Inputs


# Published table of each report, and the keys that its rows are ordered by.
REPORT_TABLES = {"project": PROJECT_TABLE, "unit": UNIT_TABLE, "company": COMPANY_TABLE}
ORDER_KEYS = {
    "project": ("embrapii_01_cod_projeto",), "unit": ("ind_embrapii_01_nome_ict",),
    "company": ("embrapii_emp_06_cod_proj", "embrapii_emp_01_cnpj_empresa"),
}
MIN_FILES = 8
# Projects to a file. A task sorts what goes into one, companies' rows of these projects included, so it has to fit into memory.
ROWS_PER_FILE = 100_000


def period_tables(period: Period) -> dict[str, str]:
    """Published table names of a period, by report."""
    return {key: f"{period.dt_ref}_{table}" for key, table in REPORT_TABLES.items()}


def build_period(spark: SparkSession, frames: PeriodFrames, work: str, in_order: bool = False) -> dict[str, DataFrame]:
    """The period's three reports; the project report (tax-id lists included)
    is materialised under ``work`` and the other two read from it.

    With ``in_order`` their rows come by :data:`ORDER_KEYS`, in parts that don't overlap.
    """
    lists_path = f"{work}/project_report_with_lists"
    frames.report.write.mode("overwrite").parquet(lists_path, compression=COMPRESSION)
    report = spark.read.schema(frames.report.schema).parquet(lists_path)
    # Units are few; the other reports get more files as they grow.
    files = max(MIN_FILES, -(-report.count() // ROWS_PER_FILE)) if in_order else None
    reports = {
        "project": published_project_report(report),
        "unit": build_unit_indicators(report, frames.inputs.filings, frames.period),
        "company": build_company_report(report, frames.companies, files),
    }
    if in_order:
        reports["project"] = in_key_order(reports["project"], files, *ORDER_KEYS["project"])
        reports["unit"] = in_key_order(reports["unit"], MIN_FILES, *ORDER_KEYS["unit"])
        reports["company"] = reports["company"].sortWithinPartitions(*ORDER_KEYS["company"])
    return reports


def store_period(spark: SparkSession, frames: PeriodFrames, work: str) -> dict[str, DataFrame]:
    """The reports of :func:`build_period`, each written once under ``work``, for loads that read them several times."""
    reports = build_period(spark, frames, work)

    def store(key: str) -> DataFrame:
        if key == "project":
            return reports[key]
        reports[key].write.parquet(f"{work}/{key}_report", compression=COMPRESSION)
        return spark.read.schema(reports[key].schema).parquet(f"{work}/{key}_report")

    return dict(zip(reports, run_concurrently(store, list(reports))))


def publish_reports(spark: SparkSession, frames: PeriodFrames, root: str, database: str | None = None,
                    run: str | None = None) -> dict[str, DataFrame]:
    """Builds a period's three reports and publishes them under ``root``, in key order.

    Each report becomes its period's current run in ``root/published/<table>``. With a
    ``database``, the catalog table named after the period's file stem shows that run; its
    data isn't copied. Returns the published reports, read back.
    """
    p, run = frames.period, run or run_timestamp()
    reports = build_period(spark, frames, f"{root}/work/{run}", in_order=True)
    names = period_tables(p)

    def publish(key: str) -> DataFrame:
        df = ascii_columns(reports[key])
        table_root = published_table(root, key)
        tables.publish_period(df, table_root, p.dt_ref, run=run)
        if database is not None:
            point_table(spark, database, names[key], df.schema, run_folder(table_root, p.dt_ref, run))
        return read_published(spark, table_root, df.schema, p.dt_ref)

    # The three reports are independent: their writes run as concurrent jobs.
    return dict(zip(reports, run_concurrently(publish, list(reports))))


def published_table(root: str, key: str) -> str:
    return f"{root}/published/{REPORT_TABLES[key]}"


def run_period(spark: SparkSession, folder: str, period: Period | str | None, root: str,
               database: str | None = None) -> DataFrame:
    """Publishes the reports of ``folder``'s extracts as :func:`publish_reports` does.

    Returns one row per published table with its row and column counts.
    """
    p = resolve_period(period)
    published = publish_reports(spark, PeriodFrames.read(spark, folder, p), root, database)
    names = period_tables(p)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(names[key]).alias("table_name"), F.lit(p.dt_ref).alias("dt_ref"), "rows",
            F.lit(len(df.columns)).alias("columns")) for key, df in published.items()])


def report_database(spark: SparkSession) -> str:
    """The database whose tables show the current reports."""
    ensure_database(spark, "quarterly_reports", f"{shared_dir(spark)}/catalog/quarterly_reports")
    return "quarterly_reports"


def period_run(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: builds and publishes the period's three reports under the shared
    folder, shows them as catalog tables, and returns what was published."""
    return run_period(spark, folder, period, shared_dir(spark), report_database(spark))


def reports_from_workbooks(spark: SparkSession, location: str, root: str, period: Period | str | None = None,
                           database: str | None = None) -> dict[str, DataFrame]:
    """The period's three reports, built from the inputs' workbooks in ``location`` and published under ``root``.

    The workbooks are taken in first, each once. If one of them or a declared column is
    missing, nothing is published.
    """
    run = run_timestamp()
    extracts = f"{root}/work/{run}/extracts"
    store_workbooks(spark, location, extracts)
    return publish_reports(spark, PeriodFrames.read(spark, extracts, period), root, database, run)


def key_ordered_report(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: the files of the project report as published in key order, with the range
    of project codes and the rows of each."""
    published = publish_reports(spark, PeriodFrames.read(spark, folder, period), run_dir(spark, "key_order"))
    code = F.col("embrapii_01_cod_projeto")
    return published["project"].groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name")).agg(
        F.min(code).alias("first_project"), F.max(code).alias("last_project"), F.count(F.lit(1)).alias("rows"))


def restore_reports(spark: SparkSession, root: str, dt_ref: str, run: str, database: str | None = None) -> None:
    """Brings a period's three reports back as ``run`` published them, from the history alone.

    A run that the history lacks for any of the three raises, and nothing changes. Each
    report and its catalog table switch as a whole.
    """
    tables_of = {key: published_table(root, key) for key in REPORT_TABLES}
    for table_root in tables_of.values():
        if (dt_ref, run) not in [found[:2] for found in complete_runs(spark, table_root)]:
            raise MissingRunError(f"{table_root} holds no complete run {run} of {dt_ref}")

    def restore(key: str) -> None:
        current = run_folder(tables_of[key], dt_ref, restore_run(spark, tables_of[key], dt_ref, run))
        if database is not None:
            point_table(spark, database, f"{dt_ref}_{REPORT_TABLES[key]}", spark.read.parquet(current).schema, current)

    run_concurrently(restore, list(tables_of))


def frames_of_periods(spark: SparkSession, inputs: Inputs, periods: list[Period | str]) -> list[PeriodFrames]:
    """Frames of several periods over one set of inputs.

    The bridge with its companies and the portfolio are the same for all of them. Each is
    stored once in buckets of project codes, where every period reads and joins them without
    shuffling their texts again.
    """
    root = run_dir(spark, "bridge")
    database = f"bridge_{root.rsplit('/', 1)[1][:12]}"
    ensure_database(spark, database, root)
    bridge, portfolio = run_concurrently(
        lambda table: store_in_buckets(table[1], database, table[0], "codigo_projeto", root),
        [("bridge_with_companies", bridge_with_companies(inputs)), ("portfolio", inputs.portfolio)])
    inputs = inputs.replace(portfolio=portfolio)
    return [PeriodFrames(inputs, period, bridge) for period in periods]


def publish_period(spark: SparkSession, folder: str) -> DataFrame:
    """Query: the project report of 202409 published twice and of 202406 once
    into one period-partitioned table with a run history; returns, per period,
    the published rows and the runs kept in the history."""
    table = run_dir(spark, "publish")
    schema = None
    for frames in frames_of_periods(spark, Inputs.read(spark, folder), ["202409", "202409", "202406"]):
        report = published_project_report(frames.report)
        schema = report.schema
        tables.publish_period(report, table, frames.period.dt_ref)
    published = read_published(spark, table, schema).groupBy(PERIOD_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"))
    runs = list_runs(spark, table).groupBy(PERIOD_COLUMN).agg(
        F.count_distinct(RUN_COLUMN).alias("history_runs"))
    return published.join(runs, PERIOD_COLUMN, "left").select(PERIOD_COLUMN, "rows", "history_runs")


def load_tables(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: the period's three reports loaded twice into catalog tables named
    after their file stems, once appending and once replacing; returns the rows
    each table holds afterwards."""
    p = resolve_period(period)
    root = run_dir(spark, "load")
    frames = PeriodFrames.read(spark, folder, p)
    reports = store_period(spark, frames, f"{root}/work")
    names = period_tables(p)
    suffix = root.rsplit("/", 1)[1][:12]
    for mode in ("append", "overwrite"):
        ensure_database(spark, f"reports_{mode}_{suffix}", f"{root}/{mode}")

    def load(item: tuple[str, str]) -> DataFrame:
        mode, key = item
        database = f"reports_{mode}_{suffix}"
        for _ in range(2):
            load_table(reports[key], database, names[key], mode, f"{root}/{mode}")
        return table_rows(spark, database, names[key]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(names[key]).alias("table_name"), F.lit(mode).alias("mode"), "rows")

    out = run_concurrently(load, [(mode, key) for mode in ("append", "overwrite") for key in reports])
    return reduce(DataFrame.unionByName, out)


def reload_emptied_tables(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: repairs catalog tables that hold the period's reports twice by emptying
    them and loading the reports again; returns each table's rows at every step."""
    p = resolve_period(period)
    root = run_dir(spark, "reload")
    reports = store_period(spark, PeriodFrames.read(spark, folder, p), f"{root}/work")
    names = period_tables(p)
    database = f"reports_reload_{root.rsplit('/', 1)[1][:12]}"
    location = f"{root}/tables"
    ensure_database(spark, database, location)

    def reload(key: str) -> tuple[str, int, int, int]:
        table = names[key]
        for _ in range(2):
            load_table(reports[key], database, table, "append", location)
        before = table_rows(spark, database, table).count()
        clear_table(spark, database, table)
        emptied = table_rows(spark, database, table).count()
        load_table(reports[key], database, table, "append", location)
        return table, before, emptied, table_rows(spark, database, table).count()

    return spark.createDataFrame(run_concurrently(reload, list(reports)),
                                 "table_name string, rows_before long, rows_emptied long, rows_after long")


def merge_period(batch: DataFrame, history_root: str, dt_ref: str) -> None:
    """Upserts one period's rows keyed by (dt_ref, unit): rows of the batch replace
    those of its period, and that period's keys missing from the batch go. The batch
    takes effect as a whole, and running it again changes nothing."""
    tables.publish_period(batch, history_root, dt_ref)


def merge_indicator_history(spark: SparkSession, folder: str) -> DataFrame:
    """Query: unit indicators of 202406, 202409 and 202409 again merged into a
    history keyed by period and unit; returns the history."""
    root = run_dir(spark, "indicator_history")
    schema = None
    for frames in frames_of_periods(spark, Inputs.read(spark, folder), ["202406", "202409", "202409"]):
        batch = indicators_as_series(frames.unit_report)
        schema = batch.schema
        merge_period(batch, root, frames.period.dt_ref)
    return read_published(spark, root, schema).select(*SERIES_COLUMNS)

