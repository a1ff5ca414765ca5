"""Exports: the document-library manifest, and reports as workbooks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarterbook.period import Period, resolve_period
from quarterbook.plans.library import manifest
from quarterbook.plans.publishing import ORDER_KEYS, publish_reports
from quarterbook.plans.reports import PeriodFrames, published_project_report
from quarterbook.session import run_dir
from quarterbook.sinks.csv import export
from quarterbook.sinks.delivery import ROWS_PER_WORKBOOK, deliver, encode_report
from quarterbook.sinks.workbook import write_workbooks
from quarterbook.sources.inputs import read_table
from quarterbook.sources.workbook import read_workbooks

EXPORT_COLUMNS = ("file_id", "file_name", "major_version", "minor_version", "file_size", "time_created",
                  "time_last_modified")


def export_csv(spark: SparkSession, folder: str, export_type: str = "CSV") -> DataFrame:
    """The current manifest exported under the shared folder as UTF-8 CSV (or a
    workbook), returned as written."""
    current = manifest(read_table(spark, folder, "arquivos")).select(*EXPORT_COLUMNS)
    return export(spark, current, run_dir(spark, "export"), export_type)


# Money and date columns of the published project report, formatted as such.
PROJECT_MONEY_COLUMNS = ("embrapii_15_val_total", "embrapii_16_val_aporte_embrapii")
PROJECT_DATE_COLUMNS = ("dt_geracao", "embrapii_10_dt_contrato", "embrapii_11_dt_final")


def unit_workbooks(report: DataFrame, directory: str) -> DataFrame:
    """The published project report as one formatted workbook per research unit
    (null is its own group); returns unit, rows and file name per workbook."""
    grouped = report.withColumn("_unit", F.col("embrapii_02_nome_ict"))
    manifest_ = write_workbooks(grouped, "_unit", directory, money=PROJECT_MONEY_COLUMNS,
                                dates=PROJECT_DATE_COLUMNS, prefix="embrapii_dados",
                                order_by=["embrapii_01_cod_projeto"])
    return manifest_.select(F.col("group").alias("unit"), "rows", "file_name")


def export_workbooks(spark: SparkSession, folder: str, period=None) -> DataFrame:
    """Query: the quarter's project report written as one workbook per unit
    under the shared folder; returns the manifest of files written."""
    report = published_project_report(PeriodFrames.read(spark, folder, period).report)
    return unit_workbooks(report, run_dir(spark, "workbooks"))


# Money and date columns of the other two reports.
UNIT_MONEY_COLUMNS = tuple(f"ind_embrapii_{c}" for c in ("05_valor_proj_acum", "06_valor_proj_trim", "07_valor_emb_acum", "08_valor_emb_trim"))
COMPANY_MONEY_COLUMNS = ("embrapii_emp_20_val_total", "embrapii_emp_21_val_aporte_embrapii")
COMPANY_DATE_COLUMNS = ("dt_geracao", "embrapii_emp_15_dt_contrato", "embrapii_emp_16_dt_final")
REPORT_FORMATS = {
    "project": (PROJECT_MONEY_COLUMNS, PROJECT_DATE_COLUMNS), "unit": (UNIT_MONEY_COLUMNS, ("dt_geracao",)),
    "company": (COMPANY_MONEY_COLUMNS, COMPANY_DATE_COLUMNS),
}


def deliver_reports(reports: dict[str, DataFrame], root: str, dt_ref: str, rows: int = ROWS_PER_WORKBOOK) -> str:
    """A period's reports as workbooks in a new folder below ``root``, all or none; returns the folder.

    The period's delivery is the latest complete one, so a rerun takes the place of the one before.
    """
    encoded = [encode_report(report, key, ORDER_KEYS[key], *REPORT_FORMATS[key], rows) for key, report in reports.items()]
    return deliver(reduce(DataFrame.union, encoded), root, dt_ref)


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """``report, part, rows, first_key, last_key, file_name`` of every workbook in a delivery, as it reads back."""
    name = F.regexp_extract("path", "[^/]*$", 0)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select(name.alias("file_name"))
    keys = reduce(DataFrame.union, [
        read_workbooks(spark, folder, StructType([StructField(columns[0], StringType())]), f"{key}_*.xlsx", recursive=False)
        .select("_file", "_row", F.col(columns[0]).alias("key")) for key, columns in ORDER_KEYS.items()])
    found = keys.groupBy(F.col("_file").alias("file_name")).agg(
        F.count("*").alias("rows"), F.min_by("key", "_row").alias("first_key"), F.max_by("key", "_row").alias("last_key"))
    return files.join(found, "file_name", "left").select(
        F.substring_index("file_name", "_", 1).alias("report"), F.regexp_extract("file_name", "_([0-9]+)", 1).cast("int").alias("part"),
        F.coalesce("rows", F.lit(0)).alias("rows"), "first_key", "last_key", "file_name")


def report_workbooks(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: the period's three reports delivered as formatted workbooks; returns what each of them holds."""
    root = run_dir(spark, "report_workbooks")
    reports = publish_reports(spark, PeriodFrames.read(spark, folder, period), root)
    return read_delivery(spark, deliver_reports(reports, f"{root}/workbooks", resolve_period(period).dt_ref))
