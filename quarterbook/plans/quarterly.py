"""The three quarterly reports as published tables, and the run that builds them.

Each report query builds its report, publishes it as the period's partition of
its table under the cluster's shared folder (``spark.checkpoint.dir``) and
returns the published partition read back, so what a caller sees is exactly
what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.period import Period
from quarterbook.plans.reports import PeriodFrames, published_project_report
from quarterbook.session import shared_dir
from quarterbook.sinks.tables import publish_period, read_published

# Published table names, after the period label.
PROJECT_TABLE = "embrapii_dados"
UNIT_TABLE = "ind_embrapii_dados"
COMPANY_TABLE = "embrapii_emp_dados"


# Key each published report's files are ordered by.
ORDER_KEYS = {
    "embrapii_01_cod_projeto": ("embrapii_01_cod_projeto",),
    "ind_embrapii_01_nome_ict": ("ind_embrapii_01_nome_ict",),
    "embrapii_emp_06_cod_proj": ("embrapii_emp_06_cod_proj", "embrapii_emp_01_cnpj_empresa"),
}


def publish_and_read(spark: SparkSession, df: DataFrame, root: str, period: Period) -> DataFrame:
    order = next((keys for col, keys in ORDER_KEYS.items() if col in df.columns), ())
    publish_period(df, root, period.dt_ref, order_by=order)
    return read_published(spark, root, df.schema, period.dt_ref)


def published_root(spark: SparkSession, table: str) -> str:
    return f"{shared_dir(spark)}/published/{table}"


def project_report(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: the quarter's project report, published and read back.

    One row per project contracted by the cut-off: unit and territory, aligned
    company lists, themes, amounts and filings. The tax-id list is used by the
    other two reports but is not published here.
    """
    frames = PeriodFrames.read(spark, folder, period)
    report = published_project_report(frames.report)
    return publish_and_read(spark, report, published_root(spark, PROJECT_TABLE), frames.period)


def unit_indicators(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: the quarter's indicators per research unit, published and read back."""
    frames = PeriodFrames.read(spark, folder, period)
    return publish_and_read(spark, frames.unit_report, published_root(spark, UNIT_TABLE), frames.period)


def company_report(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: the quarter's project-by-company report, published and read back."""
    frames = PeriodFrames.read(spark, folder, period)
    return publish_and_read(spark, frames.company_report, published_root(spark, COMPANY_TABLE),
                            frames.period)

