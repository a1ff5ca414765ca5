"""Project figures of every quarter as one history with validity periods, and
the quarters that a late record can change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.period import Period
from quarterbook.plans.reports import parsed_projects
from quarterbook.plans.series import (
    SERIES_FIRST,
    SERIES_LAST,
    first_cutoff,
    quarter_dt_ref,
    quarter_index,
    stored_versions,
)
from quarterbook.session import run_dir
from quarterbook.sources.inputs import Inputs


def figure_history(inputs: Inputs, first: Period, last: Period) -> DataFrame:
    """One row per project and longest run of quarters with the same report figures.

    A project's figures change only where one of its versions starts or a filing is
    counted, so only those quarters are looked at: a few rows per project.
    """
    n = len(Period.quarters(first.dt_ref, last.dt_ref))
    versions = stored_versions(inputs, first, last).select(
        "codigo_projeto", F.col("start").alias("q"),
        F.struct("unit", F.col("report_date").alias("dt_contrato"), F.col("value").alias("val_total"),
                 F.col("funder").alias("val_aporte")).alias("figures"), F.lit(0).cast("long").alias("filed"))
    filings = (inputs.filings.where(F.col("codigo_projeto").isNotNull() & F.col("data_pedido").isNotNull())
               .groupBy("codigo_projeto", F.greatest(first_cutoff(F.col("data_pedido"), first), F.lit(0)).alias("q"))
               .agg(F.count(F.lit(1)).alias("filed")).where(F.col("q") < n))
    changes = versions.unionByName(filings, allowMissingColumns=True).groupBy("codigo_projeto", "q").agg(
        F.max("figures").alias("figures"), F.sum("filed").alias("filed"))
    by_quarter = Window.partitionBy("codigo_projeto").orderBy("q")
    to_date = by_quarter.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "codigo_projeto", "q", F.last("figures", ignorenulls=True).over(to_date).alias("figures"),
        F.sum("filed").over(to_date).alias("pedidos_pi")).where(F.col("figures").isNotNull())
    state = F.struct("figures", "pedidos_pi")
    starts = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_quarter))).where(~F.col("_same"))
    until = F.coalesce(F.lead("q").over(by_quarter), F.lit(n)) - 1
    return starts.select(
        F.col("codigo_projeto").alias("cod_projeto"), quarter_dt_ref(F.col("q"), first).alias("valid_from"),
        quarter_dt_ref(until, first).alias("valid_to"), "figures.*", "pedidos_pi")


def figures_at(history: DataFrame, dt_ref: str) -> DataFrame:
    """The history's rows that hold in one quarter (``yyyyMM``)."""
    return history.where((F.col("valid_from") <= dt_ref) & (F.col("valid_to") >= dt_ref))


def project_report_history(spark: SparkSession, folder: str, first: str = SERIES_FIRST,
                           last: str = SERIES_LAST) -> DataFrame:
    """Query: the project figures of all quarters, stored as one table under the shared folder."""
    history = figure_history(Inputs.read(spark, folder), Period.of(first), Period.of(last))
    path = run_dir(spark, "project_report_history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def rebuild_scope(inputs: Inputs, first: Period, last: Period) -> DataFrame:
    """Per source, unit and first quarter that its rows can change: how many rows, and how
    many quarters from there to the last.

    Bridge rows are counted per project code before they meet the projects, so a project
    with very many rows costs no more than another.
    """
    n = len(Period.quarters(first.dt_ref, last.dt_ref))

    def scopes(df: DataFrame, source: str, arrivals: Column) -> DataFrame:
        return (df.where(F.col("unidade_embrapii").isNotNull() & (F.col("q") < n))
                .groupBy(F.lit(source).alias("source"), F.col("unidade_embrapii").alias("unit"), "q")
                .agg(arrivals.alias("arrivals")))

    filings = inputs.filings.withColumn("q", F.greatest(first_cutoff(F.col("data_pedido"), first), F.lit(0))).where(
        F.col("data_pedido").isNotNull())
    contracts = (parsed_projects(inputs).where(F.col("data_contrato").isNotNull())
                 .select("codigo_projeto", "unidade_embrapii",
                         F.greatest(quarter_index(F.col("data_contrato"), first), F.lit(0)).alias("q")).distinct())
    bridged = inputs.bridge.groupBy("codigo_projeto").agg(F.count(F.lit(1)).alias("rows"))
    out = scopes(filings, "pedidos_pi", F.count(F.lit(1))).unionByName(
        scopes(contracts.join(bridged, "codigo_projeto"), "projetos_empresas", F.sum("rows")))
    return out.select("source", "unit", quarter_dt_ref(F.col("q"), first).alias("first_dt_ref"), "arrivals",
                      (F.lit(n) - F.col("q")).cast("int").alias("quarters"))


def incremental_unit_indicators_rebuild_scope(spark: SparkSession, folder: str, first: str = SERIES_FIRST,
                                              last: str = SERIES_LAST) -> DataFrame:
    """Query: which quarters of the unit indicators late filings and bridge rows can change."""
    return rebuild_scope(Inputs.read(spark, folder), Period.of(first), Period.of(last))
