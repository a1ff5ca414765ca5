"""What companies bring to the programme: their shares of project values, and
whether they come back after their first contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.period import Period
from quarterbook.plans.reports import TAX_ID_LIST, PeriodFrames


def cent_share(amount: Column, parts: Column, position: Column) -> Column:
    """The share at ``position`` (from 0) of ``amount`` split into ``parts`` in whole
    cents. The first shares take the cents left over; a negative amount is split like
    its absolute value."""
    cents = (F.abs(amount) * 100).cast("decimal(24,0)")
    left_over = cents % parts.cast("decimal(10,0)")
    share = ((cents - left_over) / parts.cast("decimal(10,0)")).cast("decimal(24,0)")
    share = share + F.when(position < left_over, 1).otherwise(0)
    return F.when(amount < 0, -share).otherwise(share)


def apportion_value(report: DataFrame) -> DataFrame:
    """Each project's amounts split equally among its distinct tax ids, summed per tax id.

    Projects without a tax id go whole to the row with a null ``cnpj``, so all rows
    together hold the programme's totals to the cent.
    """
    tax_ids = F.array_sort(F.array_distinct(F.array_compact(TAX_ID_LIST)))
    shares = report.select(
        F.col("embrapii_15_val_total").alias("total"), F.col("embrapii_16_val_aporte_embrapii").alias("aporte"),
        F.greatest(F.size(tax_ids), F.lit(1)).alias("parts"), F.posexplode_outer(tax_ids).alias("position", "cnpj"))

    def summed(amount: str, kind: str) -> Column:
        cents = F.sum(cent_share(F.col(amount), F.col("parts"), F.coalesce("position", F.lit(0))))
        return (F.coalesce(cents, F.lit(0)).cast("decimal(33,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(kind)

    return shares.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("projects"),
        summed("total", "decimal(31,2)").alias("value"),
        summed("aporte", "decimal(28,2)").alias("funder"))


def company_value_apportionment(spark: SparkSession, folder: str,
                                period: Period | str | None = None) -> DataFrame:
    """Query: projects and apportioned value per company as of the cut-off."""
    return apportion_value(PeriodFrames.read(spark, folder, period).report)


def retention(facts: DataFrame, last_year: int) -> DataFrame:
    """Per year of first contract and each year from then on, the companies that contract.

    Companies are reduced to their contract years first; what follows holds one row
    for each pair of years at most.
    """
    years = (facts.where(F.col("cnpj").isNotNull() & F.col("data_contrato").isNotNull())
             .groupBy("cnpj").agg(F.collect_set(F.year("data_contrato")).alias("years")))
    active = (years.select(F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
              .groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active")))
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "active"))).alias("by_year"))
    rows = cohorts.select("cohort", "by_year", F.explode(F.sequence("cohort", F.lit(last_year))).alias("year"))
    return rows.select(
        "cohort", "year", F.try_element_at("by_year", F.col("cohort")).alias("companies"),
        F.coalesce(F.try_element_at("by_year", F.col("year")), F.lit(0)).alias("active"),
    ).withColumn("retention", F.col("active") / F.col("companies"))


def company_retention(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: companies by year of first contract, and how many contract again in each later year."""
    frames = PeriodFrames.read(spark, folder, period)
    return retention(frames.facts, frames.period.end.year)
