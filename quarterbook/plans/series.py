"""Quarterly series: unit indicators for every quarter, programme totals per
quarter, and the difference between two quarters' project reports.

The unit series is computed in one pass instead of one report build per
quarter. A project's report as of a cut-off only depends on which of its fact
rows are contracted by then, so each project gets a *version* per distinct
contract quarter of its rows (almost always one), valid until its next version.
Counts and sums become +/- deltas at version boundaries with a running sum per
unit; distinct companies come from merged validity intervals per unit and
company. Every window is over one unit's quarters or one (unit, company)'s
intervals, both bounded by the number of quarters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.operators.reshape import first_non_null
from quarterbook.period import Period
from quarterbook.plans.reports import PeriodFrames, build_facts, parsed_projects
from quarterbook.session import shared_dir
from quarterbook.sources.inputs import Inputs

SERIES_FIRST = "201203"
SERIES_LAST = "202506"
SERIES_COLUMNS = ("dt_ref", "unit", "projects", "projects_quarter", "value", "value_quarter", "funder",
                  "funder_quarter", "companies", "companies_quarter", "filings", "filings_quarter")
# Measures of the series: the cumulative ones are running sums of deltas.
MEASURE_TYPES = {
    "projects": "long", "value": "decimal(21,2)", "funder": "decimal(18,2)", "companies": "long",
    "filings": "long", "projects_quarter": "long", "value_quarter": "decimal(21,2)",
    "funder_quarter": "decimal(18,2)", "companies_quarter": "long", "filings_quarter": "long",
}
CUMULATIVE = ("projects", "value", "funder", "companies", "filings")
OUTPUT_TYPES = {
    "projects": "long", "projects_quarter": "long", "value": "decimal(31,2)", "value_quarter": "decimal(31,2)",
    "funder": "decimal(28,2)", "funder_quarter": "decimal(28,2)", "companies": "long",
    "companies_quarter": "long", "filings": "long", "filings_quarter": "long",
}
SERIES_SCHEMA = ("dt_ref string, unit string, projects long, projects_quarter long, value decimal(31,2), "
                 "value_quarter decimal(31,2), funder decimal(28,2), funder_quarter decimal(28,2), "
                 "companies long, companies_quarter long, filings long, filings_quarter long")


def quarter_index(col: Column, first: Period) -> Column:
    """Quarters elapsed from ``first`` to the quarter holding ``col``."""
    return ((F.year(col) - first.start.year) * 4 + (F.quarter(col) - 1)
            - (first.start.month - 1) // 3)


def quarter_dt_ref(idx: Column, first: Period) -> Column:
    """``yyyyMM`` label (last month) of quarter number ``idx`` from ``first``."""
    base = first.start.year * 4 + (first.start.month - 1) // 3
    absolute = idx + F.lit(base)
    year = F.floor(absolute / 4).cast("int")
    month = (absolute % 4) * 3 + 3
    return F.concat(year.cast("string"), F.lpad(month.cast("string"), 2, "0"))


def _quarter_last_midnight(ts: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(ts, "quarter"), 2)).cast("timestamp_ntz")


def project_versions(facts: DataFrame, projects: DataFrame, first: Period, n_quarters: int) -> DataFrame:
    """Per project and version: unit, report contract date, values, tax-id list
    and the half-open range of quarter numbers where the version is current.

    Version starts are the distinct contract quarters of the project's portfolio
    rows (taken from the portfolio, so the fact joins run once); version ``v``
    holds the fact rows contracted in quarter ``v`` or before.
    """
    def qi(col: str) -> Column:
        return F.greatest(quarter_index(F.col(col), first), F.lit(0))

    rows = facts.withColumn("_qi", qi("data_contrato")).where(F.col("_qi") < n_quarters)
    starts = (projects.where(F.col("data_contrato").isNotNull())
              .select(F.col("codigo_projeto").alias("_code"), qi("data_contrato").alias("_v"))
              .where(F.col("_v") < n_quarters).distinct())
    expanded = rows.join(starts, (F.col("codigo_projeto") == F.col("_code")) & (F.col("_qi") <= F.col("_v")))
    versions = expanded.groupBy("codigo_projeto", "_v").agg(
        first_non_null("unidade_embrapii", "_row").alias("unit"),
        first_non_null("ict_cod_uf", "_row").alias("uf"),
        first_non_null("data_contrato", "_row").alias("report_date"),
        first_non_null("valor_total", "_row").alias("value"),
        first_non_null("valor_embrapii", "_row").alias("funder"),
        F.collect_set("cnpj").alias("companies"),
    )
    nxt = F.lead("_v").over(Window.partitionBy("codigo_projeto").orderBy("_v"))
    return versions.select(
        "codigo_projeto", "unit", "uf", "report_date", "value", "funder", "companies",
        F.col("_v").alias("start"), F.coalesce(nxt, F.lit(n_quarters)).alias("end"),
        quarter_index(F.col("report_date"), first).alias("report_q"),
    )


def stored_versions(inputs: Inputs, first: Period, last: Period) -> DataFrame:
    """All project versions from ``first`` to ``last``, checkpointed.

    Every measure of a series reads the versions; storing them once (in the
    cluster's checkpoint folder) runs the fact joins once and cuts the lineage.
    """
    shared_dir(inputs.portfolio.sparkSession)
    n = len(Period.quarters(first.dt_ref, last.dt_ref))
    return project_versions(build_facts(inputs, None), parsed_projects(inputs), first, n).checkpoint()


def first_cutoff(filed: Column, first: Period) -> Column:
    """Number of the first quarter whose last day, at midnight, isn't before ``filed``."""
    return quarter_index(filed, first) + F.when(filed <= _quarter_last_midnight(filed), 0).otherwise(1)


def event_rows(df: DataFrame, key: str, q: Column, **measures: Column) -> DataFrame:
    """Rows that add ``measures`` to quarter ``q`` of each ``key``, and 0 to the others."""
    return df.select(key, q.alias("q"), *[
        (measures[m] if m in measures else F.lit(0)).cast(MEASURE_TYPES[m]).alias(m) for m in MEASURE_TYPES])


def version_events(versions: DataFrame, key: str, n: int) -> DataFrame:
    """Changes of the project, value and company measures per ``key`` (a column of the
    versions) and quarter; null is a key of its own."""
    listed = versions.select(key, F.explode("companies").alias("cnpj"), "start", "end", "report_q")
    return project_events(versions, key, n).unionByName(company_events(listed, key, n))


def project_events(versions: DataFrame, key: str, n: int) -> DataFrame:
    """Changes of the project and value measures per ``key`` and quarter."""
    def rows(df: DataFrame, q: Column, **measures: Column) -> DataFrame:
        return event_rows(df, key, q, **measures)

    value = F.coalesce("value", F.lit(0))
    funder = F.coalesce("funder", F.lit(0))
    # Projects and values: +1 at a version's start, -1 at its end.
    plus = rows(versions, F.col("start"), projects=F.lit(1), value=value, funder=funder)
    minus = rows(versions.where(F.col("end") < n), F.col("end"), projects=F.lit(-1), value=-value,
                 funder=-funder)
    # A version counts in its own quarter when its report date falls there.
    in_q = versions.where(F.col("report_q") == F.col("start"))
    quarter = rows(in_q, F.col("start"), projects_quarter=F.lit(1), value_quarter=value, funder_quarter=funder)
    return reduce(DataFrame.unionByName, [plus, minus, quarter])


def company_events(listed: DataFrame, key: str, n: int) -> DataFrame:
    """Changes of the company measures per ``key`` and quarter, from a row for each version and company."""
    in_q = listed.where(F.col("report_q") == F.col("start")).select(key, "start", "cnpj").distinct()
    companies_quarter = event_rows(in_q, key, F.col("start"), companies_quarter=F.lit(1))

    # Distinct companies: merge each (key, company)'s validity intervals.
    spans = listed.select(key, "cnpj", "start", "end").distinct()
    w = Window.partitionBy(key, "cnpj").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_new", (prev_end.isNull() | (F.col("start") > prev_end)).cast("int"))
    spans = spans.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(key, "cnpj", "_grp").agg(F.min("start").alias("s"), F.max("end").alias("e"))
    company_plus = event_rows(merged, key, F.col("s"), companies=F.lit(1))
    company_minus = event_rows(merged.where(F.col("e") < n), key, F.col("e"), companies=F.lit(-1))

    return reduce(DataFrame.unionByName, [companies_quarter, company_plus, company_minus])


def running_series(events: DataFrame, versions: DataFrame, key: str, first: Period, n: int) -> DataFrame:
    """The measures per quarter and ``key``, from the key's first project on.

    One aggregation and one window (per key, bounded by the number of quarters) turn
    the events into all ten measures. Quarters without events get a row of zeros.
    """
    quarters = versions.groupBy(key).agg(F.min("start").alias("_q0")).select(
        key, F.explode(F.sequence(F.col("_q0"), F.lit(n - 1))).alias("_q"))
    per_q = (events.unionByName(event_rows(quarters, key, F.col("_q")))
             .groupBy(key, "q").agg(*[F.sum(m).alias(m) for m in MEASURE_TYPES]))
    running = Window.partitionBy(key).orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    out = per_q.select(
        key, "q", *[(F.sum(m).over(running) if m in CUMULATIVE else F.col(m)).alias(m) for m in MEASURE_TYPES],
    ).where(F.col("projects") > 0)
    return out.select(
        quarter_dt_ref(F.col("q"), first).alias("dt_ref"), key,
        *[F.col(m).cast(OUTPUT_TYPES[m]).alias(m) for m in SERIES_COLUMNS[2:]],
    )


def filed_per_quarter(filings: DataFrame, first: Period, n: int) -> DataFrame:
    """Filings per crediting unit, quarter filed (``fq``) and first cut-off that they fall under (``cq``)."""
    filed = filings.where(F.col("unidade_embrapii").isNotNull() & F.col("data_pedido").isNotNull()).select(
        F.col("unidade_embrapii").alias("unit"), quarter_index(F.col("data_pedido"), first).alias("fq"),
        first_cutoff(F.col("data_pedido"), first).alias("cq")).where(F.col("cq") < n)
    return filed.groupBy("unit", "fq", "cq").agg(F.count(F.lit(1)).alias("filed"))


def filing_events(filed: DataFrame, first_q: DataFrame) -> DataFrame:
    """Changes of the filing measures per unit and quarter.

    A filing counts from the first cut-off at or after it (an earlier one from
    the unit's first quarter ``q0`` on).
    """
    filed = filed.join(first_q, "unit")
    to_date = event_rows(filed, "unit", F.greatest("cq", "q0"), filings=F.col("filed"))
    in_quarter = event_rows(filed.where((F.col("fq") == F.col("cq")) & (F.col("fq") >= F.col("q0"))), "unit",
                            F.col("fq"), filings_quarter=F.col("filed"))
    return to_date.unionByName(in_quarter)


def series_by_unit(all_versions: DataFrame, filings: DataFrame, first: Period, last: Period) -> DataFrame:
    """The series per research unit, with the filings credited to it."""
    n = len(Period.quarters(first.dt_ref, last.dt_ref))
    versions = all_versions.where(F.col("unit").isNotNull())
    first_q = versions.groupBy("unit").agg(F.min("start").alias("q0"))
    events = version_events(versions, "unit", n).unionByName(filing_events(filed_per_quarter(filings, first, n), first_q))
    return running_series(events, versions, "unit", first, n)


def unit_series(inputs: Inputs, first: Period, last: Period) -> DataFrame:
    """Unit indicators for every quarter from ``first`` to ``last``."""
    return series_by_unit(stored_versions(inputs, first, last), inputs.filings, first, last)


def state_series(inputs: Inputs, first: Period, last: Period) -> DataFrame:
    """The series per state of the research unit (null is a state of its own).

    A company counts once per state. Filings are those of the units whose indicators
    name the state in that quarter: the state of the unit's least project code that has one.
    """
    n = len(Period.quarters(first.dt_ref, last.dt_ref))
    versions = stored_versions(inputs, first, last)
    projects = running_series(version_events(versions, "uf", n), versions, "uf", first, n)
    spans = versions.where(F.col("unit").isNotNull()).groupBy("unit", "uf", "start", "end").agg(
        F.min("codigo_projeto").alias("code"))
    states = (spans.select("unit", "uf", "code", F.explode(F.sequence("start", F.col("end") - 1)).alias("q"))
              .groupBy("unit", quarter_dt_ref(F.col("q"), first).alias("dt_ref"))
              .agg(F.min(F.when(F.col("uf").isNotNull(), F.struct("code", "uf")))["uf"].alias("uf")))
    filings = series_by_unit(versions, inputs.filings, first, last).join(states, ["unit", "dt_ref"]).select(
        "dt_ref", "uf", *[(F.col(m) if m.startswith("filings") else F.lit(0)).cast(OUTPUT_TYPES[m]).alias(m)
                          for m in SERIES_COLUMNS[2:]])
    summed = projects.unionByName(filings).groupBy("dt_ref", "uf").agg(
        *[F.sum(m).cast(OUTPUT_TYPES[m]).alias(m) for m in SERIES_COLUMNS[2:]])
    return summed.where(F.col("projects") > 0)


def unit_quarter_series_by_state(spark: SparkSession, folder: str, first: str = SERIES_FIRST,
                                 last: str = SERIES_LAST) -> DataFrame:
    """Query: the quarterly series per state code of the research unit."""
    return state_series(Inputs.read(spark, folder), Period.of(first), Period.of(last))


def unit_quarter_series(spark: SparkSession, folder: str, first: str = SERIES_FIRST,
                        last: str = SERIES_LAST) -> DataFrame:
    """Unit indicators recomputed for every quarter from ``first`` to ``last``
    (``yyyyMM`` labels), a backfill of the quarterly history."""
    return unit_series(Inputs.read(spark, folder), Period.of(first), Period.of(last))


def indicators_as_series(unit_report: DataFrame) -> DataFrame:
    """A unit report under the series' short column names."""
    r = unit_report
    return r.select(
        "dt_ref", F.col("ind_embrapii_01_nome_ict").alias("unit"),
        F.col("ind_embrapii_03_proj_contrat_acum").alias("projects"),
        F.col("ind_embrapii_04_proj_contrat_trim").alias("projects_quarter"),
        F.col("ind_embrapii_05_valor_proj_acum").alias("value"),
        F.col("ind_embrapii_06_valor_proj_trim").alias("value_quarter"),
        F.col("ind_embrapii_07_valor_emb_acum").alias("funder"),
        F.col("ind_embrapii_08_valor_emb_trim").alias("funder_quarter"),
        F.col("ind_embrapii_09_emp_contrat_acum").alias("companies"),
        F.col("ind_embrapii_10_emp_contrat_trim").alias("companies_quarter"),
        F.col("ind_embrapii_11_prop_intelec_acum").alias("filings"),
        F.col("ind_embrapii_12_prop_intelec_trim").alias("filings_quarter"),
    )


def program_totals(inputs: Inputs) -> DataFrame:
    """Programme-wide series per calendar quarter of every parsed contract."""
    from quarterbook.plans.reports import bridge_with_companies, collapse_projects, projects_as_of, TAX_ID_LIST

    report = collapse_projects(bridge_with_companies(inputs), projects_as_of(inputs, None), Period.of("202409"))
    base = Period.of("190003")
    projects = report.select(quarter_index(F.col("embrapii_10_dt_contrato"), base).alias("q"),
                             "embrapii_15_val_total", TAX_ID_LIST)
    per_q = projects.groupBy("q").agg(F.count(F.lit(1)).alias("projects"),
                                      F.coalesce(F.sum("embrapii_15_val_total"), F.lit(0)).alias("value"))
    first_seen = (projects.select("q", F.explode(TAX_ID_LIST).alias("cnpj")).where(F.col("cnpj").isNotNull())
                  .groupBy("cnpj").agg(F.min("q").alias("q"))
                  .groupBy("q").agg(F.count(F.lit(1)).alias("new_companies")))
    bounds = per_q.agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("q"))
    out = grid.join(per_q, "q", "left").join(first_seen, "q", "left")
    running = F.sum(F.coalesce(F.col("projects"), F.lit(0))).over(
        Window.orderBy("q").rowsBetween(Window.unboundedPreceding, 0))
    label_year = (F.floor(F.col("q") / 4) + base.start.year).cast("int").cast("string")
    return out.select(
        F.concat(label_year, F.lit("Q"), (F.pmod("q", F.lit(4)) + 1).cast("string")).alias("quarter"),
        F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
        F.coalesce("value", F.lit(0)).cast("decimal(31,2)").alias("value"),
        F.coalesce("new_companies", F.lit(0)).cast("long").alias("new_companies"),
        running.cast("long").alias("projects_to_date"),
    )


def program_quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Programme-wide quarterly series: projects, value, first-time companies
    and the running project count, empty quarters included."""
    return program_totals(Inputs.read(spark, folder))


def report_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """New, removed, changed or same projects between two project reports."""
    cols = ["embrapii_15_val_total", "embrapii_16_val_aporte_embrapii", "embrapii_17_pedidos_pi"]
    b = before.select(F.col("embrapii_01_cod_projeto").alias("cod_projeto"),
                      *[F.col(c).alias("b_" + c) for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(F.col("embrapii_01_cod_projeto").alias("cod_projeto"),
                     *[F.col(c).alias("a_" + c) for c in cols], F.lit(True).alias("_in_a"))
    j = b.join(a, "cod_projeto", "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col("b_" + c).eqNullSafe(F.col("a_" + c))
    status = (F.when(F.col("_in_b").isNull(), F.lit("new"))
              .when(F.col("_in_a").isNull(), F.lit("removed"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return j.select("cod_projeto", status.alias("status"),
                    F.col("b_embrapii_17_pedidos_pi").alias("filings_before"),
                    F.col("a_embrapii_17_pedidos_pi").alias("filings_after"))


def project_report_diff(spark: SparkSession, folder: str, before: str = "202406",
                        after: str = "202409") -> DataFrame:
    """What changed in the project report between two quarters."""
    inputs = Inputs.read(spark, folder)
    return report_diff(PeriodFrames(inputs, before).report, PeriodFrames(inputs, after).report)

