"""Breakdowns of the quarter's reports: by state, theme, mission, industry,
company size, company and unit, plus rankings built on them.

All of them start from the lazily shared frames of one period
(:class:`~quarterbook.plans.reports.PeriodFrames`). Distinct counts are done in
two steps (distinct pairs, then counts) so a hot key never funnels one group's
distinct set through one task and no ``Expand`` multiplies the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.operators.indicators import count_pair, sum_pair
from quarterbook.operators.reshape import first_non_null
from quarterbook.period import Period, quarter_label
from quarterbook.plans.reports import TAX_ID_LIST, PeriodFrames, in_quarter

UNIT = "embrapii_02_nome_ict"
CODE = "embrapii_01_cod_projeto"


def _frames(spark: SparkSession, folder: str, period: Period | str | None) -> PeriodFrames:
    return PeriodFrames.read(spark, folder, period)


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` where null matches null (null is its own group)."""
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), how).drop("_k")


def _project_items(report: DataFrame, *keep: str) -> DataFrame:
    """One row per non-null tax id on a project's list, with ``keep`` columns."""
    return (report.select(*keep, F.explode(TAX_ID_LIST).alias("cnpj"))
            .where(F.col("cnpj").isNotNull()))


def _grouped_indicators(frames: PeriodFrames, key: Column, name: str, funder: bool,
                        companies: bool) -> DataFrame:
    report = frames.report.withColumn(name, key)
    q = in_quarter(frames.period)
    measures = [
        *count_pair(q, "projects", "projects_quarter"),
        *sum_pair("embrapii_15_val_total", q, "value", "value_quarter"),
    ]
    if funder:
        measures += sum_pair("embrapii_16_val_aporte_embrapii", q, "funder", "funder_quarter")
    out = report.groupBy(name).agg(*measures)
    if companies:
        distinct = (_project_items(report.withColumn("_q", q), name, "_q")
                    .groupBy(name, "cnpj").agg(F.max("_q").alias("_q"))
                    .groupBy(name).agg(F.count(F.lit(1)).alias("companies"),
                                       F.count_if("_q").alias("companies_quarter")))
        out = _null_safe_join(out, distinct, name).withColumns(
            {c: F.coalesce(F.col(c), F.lit(0)) for c in ("companies", "companies_quarter")})
    return out


def indicators_by_state(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Projects, value and distinct companies per state code of the research
    unit, cumulative to the cut-off and for the quarter (null state is a group)."""
    out = _grouped_indicators(_frames(spark, folder, period), F.col("uf"), "uf", funder=False, companies=True)
    return out.select("uf", "projects", "projects_quarter", "value", "value_quarter",
                      "companies", "companies_quarter")


def indicators_by_theme(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Projects, total value and funder value per application area."""
    out = _grouped_indicators(_frames(spark, folder, period), F.col("embrapii_12_area_aplicacao"), "area",
                              funder=True, companies=False)
    return out.select("area", "projects", "projects_quarter", "value", "value_quarter",
                      "funder", "funder_quarter")


def indicators_by_mission(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Projects, total value and funder value per national-industry mission."""
    out = _grouped_indicators(_frames(spark, folder, period), F.col("embrapii_14_missao_cndi"), "mission",
                              funder=True, companies=False)
    return out.select("mission", "projects", "projects_quarter", "value", "value_quarter",
                      "funder", "funder_quarter")


def indicators_by_industry(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Per industry code of participating companies: projects, companies and the
    value of those projects (each project counted once per code)."""
    rows = _frames(spark, folder, period).company_report.where(
        F.col("embrapii_emp_03_cnae_empresa").isNotNull())
    code = F.col("embrapii_emp_03_cnae_empresa").alias("cnae")
    per_project = rows.groupBy(code, F.col("embrapii_emp_06_cod_proj").alias("proj")).agg(
        F.max("embrapii_emp_04_nome_cnae_empresa").alias("nome_cnae"),
        F.max("embrapii_emp_20_val_total").alias("value"),
    ).groupBy("cnae").agg(
        F.max("nome_cnae").alias("nome_cnae"),
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
    )
    companies = (rows.where(F.col("embrapii_emp_01_cnpj_empresa").isNotNull())
                 .select(code, F.col("embrapii_emp_01_cnpj_empresa").alias("cnpj")).distinct()
                 .groupBy("cnae").agg(F.count(F.lit(1)).alias("companies")))
    return (per_project.join(companies, "cnae", "left")
            .select("cnae", "nome_cnae", "projects",
                    F.coalesce(F.col("companies"), F.lit(0)).alias("companies"), "value"))


def indicators_by_company_size(spark: SparkSession, folder: str,
                               period: Period | str | None = None) -> DataFrame:
    """Projects and companies per company size class (``porte`` as written;
    null, unregistered companies included, is its own group)."""
    frames = _frames(spark, folder, period)
    registry = frames.inputs.companies.select(F.col("cnpj").alias("_reg"), "porte")
    pairs = frames.facts.select("codigo_projeto", "cnpj").join(
        registry, F.col("cnpj") == F.col("_reg"), "left")
    counts = pairs.groupBy("porte").agg(F.count(F.lit(1)).alias("rows"))
    projects = pairs.select("porte", "codigo_projeto").distinct().groupBy("porte").agg(
        F.count(F.lit(1)).alias("projects"))
    companies = (pairs.where(F.col("cnpj").isNotNull()).select("porte", "cnpj").distinct()
                 .groupBy("porte").agg(F.count(F.lit(1)).alias("companies")))
    out = _null_safe_join(_null_safe_join(counts, projects, "porte"), companies, "porte")
    return out.select("porte", F.coalesce(F.col("companies"), F.lit(0)).alias("companies"),
                      "projects", "rows")


def participation(frames: PeriodFrames) -> DataFrame:
    """Per tax id of the fact: projects, units, first and last contract, value of
    its distinct projects (the project report's value), registered flag."""
    stored = frames.stored_facts
    facts = stored.where(F.col("cnpj").isNotNull())
    per_pair = facts.groupBy("cnpj", "codigo_projeto").agg(
        F.min("data_contrato").alias("first"), F.max("data_contrato").alias("last"))
    values = stored.groupBy("codigo_projeto").agg(first_non_null("valor_total", "_row").alias("value"))
    per_company = per_pair.join(values, "codigo_projeto", "left").groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("projects"),
        F.min("first").alias("first_contract"), F.max("last").alias("last_contract"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
    )
    units = (facts.where(F.col("unidade_embrapii").isNotNull()).select("cnpj", "unidade_embrapii")
             .distinct().groupBy("cnpj").agg(F.count(F.lit(1)).alias("units")))
    registered = frames.inputs.companies.select(F.col("cnpj").alias("_reg")).distinct()
    out = (per_company.join(units, "cnpj", "left")
           .join(registered, F.col("cnpj") == F.col("_reg"), "left"))
    return out.select("cnpj", "projects", F.coalesce(F.col("units"), F.lit(0)).alias("units"),
                      "first_contract", "last_contract", "value",
                      F.col("_reg").isNotNull().alias("registered"))


def company_participation(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Per company: projects, units worked with, first and last contract and the
    value of its projects as of the cut-off."""
    return participation(_frames(spark, folder, period))


def top_companies(spark: SparkSession, folder: str, period: Period | str | None = None,
                  n: int = 20) -> DataFrame:
    """The ``n`` companies in the most projects (ties by tax id), with their
    least registry name. A top-k: only ``n`` rows leave the map side."""
    frames = _frames(spark, folder, period)
    top = participation(frames).orderBy(F.col("projects").desc(), F.col("cnpj").asc()).limit(n)
    names = (frames.inputs.companies.where(F.col("empresa").isNotNull())
             .groupBy(F.col("cnpj").alias("_c")).agg(F.min("empresa").alias("empresa")))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("projects").desc(), F.col("cnpj").asc())).cast("int"))
    return (ranked.join(names, F.col("cnpj") == F.col("_c"), "left")
            .select("rank", "cnpj", "empresa", "projects", "units"))


def cooperative_share_by_unit(spark: SparkSession, folder: str,
                              period: Period | str | None = None) -> DataFrame:
    """Share of each unit's projects flagged cooperative in the company report
    (more than one company row; a repeated bridge pair counts, as there)."""
    rows = _frames(spark, folder, period).company_report.where(F.col("embrapii_emp_10_nome_ict").isNotNull())
    per_project = rows.groupBy(F.col("embrapii_emp_10_nome_ict").alias("unit"),
                               F.col("embrapii_emp_06_cod_proj")).agg(
        F.max(F.col("embrapii_emp_12_cooperativo") == "Sim").alias("coop"))
    out = per_project.groupBy("unit").agg(F.count(F.lit(1)).alias("projects"),
                                          F.count_if("coop").alias("cooperative"))
    return out.withColumn("share", F.col("cooperative") / F.col("projects"))


def unit_company_pairs(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Repeat partnerships: per unit and company, projects together and the
    first and last contract dates."""
    facts = _frames(spark, folder, period).facts.where(
        F.col("unidade_embrapii").isNotNull() & F.col("cnpj").isNotNull())
    per_project = facts.groupBy(F.col("unidade_embrapii").alias("unit"), "cnpj", "codigo_projeto").agg(
        F.min("data_contrato").alias("f"), F.max("data_contrato").alias("l"))
    return per_project.groupBy("unit", "cnpj").agg(
        F.count(F.lit(1)).alias("projects"), F.min("f").alias("first_contract"),
        F.max("l").alias("last_contract"))


def funding_mix_by_unit(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Per unit, the four funding sources summed over its projects and the
    leverage of company money on funder money (null when the funder put 0)."""
    report = _frames(spark, folder, period).report.where(F.col(UNIT).isNotNull())
    sums = report.groupBy(F.col(UNIT).alias("unit")).agg(
        F.coalesce(F.sum("embrapii_16_val_aporte_embrapii"), F.lit(0)).alias("funder"),
        F.coalesce(F.sum("valor_empresa"), F.lit(0)).alias("company"),
        F.coalesce(F.sum("valor_unidade_embrapii"), F.lit(0)).alias("unit_share"),
        F.coalesce(F.sum("valor_sebrae"), F.lit(0)).alias("sebrae"),
    )
    leverage = F.when(F.col("funder") != 0, F.col("company").cast("double") / F.col("funder").cast("double"))
    return sums.withColumn("leverage", leverage)


def cross_state_partnerships(spark: SparkSession, folder: str,
                             period: Period | str | None = None) -> DataFrame:
    """Unit state against company state (null is its own value): company-report
    rows, distinct projects and distinct companies per pair."""
    rows = _frames(spark, folder, period).company_report.select(
        F.col("embrapii_emp_07_uf_ict").alias("unit_uf"), F.col("uf").alias("company_uf"),
        F.col("embrapii_emp_06_cod_proj").alias("proj"), F.col("embrapii_emp_01_cnpj_empresa").alias("cnpj"))
    # Rows that repeat a pair are counted first: counting distinct values repeats what it gets.
    pairs = rows.groupBy("unit_uf", "company_uf", "proj", "cnpj").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("unit_uf", "company_uf").agg(
        F.sum("n").alias("rows"), F.count_distinct("proj").alias("projects"),
        F.count_distinct("cnpj").alias("companies"))


def active_projects_by_unit(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Projects in execution at the cut-off per unit (not yet ended), ended
    ones, and the mean contracted duration in days."""
    frames = _frames(spark, folder, period)
    report = frames.report.where(F.col(UNIT).isNotNull())
    end = F.col("embrapii_11_dt_final")
    active = end.isNull() | (end >= F.lit(frames.period.end))
    return report.groupBy(F.col(UNIT).alias("unit")).agg(
        F.count_if(active).alias("active"), F.count_if(~active).alias("ended"),
        F.avg(F.datediff(end, F.col("embrapii_10_dt_contrato")).cast("double")).alias("mean_duration_days"),
    )


def new_companies_by_unit(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Per unit, the quarter's contracting companies split into first-time
    companies of the programme and returning ones.

    Built from the fact rows (each with its own unit and contract date) that
    name both a unit and a tax id; a company is new when its earliest contract
    date over all units falls in the quarter.
    """
    frames = _frames(spark, folder, period)
    facts = frames.facts.where(F.col("cnpj").isNotNull() & F.col("unidade_embrapii").isNotNull())
    first = facts.groupBy(F.col("cnpj").alias("_c")).agg(F.min("data_contrato").alias("first"))
    quarter = (facts.where(F.col("data_contrato") >= F.lit(frames.period.start))
               .select(F.col("unidade_embrapii").alias("unit"), "cnpj").distinct())
    joined = quarter.join(first, F.col("cnpj") == F.col("_c"), "left")
    is_new = F.col("first") >= F.lit(frames.period.start)
    return joined.groupBy("unit").agg(
        F.count(F.lit(1)).alias("quarter_companies"), F.count_if(is_new).alias("new"),
        F.count_if(~is_new).alias("returning"))


def top_units_quarter(spark: SparkSession, folder: str, period: Period | str | None = None,
                      n: int = 10) -> DataFrame:
    """The ``n`` units with the highest project value contracted in the quarter."""
    ind = _frames(spark, folder, period).unit_report
    order = [F.col("ind_embrapii_06_valor_proj_trim").desc(), F.col("ind_embrapii_01_nome_ict").asc()]
    top = ind.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("ind_embrapii_01_nome_ict").alias("unit"),
        F.col("ind_embrapii_06_valor_proj_trim").alias("value_quarter"),
        F.col("ind_embrapii_04_proj_contrat_trim").alias("projects_quarter"),
    )


def multi_company_projects(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Projects with more than one company row, separating true cooperation
    (two or more distinct companies) from the report's flag."""
    report = _frames(spark, folder, period).report
    ids = F.col(TAX_ID_LIST)
    out = report.select(
        F.col(CODE).alias("cod_projeto"), F.size(ids).cast("long").alias("company_rows"),
        F.size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))).cast("long").alias("distinct_companies"),
    ).where(F.col("company_rows") > 1)
    return out.select("cod_projeto", "company_rows", "distinct_companies",
                      F.lit("Sim").alias("report_flag"),
                      (F.col("distinct_companies") > 1).alias("truly_cooperative"))


def companies_per_project(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Per reported project: items of its tax-id list, how many are null, and
    its company-report rows (the count repeated on every such row)."""
    frames = _frames(spark, folder, period)
    ids = F.col(TAX_ID_LIST)
    lists = frames.report.select(
        F.col(CODE).alias("cod_projeto"), F.size(ids).cast("long").alias("list_items"),
        F.size(F.filter(ids, lambda x: x.isNull())).cast("long").alias("null_ids"))
    rows = frames.company_report.groupBy(F.col("embrapii_emp_06_cod_proj").alias("cod_projeto")).agg(
        F.count(F.lit(1)).alias("report_rows"))
    return lists.join(rows, "cod_projeto", "left").select("cod_projeto", "report_rows", "list_items", "null_ids")


def filing_reconciliation(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Per unit: filings counted through its projects beside filings credited to
    it directly, and the difference."""
    frames = _frames(spark, folder, period)
    by_project = frames.report.where(F.col(UNIT).isNotNull()).groupBy(F.col(UNIT).alias("unit")).agg(
        F.sum("embrapii_17_pedidos_pi").alias("by_project"))
    by_unit = frames.unit_report.select(F.col("ind_embrapii_01_nome_ict").alias("unit"),
                                        F.col("ind_embrapii_11_prop_intelec_acum").alias("by_unit"))
    out = by_unit.join(by_project, "unit", "left").withColumn(
        "by_project", F.coalesce(F.col("by_project"), F.lit(0)).cast("long"))
    return out.select("unit", "by_project", "by_unit", (F.col("by_project") - F.col("by_unit")).alias("difference"))


def explode_published_lists(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """The published report's joined company lists back as one row per project
    and list position (1-based), the five lists aligned by position."""
    from quarterbook.operators.reshape import explode_aligned
    from quarterbook.plans.reports import published_project_report

    lists = ["embrapii_04_cod_ibge_empresa", "embrapii_05_nome_municipio_empresa",
             "embrapii_06_nome_empresa", "embrapii_07_cnae_empresa", "embrapii_08_nome_cnae_empresa"]
    published = published_project_report(_frames(spark, folder, period).report)
    out = explode_aligned(published, lists, [CODE])
    return out.select(
        F.col(CODE).alias("cod_projeto"), "position",
        F.col(lists[0]).alias("cod_ibge_empresa"), F.col(lists[1]).alias("nome_municipio_empresa"),
        F.col(lists[2]).alias("nome_empresa"), F.col(lists[3]).alias("cnae_empresa"),
        F.col(lists[4]).alias("nome_cnae_empresa"))


def value_by_execution_quarter(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Per unit and calendar quarter, what falls due of its projects' value and funder money.

    An amount accrues evenly by day from the contract to the end date, both included, in
    whole cents, so that a project's quarters add up to its amount. Projects without an end
    date, or with one before the contract, count whole under the null quarter.
    """
    begin, end = F.col("embrapii_10_dt_contrato"), F.col("embrapii_11_dt_final")
    cents = lambda amount: (F.col(amount) * 100).cast("decimal(23,0)")
    projects = _frames(spark, folder, period).report.select(
        F.col(UNIT).alias("unit"), begin.alias("begin"), (F.datediff(end, begin) + 1).alias("days"),
        cents("embrapii_15_val_total").alias("value"), cents("embrapii_16_val_aporte_embrapii").alias("funder"),
        F.explode_outer(F.when(end >= begin, F.sequence(
            F.trunc(begin, "quarter"), F.trunc(end, "quarter"), F.expr("interval 3 months")))).alias("first"))
    # Days of the term that are over before the quarter, and by its end.
    before = F.greatest(F.datediff("first", "begin"), F.lit(0))
    by_end = F.least(F.datediff(F.add_months("first", 3), "begin"), "days")
    placed = projects.withColumns({"before": before, "by_end": by_end})
    share = lambda amount: F.when(F.col("first").isNull(), F.col(amount)).otherwise(
        F.expr(f"{amount} * by_end div days - {amount} * before div days"))
    total = lambda amount, digits: (F.coalesce(F.sum(share(amount)), F.lit(0)) / 100).cast(f"decimal({digits},2)").alias(amount)
    return placed.groupBy("unit", quarter_label(F.col("first")).alias("quarter")).agg(
        F.count(F.lit(1)).alias("projects"), total("value", 31), total("funder", 28))
