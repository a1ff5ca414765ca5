"""The programme's three quarterly reports and the frames they are built from.

Flow (one Spark plan per report, no intermediate files):

    companies ─ fold/aliases ─ municipality + industry lookups ─► enriched companies
    units     ─ fold/aliases ─ municipality lookup, type label ─► enriched units
    bridge ⋈ enriched companies (cnpj) ⋈ projects as of the cut-off (code),
        projects already carrying unit attributes and filing counts ─► facts
    bridge and projects, each collapsed by project (aligned lists, first non-null) ─► project report
    project report ─ per-unit conditional aggregates ─► unit indicators
    project report ─ explode tax-id list ⋈ enriched companies ─► company report

Shuffle plan: the bridge is shuffled once by tax id (for the company lookup),
then once by project code, which both the collapse and the
project join reuse. Unit, municipality and industry tables are reference tables
the planner broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.dates import parse_dmy
from quarterbook.functions.text import (
    COMPANY_MUNICIPALITY_ALIASES,
    UNIT_MUNICIPALITY_ALIASES,
    apply_aliases,
    fold,
    institution_type,
)
from quarterbook.operators.conform import conform
from quarterbook.operators.indicators import count_pair, zero_fill
from quarterbook.operators.lookup import left_lookup, match_municipality, official_names
from quarterbook.operators.reshape import field_list, join_field, ordered_items
from quarterbook.period import Period, resolve_period
from quarterbook.session import run_dir, shared_dir
from quarterbook.sinks.catalog import COMPRESSION
from quarterbook.sources.inputs import Inputs

# Column carrying the project's tax ids, in list order, from the project report
# to the unit and company reports; it is never published with the project report.
TAX_ID_LIST = "CNPJs_retirar"


# --------------------------------------------------------------------------- #
# Enriched reference tables
# --------------------------------------------------------------------------- #
def enrich_companies(inputs: Inputs) -> DataFrame:
    """Company registry with territory codes and industry names.

    The municipality is folded (a missing one reads as the text ``nan``, hence
    ``NAN``) and the company aliases are applied; it then matches the folded
    official name within the exact state abbreviation. Every matching reference
    row gives a row, and repeated registry rows stay repeated.
    """
    companies = inputs.companies.withColumn(
        "municipio",
        apply_aliases(fold(F.coalesce(F.col("municipio"), F.lit("nan"))), COMPANY_MUNICIPALITY_ALIASES),
    )
    with_town = match_municipality(
        companies, "municipio", "uf", official_names(inputs.municipalities),
        {"cod_municipio_gaia": "cod_municipio_gaia", "cod_uf": "cod_uf"},
    )
    with_industry = left_lookup(with_town, inputs.industries, {"cnae_subclasse": "subclasse2"},
                                columns=["nome_subclasse"])
    return with_industry.select(
        "cnpj", "empresa", "municipio", "uf", "porte", "cnae_subclasse",
        "cod_municipio_gaia", "cod_uf", "nome_subclasse",
    )


def labelled_units(inputs: Inputs) -> DataFrame:
    """Research units with their municipality's name as matched and a private/public label."""
    return inputs.units.select(
        "unidade_embrapii", apply_aliases(fold(F.col("municipio")), UNIT_MUNICIPALITY_ALIASES).alias("municipio"),
        "uf", "tipo_instituicao", institution_type(F.col("tipo_instituicao")).alias("tipo_ict"))


def enrich_units(inputs: Inputs) -> DataFrame:
    """Research units with their municipality's codes and a private/public label."""
    return match_municipality(
        labelled_units(inputs), "municipio", "uf", official_names(inputs.municipalities),
        {"cod_municipio_gaia": "cod_ibge", "nome": "nome", "cod_uf": "cod_uf"},
    )


def enriched_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Query: the company registry with territory codes and industry names."""
    return enrich_companies(Inputs.read(spark, folder))


def enriched_units(spark: SparkSession, folder: str) -> DataFrame:
    """Query: research units with territory codes and their type label."""
    return enrich_units(Inputs.read(spark, folder))


# --------------------------------------------------------------------------- #
# Projects and the project-company fact
# --------------------------------------------------------------------------- #
def parsed_projects(inputs: Inputs) -> DataFrame:
    """Portfolio rows with both dates parsed from day/month/year text, once."""
    return inputs.portfolio.withColumns({
        "data_contrato": parse_dmy(F.col("data_contrato")),
        "data_termino": parse_dmy(F.col("data_termino")),
    })


def filings_per_project(inputs: Inputs, period: Period) -> DataFrame:
    """Filing rows per project code dated at or before the cut-off's midnight."""
    return (inputs.filings
            .where(F.col("codigo_projeto").isNotNull() & (F.col("data_pedido") <= period.end_ts()))
            .groupBy("codigo_projeto").agg(F.count(F.lit(1)).alias("pedidos_pi")))


def projects_as_of(inputs: Inputs, period: Period | None) -> DataFrame:
    """Projects contracted by the cut-off, with unit attributes, type label,
    total value and filing count attached (one row per portfolio row).

    Without a period every project with a parsed contract date is kept and no
    filing count is attached. Units and municipalities are looked up one after the other:
    each is a small table to the planner, while it takes the two joined for a large one
    and would shuffle the projects' texts to it.
    """
    parsed = parsed_projects(inputs)
    if period is None:
        projects = parsed.where(F.col("data_contrato").isNotNull())
    else:
        projects = parsed.where(F.col("data_contrato") <= F.lit(period.end))
    with_label = left_lookup(
        projects,
        labelled_units(inputs).select("unidade_embrapii", F.col("tipo_ict").alias("unit_tipo_ict"),
                                      F.col("municipio").alias("_unit_town"), F.col("uf").alias("_unit_uf")),
        {"unidade_embrapii": "unidade_embrapii"},
    )
    with_unit = match_municipality(
        with_label, "_unit_town", "_unit_uf", official_names(inputs.municipalities),
        {"cod_municipio_gaia": "ict_cod_ibge", "nome": "ict_nome", "cod_uf": "ict_cod_uf"},
    ).drop("_unit_town", "_unit_uf")
    if period is None:
        with_filings = with_unit.withColumn("pedidos_pi", F.lit(None).cast("long"))
    else:
        with_filings = left_lookup(with_unit, filings_per_project(inputs, period),
                                   {"codigo_projeto": "codigo_projeto"})
    return with_filings.select(
        "*",
        F.coalesce(F.col("unit_tipo_ict"), F.lit("Privada")).alias("tipo_ict"),
        (F.col("valor_embrapii") + F.col("valor_empresa") + F.col("valor_unidade_embrapii")
         + F.col("valor_sebrae")).alias("valor_total"),
    ).drop("unit_tipo_ict").withColumn("pedidos_pi", F.coalesce(F.col("pedidos_pi"), F.lit(0)).cast("long"))


def bridge_with_companies(inputs: Inputs, companies: DataFrame | None = None) -> DataFrame:
    """Bridge rows with the columns of their enriched registry rows, prefixed ``emp_``."""
    companies = companies if companies is not None else enrich_companies(inputs)
    return left_lookup(inputs.bridge, companies.drop("uf"), {"cnpj": "cnpj"}, prefix="emp_")


def build_facts(inputs: Inputs, period: Period | None, companies: DataFrame | None = None,
                bridge: DataFrame | None = None) -> DataFrame:
    """Wide project-by-company fact as of the cut-off.

    Each bridge row pairs with every portfolio row of the same code (no match:
    dropped), every enriched registry row of its tax id (none: company columns
    null) and the unit's attributes. Company columns carry the prefix ``emp_``
    and unit columns ``ict_``. ``bridge`` may give stored :func:`bridge_with_companies` rows.
    """
    bridge_companies = bridge if bridge is not None else bridge_with_companies(inputs, companies)
    projects = projects_as_of(inputs, period)
    facts = bridge_companies.alias("b").join(
        projects.alias("p"), F.col("b.codigo_projeto") == F.col("p.codigo_projeto"), "inner"
    )
    return facts.select("b.*", *[F.col(f"p.`{c}`") for c in projects.columns if c != "codigo_projeto"])


FACT_COLUMNS = (
    "_row", "codigo_projeto", "cnpj", "unidade_embrapii", "data_contrato", "data_termino",
    "valor_embrapii", "valor_total", "tipo_ict", "pedidos_pi", "emp_empresa", "emp_municipio",
    "emp_cod_municipio_gaia", "emp_cnae_subclasse", "emp_nome_subclasse",
    "ict_cod_ibge", "ict_nome", "ict_cod_uf",
)


def project_company_fact(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Query: the wide project-by-company fact as of the quarter's cut-off."""
    return PeriodFrames.read(spark, folder, period).facts.select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- #
# Project report
# --------------------------------------------------------------------------- #
# Single-valued report columns: (fact column, report column), first non-null in
# source-row order.
_FIRST_OF = (
    ("ict_cod_ibge", "cod_ibge"),
    ("ict_nome", "nome"),
    ("ict_cod_uf", "uf"),
    ("unidade_embrapii", "embrapii_02_nome_ict"),
    ("tipo_ict", "embrapii_03_tipo_ict"),
    ("titulo_publico", "embrapii_09_titulo_projeto"),
    ("data_contrato", "embrapii_10_dt_contrato"),
    ("data_termino", "embrapii_11_dt_final"),
    ("area_aplicacao", "embrapii_12_area_aplicacao"),
    ("tecnologia_habilitadora", "embrapii_13_tecnologia_habilitadora"),
    ("missoes_cndi", "embrapii_14_missao_cndi"),
    ("valor_total", "embrapii_15_val_total"),
    ("valor_embrapii", "embrapii_16_val_aporte_embrapii"),
    ("pedidos_pi", "embrapii_17_pedidos_pi"),
    # Not published in the project report; kept for the funding breakdowns.
    ("valor_empresa", "valor_empresa"),
    ("valor_unidade_embrapii", "valor_unidade_embrapii"),
    ("valor_sebrae", "valor_sebrae"),
)
# Aligned company lists: (fact column, report column).
_LISTS = (
    ("emp_cod_municipio_gaia", "embrapii_04_cod_ibge_empresa"),
    ("emp_municipio", "embrapii_05_nome_municipio_empresa"),
    ("emp_empresa", "embrapii_06_nome_empresa"),
    ("emp_cnae_subclasse", "embrapii_07_cnae_empresa"),
    ("emp_nome_subclasse", "embrapii_08_nome_cnae_empresa"),
)

PROJECT_REPORT_COLUMNS = (
    "dt_ref", "dt_geracao", "cod_ibge", "nome", "uf", "embrapii_01_cod_projeto",
    "embrapii_02_nome_ict", "embrapii_03_tipo_ict", "embrapii_04_cod_ibge_empresa",
    "embrapii_05_nome_municipio_empresa", "embrapii_06_nome_empresa", "embrapii_07_cnae_empresa",
    "embrapii_08_nome_cnae_empresa", "embrapii_09_titulo_projeto", "embrapii_10_dt_contrato",
    "embrapii_11_dt_final", "embrapii_12_area_aplicacao", "embrapii_13_tecnologia_habilitadora",
    "embrapii_14_missao_cndi", "embrapii_15_val_total", "embrapii_16_val_aporte_embrapii",
    "embrapii_17_pedidos_pi",
)


def collapse_projects(bridge: DataFrame, projects: DataFrame, period: Period) -> DataFrame:
    """One row per project: its first values, and the aligned lists of its companies.

    ``bridge`` has the rows of :func:`bridge_with_companies`, ``projects`` those of
    :func:`projects_as_of`. Every bridge row of a code pairs with every portfolio row of
    it, so the first value in source-row order is the least one of the portfolio's rows,
    and repeated portfolio rows repeat the list items. Both sides are therefore collapsed
    before they meet, and a project's texts aren't copied to each of its companies.

    The result has the published columns plus the tax-id list (array, nulls
    kept, aligned with the text lists) and the three unpublished amounts.
    """
    list_fields = [src for src, _ in _LISTS]
    listed = bridge.groupBy(F.col("codigo_projeto").alias("_code")).agg(ordered_items(["_row"], list_fields + ["cnpj"], "_once"))
    firsts = projects.groupBy("codigo_projeto").agg(
        *[F.min(src).alias(dst) for src, dst in _FIRST_OF], F.count(F.lit(1)).cast("int").alias("_copies"))
    repeated = F.flatten(F.transform("_once", lambda item: F.array_repeat(item, F.col("_copies"))))
    agg = firsts.join(listed, F.col("codigo_projeto") == F.col("_code")).withColumn(
        "items", F.when(F.col("_copies") == 1, F.col("_once")).otherwise(repeated))
    return agg.select(
        *[v.alias(k) for k, v in period.stamp().items()],
        "cod_ibge", "nome", "uf",
        F.col("codigo_projeto").alias("embrapii_01_cod_projeto"),
        "embrapii_02_nome_ict", "embrapii_03_tipo_ict",
        *[join_field("items", src).alias(dst) for src, dst in _LISTS],
        *[dst for _, dst in _FIRST_OF[5:]],
        field_list("items", "cnpj").alias(TAX_ID_LIST),
    )


def build_project_report(inputs: Inputs, period: Period) -> DataFrame:
    """The project report with its tax-id list (unpublished columns included)."""
    return collapse_projects(bridge_with_companies(inputs), projects_as_of(inputs, period), period)


def published_project_report(report: DataFrame) -> DataFrame:
    """The project report's published columns, in contract order."""
    return report.select(*PROJECT_REPORT_COLUMNS)


# --------------------------------------------------------------------------- #
# Unit indicators
# --------------------------------------------------------------------------- #
UNIT_REPORT_COLUMNS = (
    "dt_ref", "dt_geracao", "cod_ibge", "nome", "uf", "ind_embrapii_01_nome_ict",
    "ind_embrapii_02_tipo_ict", "ind_embrapii_03_proj_contrat_acum",
    "ind_embrapii_04_proj_contrat_trim", "ind_embrapii_05_valor_proj_acum",
    "ind_embrapii_06_valor_proj_trim", "ind_embrapii_07_valor_emb_acum",
    "ind_embrapii_08_valor_emb_trim", "ind_embrapii_09_emp_contrat_acum",
    "ind_embrapii_10_emp_contrat_trim", "ind_embrapii_11_prop_intelec_acum",
    "ind_embrapii_12_prop_intelec_trim",
)
UNIT_MEASURES = UNIT_REPORT_COLUMNS[7:]


def unit_measures(report: DataFrame, filings: DataFrame, period: Period,
                  with_labels: bool = True) -> DataFrame:
    """Per unit of the project report, the ten measures (cumulative, quarter).

    One pass over the report: each project's tax-id list is exploded once and
    aggregated by (unit, tax id), then by unit. Project-level figures (counts,
    values, labels) are taken from the list's first item only, so each project
    counts once; distinct companies are the non-null tax-id groups. Grouping by
    (unit, tax id) first spreads a hot unit over many groups and needs no
    ``Expand``. Filings per crediting unit are a separate small aggregate.
    """
    unit = "embrapii_02_nome_ict"
    label_cols = ("dt_ref", "dt_geracao", "cod_ibge", "nome", "uf", "embrapii_03_tipo_ict")
    in_q = F.col("embrapii_10_dt_contrato") >= F.lit(period.start)
    items = report.where(F.col(unit).isNotNull()).select(
        unit, in_q.alias("_q"), "embrapii_01_cod_projeto", "embrapii_15_val_total",
        "embrapii_16_val_aporte_embrapii", *(label_cols if with_labels else ()),
        F.posexplode_outer(TAX_ID_LIST).alias("_pos", "cnpj"))
    head = F.coalesce(F.col("_pos") == 0, F.lit(True))

    def on_head(c: Column) -> Column:
        return F.when(head, c)

    def in_quarter_head(c: Column) -> Column:
        return F.when(head & F.col("_q"), c)

    labels1 = [F.min(on_head(F.when(F.col(c).isNotNull(), F.struct(F.col("embrapii_01_cod_projeto").alias("o"),
                                                                    F.col(c).alias("v"))))).alias(c)
               for c in label_cols] if with_labels else []
    per_company = items.groupBy(unit, "cnpj").agg(
        *labels1,
        F.count(on_head(F.lit(1))).alias("p"), F.count(in_quarter_head(F.lit(1))).alias("pq"),
        F.sum(on_head(F.col("embrapii_15_val_total"))).alias("v"),
        F.sum(in_quarter_head(F.col("embrapii_15_val_total"))).alias("vq"),
        F.sum(on_head(F.col("embrapii_16_val_aporte_embrapii"))).alias("e"),
        F.sum(in_quarter_head(F.col("embrapii_16_val_aporte_embrapii"))).alias("eq"),
        F.max("_q").alias("cq"),
    )
    labels2 = [F.min(c)["v"].alias(c) for c in label_cols] if with_labels else []
    per_unit = per_company.groupBy(unit).agg(
        *labels2,
        F.sum("p").alias("ind_embrapii_03_proj_contrat_acum"),
        F.sum("pq").alias("ind_embrapii_04_proj_contrat_trim"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(31,2)").alias("ind_embrapii_05_valor_proj_acum"),
        F.coalesce(F.sum("vq"), F.lit(0)).cast("decimal(31,2)").alias("ind_embrapii_06_valor_proj_trim"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("decimal(28,2)").alias("ind_embrapii_07_valor_emb_acum"),
        F.coalesce(F.sum("eq"), F.lit(0)).cast("decimal(28,2)").alias("ind_embrapii_08_valor_emb_trim"),
        F.count("cnpj").alias("ind_embrapii_09_emp_contrat_acum"),
        F.count_if(F.col("cnpj").isNotNull() & F.col("cq")).alias("ind_embrapii_10_emp_contrat_trim"),
    )
    filed = (
        filings.where(F.col("unidade_embrapii").isNotNull() & (F.col("data_pedido") <= period.end_ts()))
        .groupBy(F.col("unidade_embrapii").alias(unit))
        .agg(*count_pair(F.col("data_pedido") >= period.start_ts(),
                         "ind_embrapii_11_prop_intelec_acum", "ind_embrapii_12_prop_intelec_trim"))
    )
    joined = per_unit.join(filed, unit, "left")
    return joined.withColumns(zero_fill(list(UNIT_MEASURES)))


def build_unit_indicators(report: DataFrame, filings: DataFrame, period: Period) -> DataFrame:
    """The unit report in contract order (only the ten measures are zero-filled)."""
    measures = unit_measures(report, filings, period)
    return conform(measures, [
        ("dt_ref", "dt_ref"), ("dt_geracao", "dt_geracao"), ("cod_ibge", "cod_ibge"),
        ("nome", "nome"), ("uf", "uf"), ("ind_embrapii_01_nome_ict", "embrapii_02_nome_ict"),
        ("ind_embrapii_02_tipo_ict", "embrapii_03_tipo_ict"),
        *[(m, m) for m in UNIT_MEASURES],
    ])


# --------------------------------------------------------------------------- #
# Company report
# --------------------------------------------------------------------------- #
COMPANY_REPORT_COLUMNS = (
    "dt_ref", "dt_geracao", "cod_ibge", "nome", "uf", "embrapii_emp_01_cnpj_empresa",
    "embrapii_emp_02_nome_empresa", "embrapii_emp_03_cnae_empresa",
    "embrapii_emp_04_nome_cnae_empresa", "embrapii_emp_05_num_proj_empresa",
    "embrapii_emp_06_cod_proj", "embrapii_emp_07_uf_ict", "embrapii_emp_08_cod_ibge_ict",
    "embrapii_emp_09_nome_municipio_ict", "embrapii_emp_10_nome_ict", "embrapii_emp_11_tipo_ict",
    "embrapii_emp_12_cooperativo", "embrapii_emp_13_num_empresas_projeto",
    "embrapii_emp_14_titulo_projeto", "embrapii_emp_15_dt_contrato", "embrapii_emp_16_dt_final",
    "embrapii_emp_17_area_aplicacao", "embrapii_emp_18_tecnologia_habilitadora",
    "embrapii_emp_19_missao_cndi", "embrapii_emp_20_val_total",
    "embrapii_emp_21_val_aporte_embrapii", "embrapii_emp_22_pedidos_pi",
)


def in_ordered_files(rows: DataFrame, report: DataFrame, files: int) -> DataFrame:
    """Company rows with their number per project and their project's columns, dealt into ``files``
    parts by project code and sorted by it and the tax id.

    A project's columns travel once, in a row of their own before those of its companies,
    and are copied to them where both have arrived.
    """
    code = "embrapii_01_cod_projeto"
    listed = {dst for _, dst in _LISTS}
    texts = report.select(code, F.struct(*[c for c in PROJECT_REPORT_COLUMNS if c != code and c not in listed]).alias("_texts"))
    both = rows.withColumnRenamed("_project", code).withColumn("_is_row", F.lit(True)).unionByName(texts, allowMissingColumns=True)
    project = Window.partitionBy(code).orderBy("_reg_cnpj").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return both.repartitionByRange(files, code).select(
        "*", F.count("_is_row").over(project).alias("_n_project"), F.first("_texts", ignorenulls=True).over(project).alias("_of_project"),
    ).where("_is_row").select(*[c for c in rows.columns if c != "_project"], code, "_n_project", "_of_project.*")


def build_company_report(report: DataFrame, companies: DataFrame, files: int | None = None) -> DataFrame:
    """One row per tax-id list item of each project times each registry row of
    that tax id, with participation counts and the cooperative flag.

    Rows per project come from a window over the project (groups are bounded by
    a project's companies). Its other columns are joined to it there, so they are
    shuffled once for each project and not for each company. One tax id may hold a large share of all rows, so its
    count and its registry rows are put into one stored table and joined once:
    with both sides shuffled for this join alone, adaptive execution splits the
    skewed key.

    With ``files`` the rows come in that many parts, in the order of :func:`in_ordered_files`.
    """
    items = report.select(F.col("embrapii_01_cod_projeto").alias("_project"), F.explode_outer(TAX_ID_LIST).alias("_item"))
    reg = companies.select(
        F.col("cnpj").alias("_reg_cnpj"), F.col("empresa").alias("_reg_empresa"),
        F.col("cnae_subclasse").alias("_reg_cnae"), F.col("nome_subclasse").alias("_reg_nome_cnae"),
        F.col("cod_municipio_gaia").alias("_reg_cod_ibge"), F.col("municipio").alias("_reg_nome"),
        F.col("cod_uf").alias("_reg_uf"),
    )
    registered = reg.where(F.col("_reg_cnpj").isNotNull()).withColumn(
        "_copies", F.count(F.lit(1)).over(Window.partitionBy("_reg_cnpj")))
    listed = items.where(F.col("_item").isNotNull()).groupBy(F.col("_item").alias("_tax_id")).agg(
        F.count(F.lit(1)).alias("_listed"))
    shared_dir(report.sparkSession)
    # Unregistered tax ids keep their count; repeated registry rows multiply it.
    by_tax_id = listed.join(registered, F.col("_tax_id") == F.col("_reg_cnpj"), "left").withColumn(
        "_n_item", F.col("_listed") * F.coalesce("_copies", F.lit(1))).drop("_listed", "_copies").checkpoint()
    rows = items.join(by_tax_id, F.col("_item") == F.col("_tax_id"), "left")
    if files is None:
        per_project = F.count(F.lit(1)).over(Window.partitionBy("_project"))
        rows = rows.withColumn("_n_project", per_project).join(report, F.col("_project") == F.col("embrapii_01_cod_projeto"))
    else:
        rows = in_ordered_files(rows, report, files)
    return conform(rows, [
        ("dt_ref", "dt_ref"), ("dt_geracao", "dt_geracao"),
        ("cod_ibge", "_reg_cod_ibge"), ("nome", "_reg_nome"), ("uf", "_reg_uf"),
        ("embrapii_emp_01_cnpj_empresa", "_reg_cnpj"),
        ("embrapii_emp_02_nome_empresa", "_reg_empresa"),
        ("embrapii_emp_03_cnae_empresa", "_reg_cnae"),
        ("embrapii_emp_04_nome_cnae_empresa", "_reg_nome_cnae"),
        ("embrapii_emp_05_num_proj_empresa", "_n_item"),
        ("embrapii_emp_06_cod_proj", "embrapii_01_cod_projeto"),
        ("embrapii_emp_07_uf_ict", "uf"),
        ("embrapii_emp_08_cod_ibge_ict", "cod_ibge"),
        ("embrapii_emp_09_nome_municipio_ict", "nome"),
        ("embrapii_emp_10_nome_ict", "embrapii_02_nome_ict"),
        ("embrapii_emp_11_tipo_ict", "embrapii_03_tipo_ict"),
        ("embrapii_emp_12_cooperativo",
         F.when(F.col("_n_project") > 1, F.lit("Sim")).otherwise(F.lit("Não"))),
        ("embrapii_emp_13_num_empresas_projeto", "_n_project"),
        ("embrapii_emp_14_titulo_projeto", "embrapii_09_titulo_projeto"),
        ("embrapii_emp_15_dt_contrato", "embrapii_10_dt_contrato"),
        ("embrapii_emp_16_dt_final", "embrapii_11_dt_final"),
        ("embrapii_emp_17_area_aplicacao", "embrapii_12_area_aplicacao"),
        ("embrapii_emp_18_tecnologia_habilitadora", "embrapii_13_tecnologia_habilitadora"),
        ("embrapii_emp_19_missao_cndi", "embrapii_14_missao_cndi"),
        ("embrapii_emp_20_val_total", "embrapii_15_val_total"),
        ("embrapii_emp_21_val_aporte_embrapii", "embrapii_16_val_aporte_embrapii"),
        ("embrapii_emp_22_pedidos_pi", "embrapii_17_pedidos_pi"),
    ])


# --------------------------------------------------------------------------- #
# A period's frames, built once and shared
# --------------------------------------------------------------------------- #
class PeriodFrames:
    """Lazily built frames of one period over one set of inputs.

    Every frame is a lazy DataFrame; sharing them only avoids re-describing the
    same plan, it does not cache data.
    """

    def __init__(self, inputs: Inputs, period: Period | str | None = None, bridge: DataFrame | None = None):
        self.inputs = inputs
        self.bridge = bridge
        self.period = resolve_period(period)
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, period: Period | str | None = None) -> "PeriodFrames":
        return cls(Inputs.read(spark, folder), period)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def companies(self) -> DataFrame:
        return self._get("companies", lambda: enrich_companies(self.inputs))

    @property
    def facts(self) -> DataFrame:
        return self._get("facts", lambda: build_facts(
            self.inputs, self.period, self.companies, self.bridge))

    @property
    def stored_facts(self) -> DataFrame:
        """The fact's keys, date and value, stored once for figures that read them several times."""
        def build() -> DataFrame:
            shared_dir(self.inputs.portfolio.sparkSession)
            return self.facts.select("_row", "codigo_projeto", "cnpj", "unidade_embrapii", "data_contrato", "valor_total").checkpoint()

        return self._get("stored_facts", build)

    @property
    def report(self) -> DataFrame:
        """Project report with the tax-id list and unpublished amounts (lazy)."""
        return self._get("report", lambda: collapse_projects(
            self.bridge if self.bridge is not None else bridge_with_companies(self.inputs, self.companies),
            projects_as_of(self.inputs, self.period), self.period))

    @property
    def stored_report(self) -> DataFrame:
        """The project report written once to the shared folder and read back.

        Frames that read the report more than once (unit and company reports,
        several breakdowns) use this copy, so the fact joins and the collapse
        run once, and a lost executor re-reads files instead of recomputing
        the whole lineage.
        """
        def build() -> DataFrame:
            spark = self.inputs.portfolio.sparkSession
            path = run_dir(spark, "project_report_lists")
            self.report.write.parquet(path, compression=COMPRESSION)
            return spark.read.schema(self.report.schema).parquet(path)

        return self._get("stored_report", build)

    @property
    def unit_report(self) -> DataFrame:
        return self._get("unit_report", lambda: build_unit_indicators(self.report, self.inputs.filings,
                                                                       self.period))

    @property
    def company_report(self) -> DataFrame:
        return self._get("company_report", lambda: build_company_report(self.stored_report, self.companies))


def in_quarter(period: Period, column: str = "embrapii_10_dt_contrato") -> Column:
    return F.col(column) >= F.lit(period.start)
