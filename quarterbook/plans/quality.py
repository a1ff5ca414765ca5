"""Data-quality queries over the raw extracts: what the reports would drop,
multiply or mislabel, reported before any report runs.

They compare keys exactly, as the reports do (case and blanks matter), and
never drop or de-duplicate input rows: repeated rows are counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.dates import parse_dmy
from quarterbook.functions.text import COMPANY_MUNICIPALITY_ALIASES, UNIT_MUNICIPALITY_ALIASES, apply_aliases, fold
from quarterbook.operators.lookup import official_names
from quarterbook.period import DEFAULT_DT_REF, Period
from quarterbook.sources.inputs import Inputs, read_table


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.read(spark, folder)


def _not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``col`` equals no ``other_col`` value (anti join)."""
    keys = other.select(F.col(other_col).alias("_k")).where(F.col("_k").isNotNull())
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")


def invalid_dates(portfolio: DataFrame) -> DataFrame:
    return portfolio.where(parse_dmy(F.col("data_contrato")).isNull()).select(
        "codigo_projeto", "unidade_embrapii", "data_contrato",
        F.when(F.col("data_contrato").isNull(), F.lit("null")).otherwise(F.lit("unparseable")).alias("reason"))


def invalid_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio rows whose contract date is missing or not a real
    ``d/m/yyyy`` date; such projects silently leave every report."""
    return invalid_dates(read_table(spark, folder, "portfolio"))


def orphan_bridge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows naming a project code absent from the portfolio."""
    inputs = _inputs(spark, folder)
    return _not_in(inputs.bridge, "codigo_projeto", inputs.portfolio, "codigo_projeto").select(
        "_row", "codigo_projeto", "cnpj")


def repeated_bridge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(project, tax id) pairs entered more than once in the bridge (a null tax
    id is its own value), with the first and last source rows."""
    bridge = read_table(spark, folder, "projetos_empresas")
    return (bridge.groupBy("codigo_projeto", "cnpj")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("_row").alias("first_row"),
                 F.max("_row").alias("last_row"))
            .where(F.col("occurrences") >= 2))


def unregistered_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge tax ids absent from the registry, with bridge rows and projects."""
    inputs = _inputs(spark, folder)
    missing = _not_in(inputs.bridge, "cnpj", inputs.companies, "cnpj")
    per_project = missing.groupBy("cnpj", "codigo_projeto").agg(F.count(F.lit(1)).alias("n"))
    return per_project.groupBy("cnpj").agg(F.sum("n").alias("bridge_rows"),
                                           F.count(F.lit(1)).alias("projects"))


def normalised_municipalities(inputs: Inputs) -> DataFrame:
    """Company and unit municipality spellings as the reports match them."""
    companies = inputs.companies.select(
        F.lit("empresa").alias("source"),
        apply_aliases(fold(F.coalesce(F.col("municipio"), F.lit("nan"))), COMPANY_MUNICIPALITY_ALIASES)
        .alias("municipio"), "uf")
    units = inputs.units.select(
        F.lit("unidade").alias("source"),
        apply_aliases(fold(F.col("municipio")), UNIT_MUNICIPALITY_ALIASES).alias("municipio"), "uf")
    return companies.unionByName(units)


def unmatched_spellings(inputs: Inputs) -> DataFrame:
    official = official_names(inputs.municipalities).select(F.col("nome").alias("_n"), F.col("sg_uf").alias("_u"))
    names = normalised_municipalities(inputs)
    unmatched = names.join(official, (F.col("municipio") == F.col("_n")) & (F.col("uf") == F.col("_u")),
                           "left_anti")
    return unmatched.groupBy("source", "municipio", "uf").agg(F.count(F.lit(1)).alias("rows"))


def unmatched_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised company and unit municipality spellings (with state) that no
    official municipality matches, for fixing aliases."""
    return unmatched_spellings(_inputs(spark, folder))


def unmatched_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Industry codes used by companies that the classification lacks."""
    inputs = _inputs(spark, folder)
    missing = _not_in(inputs.companies, "cnae_subclasse", inputs.industries, "subclasse2")
    per_cnpj = missing.groupBy("cnae_subclasse", "cnpj").agg(F.count(F.lit(1)).alias("n"))
    return per_cnpj.groupBy("cnae_subclasse").agg(F.sum("n").alias("companies"),
                                                  F.count(F.lit(1)).alias("distinct_cnpj"))


def _key_repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    whole = F.struct(*[F.col(c) for c in df.columns])
    per_version = df.groupBy(F.col(key).alias("key_value"), whole.alias("_row")).agg(
        F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy("key_value")
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("occurrences") >= 2)
            .select(F.lit(table).alias("table_name"), F.col("key_value").cast("string"), "occurrences",
                    "versions"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assumed keys held by two or more rows: occurrences and how many distinct
    whole rows they are (1 means exact repeats)."""
    inputs = _inputs(spark, folder)
    return reduce(DataFrame.unionByName, [
        _key_repeats(inputs.portfolio, "portfolio", "codigo_projeto"),
        _key_repeats(inputs.companies, "informacoes_empresas", "cnpj"),
        _key_repeats(inputs.units, "info_unidades_embrapii", "unidade_embrapii"),
    ])


def filing_unit_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Filings credited to a unit other than the one running their project
    (nulls are values: a null is unequal to a name, equal to a null)."""
    inputs = _inputs(spark, folder)
    projects = inputs.portfolio.select(F.col("codigo_projeto").alias("_code"),
                                       F.col("unidade_embrapii").alias("project_unit")).distinct()
    filings = inputs.filings.select("codigo_projeto", F.col("unidade_embrapii").alias("filing_unit"))
    pairs = filings.join(projects, F.col("codigo_projeto") == F.col("_code"), "inner")
    return (pairs.where(~F.col("project_unit").eqNullSafe(F.col("filing_unit")))
            .groupBy("codigo_projeto", "project_unit", "filing_unit")
            .agg(F.count(F.lit(1)).alias("filings")))


def conflicting_company_records(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose registry rows disagree: per disagreeing column, the
    distinct values sorted ascending with null first."""
    companies = read_table(spark, folder, "informacoes_empresas")
    columns = ["empresa", "municipio", "uf", "porte", "cnae_subclasse"]
    distinct_rows = companies.distinct()
    conflicted = (distinct_rows.groupBy(F.col("cnpj").alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= 2))
    rows = distinct_rows.join(conflicted, F.col("cnpj") == F.col("_c"), "left_semi")
    stacked = rows.select("cnpj", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("s"))
    per_column = stacked.groupBy("cnpj", F.col("s.column_name").alias("column_name")).agg(
        F.array_sort(F.collect_set(F.struct(F.col("s.value").alias("v")))).alias("_vals"))
    return (per_column.where(F.size("_vals") >= 2)
            .select("cnpj", "column_name", F.transform("_vals", lambda x: x["v"]).alias("values")))


def _filings_as_of(spark: SparkSession, folder: str, key: str, period: Period):
    filings = read_table(spark, folder, "pedidos_pi")
    return (filings.where(F.col(key).isNotNull() & (F.col("data_pedido") <= period.end_ts()))
            .groupBy(key))


def project_filing_counts(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Filings per project code up to the cut-off's midnight, and in the quarter."""
    p = period if isinstance(period, Period) else Period.of(period or DEFAULT_DT_REF)
    return _filings_as_of(spark, folder, "codigo_projeto", p).agg(
        F.count(F.lit(1)).alias("filings"), F.count_if(F.col("data_pedido") >= p.start_ts()).alias("in_quarter"))


def unit_filing_counts(spark: SparkSession, folder: str, period: Period | str | None = None) -> DataFrame:
    """Filings per crediting unit, cumulative and in the quarter, including
    units without a contracted project."""
    p = period if isinstance(period, Period) else Period.of(period or DEFAULT_DT_REF)
    return _filings_as_of(spark, folder, "unidade_embrapii", p).agg(
        F.count(F.lit(1)).alias("cumulative"), F.count_if(F.col("data_pedido") >= p.start_ts()).alias("quarter"))


def filing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from contract to first IP filing per project having a dated filing."""
    inputs = _inputs(spark, folder)
    contracts = (inputs.portfolio.select("codigo_projeto", parse_dmy(F.col("data_contrato")).alias("d"))
                 .where(F.col("d").isNotNull())
                 .groupBy("codigo_projeto").agg(F.min("d").alias("data_contrato")))
    filings = (inputs.filings.where(F.col("data_pedido").isNotNull() & F.col("codigo_projeto").isNotNull())
               .groupBy(F.col("codigo_projeto").alias("_code"))
               .agg(F.min("data_pedido").alias("first_filing"), F.count(F.lit(1)).alias("filings")))
    joined = contracts.join(filings, F.col("codigo_projeto") == F.col("_code"), "inner")
    return joined.select("codigo_projeto", "data_contrato", "first_filing",
                         F.datediff(F.to_date("first_filing"), F.col("data_contrato")).cast("int").alias("lag_days"),
                         "filings")


def generation_day(ts_col: str) -> Column:
    """Midnight of the day a quarter's report is generated (5th day of the second
    month after the quarter holding ``ts_col``)."""
    start = F.trunc(F.col(ts_col), "quarter")
    return F.date_add(F.add_months(start, 4), 4).cast("timestamp_ntz")


def late_filing_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-quarters whose published filing figures are stale: filings recorded
    after the quarter's report was generated."""
    from quarterbook.period import quarter_label

    filings = read_table(spark, folder, "pedidos_pi").where(F.col("data_pedido").isNotNull())
    late = F.col("data_registro") > generation_day("data_pedido")
    out = filings.groupBy("unidade_embrapii", quarter_label(F.col("data_pedido")).alias("quarter")).agg(
        F.count_if(late).alias("late"), F.count_if(~late).alias("on_time"))
    return out.where(F.col("late") > 0)


# --------------------------------------------------------------------------- #
# Input validation with a quarantine table
# --------------------------------------------------------------------------- #
def failing_rows(inputs: Inputs) -> DataFrame:
    """Every input row that breaks a rule: table, rule, reason and the row as JSON."""
    def tag(df: DataFrame, table: str, rule: str, reason: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         F.lit(reason).alias("reason"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))

    p, b, c, u, f = inputs.portfolio, inputs.bridge, inputs.companies, inputs.units, inputs.filings

    def repeated(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return df.join(counts, F.col(key).eqNullSafe(F.col("_k")), "left_semi")

    parts = [
        tag(p.where(F.col("data_contrato").isNotNull() & parse_dmy(F.col("data_contrato")).isNull()),
            "portfolio", "data_contrato_unparsed", "contract date is not a real d/m/yyyy date"),
        tag(repeated(p, "codigo_projeto"), "portfolio", "codigo_projeto_repeated",
            "project code occurs more than once"),
        tag(b.where(F.col("cnpj").isNull()), "projetos_empresas", "cnpj_null", "tax id is null"),
        tag(_not_in(b, "codigo_projeto", p, "codigo_projeto"), "projetos_empresas", "project_unknown",
            "project code absent from the portfolio"),
        tag(_not_in(b, "cnpj", c, "cnpj"), "projetos_empresas", "company_unknown",
            "tax id absent from the company registry"),
        tag(repeated(c, "cnpj"), "informacoes_empresas", "cnpj_repeated", "tax id occurs more than once"),
        tag(repeated(u, "unidade_embrapii"), "info_unidades_embrapii", "unit_repeated",
            "unit name occurs more than once"),
        tag(f.where(F.col("data_pedido").isNull()), "pedidos_pi", "data_pedido_null", "filing date is null"),
        tag(_not_in(f, "codigo_projeto", p, "codigo_projeto"), "pedidos_pi", "project_unknown",
            "project code absent from the portfolio"),
    ]
    return reduce(DataFrame.unionByName, parts)


RULES = (
    ("portfolio", "data_contrato_unparsed"), ("portfolio", "codigo_projeto_repeated"),
    ("projetos_empresas", "cnpj_null"), ("projetos_empresas", "project_unknown"),
    ("projetos_empresas", "company_unknown"), ("informacoes_empresas", "cnpj_repeated"),
    ("info_unidades_embrapii", "unit_repeated"), ("pedidos_pi", "data_pedido_null"),
    ("pedidos_pi", "project_unknown"),
)


def validate(spark: SparkSession, folder: str, quarantine_dir: str) -> DataFrame:
    """Checks the inputs, writes failing rows to the quarantine table and
    returns the count per table and rule (0 for a rule nothing breaks).

    Reading checks every declared column first: a missing one stops the run.
    """
    inputs = Inputs.read(spark, folder)
    failing = failing_rows(inputs)
    # Static overwrite: what an earlier check found and this one doesn't has to go.
    (failing.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("table_name", "rule").parquet(quarantine_dir))
    quarantined = spark.read.schema(failing.schema).parquet(quarantine_dir)
    counts = quarantined.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failing"))
    rules = spark.createDataFrame(list(RULES), "table_name string, rule string")
    return (rules.join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce(F.col("failing"), F.lit(0)).alias("failing")))


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Query: rule counts over the seven inputs; failing rows are quarantined
    under the shared folder."""
    from quarterbook.session import run_dir

    return validate(spark, folder, run_dir(spark, "quarantine"))


def projects_without_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio rows whose project code has no bridge row: the project report
    pairs projects with their companies, so such projects never appear in it,
    whatever their date. Repeated portfolio rows stay repeated."""
    inputs = _inputs(spark, folder)
    bridged = inputs.bridge.select(F.col("codigo_projeto").alias("_k"))
    missing = inputs.portfolio.join(bridged, F.col("codigo_projeto") == F.col("_k"), "left_anti")
    return missing.select("codigo_projeto", "unidade_embrapii", "data_contrato",
                          parse_dmy(F.col("data_contrato")).alias("contract_date"))
