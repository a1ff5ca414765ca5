"""Declared schemas of the programme's extracts and a reader that applies them.

Each extract is read from ``<folder>/<name>.parquet``. The declared columns are
selected and cast to their declared types (extra columns are ignored, so the
scan prunes them); a declared column that is missing stops the run with an
error instead of silently reading as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Project portfolio: dates arrive as day/month/year text and are parsed once,
# when the project facts are built.
PORTFOLIO = _schema(
    ("codigo_projeto", StringType()),
    ("unidade_embrapii", StringType()),
    ("titulo_publico", StringType()),
    ("data_contrato", StringType()),
    ("data_termino", StringType()),
    ("area_aplicacao", StringType()),
    ("tecnologia_habilitadora", StringType()),
    ("missoes_cndi", StringType()),
    ("valor_embrapii", MONEY),
    ("valor_empresa", MONEY),
    ("valor_unidade_embrapii", MONEY),
    ("valor_sebrae", MONEY),
)
# Project-company bridge; _row is the row's position in the source workbook.
BRIDGE = _schema(("codigo_projeto", StringType()), ("cnpj", StringType()), ("_row", LongType()))
COMPANIES = _schema(
    ("cnpj", StringType()),
    ("empresa", StringType()),
    ("municipio", StringType()),
    ("uf", StringType()),
    ("porte", StringType()),
    ("cnae_subclasse", StringType()),
)
UNITS = _schema(
    ("unidade_embrapii", StringType()),
    ("municipio", StringType()),
    ("uf", StringType()),
    ("tipo_instituicao", StringType()),
)
MUNICIPALITIES = _schema(
    ("cod_municipio_gaia", StringType()),
    ("no_municipio", StringType()),
    ("sg_uf", StringType()),
    ("cod_uf", StringType()),
)
INDUSTRIES = _schema(("subclasse2", StringType()), ("nome_subclasse", StringType()))
FILINGS = _schema(
    ("codigo_projeto", StringType()),
    ("unidade_embrapii", StringType()),
    ("data_pedido", TimestampNTZType()),
    ("data_registro", TimestampNTZType()),
)
# Companies whose industry code was checked by hand.
CHECKED_COMPANIES = _schema(("registro", LongType()), ("empresa", StringType()), ("cnae_subclasse", StringType()))
# Listings of the document library the extracts are fetched from.
LISTINGS = _schema(
    ("file_id", StringType()),
    ("folder", StringType()),
    ("file_name", StringType()),
    ("major_version", IntegerType()),
    ("minor_version", IntegerType()),
    ("file_size", LongType()),
    ("time_created", TimestampType()),
    ("time_last_modified", TimestampType()),
    ("listed_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "portfolio": PORTFOLIO,
    "projetos_empresas": BRIDGE,
    "informacoes_empresas": COMPANIES,
    "info_unidades_embrapii": UNITS,
    "ibge_municipios": MUNICIPALITIES,
    "cnae_ibge": INDUSTRIES,
    "pedidos_pi": FILINGS,
    "arquivos": LISTINGS,
    "empresas_classificadas": CHECKED_COMPANIES,
}

REPORT_INPUTS = (
    "portfolio", "projetos_empresas", "informacoes_empresas", "info_unidades_embrapii",
    "ibge_municipios", "cnae_ibge", "pedidos_pi",
)


class MissingColumnError(ValueError):
    """A declared column is absent from an input."""


def conform_to_schema(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Selects the declared columns of ``df`` cast to their declared types.

    Typed dates become day/month/year text where text is declared, as the extracts write dates.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: declared column(s) missing: {', '.join(missing)}")
    dated = {f.name for f in df.schema.fields if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))}
    return df.select([
        (F.date_format(f.name, "dd/MM/yyyy") if f.name in dated and isinstance(f.dataType, StringType)
         else F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads extract ``name`` from ``folder`` under its declared schema.

    The files' own columns are looked at first: a declared one that they lack raises
    :class:`MissingColumnError` instead of reading as null. Only declared columns are scanned.
    """
    return conform_to_schema(spark.read.parquet(table_path(folder, name)), SCHEMAS[name], name)



@dataclass(frozen=True)
class Inputs:
    """The seven extracts the quarterly reports are built from."""

    portfolio: DataFrame
    bridge: DataFrame
    companies: DataFrame
    units: DataFrame
    municipalities: DataFrame
    industries: DataFrame
    filings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Inputs":
        """The seven extracts of ``folder``; a missing declared column raises."""
        from quarterbook.session import run_concurrently

        frames = dict(zip(REPORT_INPUTS, run_concurrently(
            lambda name: read_table(spark, folder, name), list(REPORT_INPUTS))))
        return cls(
            portfolio=frames["portfolio"],
            bridge=frames["projetos_empresas"],
            companies=frames["informacoes_empresas"],
            units=frames["info_unidades_embrapii"],
            municipalities=frames["ibge_municipios"],
            industries=frames["cnae_ibge"],
            filings=frames["pedidos_pi"],
        )

    def replace(self, **frames) -> "Inputs":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(frames)
        return Inputs(**values)
