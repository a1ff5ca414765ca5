"""Queries over the listings of the document library the extracts come from.

The listing table is appended at every listing, so a file appears once per
listing with the version it had then. These queries pick the current version
per file with one aggregation (``max`` over a struct led by the version), never
a window over a whole folder, and take top-N per folder with a ranked window
that Spark limits map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.sources.inputs import read_table

MANIFEST_COLUMNS = ("file_id", "folder", "file_name", "extension", "major_version", "minor_version",
                    "file_size", "time_created", "time_last_modified")

# Folders the input workbooks are fetched from, lowest precedence first, and
# the pattern their names match.
INPUT_FOLDERS = (
    "Documentos Compartilhados/Dados/entrada/antigos",
    "Documentos Compartilhados/Dados/entrada",
    "Documentos Compartilhados/Dados/publicacao",
)
INPUT_PATTERN = ("portfolio|projetos_empresas|informacoes_empresas|info_unidades|ibge_municipios"
                 "|cnae_ibge|pedidos_pi")


def extension(name_col: str) -> Column:
    """Lower-cased text after the last dot of a file name; null without a dot."""
    name = F.col(name_col)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def manifest(listings: DataFrame) -> DataFrame:
    """One row per file: its listing with the highest (major, minor) version."""
    cols = ["folder", "file_name", "file_size", "time_created", "time_last_modified"]
    latest = listings.groupBy("file_id").agg(
        F.max(F.struct("major_version", "minor_version", *cols)).alias("v"))
    return latest.select("file_id", *[F.col(f"v.{c}").alias(c) for c in
                                      ["folder", "file_name"]],
                         extension("v.file_name").alias("extension"),
                         *[F.col(f"v.{c}").alias(c) for c in
                           ["major_version", "minor_version", "file_size", "time_created", "time_last_modified"]])


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Current manifest of the document library, one row per file."""
    return manifest(read_table(spark, folder, "arquivos"))


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: distinct versions seen, first and last modification time, and
    the size at the least and the greatest version."""
    listings = read_table(spark, folder, "arquivos")
    per_version = listings.groupBy("file_id", "major_version", "minor_version").agg(
        F.min("time_last_modified").alias("tmin"), F.max("time_last_modified").alias("tmax"),
        F.min("file_size").alias("size"))
    version = F.struct("major_version", "minor_version", "size")
    out = per_version.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("tmin").alias("first_modified"),
        F.max("tmax").alias("last_modified"), F.min(version)["size"].alias("first_size"),
        F.max(version)["size"].alias("last_size"))
    return out


def changed_files(spark: SparkSession, folder: str,
                  since: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Files whose current version was modified strictly after ``since`` (the
    previous run's listing time): what an incremental fetch must download."""
    current = manifest(read_table(spark, folder, "arquivos"))
    instant = F.to_timestamp(F.lit(since.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")))
    return current.where(F.col("time_last_modified") > instant).select(
        "file_id", "folder", "file_name", "major_version", "minor_version", "time_last_modified")


def select_inputs(current: DataFrame, folders: Sequence[str] = INPUT_FOLDERS,
                  pattern: str = INPUT_PATTERN) -> DataFrame:
    """One file per exact name matching ``pattern`` (unanchored, case-sensitive):
    the one in the latest listed folder, then the latest modified."""
    precedence = F.array_position(F.array(*[F.lit(f) for f in folders]), F.col("folder"))
    candidates = current.where(F.col("folder").isin(list(folders)) & F.col("file_name").rlike(pattern))
    best = candidates.groupBy("file_name").agg(F.max(F.struct(
        precedence.alias("p"), F.col("time_last_modified"), F.col("file_id"), F.col("folder"),
        F.col("file_size"))).alias("b"))
    return best.select("file_name", F.col("b.folder").alias("folder"), F.col("b.file_id").alias("file_id"),
                       F.col("b.file_size").alias("file_size"),
                       F.col("b.time_last_modified").alias("time_last_modified"))


def select_files(spark: SparkSession, folder: str) -> DataFrame:
    """The input workbooks to fetch: one per matching name, later folders winning."""
    return select_inputs(manifest(read_table(spark, folder, "arquivos")))


def latest_workbooks(current: DataFrame, n: int = 3, stem: str = "planilha") -> DataFrame:
    """Per folder, the ``n`` most recently modified ``.xlsx`` files (ties by
    id), numbered by recency and given the name ``<stem>_<rank>.xlsx``."""
    rank = F.row_number().over(Window.partitionBy("folder").orderBy(
        F.col("time_last_modified").desc(), F.col("file_id").asc()))
    ranked = current.where(F.col("file_name").endswith(".xlsx")).withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.select("folder", F.col("rank").cast("int").alias("rank"), "file_id", "file_name",
                         "time_last_modified",
                         F.concat(F.lit(stem + "_"), F.col("rank").cast("string"), F.lit(".xlsx")).alias("new_name"))


def latest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Newest three workbooks per folder, numbered by recency."""
    return latest_workbooks(manifest(read_table(spark, folder, "arquivos")))
