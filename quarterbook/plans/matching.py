"""Matching suggestions for reference data the reports cannot match.

Municipality suggestions use edit distance within the same state. Rather than
pairing every unmatched spelling with every official name of its state, the
join is banded on name length: names whose lengths differ by more than the
allowed distance can never be within it, so each spelling meets only the
official names of compatible length (an exact pruning, not a cap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.text import fold
from quarterbook.plans.quality import unmatched_spellings
from quarterbook.sources.inputs import Inputs


def suggest_municipalities(inputs: Inputs, max_distance: int = 3) -> DataFrame:
    """For each unmatched (source, spelling, state): the official municipality
    of that state with the least edit distance between the trimmed spelling and
    the folded official name (ties: least code), when at most ``max_distance``."""
    unmatched = (unmatched_spellings(inputs)
                 .where(F.col("municipio").isNotNull() & F.col("uf").isNotNull())
                 .select("source", "municipio", "uf", F.trim("municipio").alias("_t")))
    probes = unmatched.withColumn("_len", F.explode(F.sequence(
        F.length("_t") - max_distance, F.length("_t") + max_distance)))
    official = (inputs.municipalities.where(F.col("no_municipio").isNotNull())
                .select("cod_municipio_gaia", "no_municipio", "sg_uf", fold(F.col("no_municipio")).alias("_f"))
                .withColumn("_flen", F.length("_f")))
    pairs = probes.join(official, (F.col("uf") == F.col("sg_uf")) & (F.col("_len") == F.col("_flen")))
    scored = pairs.withColumn("distance", F.levenshtein("_t", "_f", max_distance)).where(F.col("distance") >= 0)
    best = scored.groupBy("source", "municipio", "uf").agg(
        F.min(F.struct("distance", "cod_municipio_gaia", "no_municipio")).alias("b"))
    return best.select("source", "municipio", "uf", F.col("b.cod_municipio_gaia").alias("cod_municipio_gaia"),
                       F.col("b.no_municipio").alias("no_municipio"),
                       F.col("b.distance").cast("int").alias("distance"))


def municipality_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Query: suggested official municipality for each unmatched spelling."""
    return suggest_municipalities(Inputs.read(spark, folder))
