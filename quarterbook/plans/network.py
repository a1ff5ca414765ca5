"""Cooperation networks: companies linked, directly or through others, by
sharing a project.

Connected components are found with the large-star / small-star iteration of
Kiveris et al. (2014) on DataFrames. A project links its companies through a
star on its least tax id (never all pairs), so edges grow with bridge rows. Each
round's edge set is checkpointed to the cluster's checkpoint folder, which
cuts the lineage and lets a lost executor's work restart from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.session import shared_dir
from quarterbook.sources.inputs import read_table


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Per ``u`` the least of itself and its neighbours.

    It is stored before edges are joined to it: a hub has as many edges as its
    network has nodes, and adaptive execution splits such a key only where both
    sides of the join are shuffled for it.
    """
    return edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_least_neighbours(both), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _least_neighbours(oriented)
    spokes = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hubs = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(hubs).where(F.col("u") != F.col("v")).distinct().checkpoint()


def component_labels(edges: DataFrame) -> DataFrame:
    """Maps every node with an edge to the least node of its component.

    ``edges`` has columns ``u`` and ``v`` (undirected). Returns ``node``,
    ``component``. Rounds go on until the edges form stars: no edge points at a node
    that itself points further. Each star's centre is then its component's least node.
    """
    current = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    pointing_on = True
    while pointing_on:
        current = _small_star(_large_star(current))
        onward = current.select(F.col("u").alias("v")).distinct()
        pointing_on = bool(current.join(onward, "v", "left_semi").take(1))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def cooperation_graph(bridge: DataFrame) -> DataFrame:
    """Per company: its component (least tax id reachable), component size and
    distinct projects of the component's companies."""
    rows = bridge.where(F.col("cnpj").isNotNull()).select("codigo_projeto", "cnpj")
    hubs = rows.groupBy("codigo_projeto").agg(F.min("cnpj").alias("hub"))
    edges = rows.join(hubs, "codigo_projeto").select(F.col("cnpj").alias("u"), F.col("hub").alias("v"))
    labels = component_labels(edges)
    nodes = rows.select("cnpj").distinct()
    labelled = (nodes.join(labels, F.col("cnpj") == F.col("node"), "left")
                .select("cnpj", F.coalesce("component", "cnpj").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    projects = (rows.join(labelled, "cnpj").select("component", "codigo_projeto").distinct()
                .groupBy("component").agg(F.count(F.lit(1)).alias("projects")))
    return labelled.join(sizes, "component").join(projects, "component").select(
        "cnpj", "component", "size", "projects")


def cooperation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Query: cooperation networks of the bridge's companies."""
    shared_dir(spark)
    return cooperation_graph(read_table(spark, folder, "projetos_empresas"))
