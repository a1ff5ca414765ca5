"""Comparing rows in groups that may be large, and what the links found there add up to.

Rows that may be alike are dealt into groups and compared there. Large groups are dealt
as pairs of tiles. A group reports one row for each member with a link: its number
of links and the least member reached, so thousands of near copies give thousands of
rows, not millions of pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.plans.network import component_labels

FOUND = "class_id long, links long, root long"


def deal_tiles(rows: DataFrame) -> DataFrame:
    """Spreads rows with a ``class_id`` over pairs of their group's ``tiles``.

    Adds ``tile``, ``a`` and ``b``: each row is repeated for every pair of tiles that
    holds its own, so any two rows of a group meet in exactly one pair (``a <= b``),
    or in all pairs of their common tile, of which only ``a = b`` compares within a tile.
    """
    tile = F.pmod(F.xxhash64("class_id", F.lit(9)), F.col("tiles")).cast("int")
    dealt = rows.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return dealt.withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}).drop("other", "tiles")


def local_links(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``FOUND`` columns of one group from its linked pairs of positions, each pair given once."""
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a, copies[b])
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        if np.array_equal(root, before):
            break
    linked = np.unique(a)
    return ids[linked], links[linked], root[linked]


def add_up_links(members: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``key, component_id, n_links, kept`` for every member.

    ``members`` has ``key``, ``class_id`` (the least key of equal rows) and ``copies``
    (how many they are); ``found`` has the rows that groups reported. ``component_id``
    is the least key reachable by links, and ``kept`` marks it.
    """
    found = found.checkpoint()
    labels = component_labels(found.select(F.col("class_id").alias("u"), F.col("root").alias("v")))
    linked = (found.groupBy("class_id").agg(F.sum("links").alias("links"))
              .join(labels.withColumnRenamed("node", "class_id"), "class_id", "left").checkpoint())
    component = F.coalesce("component", "class_id")
    return members.join(linked, "class_id", "left").select(
        key, component.alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col(key) == component).alias("kept"))
