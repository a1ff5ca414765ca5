"""Links embeddings of one label whose cosine reaches a threshold, by an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own. A pair of
centres, one from either book, is a cell; so few centres make many cells. A vector
lives in the cell of its nearest centres and visits the next nearest cells in
multi-sequence order: by the sum of both halves' distances. How many cells it visits
follows from the target recall: partners right at the threshold show how far their home
cells lie. They differ from sampled vectors as those differ among themselves, and near
pairs within the sample count, too. All vectors that meet in a cell are compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.linking import FOUND, add_up_links, deal_tiles, local_links
from quarterbook.llm.text import read_corpus, some_rows
from quarterbook.session import ship_package

COSINE = 0.93
RECALL = 0.98
# Vectors that the codebooks are fitted on, and how many vectors a cell should hold.
TRAINING_VECTORS = 20_000
CELL_SIZE = 256
TILE = 1024


class MultiIndex(NamedTuple):
    """Centres of both halves, and how many cells each vector visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest ``visits`` cells of each vector, nearest first.

        Of cells made of the i-th and j-th nearest centres, at least i times j come no
        later. So the first cells are all among those with i times j up to ``visits``.
        """
        orders, gaps = [], []
        for half, book in zip(np.split(vectors, [self.books[0].shape[1]], axis=1), self.books):
            distance = (book**2).sum(axis=1) - 2 * half @ book.T
            order = np.argsort(distance, axis=1, kind="stable")
            orders.append(order)
            gaps.append(np.take_along_axis(distance, order, axis=1))
        sizes = [len(book) for book in self.books]
        i, j = np.nonzero(np.outer(np.arange(sizes[0]) + 1, np.arange(sizes[1]) + 1) <= self.visits)
        first = np.argsort(gaps[0][:, i] + gaps[1][:, j], axis=1, kind="stable")[:, : self.visits]
        cells = orders[0][:, i] * sizes[1] + orders[1][:, j]
        return np.take_along_axis(cells, first, axis=1)


def fit_centres(vectors: np.ndarray, centres: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; an empty centre keeps its place."""
    book = vectors[np.random.default_rng(seed).choice(len(vectors), min(centres, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = ((book**2).sum(axis=1) - 2 * vectors @ book.T).argmin(axis=1)
        count = np.bincount(home, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, home, vectors)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def cells_before(index: MultiIndex, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many cells each vector would visit before the home cell of its other.

    Cells aren't listed: for each centre of one half, a search among the sorted distances
    of the other half tells how many of its cells come earlier.
    """
    cut = index.books[0].shape[1]
    gaps, homes = [], []
    for side, book in zip((slice(None, cut), slice(cut, None)), index.books):
        size = (book**2).sum(axis=1)
        gaps.append(size - 2 * vectors[:, side] @ book.T)
        homes.append((size - 2 * others[:, side] @ book.T).argmin(axis=1))
    rows = np.arange(len(vectors))
    own = [gap[rows, home] for gap, home in zip(gaps, homes)]
    return np.array([np.searchsorted(np.sort(second), (a + b) - first - 1e-12).sum()
                     for first, second, a, b in zip(*gaps, *own)], np.int64)


def likely_partners(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Sampled vectors with partners near the threshold: made-up ones and, where there are any, real ones."""
    rng = np.random.default_rng(3)
    probes = sample[rng.choice(len(sample), min(1000, len(sample)), replace=False)]
    # Away from the probe in a direction in which the data varies, not just any.
    aside = sample[rng.integers(0, len(sample), len(probes))] - sample[rng.integers(0, len(sample), len(probes))]
    aside = np.where(np.abs(aside).max(axis=1, keepdims=True) > 1e-9, aside, rng.normal(size=aside.shape))
    aside -= (aside * probes).sum(axis=1, keepdims=True) * probes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    made = cosine * probes + np.sqrt(1 - cosine**2) * aside
    alike = probes @ sample.T
    one, other = np.nonzero((alike >= cosine) & (alike < (1 + cosine) / 2))
    some = rng.permutation(len(one))[:2000]
    return np.concatenate([probes, probes[one[some]]]), np.concatenate([made, sample[other[some]]])


def fit_index(sample: np.ndarray, vectors: int, cosine: float, recall: float) -> MultiIndex:
    """Fits codebooks for this many ``vectors`` and finds the visits that the recall needs.

    Memory grows with the centres of one half, the square root of the number of cells.
    """
    centres = int(np.clip(np.sqrt(vectors / CELL_SIZE), 1, len(sample)))
    cut = sample.shape[1] // 2
    index = MultiIndex((fit_centres(sample[:, :cut], centres, 1), fit_centres(sample[:, cut:], centres, 2)), 1)
    probes, partners = likely_partners(sample, cosine)
    # A pair is found if either visits the other's home.
    before = np.minimum(cells_before(index, probes, partners), cells_before(index, partners, probes))
    # The made-up partners and the real ones have to reach the recall each.
    made = min(1000, len(sample))
    needed = max(int(np.quantile(part, recall, method="higher")) for part in (before[:made], before[made:]) if len(part))
    return index._replace(visits=min(needed + 1, len(index.books[0]) * len(index.books[1])))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, in double precision; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width))
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    inside = np.arange(width) < size[:, None]
    out[inside] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_vectors(table: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector of ``vec_id, embedding, label`` rows.

    ``n_links`` counts the other vectors of the label with at least this cosine.
    ``component_id`` is the least id reachable by links. Vectors that are null, empty or
    zero, or hold nulls, infinities or NaN, link with nothing, and neither do those
    without a label. Shorter vectors count as filled up with zeros. Rows without a
    ``vec_id`` are left out; rows that repeat one count as copies of each other if their
    vectors are equal.
    """
    ship_package(table.sparkSession)
    table = table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = table.where("vec_id is not null").select(
        "vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding")).withColumn(
        "key", F.when(F.col("embedding").isNotNull(), F.struct("label", F.xxhash64("embedding").alias("x"), F.hash("embedding").alias("h"))))
    classes = (rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
               .checkpoint())
    members = rows.join(classes, "key", "left").select(
        "vec_id", F.coalesce("class_id", "vec_id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"),
        "label", F.when(F.col("vec_id") == F.col("class_id"), F.col("embedding")).alias("embedding")).checkpoint()
    singles = members.where("embedding is not null").select("class_id", "copies", "label", "embedding")
    size = singles.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
    if not size["rows"]:
        return add_up_links(members, table.sparkSession.createDataFrame([], FOUND), "vec_id").select("vec_id", "n_links", "component_id", "kept")
    width = max(2, size["width"])
    sample = some_rows(singles, "class_id", TRAINING_VECTORS).select("embedding").toArrow()
    shared = table.sparkSession.sparkContext.broadcast(fit_index(unit(_matrix(sample["embedding"], width)), size["rows"], cosine, recall))

    def visit(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                cells = shared.value.nearest_cells(unit(_matrix(part["embedding"], width)))
                ends = pa.array(np.arange(len(cells) + 1) * cells.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(cells.ravel().astype(np.int32)))],
                                                 names=[*part.schema.names, "cells"])

    visiting = singles.mapInArrow(visit, "class_id long, copies long, label long, embedding array<double>, cells array<int>")
    placed = visiting.withColumn("cell", F.explode("cells"))
    tiles = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 0").checkpoint()
    dealt = deal_tiles(placed.join(tiles, ["label", "cell"]))
    schema = pa.schema([("class_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def compare(key, group):
        _, cell, tile_a, tile_b = (k.as_py() for k in key)
        ids, first = np.unique(group["class_id"].to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        vectors = unit(_matrix(group["embedding"], width))
        visits = _matrix(group["cells"], shared.value.visits).astype(np.int64)
        home, tile, copies = visits[:, 0], group["tile"].to_numpy(), group["copies"].to_numpy()
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
        wanted = (home[a] == cell) | (home[b] == cell)
        wanted &= (tile[a] != tile[b]) if tile_a != tile_b else True
        a, b = a[wanted], b[wanted]
        # A pair whose homes differ may meet in both of them; the lower one counts it.
        other = np.where(home[a] == cell, home[b], home[a])
        both = ((visits[a] == other[:, None]).any(axis=1) & (visits[b] == other[:, None]).any(axis=1))
        counts = ~both | (other >= cell)
        return pa.table(list(local_links(ids, copies, a[counts], b[counts])), schema=schema)

    found = dealt.groupBy("label", "cell", "a", "b").applyInArrow(compare, FOUND)
    return add_up_links(members, found, "vec_id").select("vec_id", "n_links", "component_id", "kept")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Query: every embedding's near copies under the same label."""
    return link_vectors(read_corpus(spark, folder, "embeddings"))
