"""Ranked lexical search: the best documents for every query text, by BM25 in whole numbers.

The search walks two trees at once. A tree over the queries and one over each batch of
documents hold, for every term, the largest weight below a node. The product of two nodes
bounds all scores between their members, so where it stays below the weakest score that a
query of the node still needs, the whole batch of pairs is left out, and nothing is lost.

What a query needs at least is known early: a sample of the documents is searched first,
and its k-th best score is a floor for the whole.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterbook.llm.text import (
    FOLDED_WORDS, Block, add_text_columns, blocks, read_corpus, span_codes, text_of_rows, word_spans,
)

BEST = 50
# Bytes of query text that are searched together; more queries take more passes.
QUERY_BYTES = 1 << 18
# Queries and documents below a tree's lowest nodes, and how many nodes go into the next one.
QUERY_LEAF, DOCUMENT_LEAF, BRANCHES = 8, 16, 4
# Numbers in a batch's table of documents and terms.
BATCH_CELLS = 1 << 22
# One in so many documents is searched first.
SAMPLE = 64


def text_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A code for each term of the texts, and where each text's terms begin."""
    starts, ends, bounds = word_spans(block, FOLDED_WORDS)
    return span_codes(block.data, FOLDED_WORDS, starts, ends), bounds


def alike_in_a_row(table: np.ndarray, leaf: int) -> np.ndarray:
    """Row numbers, reordered so that rows with much in common stand together.

    Rows are halved again and again along the direction in which they vary most.
    """
    done, open_parts = [], [np.arange(len(table))]
    while open_parts:
        part = open_parts.pop()
        if len(part) <= leaf:
            done.append(part)
            continue
        centred = table[part] - table[part].mean(axis=0)
        along = centred[np.abs(centred).sum(axis=1).argmax()]
        for _ in range(5):
            along = centred.T @ (centred @ along)
            along /= max(np.linalg.norm(along), 1e-300)
        order = part[np.argsort(centred @ along, kind="stable")]
        # Whole leaves to the left, so that leaves stay aligned.
        cut = -(-len(part) // leaf) // 2 * leaf
        open_parts += [order[cut:], order[:cut]]
    return np.concatenate(done) if done else np.zeros(0, np.int64)


def tree(rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Maxima of the rows below each node: lowest nodes first, then ever fewer, up to one."""
    levels = [np.maximum.reduceat(rows, np.arange(0, len(rows), leaf))]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), BRANCHES)))
    return levels


class Queries(NamedTuple):
    """Query ids, the codes of all their terms in order, and which query has which term."""

    ids: list
    terms: np.ndarray
    uses: np.ndarray


def read_queries(rows: list[tuple]) -> Queries:
    """Queries from ``(id, text)`` rows; rows that share an id are one query."""
    terms: dict = {}
    for query, text in rows:
        for _, _, block in blocks(pa.array([text], pa.string())):
            terms.setdefault(query, []).append(text_terms(block)[0])
    terms = {query: np.unique(np.concatenate(found)) for query, found in terms.items()}
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms.values()]))
    uses = np.zeros((len(terms), len(known)))
    for row, found in enumerate(terms.values()):
        uses[row, np.searchsorted(known, found)] = 1
    order = alike_in_a_row(uses, QUERY_LEAF)
    ids = list(terms)
    return Queries([ids[k] for k in order], known, uses[order])


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, size, terms, times``: all terms of a document counted, and those among ``terms`` with their numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(block):
        codes, bounds = text_terms(block)
        known = shared.value
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        wanted = known[at] == codes
        found, times = np.unique(text_of_rows(bounds)[wanted] * len(known) + at[wanted], return_counts=True)
        ends = pa.array(np.searchsorted(found, np.arange(len(block) + 1) * len(known)), pa.int32())
        return [np.diff(bounds), pa.ListArray.from_arrays(ends, pa.array(found % len(known), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))]

    return add_text_columns(docs, count, "size long, terms array<int>, times array<int>")


class Search(NamedTuple):
    """What every task needs: weighted queries with their tree, the corpus's size, and each query's floor."""

    weights: np.ndarray
    levels: list[np.ndarray]
    documents: int
    words: int
    floors: np.ndarray
    best: int

    def impacts(self, batch: pa.RecordBatch) -> np.ndarray:
        """What each term adds to a document's score before it is weighted: terms by documents."""
        out = np.zeros((self.weights.shape[1], batch.num_rows))
        row = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
        times = batch["times"].flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * batch["size"].to_numpy() * self.documents // max(self.words, 1)
        out[batch["terms"].flatten().to_numpy(), row] = 1_000_000_000 * times // (1000 * times + 20 * length[row])
        return out

    def open_pairs(self, documents: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Which lowest nodes of both trees may hold a pair that reaches what its query needs."""
        trees = self.levels, tree(documents, DOCUMENT_LEAF)
        weakest = [np.minimum.reduceat(needed, np.arange(0, len(needed), QUERY_LEAF))]
        while len(weakest) < len(self.levels):
            weakest.append(np.minimum.reduceat(weakest[-1], np.arange(0, len(weakest[-1]), BRANCHES)))
        open_ = np.ones((1, 1), bool)
        for step in range(max(map(len, trees)) - 1, -1, -1):
            mine, theirs = (levels[min(step, len(levels) - 1)] for levels in trees)
            for axis, nodes in enumerate((mine, theirs)):
                if open_.shape[axis] < len(nodes):
                    open_ = np.repeat(open_, BRANCHES, axis=axis).take(np.arange(len(nodes)), axis=axis)
            rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
            bounds = mine[rows] @ theirs[columns].T
            open_[np.ix_(rows, columns)] &= bounds >= weakest[min(step, len(weakest) - 1)][rows, None]
        return open_

    def run(self, batches):
        """The best documents of a task for every query: ``query, doc_id, score``."""
        queries, terms = self.weights.shape
        scores = [np.zeros(0, np.int64) for _ in range(queries)]
        ids = [np.zeros(0, np.int64) for _ in range(queries)]
        needed = self.floors.copy()
        size = max(DOCUMENT_LEAF, BATCH_CELLS // terms)
        used = [np.flatnonzero(node) for node in self.levels[0]]
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                impacts, doc_ids = self.impacts(batch), batch["doc_id"].to_numpy(zero_copy_only=False)
                # Documents that match the same upper node of the queries stand together.
                match = self.levels[min(1, len(self.levels) - 1)] @ impacts
                order = np.lexsort((-match.max(axis=0), match.argmax(axis=0)))
                impacts, doc_ids = impacts[:, order], doc_ids[order]
                open_ = self.open_pairs(impacts.T, needed)
                for node in np.flatnonzero(open_.any(axis=1)):
                    columns = np.flatnonzero(np.repeat(open_[node], DOCUMENT_LEAF)[: len(doc_ids)])
                    first = node * QUERY_LEAF
                    # Whole numbers far below 2^53, so sums of doubles are exact.
                    found = self.weights[first : first + QUERY_LEAF, used[node]] @ impacts[np.ix_(used[node], columns)]
                    for query, row in enumerate(found, first):
                        good = np.flatnonzero(row >= needed[query])
                        if len(good):
                            score, doc = np.append(scores[query], row[good].astype(np.int64)), np.append(ids[query], doc_ids[columns[good]])
                            best = np.lexsort((doc, -score))[: self.best]
                            scores[query], ids[query] = score[best], doc[best]
                            if len(best) == self.best:
                                needed[query] = max(needed[query], score[best[-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(queries), [len(s) for s in scores]), pa.int32()),
             pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(scores), pa.int64())], names=["query", "doc_id", "score"])


def _best(documents: DataFrame, search: Search) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(search)
    found = documents.mapInArrow(lambda batches: shared.value.run(batches), "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= search.best)


def search_block(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The best documents for some queries: ``item_id, rank, doc_id, score``."""
    spark = docs.sparkSession
    counted = count_terms(docs, queries.terms).where("size > 0").checkpoint()
    total = counted.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    held = np.zeros(len(queries.terms), np.int64)
    rows = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    held[rows["term"].to_numpy()] = rows["n"].to_numpy()
    weights = queries.uses * [math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * n + 1))) for n in held.tolist()]
    search = Search(weights, tree(weights, QUERY_LEAF), total["n"], total["words"], np.ones(len(weights)), best)
    documents = counted.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    early = _best(documents.sample(1 / SAMPLE, seed=5), search).where(F.col("rank") == best).select("query", "score").toArrow()
    search.floors[early["query"].to_numpy()] = np.maximum(early["score"].to_numpy(), 1)
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return _best(documents, search).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``best`` documents with a score above 0.

    Terms are runs of letters and digits; those of an item count once each. Equal scores
    rank by ascending id. Null texts and texts without terms match nothing. Items that
    share an id are searched as one; each document row stands for itself, and those
    without an id aren't searched for but count in the statistics. Many items are searched
    in blocks of about ``QUERY_BYTES``, each with a pass over the documents.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-size // QUERY_BYTES)
    found = []
    for part in range(parts):
        rows = items.where((F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) & F.col("text").isNotNull())
        queries = read_queries([(r.item_id, r.text) for r in rows.select("item_id", "text").collect()])
        if len(queries.terms):
            found.append(search_block(docs, queries, best))
    nothing = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else nothing


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Query: the 50 documents that match each benchmark item best."""
    return search_documents(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
