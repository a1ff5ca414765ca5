"""Joins documents whose sets of five-word runs are at least 80 % alike.

Texts with the same words in the same order form a class, and only one of each
class goes on. MinHash signatures are cut into bands; as many bands and rows are
used as the target recall needs. Documents that share a band's hash meet in one
group, where the Jaccard similarity of their full sets of word runs is computed.

A group of thousands of near copies has millions of links. They are counted where
the group meets and never written as pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.linking import FOUND, add_up_links, deal_tiles, local_links
from quarterbook.llm.text import (
    PLAIN_WORDS, Block, add_text_columns, blocks, mixed, read_corpus, span_codes, text_of_rows, word_runs, word_spans,
)

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 96
# Documents of one band hash that meet in one task: at most two tiles.
TILE = 256
ROW_KEY = "_key_of_id_and_text"


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows for each: most rows, so fewest chance meetings, that reach the recall at this similarity."""
    for rows in range(hashes, 0, -1):
        meet = similarity**rows
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-meet))) if meet < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def word_sets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each text's five-word runs, where each text's begin, and two codes of its whole word sequence.

    A text of one to four words has one run, all of it.
    """
    starts, ends, bounds = word_spans(block, PLAIN_WORDS)
    codes = span_codes(block.data, PLAIN_WORDS, starts, ends)
    place = (np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    whole = np.zeros((2, len(block)), np.uint64)
    for k, seed in enumerate((1, 1 << 40)):
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mixed(codes + mixed(place + np.uint64(seed))), out=sums[1:])
        whole[k] = sums[bounds[1:]] - sums[bounds[:-1]]
    texts = text_of_rows(bounds)
    runs = word_runs(codes, WORDS)
    inside = texts[len(texts) - len(runs) :] == texts[: len(runs)]
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WORDS))
    of_text = np.concatenate([texts[: len(runs)][inside], short])
    order = np.argsort(of_text, kind="stable")
    runs = np.concatenate([runs[inside], whole[0][short]])[order]
    return runs, np.searchsorted(of_text[order], np.arange(len(block) + 1)), whole


def band_codes(runs: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One row of band hashes for each text; texts without runs get zeros."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat((runs * factor) >> np.uint64(32), bounds[:-1][full])
            out[full, k // rows] = out[full, k // rows] * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(k)
    return mixed(out)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many codes each pair of sets has in common, by matrix products over the shared codes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1
    wanted = uses[column] > 1
    owner, column = owner[wanted], number[column[wanted]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for first in range(0, int(number[-1]) + 1, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - first] = 1
        total += held @ held.T
    return total


def link_groups(places: DataFrame, docs: DataFrame, similarity: float, bands: int, rows: int) -> DataFrame:
    """Compares the texts of each group: ``class_id, links, root`` for those with a link there.

    A pair that meets in several bands counts in the first of them only.
    """
    texts = docs.select(F.col("doc_id").alias("class_id"), "text").where("class_id is not null")
    schema = pa.schema([("class_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def compare(key, group):
        code, tile_a, tile_b = (k.as_py() for k in key)
        ids, first = np.unique(group["class_id"].to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        copies, tile = group["copies"].to_numpy(), group["tile"].to_numpy()
        sets, signed = [], []
        for _, _, block in blocks(group["text"]):
            runs, bounds, _ = word_sets(block)
            signed.append(band_codes(runs, bounds, bands, rows))
            sets += [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
        if len(sets) < 2:
            return schema.empty_table()
        signed = np.concatenate(signed)
        size = np.array([len(s) for s in sets])
        common = shared_counts(sets)
        alike = common >= similarity * (size[:, None] + size[None] - common) - 1e-6
        if tile_a != tile_b:
            alike &= tile[:, None] != tile[None]
        a, b = np.nonzero(np.triu(alike, 1))
        met = signed[a] == signed[b]
        here = signed[a, met.argmax(axis=1)].view(np.int64) == code
        return pa.table(list(local_links(ids, copies, a[here], b[here])), schema=schema)

    return (places.join(texts, "class_id").select("code", "a", "b", "class_id", "copies", "tile", "text")
            .groupBy("code", "a", "b").applyInArrow(compare, FOUND))


def join_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, group_id, n_links, kept`` for every document.

    ``n_links`` counts the other documents at least ``similarity`` alike, exact
    copies included. ``group_id`` is the least id reachable by links, and ``kept``
    marks it. Texts without words, or null, link with nothing. Rows without an id
    are left out.
    """
    bands, rows = choose_bands(similarity, recall)

    def sketch(block):
        runs, bounds, whole = word_sets(block)
        signed = band_codes(runs, bounds, bands, rows).view(np.int64)
        at = pa.array(np.arange(len(block) + 1) * bands, pa.int32())
        return [whole[0].view(np.int64), whole[1].view(np.int64), np.diff(bounds), pa.ListArray.from_arrays(at, pa.array(signed.ravel()))]

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = add_text_columns(docs, sketch, "key_a long, key_b long, runs long, bands array<long>").checkpoint()
    classes = (sketches.where("runs > 0").groupBy("key_a", "key_b")
               .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")).checkpoint())
    members = sketches.join(classes, ["key_a", "key_b"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"),
        F.when(F.col("doc_id") == F.col("class_id"), F.col("bands")).alias("bands")).checkpoint()

    # Rows that repeat an id stand for one member; ``copies`` has counted them.
    coded = members.where("bands is not null").dropDuplicates(["class_id"]).select("class_id", "copies", F.posexplode("bands").alias("band", "code"))
    # Near copies often meet in many bands; groups with the same members are compared once, in the first band.
    met = coded.groupBy("code").agg(F.count("*").alias("n"), F.min("band").alias("band"), F.min("class_id").alias("least"),
                                    F.bit_xor(F.xxhash64("class_id")).alias("all_ids")).where("n > 1")
    groups = (met.groupBy("n", "least", "all_ids").agg(F.min(F.struct("band", "code")).alias("first"))
              .select(F.col("first.code").alias("code"), F.ceil(F.col("n") / TILE).cast("int").alias("tiles")).checkpoint())
    places = deal_tiles(coded.join(groups, "code").select("class_id", "copies", "code", "tiles"))
    found = link_groups(places, docs, similarity, bands, rows)
    return add_up_links(members, found, "doc_id").withColumnRenamed("component_id", "group_id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Rows are compared and dropped by a key made of id and text, so neither null nor
    repeated ids lose a text. Rows that repeat both are one document. Null texts and
    texts without words are near copies of nothing.
    """
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))
    found = join_documents(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), **options)
    # Only the keys that rows share, or that go, are joined to the texts.
    marked = found.groupBy(F.col("doc_id").alias(ROW_KEY)).agg(F.count("*").alias("n"), F.first("kept").alias("kept"))
    marked = marked.where("n > 1 or not kept").checkpoint()
    single = keyed.join(marked, ROW_KEY, "left_anti")
    shared = keyed.join(marked.where("kept").select(ROW_KEY), ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])
    return single.select(keyed.columns).union(shared.select(keyed.columns)).drop(ROW_KEY)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Query: every document's group of near copies and its number of links."""
    return join_documents(read_corpus(spark, folder))
