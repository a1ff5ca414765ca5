"""Language identification with n-gram filters that answer for all languages at once.

Each language has a Bloom filter of the letter trigrams typical of it. The filters
are bit-sliced: position ``p`` of one shared table holds a mask with bit ``l`` set
if language ``l``'s filter has position ``p``. Looking up a trigram takes a few
table reads joined by AND, whatever the number of languages. A text's trigrams are
counted per language, chance hits of each filter are taken off, and the language
with most hits wins.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterbook.llm.text import Block, add_text_columns, blocks, fold_of, keep_texts, mixed, read_corpus
from quarterbook.session import ship_package

UNKNOWN = "und"
POSITIONS = 1 << 20
HASHES = 2
# A trigram is typical of a language if it is at least this often used there, and
# at least this share as often as in the language that uses it most.
MIN_RATE = 1e-6
MIN_SHARE = 0.3
# A text is in a language if the language's typical trigrams make up nearly as much of it
# as of the texts learned from: the level that all but this share of their bytes reach,
# less a margin for trigrams that weren't met in learning.
BELOW_LEVEL = 0.001
MARGIN = 0.8


class LanguageFilters(NamedTuple):
    """``masks`` holds one row of positions for each 64 languages."""

    languages: tuple[str, ...]
    masks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """1 for code points that are letters."""
    return np.frombuffer(bytes(chr(k).isalpha() for k in range(0x110000)), np.uint8)


def trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-case letter trigrams of each text, and where each text's begin.

    Runs of other characters count as one blank around words; a trigram has a
    letter in its middle. The code holds the three code points, 21 bits each.
    """
    texts = pa.LargeStringArray.from_buffers(
        len(block), pa.py_buffer(np.ascontiguousarray(block.offsets)), pa.py_buffer(np.ascontiguousarray(block.data)))
    texts = pc.utf8_lower(texts)
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    points = np.frombuffer(("\n" + "\n".join(texts.to_pylist()) + "\n").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    letter = _letters()[points]
    points = points * letter
    middle = np.flatnonzero(letter[1:-1]) + 1
    codes = (points[middle - 1] << np.uint64(42)) | (points[middle] << np.uint64(21)) | points[middle + 1]
    begins = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1
    return codes, np.searchsorted(middle, begins)


def _positions(codes: np.ndarray, size: int) -> list[np.ndarray]:
    scrambled = mixed(codes + np.uint64(1))
    return [((scrambled >> np.uint64(k * 32)) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]


def count_trigrams(docs: DataFrame) -> DataFrame:
    """How often each language uses each trigram: ``lang, gram, n``."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column(1).filter(pc.equal(langs.indices, number))
                for _, _, block in blocks(texts):
                    grams, n = np.unique(trigrams(block)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    return (docs.select("lang", "text").where("lang is not null and text is not null")
            .mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn_filters(docs: DataFrame, positions: int = POSITIONS) -> LanguageFilters:
    """Builds the filters from ``lang`` and ``text`` of all given documents.

    Only the finished table comes to the driver: at most ``positions`` masks for
    each 64 languages, however many documents there are.
    """
    counts = count_trigrams(docs).checkpoint()
    languages = tuple(r.lang for r in counts.select("lang").distinct().orderBy("lang").collect())
    masks = np.zeros((-(-len(languages) // 64), positions), np.uint64)
    if not languages:
        return LanguageFilters((), masks)
    numbers = docs.sparkSession.createDataFrame(list(zip(languages, range(len(languages)))), "lang string, number int")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).join(F.broadcast(numbers), "lang")
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    best = F.max("rate").over(Window.partitionBy("gram"))
    typical = rates.withColumn("best", best).where(
        (F.col("rate") >= MIN_RATE) & (F.col("rate") >= MIN_SHARE * F.col("best"))).select("number", "gram")

    def place(batches):
        for batch in batches:
            number = batch.column(0).to_numpy()
            bits = (np.uint64(1) << (number % 64).astype(np.uint64)).view(np.int64)
            for at in _positions(batch.column(1).to_numpy().view(np.uint64), positions):
                yield pa.RecordBatch.from_arrays([pa.array(number // 64), pa.array(at), pa.array(bits)],
                                                 names=["part", "position", "mask"])

    table = (typical.mapInArrow(place, "part int, position long, mask long")
             .groupBy("part", "position").agg(F.bit_or("mask").alias("mask")).toArrow().to_pandas())
    masks[table["part"], table["position"]] = table["mask"].to_numpy(np.int64).view(np.uint64)
    if len(languages) <= 8:
        masks = masks.astype(np.uint8)
    return LanguageFilters(languages, masks)


def corrected_hits(block: Block, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Per language and text the trigrams typical of the language, less chance hits, and all trigrams of each text."""
    codes, bounds = trigrams(block)
    total = np.diff(bounds)
    places = _positions(codes, filters.masks.shape[1])
    hits = np.zeros((len(filters.languages), len(block)))
    for part, row in enumerate(filters.masks):
        found = row[places[0]]
        for at in places[1:]:
            found = found & row[at]
        for number in range(part * 64, min(part * 64 + 64, len(filters.languages))):
            bit = row.dtype.type(number % 64)
            one = row.dtype.type(1)
            chance = float(np.mean((row >> bit) & one)) ** HASHES
            counted = np.zeros(len(codes) + 1, np.int64)
            np.cumsum((found >> bit) & one, out=counted[1:])
            raw = counted[bounds[1:]] - counted[bounds[:-1]]
            hits[number] = np.maximum(raw - chance * total, 0) / max(1 - chance, 1e-9)
    return hits, total


def identify(block: Block, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the number of its language, -1 without a letter, a score, and the language's share.

    The score is the winner's part of all languages' corrected hits; the share is the
    part of all the text's trigrams that are typical of the winner. Without any hit
    the first language is named, with score 0.
    """
    if not filters.languages:
        return np.full(len(block), -1), np.zeros(len(block)), np.zeros(len(block))
    hits, total = corrected_hits(block, filters)
    best, most = hits.argmax(axis=0), hits.max(axis=0)
    score = np.minimum(most / np.maximum(hits.sum(axis=0), 1e-9), 1.0)
    return np.where(total > 0, best, -1), np.where(total > 0, score, 0.0), most / np.maximum(total, 1)


def identify_documents(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document.

    The prediction reads the text only. Null texts and texts without a letter are
    ``und`` with score 0, as is everything if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def score(block):
        number, score, _ = identify(block, shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        return [pa.array(names[number], pa.string()), score]

    return add_text_columns(docs, score, "lang_pred string, score double")


def learn_levels(docs: DataFrame, filters: LanguageFilters) -> np.ndarray:
    """For each language, the least share of typical trigrams that a text in it has.

    Taken from the documents labelled with the language that are also recognised as
    such; at most 101 sums for each language come to the driver.
    """
    levels = np.ones(len(filters.languages))
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def measure(block):
        number, _, share = identify(block, shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        return [pa.array(names[number], pa.string()), (share * 100).astype(int), np.diff(block.offsets)]

    found = add_text_columns(docs, measure, "found string, percent int, size long", keep=("lang",)).where("lang = found")
    sums = found.groupBy("lang", "percent").agg(F.sum("size").alias("size")).toArrow().to_pandas().sort_values("percent")
    for lang, part in sums.groupby("lang"):
        reached = part["size"].cumsum() > BELOW_LEVEL * part["size"].sum()
        levels[filters.languages.index(lang)] = MARGIN * part["percent"][reached].min() / 100
    return levels


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, levels: np.ndarray) -> DataFrame:
    """The documents written mainly in one of the learned languages, with all their columns.

    The typical trigrams of the closest language have to reach that language's level: a text
    in a language that wasn't learned is closest to one of them, too. How far the language
    stands out among the others doesn't count, since related languages share many words.
    Null texts and texts without a letter go; rows that repeat stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((filters, np.append(levels, np.inf)))

    def wanted(block):
        filters, levels = shared.value
        number, _, share = identify(block, filters)
        return share >= levels[number]

    return keep_texts(docs, wanted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Query: the language of every document; a fifth of them is held out from learning."""
    docs = read_corpus(spark, folder)
    held_out = fold_of("doc_id", 5) == 0
    found = identify_documents(docs, learn_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
