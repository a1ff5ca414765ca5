"""Importance resampling: draws documents whose word features look like those of a target.

Features are single words and pairs of neighbours, hashed into buckets. A document's
weight is the mean log-ratio of its buckets' frequencies in the target and in the corpus.
Gumbel noise from a hash of its id is added, and the highest scores are drawn: that is
sampling by weight without putting anything back.

Corpora repeat many lines. So newlines cut texts into lines, the features of each distinct
line are counted once and multiplied by how often the line occurs, and pairs of words that
stand on both sides of a newline are added separately.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterbook.llm.text import FOLDED_WORDS, Block, add_text_columns, blocks, read_corpus, span_codes, spans_sum, word_spans
from quarterbook.session import ship_package

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7


def _follow(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """CRC-32 values after the zero bytes that a table of :func:`zero_bytes` stands for."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@lru_cache(maxsize=4096)
def zero_bytes(count: int) -> np.ndarray:
    """What ``count`` zero bytes do to a CRC-32, for every value of each of its four bytes."""
    values = (np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32)[:, None])).astype(np.uint32)
    if count == 1:
        for _ in range(8):
            values = (values >> np.uint32(1)) ^ np.where(values & 1, np.uint32(0xEDB88320), np.uint32(0))
        return values
    half = zero_bytes(count // 2)
    twice = _follow(half, half)
    return _follow(zero_bytes(1), twice) if count % 2 else twice


class Features(NamedTuple):
    """Buckets of a block's words, and of each word with the next one of the block."""

    words: np.ndarray
    pairs: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def inside(self) -> np.ndarray:
        """Which pairs lie in one text."""
        same = np.ones(len(self.pairs), bool)
        edges = self.bounds[1:-1] - 1
        same[edges[(edges >= 0) & (edges < len(same))]] = False
        return same


def features(block: Block) -> Features:
    """Each distinct word is hashed once; a pair's CRC-32 follows from those of its words."""
    starts, ends, bounds = word_spans(block, FOLDED_WORDS)
    _, first, word = np.unique(span_codes(block.data, FOLDED_WORDS, starts, ends), return_index=True, return_inverse=True)
    text = block.data.tobytes().lower()
    own = [zlib.crc32(text[a:b]) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    spaced = np.array([zlib.crc32(b" ", crc) for crc in own], np.uint32)
    own = np.array(own, np.uint32)
    sizes, size = np.unique((ends - starts)[first], return_inverse=True)
    left, right = spaced[word[:-1]], word[1:]
    pairs = own[right]
    if len(pairs):
        tables, at = np.stack([zero_bytes(int(n)) for n in sizes]), size[right]
        for k in range(4):
            pairs = pairs ^ tables[at, k, left >> np.uint32(8 * k) & np.uint32(255)]
    return Features((own % BUCKETS)[word], pairs % BUCKETS, starts, bounds)


def _count(texts: DataFrame, count) -> DataFrame:
    """``bucket, n``: the sum of what ``count`` returns for the blocks of all texts."""
    ship_package(texts.sparkSession)

    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for lo, hi, block in blocks(batch.column(0)):
                total += count(block, batch.slice(lo, hi - lo))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return texts.mapInArrow(run, "bucket long, n long")


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of the column ``text``."""
    def of_lines(block, batch):
        found, times = features(block), batch.column(1).to_numpy()
        of_word = np.repeat(times, np.diff(found.bounds))
        inside = found.inside()
        counted = np.zeros(BUCKETS, np.int64)
        np.add.at(counted, found.words, of_word)
        np.add.at(counted, found.pairs[inside], of_word[1:][inside])
        return counted

    def across_lines(block, _):
        found = features(block)
        line = np.searchsorted(np.flatnonzero(block.data == 10), found.starts)
        return np.bincount(found.pairs[found.inside() & (line[1:] != line[:-1])], minlength=BUCKETS)

    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = _count(lines, of_lines).union(_count(texts.select("text").where(F.contains("text", F.lit("\n"))), across_lines))
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed frequencies, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(feature_counts(docs), feature_counts(target)))

    def weigh(block):
        found = features(block)
        words = np.diff(found.bounds)
        gain = spans_sum(gains.value[found.words], found.bounds[:-1], found.bounds[1:])
        pairs = np.append(gains.value[found.pairs] * found.inside(), 0)
        gain += spans_sum(pairs[: len(found.words)], found.bounds[:-1], found.bounds[1:])
        n = words + np.maximum(words - 1, 0)
        return [words, n, gain // np.maximum(n, 1)]

    weighed = add_text_columns(docs, weigh, "n_words long, n_features long, weight long")
    text_id = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text_id, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")
    return weighed.withColumn("score", F.col("weight") + noise)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null if it isn't drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn.
    Ties go to the smaller id. Null and empty texts have no features and weight 0. Each row
    stands for itself: rows that repeat an id have the same noise, and those without one
    draw as if it were empty.
    """
    scored = weigh_documents(docs, target).checkpoint()
    able = F.col("n_words") >= min_words
    take = scored.where(able).count() * percent // 100
    # Scores are whole numbers of a narrow range, so this table is small however many documents there are.
    groups = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select("score", F.coalesce(above, F.lit(0)).alias("above"))
    placed = scored.join(groups, "score", "left").withColumn("near", able & (F.col("above") < take))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.where("near").withColumn("rank", F.when(place <= take, place))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").union(placed.where("not near").select(*columns, F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Query: documents drawn to look like the benchmark's texts, with every document's weight."""
    return resample(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
