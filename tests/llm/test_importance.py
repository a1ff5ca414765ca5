"""Importance resampling against a plain Python version."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

from quarterbook.llm import importance


def plain_features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % 10_000


def plain_resample(rows, target):
    counts = [collections.Counter(bucket(f) for text in texts for f in plain_features(text)) for texts in ([t for _, t in rows], target)]
    corpus, wanted = counts
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    found = []
    for doc_id, text in rows:
        own = plain_features(text)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in found if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, found), key=str)


def test_draw_equals_the_plain_version(spark, odd_docs, odd_rows):
    # Repeated rows share their id; one of each is enough for a defined order.
    rows = list(dict((r[0], (r[0], r[1])) for r in odd_rows).values())
    rows += [(1000 + k, "Same line of words here\n\n" * (k % 5) + f"own{k} word\r\nnext, \xa0line Ünd\n" * 5) for k in range(80)]
    target = [rows[3][1], "same LINE of words\nhere", None, "", "own1 word " * 20]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, weight string").repartition(5)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_resample(rows, target)


def test_pairs_hash_like_their_text():
    import numpy as np

    from quarterbook.llm.text import Block

    text = ("ab C1 " + "x" * 5000 + " é " + "y" * 300 + " end").encode()
    found = importance.features(Block(np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.zeros(1, bool)))
    assert [*found.words, *found.pairs] == [bucket(f) for f in plain_features(text.decode())]


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    twice = importance.resample(odd_docs.union(spark.createDataFrame([(None, "a b " * 30, None, None, 0, 0.0, "", "")], odd_docs.schema)), odd_docs)
    assert twice.count() == odd_docs.count() + 1 and twice.where("rank is not null").selectExpr("count(distinct rank) = max(rank)").first()[0]
    assert importance.resample(no_docs, no_docs).count() == 0
    assert importance.resample(odd_docs, no_docs).count() == odd_docs.count()
