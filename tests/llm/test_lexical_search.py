"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np

from quarterbook.llm import lexical_search
from quarterbook.llm.text import read_corpus


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, best):
    counts = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    n_docs, words = len(counts), sum(n for _, _, n in counts)
    df = collections.Counter(t for _, c, _ in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * k + 1))) for t, k in df.items()}
    rows = []
    for item_id, text in items:
        found = []
        for doc_id, c, n in counts:
            m = 50 + 50 * n * n_docs // words
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            found += [(-score, doc_id)] if score > 0 else []
        rows += [(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(found)[:best], 1)]
    return sorted(rows)


def test_search_equals_scoring_all_pairs(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH_CELLS", 1 << 14)
    monkeypatch.setattr(lexical_search, "SAMPLE", 4)
    draw = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    # Made-up texts, some of them equal, so that scores tie.
    docs = list({r[0]: (r[0], r[1]) for r in odd_rows}.values())
    docs += [(1000 + k, " ".join(draw.choices(words, weights=range(400, 0, -1), k=draw.randint(1, 60)))) for k in range(1500)]
    docs += [(5000 + k, docs[-1 - k % 3][1]) for k in range(60)]
    items = [(k, docs[-70 - 9 * k][1] + ", W3 w3") for k in range(60)] + [(90, None), (91, ""), (92, "Nowhere!"), (93, docs[3][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, size string").repartition(6)
    found = lexical_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 10)


def test_blocks_of_items_give_the_same(spark, sf001, monkeypatch):
    docs, items = read_corpus(spark, sf001), read_corpus(spark, sf001, "benchmark")
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 3000)
    assert sorted(map(tuple, lexical_search.search_documents(docs, items).collect())) == expected


def test_bounds_leave_out_most_pairs_of_unlike_texts():
    # Two groups of queries and documents that share no term.
    uses = np.kron(np.eye(2), np.ones((32, 50)))
    search = lexical_search.Search(uses, lexical_search.tree(uses, lexical_search.QUERY_LEAF), 1, 1, np.ones(64), 5)
    open_ = search.open_pairs(np.kron(np.eye(2), np.ones((128, 50))), np.ones(64))
    assert open_.sum() == open_.size / 2 and open_[:4, :8].all() and open_[4:, 8:].all()


def test_odd_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "the extra1 land"), (1, "two words"), (None, "words")], "item_id long, text string")
    nameless = odd_docs.where("doc_id = 304").selectExpr("cast(null as long) doc_id", *odd_docs.columns[1:])
    found = lexical_search.search_documents(odd_docs.union(nameless), items, 5).collect()
    assert {r.item_id for r in found} == {1, None} and {304} == {r.doc_id for r in found if r.item_id is None}
    assert lexical_search.search_documents(no_docs, items).count() == 0
    assert lexical_search.search_documents(odd_docs, items.limit(0)).count() == 0
