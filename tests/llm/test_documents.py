"""Operators that judge each document by its text, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import numpy as np
import pytest

import corpus_pipeline
from quarterbook.llm import bpe, language, licenses, line_quality, neural_lm, toxicity
from quarterbook.llm.text import read_corpus

WORDS = r"[^\x20\x09-\x0D]+"


def folded(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_quality_counts_equal_plain_counts(odd_docs, odd_rows):
    found = by_id(line_quality.judge_documents(odd_docs, line_quality.NEUTRAL))
    for doc_id, text, *_ in odd_rows:
        words = re.findall(WORDS, text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORDS, x)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_line_field_learns_what_boilerplate_looks_like(spark):
    # Made-up pages: prose, and menus full of bars.
    prose = "Some words follow each other here and end with a stop.\n"
    menu = "home | shop | help | about | login |\n" * 12
    docs = spark.createDataFrame([(k, (prose.replace("Some", f"Some{k}") * 12 if k % 2 else menu)) for k in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int")
    model = line_quality.learn_line_model(docs, labels)
    share = {k: row.content_share for k, row in by_id(line_quality.judge_documents(docs, model)).items()}
    assert all((share[k] > 0.5) == bool(k % 2) for k in range(30, 40))


def test_viterbi_finds_the_best_of_all_labellings():
    import itertools

    gains, steps = [0.5, -1.2, 0.7, 0.1, -0.4], [[0.8, -0.3], [-0.9, 0.6]]

    def total(labels):
        return sum(g for g, x in zip(gains, labels) if x) + sum(steps[a][b] for a, b in zip(labels, labels[1:]))

    best = max(itertools.product([0, 1], repeat=5), key=total)
    assert tuple(map(int, line_quality.likeliest_labels(gains, steps))) == best


def test_languages_are_told_apart(odd_docs, odd_rows):
    found = by_id(language.identify_documents(odd_docs, language.learn_filters(odd_docs.where("doc_id < 40"))))
    assert all(found[k].lang_pred == ("en" if k % 3 else "de") for k in range(60))
    assert {k: found[k].lang_pred for k in (300, 301, 302, 303)} == dict.fromkeys((300, 301, 302, 303), "und")
    assert found[307].lang_pred in ("en", "de") and all(0 <= row.score <= 1 for row in found.values())


def test_language_masks_hold_more_than_64_languages(spark):
    # Made-up languages, each with a letter pair of its own.
    letters = [chr(0x4E00 + k) for k in range(70)]
    docs = spark.createDataFrame([(k, f"{c}{c} " * 20, f"l{k:02}") for k, c in enumerate(letters)], "doc_id long, text string, lang string")
    found = by_id(language.identify_documents(docs, language.learn_filters(docs, positions=1 << 12)))
    assert all(found[k].lang_pred == f"l{k:02}" for k in range(70))


def test_texts_in_other_languages_are_dropped(spark, odd_docs):
    others = [
        "Sabahın erken saatlerinde köyün meydanında toplanan insanlar, uzaktan gelen yolcuları karşılamak için hazırlık yapıyordu.",
        "Wczesnym rankiem na rynku zebrali się mieszkańcy wsi, żeby przywitać podróżnych przybywających z daleka.",
        "Varhain aamulla kylän asukkaat kokoontuivat torille ottamaan vastaan kaukaa saapuvia matkalaisia.",
        "La mattina presto gli abitanti del villaggio si riunirono nella piazza per accogliere i viaggiatori.",
    ]
    known = odd_docs.where("doc_id < 60").dropDuplicates(["doc_id"]).selectExpr("doc_id", "text", "if(doc_id < 50, lang, null) as lang")
    docs = known.union(spark.createDataFrame([(900 + k, text, None) for k, text in enumerate(others)], known.schema))
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_related_languages_keep_their_documents(spark):
    # Made-up languages that have most of their running words in common.
    import random

    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 7)))
    common, own = [word() for _ in range(300)], [[word() for _ in range(200)] for _ in range(30)]
    rows = [(k, " ".join(draw.choice(common if draw.random() < 0.7 else own[k % 30]) for _ in range(150)), f"l{k % 30:02}") for k in range(300)]
    foreign = [(900, "Вчера вечером мы долго гуляли по берегу реки и говорили о прошлом лете.", None)]
    docs = spark.createDataFrame(rows + foreign, "doc_id long, text string, lang string").repartition(4)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_unknown_languages(spark, docs, "").collect()) == list(range(300))


def test_license_phrases_equal_a_plain_search(spark):
    texts = ["Released under the MIT License.", "mit\nlicense mit license, General Public License apache license x", None, "",
             "GNU Lesser General Public License v3", "permit license", "MIT é license", "Licensed under CC BY-NC 4.0.", "mit", "license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = by_id(licenses.scan_licenses(docs))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text or ""))
        places, labels = [], set()
        for phrase, label in licenses.PHRASES.items():
            wanted = phrase.split()
            at = [j for j in range(len(words)) if words[j : j + len(wanted)] == wanted]
            places += at
            labels |= {label} if at else set()
        row = found[k]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(","))
    assert found[4].labels == "gpl,lgpl" and found[7].labels == "cc-by-nc"


def test_license_texts_and_identifiers_are_found(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "bsl",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "SPDX-License-Identifier: LGPL-2.1": "lgpl", "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache,mit",
        "Licensed under MIT.": "mit", '"license": "BSD-3-Clause"': "bsd", "License: free for all, permit needed": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs))
    assert {text: found[k].labels for k, text in enumerate(texts)} == texts


def test_contained_findings_are_dropped():
    labels = [f.label for f in licenses.find_licenses("under the GNU Lesser General Public License, or the GNU General Public License")]
    assert labels == ["lgpl", "gpl"]
    assert len(licenses.signature_rules()[0]) > 300


def test_containment_equals_comparing_all_pairs():
    import random

    draw = random.Random(6)
    for _ in range(300):
        found = [licenses.Finding(a, a + draw.randint(1, 12), draw.choice("ab"), draw.randint(1, 3), 0.5) for a in draw.choices(range(20), k=12)]
        kept = []
        for f in sorted(found, key=lambda f: (-f.priority, f.start - f.end, f.start, f.label)):
            if not any(k.start <= f.start and f.end <= k.end for k in kept):
                kept.append(f)
        assert licenses.not_contained(found) == sorted(kept)


def test_long_texts_full_of_licenses_take_seconds(spark):
    import time

    begin = time.time()
    docs = spark.createDataFrame([(1, "mit license ok " * 400_000)], "doc_id long, text string")
    assert by_id(licenses.scan_licenses(docs))[1].n_base == 400_000
    assert time.time() - begin < 60


def test_toxic_texts_score_high(spark):
    # Made-up labels: some prose with an invented slur or an insult is toxic.
    from tests.llm.conftest import sentence

    rows = [(k, sentence("en", 40, k) + (" you grobblefink" if k % 8 == 0 else " idiot" if k % 8 == 4 else ""), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    found = by_id(toxicity.score_toxicity(docs, model))
    right = [(found[k].score >= toxicity.TOXIC_FROM) == (k % 4 == 0) for k in range(300, 400)]
    assert sum(right) >= 95 and all(0 <= row.score <= 1 for row in found.values())


def test_base_scores_equal_plain_counts(odd_docs, odd_rows):
    held_out = lambda k: k % 10 == 3
    found = by_id(neural_lm.score_texts(odd_docs, odd_docs.where("doc_id % 10 <> 3")))
    tokens = lambda text: re.findall(WORDS, folded(text or "")) + ["\n"]
    counts = collections.Counter(t for doc_id, text, *_ in odd_rows if not held_out(doc_id) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, text, *_ in odd_rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)


def test_scores_equal_a_plain_sum_of_probabilities(spark, odd_docs, odd_rows):
    learn = odd_docs.where("doc_id % 10 <> 3")
    counts = collections.Counter(t for doc_id, text, *_ in odd_rows if doc_id % 10 != 3 for t in re.findall(WORDS, folded(text or "")))
    words = neural_lm.build_vocabulary(neural_lm.count_words(learn), learn.count())
    model = neural_lm.learn(learn, words)
    found = by_id(neural_lm.score_texts(odd_docs, learn))
    code = lambda word: [int(x[0]) for x in neural_lm.word_codes(one_block(word))[:2]]
    symbol = lambda word: int(words.symbols(*([x] for x in map(np.int64, code(word))))[0])
    members = collections.defaultdict(list)
    for word in counts:
        members[symbol(word)].append(word)
    for doc_id in (0, 13, 103, 203, 300, 301, 304):
        text = next(r[1] for r in odd_rows if r[0] == doc_id)
        seen, total = [words.end] * neural_lm.CONTEXT, 0.0
        for word in re.findall(WORDS, folded(text or "")) + [None]:
            now = words.end if word is None else symbol(word)
            chances = 10 ** model.log_chances(np.array([[*seen, k] for k in range(words.end + 1)]))
            assert chances.sum() == pytest.approx(1, abs=1e-3)
            total += math.log10(chances[now])
            if word and now >= len(words.words.keys):
                total += math.log10((counts[word] + 0.1) / (sum(counts[w] for w in members[now]) + 0.1 * (len(members[now]) + 1)))
            seen = [now, *seen[:-1]]
        assert found[doc_id].score == pytest.approx(total, rel=1e-3, abs=1e-3)


def one_block(text: str):
    from quarterbook.llm.text import Block

    data = np.frombuffer(text.encode(), np.uint8)
    return Block(data, np.array([0, len(data)]), np.zeros(1, bool))


def test_model_learns_what_follows_what():
    # Made-up windows: each symbol follows the one three places before.
    draw = np.random.default_rng(1)
    rows = draw.integers(0, 8, (20_000, neural_lm.CONTEXT + 1)).astype(np.int32)
    rows[:, -1] = rows[:, 2]
    model = neural_lm.train(rows, np.bincount(rows[:, -1], minlength=10).astype(float), steps=1500)
    chances = 10 ** model.log_chances(rows[:500])
    assert chances.mean() > 0.8


def test_model_learns_from_texts_that_no_window_was_drawn_from(spark, monkeypatch):
    monkeypatch.setattr(neural_lm, "WINDOW_SHARE", 0)
    # Made-up texts: eight words that always follow each other.
    docs = spark.range(0, 2000, 1, 4).selectExpr("id doc_id", "repeat('one two three four five six seven eight ', 60) text")
    found = neural_lm.score_texts(docs, docs).selectExpr("sum(score) score", "sum(base_score) base").first()
    assert found.score > 0.5 * found.base


def test_longer_corpora_get_more_symbols_and_better_scores(spark, sf001, sf01):
    sizes = []
    for folder in (sf001, sf01):
        docs = read_corpus(spark, folder)
        words = neural_lm.build_vocabulary(neural_lm.count_words(docs), docs.count())
        sizes.append(len(neural_lm.sample_windows(docs, words)))
    assert sizes[1] > 1.5 * sizes[0]
    held_out = neural_lm.document_scores(spark, sf01).where("held_out").selectExpr("sum(score) score", "sum(base_score) base").first()
    assert held_out.score > 0.93 * held_out.base


def test_encoding_equals_the_library(odd_docs, odd_rows):
    spec = bpe.tokenizer_spec()
    plain = bpe.PieceEncoder(spec).whole
    found = by_id(bpe.digest_tokens(odd_docs, spec))
    for doc_id, text, *_ in odd_rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (found[doc_id].n_tokens, found[doc_id].ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert found[doc_id].decoded_sha256 == sha(plain.decode(ids, skip_special_tokens=False))


def test_long_pieces_are_not_remembered():
    coder = bpe.PieceEncoder(bpe.tokenizer_spec())
    for k in range(30):
        coder.encode([f"{k}x" * 5000 + " short words", f"piece{k}" * 100])
    assert max(map(len, coder.ids)) <= bpe.LEAF and coder.characters == sum(len(w) + len(coder.ids[w]) + len(coder.tokens[w]) for w in coder.ids)


def test_trees_of_long_pieces_are_exact():
    import random

    coder, draw = bpe.PieceEncoder(bpe.tokenizer_spec(), leaf=16), random.Random(4)
    for k in range(500):
        text = "".join(draw.choices("abcdethionrs" if k % 2 else "é日x1!a'sßİΣ\t", k=draw.randint(17, 200)))
        text = text[:20] + "<|endoftext|>" * (k % 7 == 0) + text[20:]
        (ids, _), = coder.encode([text])
        assert ids == " ".join(map(str, coder.whole.encode(text, add_special_tokens=False).ids))


def test_empty_tables_give_empty_results(no_docs, odd_docs):
    labels = no_docs.selectExpr("doc_id", "cast(0 as int) quality", "cast(0 as int) toxic")
    assert line_quality.judge_documents(no_docs, line_quality.learn_line_model(no_docs, labels)).count() == 0
    assert language.identify_documents(no_docs, language.learn_filters(no_docs)).count() == 0
    assert licenses.scan_licenses(no_docs).count() == 0
    assert toxicity.score_toxicity(no_docs, toxicity.learn_toxicity(no_docs, labels)).count() == 0
    assert neural_lm.score_texts(no_docs, no_docs).count() == 0
    assert bpe.digest_tokens(no_docs, bpe.tokenizer_spec()).count() == 0
    # Nothing to learn from: every document still gets a result.
    assert neural_lm.score_texts(odd_docs, no_docs).count() == odd_docs.count()
    assert {r.lang_pred for r in language.identify_documents(odd_docs, language.learn_filters(no_docs)).collect()} == {"und"}
    assert toxicity.score_toxicity(odd_docs, toxicity.learn_toxicity(no_docs, labels)).count() == odd_docs.count()


def test_held_out_accuracy_on_real_tables(spark, sf01):
    docs = read_corpus(spark, sf01)
    found = language.document_languages(spark, sf01).where("held_out").join(docs, "doc_id").where("lang is not null")
    right = found.selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.97
