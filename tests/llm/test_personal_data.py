"""Personal data against the plain expressions, run by Python."""

from __future__ import annotations

import hashlib
import random
import re

from quarterbook.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, match: str) -> bool:
    number = [int(c) for c in match if c in "0123456789"]
    luhn = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(number)))
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(number) <= 19 and luhn % 10 == 0, "phone": 8 <= len(number) <= 15}[kind]


def plain_spans(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text) if confirmed(kind, m[0])]


def check(spark, texts):
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(4)
    main = [r.kind for r in personal_data.RULES]
    for row in personal_data.find_personal_data(docs).collect():
        text = texts[row.doc_id] or ""
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in main] == plain_spans(text), text[:300]
        assert all(text[s.start : s.end] == s.value and 0.5 <= s.score <= 1 for s in row.spans)


def test_spans_equal_the_plain_expressions(spark, odd_rows):
    draw = random.Random(3)
    # Made-up texts from the characters that the expressions care about, and made-up numbers.
    mixed = ["".join(draw.choices("a.@-_ 1250+()é\n\U0001f600", k=draw.randint(1, 80))) for _ in range(2000)]
    written = ["mail a.b@c.de.@x.y and é\U0001f600 10.0.0.255 or 256.1.1.1.1.1", "4111 1111 1111 1111, +1 (499) 555-6503.", "a@b.c@d.e@f.g",
               "1.2.3.4.5.6.7.8 0000255.00.1.1", None, "", "4111-1111-1111-1111" + " 4111111111111111" * 3]
    check(spark, mixed + written + [row[1] for row in odd_rows])


def test_more_kinds_need_their_checksum_or_a_word_nearby(spark):
    # Made-up numbers: only the first account and the first tax number have right check digits.
    texts = {"account DE89 3704 0044 0532 0130 00 AND more": "iban", "DE88 3704 0044 0532 0130 00": "", "529.982.247-25": "cpf",
             "529.982.247-26": "", "phone (11) 98765-4321": "local_phone", "order (11) 98765-4321": "", "call +55 (11) 98765-4321": "phone"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: ",".join(s.kind for s in r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_long_texts_take_time_in_proportion(spark):
    # Made-up texts of about a million characters: unbroken runs, and nothing but findings. Going back in them would take hours.
    texts = {"x" * 1_000_000: 0, "1" * 1_000_000: 0, "a@b.c " * 150_000: 150_000, "1.2.3.4 " * 100_000: 100_000,
             "a@" + "b." * 500_000 + "b": 1, "+1 " + " " * 1_000_000: 0}
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(6)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).selectExpr("doc_id", "size(spans) n", "get(spans.end, size(spans) - 1) last").collect()}
    assert [found[k].n for k in range(len(texts))] == list(texts.values())
    assert found[2].last == 150_000 * 6 - 1


def test_digest_of_the_base_kinds(spark, sf001):
    from quarterbook.llm.text import read_corpus

    texts = {r.doc_id: r.text or "" for r in read_corpus(spark, sf001).collect()}
    found = personal_data.document_personal_data(spark, sf001).collect()
    assert len(found) == len(texts) and sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found) > 0
    for row in found:
        assert row.base_sha256 == hashlib.sha256(",".join(plain_spans(texts[row.doc_id])).encode()).hexdigest()


def test_no_documents(no_docs):
    assert personal_data.find_personal_data(no_docs).count() == 0
