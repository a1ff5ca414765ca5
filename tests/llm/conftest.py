"""Small made-up documents with the oddities that real corpora have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string, _part string"
STEMS = {"en": ["the", "ing", "tion", "er", "with", "land"], "de": ["der", "ung", "sch", "lich", "über", "keit"]}


def sentence(lang: str, words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(STEMS[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Texts in two languages, copies, near copies, repeated rows, nulls, empty and very long texts."""
    rows = [(k, sentence("en" if k % 3 else "de", 60 + k, k), "en" if k % 3 else "de", f"s{k % 4}") for k in range(60)]
    rows += [(100 + k, rows[5][1], "en", "s1") for k in range(6)]
    rows += [(200 + k, rows[7][1] + f" extra{k}", "en", None) for k in range(6)]
    rows += [(300, None, None, "s0"), (301, "", "en", None), (302, " \n\t ", "de", "s2"), (303, "1234 !!", None, "s2"),
             (304, "two words", "en", "s2"), (305, sentence("en", 30_000, 1), "en", "s3"), (306, "x" * 50_000, None, "s3"),
             (307, "日本語 текст \U0001f600", None, "s3")]
    rows += [rows[0], rows[0], rows[60]]
    return [(*row, -1, 0.5, "own", "own") for row in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as documents, with extra columns named like columns that operators make."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
