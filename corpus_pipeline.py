"""Prepares a text corpus for training: filter, de-duplicate, mix and encode.

Every stage reads what the one before kept. Stages take ``(spark, docs, folder)``,
where ``docs`` has the columns of ``documents`` and ``folder`` holds the tables that
labels come from; all but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm.bpe import encode_documents, tokenizer_spec
from quarterbook.llm.language import keep_known_languages, learn_filters, learn_levels
from quarterbook.llm.line_quality import keep_good_documents, learn_line_model
from quarterbook.llm.mixing import mix_documents
from quarterbook.llm.ngram_join import keep_one_of_each
from quarterbook.llm.text import read_corpus
from quarterbook.session import run_dir


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are too short, too repetitive or mostly boilerplate lines.

    Null and empty texts are too short. Rows that repeat are judged alike.
    """
    return keep_good_documents(docs, learn_line_model(docs, read_corpus(spark, folder, "labels")))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that aren't mainly in one of the corpus's own languages.

    Those are learned from ``lang`` where it is given. If it never is, no document can stay.
    """
    filters = learn_filters(docs)
    return keep_known_languages(docs, filters, learn_levels(docs, filters))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, whether ids are there, missing or shared."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents by source weights; those of small sources may come up to three times.

    Documents without a source are a source of their own, and those without words are taken once.
    """
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix; null and empty texts have none."""
    return encode_documents(docs, tokenizer_spec())


STAGES = [
    ("quality rules", drop_bad_documents),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's result is stored for the next."""
    docs, path = read_corpus(spark, folder), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
