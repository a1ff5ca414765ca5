"""The stages of the corpus pipeline, one after another, on documents with oddities."""

from __future__ import annotations

import collections

import corpus_pipeline
from quarterbook.llm import bpe
from tests.llm.conftest import SCHEMA, sentence


def test_pipeline_keeps_good_texts_once_and_encodes_them(spark, tmp_path, odd_rows):
    # More made-up prose, so that every source has enough of it; and a text in a language that isn't the corpus's.
    more = [(1000 + k, sentence("en" if k % 2 else "de", 80, 500 + k), "en" if k % 2 else "de", f"s{k % 4}", -1, 0.5, "own", "own") for k in range(200)]
    foreign = (5000, "Вчера вечером мы долго гуляли по берегу реки и говорили о прошлом лете. " * 9, None, "s1", -1, 0.5, "own", "own")
    rows = odd_rows + more + [foreign]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], int(k % 50 > 0), 0) for k, r in enumerate(more)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    found = result.collect()
    assert result.columns == ["doc_id", "source", "ids"]
    times = collections.Counter(r.doc_id for r in found)
    # Null, empty, short, unbroken and foreign texts go; of exact and near copies one stays.
    assert not set(times) & {300, 301, 302, 303, 304, 306, 307, 5000}
    assert len(set(times) & {5, *range(100, 106)}) <= 1 and len(set(times) & {7, *range(200, 206)}) <= 1
    assert max(times.values()) <= 3 and len(times) > 100
    assert {r.source for r in found} >= {"s0", "s1", "s2", "s3"}
    encoder, texts = bpe.PieceEncoder(bpe.tokenizer_spec()).whole, {r[0]: r[1] for r in rows}
    for row in found[:50]:
        assert row.ids == encoder.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_pipeline_of_empty_tables(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    no_docs.selectExpr("doc_id", "0 quality", "0 toxic").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
