"""Operator semantics on small made-up frames: ordered firsts, list tokens,
null-safe lookups, the type label and the midnight cut-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarterbook.functions.text import institution_type
from quarterbook.operators.lookup import left_lookup
from quarterbook.operators.reshape import first_non_null, join_field, ordered_items
from quarterbook.period import Period


def test_first_non_null_mixes_rows_column_by_column(spark):
    rows = [("p", 2, "a2", None), ("p", 1, None, "b1"), ("p", 3, "a3", "b3"), ("p", 1, None, "b0")]
    df = spark.createDataFrame(rows, "k string, r long, a string, b string")
    out = df.groupBy("k").agg(first_non_null("a", "r").alias("a"), first_non_null("b", "r").alias("b")).first()
    # a: first non-null in row order is row 2; b: row 1, the tie broken by the least value.
    assert (out.a, out.b) == ("a2", "b0")


def test_lists_keep_order_repeats_and_null_tokens(spark):
    rows = [("p", 2, "x"), ("p", 1, None), ("p", 3, "x"), ("q", 1, None)]
    df = spark.createDataFrame(rows, "k string, r long, v string")
    got = {r.k: r.v for r in df.groupBy("k").agg(ordered_items(["r"], ["v"])).select(
        "k", join_field("items", "v").alias("v")).collect()}
    assert got == {"p": "nan; x; x", "q": None}


def test_null_safe_lookup_matches_null_keys(spark):
    left = spark.createDataFrame([("a",), (None,)], "k string")
    dim = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    plain = {(r.k, r.v) for r in left_lookup(left, dim, {"k": "k"}).collect()}
    safe = {(r.k, r.v) for r in left_lookup(left, dim, {"k": "k"}, null_safe=True).collect()}
    assert plain == {("a", 1), (None, None)}
    assert safe == {("a", 1), (None, 2)}


def test_type_label_treats_a_missing_type_as_private(spark):
    df = spark.createDataFrame([("Instituição Privada",), ("Instituto Privado",), ("privada",),
                                ("Universidade Federal",), (None,)], "t string")
    got = [r.l for r in df.select(institution_type(F.col("t")).alias("l")).collect()]
    assert got == ["Privada", "Privada", "Pública", "Pública", "Privada"]


def test_cut_off_is_midnight_of_the_last_day(spark):
    stamps = [dt.datetime(2024, 9, 30), dt.datetime(2024, 9, 30, 10), dt.datetime(2024, 7, 1)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    q3, q4 = Period.of("202409"), Period.of("202412")
    in_q3 = [r.t for r in df.where(F.col("t") <= q3.end_ts()).collect()]
    assert sorted(in_q3) == [dt.datetime(2024, 7, 1), dt.datetime(2024, 9, 30)]
    assert df.where(F.col("t") <= q4.end_ts()).count() == 3
    assert df.where((F.col("t") >= q3.start_ts()) & (F.col("t") <= q3.end_ts())).count() == 2
