"""Industry-code suggestions for companies whose code is missing or unknown,
learned from the names of companies with known codes.

A multinomial naive Bayes model over folded name tokens, trained with Spark
aggregations. The exact arg-max over all codes is found block by block: names are
dealt into blocks, each meets the part of the model that its words need, and only
the best code of each name leaves it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.text import fold
from quarterbook.session import ship_package
from quarterbook.sources.inputs import Inputs, read_table

# Legal-form words that say nothing about a company's activity.
LEGAL_FORM_WORDS = ("LTDA", "EIRELI", "EPP", "CIA", "SA", "ME", "MEI", "S", "A")
# Distinct names scored together; a block holds them and the boosts of their words.
NAMES_PER_BLOCK = 200_000


def name_words(name: Column) -> Column:
    """The distinct folded words of a name in order, legal forms left out."""
    words = F.split(fold(F.coalesce(name, F.lit(""))), r"[^A-Z0-9]+")
    return F.array_sort(F.array_except(words, F.array(*[F.lit(w) for w in ("", *LEGAL_FORM_WORDS)])))


def name_tokens(df: DataFrame, name_col: str = "empresa") -> DataFrame:
    """One row per word (``_tok``) of each row's name."""
    return df.withColumn("_tok", F.explode(name_words(F.col(name_col))))


def train(labelled: DataFrame, alpha: float = 1.0) -> dict[str, DataFrame]:
    """Model tables from rows with ``cnpj``, ``empresa`` and a known ``code``:
    per code its log prior and the log probability of an unseen token, per
    (token, code) the log-ratio a shared token adds."""
    docs = labelled.select("cnpj", "empresa", "code").distinct()
    tokens = name_tokens(docs)
    pair = tokens.groupBy("_tok", "code").agg(F.count(F.lit(1)).alias("n_tk"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    vocab = tokens.agg(F.count_distinct("_tok")).scalar()
    per_code = (docs.groupBy("code").agg(F.count(F.lit(1)).alias("docs"))
                .join(tokens.groupBy("code").agg(F.count(F.lit(1)).alias("n_k")), "code", "left")
                .fillna(0, ["n_k"]))
    codes = per_code.select(
        "code", F.log(F.col("docs") / n_docs).alias("log_prior"),
        (F.log(F.lit(alpha)) - F.log(F.col("n_k") + F.lit(alpha) * F.greatest(vocab, F.lit(1)))).alias("log_unseen"))
    boost = pair.select("_tok", "code", (F.log(F.col("n_tk") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("boost"))
    return {"codes": codes, "boost": boost}


def predict(model: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """The rows of ``targets`` (with an ``empresa``) and the best ``code`` and log ``score``.

    Each distinct set of name words is scored once, so equal names always get the same
    code. The sets are dealt into blocks. A block gets the boosts of its own words, one
    array for each word, and adds them up there, so no row is made for a name and a code.
    """
    ship_package(targets.sparkSession)
    named = targets.withColumn("_words", name_words(F.col("empresa")))
    distinct = named.select("_words").distinct()
    blocks = F.greatest(F.lit(targets.sparkSession.sparkContext.defaultParallelism),
                        F.ceil(distinct.agg(F.count(F.lit(1))).scalar() / NAMES_PER_BLOCK))
    names = distinct.withColumn("_block", F.pmod(F.xxhash64("_words"), blocks))

    by_word = model["boost"].groupBy("_tok").agg(F.sort_array(F.collect_list(F.struct("code", "boost"))).alias("_b")).select(
        "_tok", F.col("_b.code").alias("codes"), F.col("_b.boost").alias("boosts"))
    of_block = names.select(F.col("_block").alias("_part"), F.explode("_words").alias("_tok")).distinct().join(by_word, "_tok")
    # Every block also gets the codes themselves, as a row without a word.
    all_codes = model["codes"].agg(F.sort_array(F.collect_list(F.struct("code", "log_prior", "log_unseen"))).alias("_c"))
    priors = names.select(F.col("_block").alias("_part")).distinct().crossJoin(all_codes).select(
        "_part", F.lit(None).cast("string").alias("_tok"), F.col("_c.code").alias("codes"),
        F.col("_c.log_prior").alias("boosts"), F.col("_c.log_unseen").alias("unseen"))
    parts = of_block.withColumn("unseen", F.lit(None).cast("array<double>")).select(*priors.columns).union(priors)
    scored = names.groupBy("_block").cogroup(parts.groupBy("_part")).applyInArrow(
        best_codes, "_scored array<string>, code string, score double")
    return named.join(scored, F.col("_words") == F.col("_scored"), "left").drop("_words", "_scored")


def best_codes(names: pa.Table, parts: pa.Table) -> pa.Table:
    """The best code of each name in a block, and its score; of equal codes the last in order."""
    words, lists = parts["_tok"].to_pylist(), parts["codes"].combine_chunks()
    at = words.index(None)
    codes = lists[at].values
    prior, unseen = (np.asarray(parts[c][at].values) for c in ("boosts", "unseen"))
    places = pc.index_in(lists.flatten(), codes).to_numpy()
    boosts = parts["boosts"].combine_chunks().flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    begins = np.concatenate([[0], ends[:-1]])
    of_word = {word: slice(begin, end) for word, begin, end in zip(words, begins, ends)}
    found, scores = [], []
    for name in names["_words"].to_pylist() if len(codes) else ():
        score = prior + len(name) * unseen
        for word in name:
            if word in of_word:
                score[places[of_word[word]]] += boosts[of_word[word]]
        # Rounded, so that the order of summing can't decide between equal codes.
        near = np.flatnonzero(score >= score.max() - 1e-9)
        rounded = np.round(score[near], 10)
        found.append(near[np.flatnonzero(rounded == rounded.max())[-1]])
        scores.append(rounded.max())
    scored = names["_words"].slice(0, len(found)).cast(pa.list_(pa.string()))
    return pa.table({"_scored": scored, "code": codes.take(pa.array(found, pa.int64())), "score": pa.array(scores, pa.float64())})


def suggest_industry_codes(inputs: Inputs) -> DataFrame:
    """Companies with a missing or unknown code and the suggested code."""
    registry = inputs.companies
    known_codes = inputs.industries.select(F.col("subclasse2").alias("_k"), "nome_subclasse")
    labelled = (registry.join(known_codes, F.col("cnae_subclasse") == F.col("_k"), "inner")
                .select("cnpj", "empresa", F.col("cnae_subclasse").alias("code")))
    targets = (registry.join(known_codes, F.col("cnae_subclasse") == F.col("_k"), "left_anti")
               .select("cnpj", "empresa", "cnae_subclasse",
                       F.when(F.col("cnae_subclasse").isNull(), F.lit("missing")).otherwise(F.lit("unknown"))
                       .alias("reason")))
    return (predict(train(labelled), targets)
            .join(known_codes, F.col("code") == F.col("_k"), "left")
            .select("cnpj", "empresa", "cnae_subclasse", "reason", F.col("code").alias("suggested_cnae"),
                    F.col("nome_subclasse").alias("suggested_nome"), "score"))


def industry_code_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Query: a suggested industry code for every company whose code is missing
    or absent from the classification."""
    return suggest_industry_codes(Inputs.read(spark, folder))


def held_out_suggestions(checked: DataFrame, industries: DataFrame) -> DataFrame:
    """Suggestions for companies with checked codes that the model hasn't seen.

    Rows whose code is in the classification count. Those with a ``registro`` divisible
    by five are suggested a code from their name alone; the others teach.
    """
    known = industries.select(F.col("subclasse2").alias("cnae_subclasse"))
    valid = checked.join(known, "cnae_subclasse", "left_semi")
    held_out = F.col("registro") % 5 == 0
    model = train(valid.where(~held_out).select(
        F.col("registro").cast("string").alias("cnpj"), "empresa", F.col("cnae_subclasse").alias("code")))
    return predict(model, valid.where(held_out)).select("registro", "cnae_subclasse", F.col("code").alias("suggested"))


def industry_code_suggestion_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Query: checked and suggested industry code of each held-out company."""
    return held_out_suggestions(read_table(spark, folder, "empresas_classificadas"),
                                read_table(spark, folder, "cnae_ibge"))
