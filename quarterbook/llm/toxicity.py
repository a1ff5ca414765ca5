"""Toxicity scores from gradient-boosted trees over a dozen dense features.

The features measure how densely a text uses words of a lexicon, how close second
persons stand to them, and how it uses capitals, punctuation and disguised letters.
The lexicon holds written-out insults and the words and word beginnings that set
toxic training texts apart. The trees are fitted with Spark's ML library on a
bounded sample of labelled rows, and isotonic regression on a part of the sample
that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.text import (
    Block, add_text_columns, byte_table, fold_of, read_corpus, some_rows, span_codes, spans_sum,
    text_of_rows, word_spans,
)

# Labelled rows that the lexicon and the trees are learned from, at most.
TRAINING_ROWS = 20_000
LEXICON_ENTRIES = 4000
MIN_TEXTS = 4
MIN_ODDS = 6.0
TOXIC_FROM = 0.7
TREES = 20

INSULTS = """
    arsehole asshole bastard bitch clown creep cretin cunt degenerate dickhead disgusting dumbass dumb faggot filth
    fool freak fuck fucker fucking garbage idiot idiotic imbecile jerk loser lunatic moron moronic parasite pathetic
    pig prick psycho retard retarded rubbish scum scumbag shit shithead slut stupid subhuman trash twat ugly useless
    vermin wanker weirdo whore worthless
    arschloch abschaum bastard depp dumm dummkopf drecksau fotze hurensohn idiotisch missgeburt schlampe schwein
    scheisse trottel versager vollidiot wichser wertlos widerlich
    abruti batard bouffon connard connasse conne cretin debile encule imbecile merde minable ordure pute salaud salope
    estupido gilipollas imbecil mierda puta puto basura cabron capullo asqueroso patetico escoria payaso inutil zorra
""".split()
SECOND_PERSONS = "you your yours yourself u ur thou du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos ti tus usted vosotros vuestro".split()

_LETTERS = byte_table(words=bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)), fold_case=True)
# Word beginnings are compared at these lengths, in bytes.
_BEGINNINGS = (5, 6, 7, 8)
FEATURES = ("insults per word", "insult seen", "learned entries per word", "strongest entry", "strong entries",
            "second person near an insult", "capitals", "punctuation", "exclamation", "disguised letters", "length")


def _class(characters) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(bytes(characters), np.uint8)] = True
    return table


_CAPITALS = _class(range(65, 91))
_EXCLAMATION = _class(b"!?")
_PUNCTUATION = _class(b"!\"#$%&'()*+,-./:;<=>?@[]^_{|}~")
_DISGUISES = _class(b"0134578@$*")


def _codes_of(words: list[str]) -> np.ndarray:
    codes = [span_codes(np.frombuffer(w.encode(), np.uint8), _LETTERS, np.array([0]), np.array([len(w.encode())]))[0]
             for w in words]
    return np.unique(np.array(codes, np.uint64))


class Lexicon(NamedTuple):
    """Codes of words and beginnings in order, the training texts that hold each, and how many are toxic."""

    codes: np.ndarray
    texts: np.ndarray
    toxic: np.ndarray
    share: float


NO_LEXICON = Lexicon(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), 0.5)


def word_codes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each word and of its beginnings (one row for each kind), word ends and text bounds."""
    starts, ends, bounds = word_spans(block, _LETTERS)
    kinds = [span_codes(block.data, _LETTERS, starts, ends)]
    for size in _BEGINNINGS:
        long = ends - starts > size
        codes = np.zeros(len(starts), np.uint64)
        codes[long] = span_codes(block.data, _LETTERS, starts[long], starts[long] + size) + np.uint64(size)
        kinds.append(codes)
    return np.stack(kinds), np.column_stack([starts, ends]), bounds


def _found(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, codes), max(len(table) - 1, 0))
    return at, (table[at] == codes) if len(table) else np.zeros(codes.shape, bool)


def measure(block: Block, lexicon: Lexicon, toxic: np.ndarray | None = None) -> np.ndarray:
    """One row of ``FEATURES`` for each text.

    ``toxic`` holds the labels of texts that the lexicon was learned from. What
    such a text itself added to the lexicon's counts is taken off again, so its
    features look like those of an unseen text.
    """
    kinds, spans, bounds = word_codes(block)
    texts = text_of_rows(bounds)
    lo, hi = bounds[:-1], bounds[1:]
    words = np.maximum(hi - lo, 1)
    insult = _found(kinds[0], _INSULT_CODES)[1]
    person = _found(kinds[0], _PERSON_CODES)[1]

    weights = np.zeros(kinds.shape[1])
    at, known = _found(kinds, lexicon.codes)
    for row, hit in zip(at, known):
        where = np.flatnonzero(hit)
        seen, bad = lexicon.texts[row[where]], lexicon.toxic[row[where]]
        if toxic is not None:
            seen, bad = seen - 1, bad - toxic[texts[where]]
        odds = np.log((bad + lexicon.share) / (seen + 1) / lexicon.share)
        weights[where] = np.maximum(weights[where], odds)
    strongest = np.zeros(len(block))
    np.maximum.at(strongest, texts, weights)

    near = np.convolve(person, np.ones(9), "same")[: len(person)] > 0 if len(person) else person
    size = np.maximum(np.diff(block.offsets), 1)
    data = block.data
    letter = (_LETTERS != 0)[data]
    disguised = np.zeros(len(data), bool)
    disguised[1:-1] = _DISGUISES[data[1:-1]] & letter[:-2] & letter[2:]
    n_insults = spans_sum(insult, lo, hi)
    return np.column_stack([
        n_insults / words, n_insults > 0, spans_sum(np.maximum(weights - 0.7, 0), lo, hi) / words, strongest,
        np.minimum(spans_sum(weights > 1.5, lo, hi), 20), spans_sum(insult & near, lo, hi) > 0,
        block.count(_CAPITALS) / size, block.count(_PUNCTUATION) / size, block.count(_EXCLAMATION) / size,
        spans_sum(disguised, block.offsets[:-1], block.offsets[1:]) / words, np.log1p(hi - lo),
    ]).astype(float)


_INSULT_CODES, _PERSON_CODES = _codes_of(INSULTS), _codes_of(SECOND_PERSONS)


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Words and beginnings that toxic texts use clearly more often; ``texts`` has ``toxic`` labels."""
    def distinct(block):
        kinds, _, bounds = word_codes(block)
        return [[np.setdiff1d(kinds[:, a:b], [0]).view(np.int64) for a, b in zip(bounds, bounds[1:])]]

    used = add_text_columns(texts, distinct, "codes array<long>", keep=("doc_id", "toxic"))
    total = texts.agg(F.count("toxic"), F.sum("toxic")).first()
    share = ((total[1] or 0) + 1) / (total[0] + 2)
    found = (used.select("toxic", F.explode("codes").alias("code")).groupBy("code")
             .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") >= MIN_ODDS * share * F.col("texts") ** 0.97))
             .orderBy(F.desc(F.col("toxic") / F.col("texts")), F.desc("toxic"), "code").limit(LEXICON_ENTRIES).toArrow().to_pandas())
    codes = found["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Lexicon(codes[order], found["texts"].to_numpy(float)[order], found["toxic"].to_numpy(float)[order], share)


class ToxicityModel(NamedTuple):
    """``trees`` and ``scale`` are None where the labels didn't hold both kinds."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    scale: IsotonicRegressionModel | None


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from at most ``rows`` rows of ``labels`` (``doc_id, toxic``) and their texts.

    Documents with several labels count as toxic if any says so.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(some_rows(known, "doc_id", rows))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", "text").checkpoint()
    if texts.select("toxic").distinct().count() < 2:
        return ToxicityModel(NO_LEXICON, None, None)
    lexicon = learn_lexicon(texts)
    parts = [
        add_text_columns(texts.where(F.col("toxic") == kind),
                         lambda block, kind=kind: [list(measure(block, lexicon, np.full(len(block), kind)))],
                         "features array<double>", keep=("doc_id", "toxic"))
        for kind in (0, 1)
    ]
    measured = parts[0].unionByName(parts[1]).select(
        "doc_id", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"))
    measured = measured.coalesce(6).checkpoint()
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4))
    trees = GBTClassifier(maxIter=TREES, maxDepth=3, stepSize=0.3, seed=5, minInstancesPerNode=5,
                          maxBins=32).fit(measured.where(part != 0))
    unseen = trees.transform(measured.where(part == 0)).select("label", vector_to_array("probability")[1].alias("features"))
    scale = IsotonicRegression().fit(unseen) if unseen.select("label").distinct().count() > 1 else None
    return ToxicityModel(lexicon, trees, scale)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and a toxicity ``score`` from 0 to 1 for every document, by its text only.

    Null texts count as empty. Without a fitted model, a text with a written-out
    insult scores 1 and others 0.
    """
    lexicon = model.lexicon
    measured = add_text_columns(docs, lambda block: [list(measure(block, lexicon))],
                                "features array<double>")
    if model.trees is None:
        return measured.select("doc_id", F.col("features")[1].alias("score"))
    chance = model.trees.transform(measured.select("doc_id", array_to_vector("features").alias("features"))).select(
        "doc_id", vector_to_array("probability")[1].alias("features"))
    if model.scale is None:
        return chance.withColumnRenamed("features", "score")
    return model.scale.transform(chance).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Query: a toxicity score for every document; a third of them is held out from learning."""
    docs, labels = read_corpus(spark, folder), read_corpus(spark, folder, "labels")
    held_out = fold_of("doc_id", 3) == 1
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
