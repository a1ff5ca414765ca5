"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts each token from the few before it. Frequent words are symbols of
their own, and the larger the corpus, the more there are; all other words belong to the
symbol of their ending, and within it follow their corpus counts. The vectors of the
preceding symbols, each taken through the matrix of its distance, add up to an expected
vector, which is compared with those of all symbols.

Symbols are dealt into classes, so that a probability is that of the class times that
within it, and normalising it takes a few dozen products instead of thousands. The
model is trained in numpy by noise-contrastive estimation: it learns to tell the true
next symbols from drawn ones. It starts from windows drawn from the corpus. Then every
task goes on with all windows of its texts, and what the tasks have learned of a vector
is averaged by how often they met it. So each text learned from leaves its mark. Batched
matrix products then give normalised log-probabilities.

Counts of rare words are never gathered: texts are joined to them by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.text import (
    Block, add_text_columns, blocks, byte_table, fold_of, mixed, read_corpus, span_codes, spans_sum, word_spans,
)
from quarterbook.session import ship_package

# Words and word endings with a symbol of their own: as many as this part of the square
# root of the corpus's tokens, but at least so many.
SYMBOL_SHARE = 0.25
LEAST_SYMBOLS = 511
# Windows that the model's first vectors are trained on, for each unit of that square root.
WINDOW_SHARE = 100
# Words whose counts every task holds, at most.
FREQUENT_WORDS = 200_000
SMOOTHING = 0.1
VECTOR = 32
# Tokens that a prediction looks back on.
CONTEXT = 4
# Drawn symbols for each true one, and classes drawn for a whole batch.
NOISE = 8
CLASS_NOISE = 32
# Windows that are worked on at once, and the length of a vector's first step on all texts.
STRIDE = 32_768
RATE = 0.1

_WORDS = byte_table(separators=b" \t\n\x0b\x0c\r", fold_case=True)
_FOLDED = np.arange(256, dtype=np.int64)
_FOLDED[65:91] += 32


class Table(NamedTuple):
    """A sorted lookup table from codes to values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys, values) -> "Table":
        order = np.argsort(keys)
        return cls(np.asarray(keys)[order], np.asarray(values)[order])

    def get(self, keys: np.ndarray, default) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], default)


def word_codes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's code and ending (its last three bytes), and where each text's words begin."""
    starts, ends, bounds = word_spans(block, _WORDS)
    codes = span_codes(block.data, _WORDS, starts, ends).view(np.int64)
    ending = np.zeros(len(codes), np.int64)
    for k in range(1, 4):
        ending = ending * 256 + np.where(ends - k >= starts, _FOLDED[block.data[np.maximum(ends - k, 0)]], 0)
    return codes, ending, bounds


def count_words(docs: DataFrame) -> DataFrame:
    """``code, ending, n`` for every distinct word."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            parts = [word_codes(block)[:2] for _, _, block in blocks(batch.column(0))]
            codes, ending = (np.concatenate([p[k] for p in parts] or [np.zeros(0, np.int64)]) for k in (0, 1))
            codes, first, n = np.unique(codes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(ending[first]), pa.array(n)], names=["code", "ending", "n"])

    return (docs.select("text").mapInArrow(run, "code long, ending long, n long")
            .groupBy("code").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """What tasks need to know of the counted words.

    Symbols are numbered: words, endings, one for all other endings, and the end of a text.
    """

    counts: Table
    words: Table
    endings: Table
    n_tokens: int
    n_distinct: int
    # Per symbol, how many tokens it stands for, and log10 of the smoothed count of all words of that ending.
    often: np.ndarray
    ending_mass: np.ndarray

    @property
    def end(self) -> int:
        return len(self.often) - 1

    def symbols(self, codes: np.ndarray, ending: np.ndarray) -> np.ndarray:
        found = self.words.get(codes, -1)
        return np.where(found >= 0, found, self.endings.get(ending, self.end - 1))


def most(counted: DataFrame, rows: int):
    """The rows with the largest ``n``, at most ``rows`` of them (as pandas).

    Steps of a fifth part of a power of two tell which counts to take, so no more
    rows than wanted leave the tasks.
    """
    step = F.floor(F.log2("n") * 5)
    sizes = sorted(((r["step"], r["count"]) for r in counted.groupBy(step.alias("step")).count().collect()), reverse=True)
    total, least = 0, None
    for at, size in sizes:
        total += size
        if total > rows:
            break
        least = at
    return counted.where(step >= least).toArrow().to_pandas() if least is not None else counted.limit(0).toPandas()


def build_vocabulary(counted: DataFrame, n_texts: int) -> Vocabulary:
    total = counted.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    wanted = max(LEAST_SYMBOLS, int(SYMBOL_SHARE * np.sqrt(total["n"])))
    frequent = most(counted, max(FREQUENT_WORDS, 2 * wanted)).sort_values(["n", "code"], ascending=[False, True])
    words = frequent["code"].to_numpy(np.int64)[:wanted]
    by_ending = (counted.join(F.broadcast(counted.sparkSession.createDataFrame([(int(w),) for w in words], "code long")), "code", "left_anti")
                 .groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).checkpoint())
    common = most(by_ending, 4 * wanted + 50_000).sort_values(["n", "ending"], ascending=[False, True])[:wanted]
    rest = by_ending.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")).first()
    n, distinct = np.zeros(len(words) + len(common) + 2), np.zeros(len(words) + len(common) + 2)
    own = slice(len(words), len(words) + len(common))
    n[own], distinct[own] = common["n"], common["distinct"]
    n[-2], distinct[-2] = rest["n"] - n.sum(), rest["distinct"] - distinct.sum()
    often = n.copy()
    often[: len(words)], often[-1] = frequent["n"][: len(words)], n_texts
    return Vocabulary(
        Table.of(frequent["code"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)),
        Table.of(words, np.arange(len(words))), Table.of(common["ending"].to_numpy(np.int64), np.arange(own.start, own.stop)),
        int(total["n"]) + n_texts, total["distinct"] + (n_texts > 0), often, np.log10(n + SMOOTHING * (distinct + 1)))


def windows(codes: np.ndarray, ending: np.ndarray, bounds: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """A row for every token, each text's end included: the symbols before it, nearest first, and its own; and text bounds.

    Before a text's first word stand ends.
    """
    after = bounds + np.arange(len(bounds))
    is_word = np.ones(after[-1] + 1, bool)
    is_word[after] = False
    symbols = np.full(after[-1] + 1, words.end)
    # Position 0 and those behind each text hold ends; words fill the others.
    symbols[is_word] = words.symbols(codes, ending)
    place = np.arange(after[-1]) - np.repeat(after[:-1], np.diff(after))
    rows = np.full((after[-1], CONTEXT + 1), words.end, np.int32)
    rows[:, -1] = symbols[1:]
    for k in range(CONTEXT):
        deep = np.flatnonzero(place >= k)
        rows[deep, k] = symbols[deep - k]
    return rows, after


def sample_windows(docs: DataFrame, words: Vocabulary) -> np.ndarray:
    """Windows from all over the corpus, chosen by a hash of the words and places, in a fixed order."""
    wanted = WINDOW_SHARE * np.sqrt(words.n_tokens)
    share = min(1.0, wanted / max(words.n_tokens, 1))
    # Of a large corpus, some of the texts are enough to draw from.
    parts = max(1, int(1 / (8 * share))) if share else 1
    docs = docs.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == 0)
    share = np.uint64(share * parts * (2**63 - 1))
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                codes, ending, bounds = word_codes(block)
                rows, after = windows(codes, ending, bounds, shared.value)
                place = (np.arange(len(rows)) - np.repeat(after[:-1], np.diff(after))).astype(np.uint64)
                chosen = mixed(rows.astype(np.uint64) @ _DRAW + place) >> np.uint64(1) <= share
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows[chosen].T], names=names)

    names = [f"s{k}" for k in range(CONTEXT + 1)]
    found = docs.select("text").mapInArrow(run, ", ".join(f"{name} int" for name in names)).toArrow()
    rows = np.stack([found[name].to_numpy() for name in names], axis=1) if found.num_rows else np.zeros((0, len(names)), np.int32)
    return rows[np.lexsort(rows.T)]


_DRAW = np.random.default_rng(9).integers(1, 1 << 63, CONTEXT + 1, dtype=np.uint64) | np.uint64(1)


class Model(NamedTuple):
    """Vectors in class order: symbol ``s`` has place ``place[s]``, and each ``size`` places are a class.

    ``given`` holds, for each distance, every symbol's vector taken through its matrix.
    """

    place: np.ndarray
    size: int
    given: np.ndarray
    vectors: np.ndarray
    bias: np.ndarray
    class_vectors: np.ndarray
    class_bias: np.ndarray

    def log_chances(self, rows: np.ndarray) -> np.ndarray:
        """log10 P(last symbol of each window | those before it), normalised."""
        out = np.zeros(len(rows))
        for first in range(0, len(rows), STRIDE):
            at = self.place[rows[first : first + STRIDE]]
            expected = sum(self.given[k].take(at[:, k], axis=0) for k in range(CONTEXT))
            group, within = np.divmod(at[:, -1], self.size)
            chance = _picked(expected @ self.class_vectors.T + self.class_bias, group)
            order = np.argsort(group.astype(np.uint16) if len(self.class_bias) < 1 << 16 else group, kind="stable")
            ends = np.searchsorted(group[order], np.arange(len(self.class_bias) + 1))
            expected, within, own_chance = expected.take(order, axis=0), within[order], np.zeros(len(at))
            for k in np.flatnonzero(np.diff(ends)):
                mine, own = slice(ends[k], ends[k + 1]), slice(k * self.size, (k + 1) * self.size)
                own_chance[mine] = _picked(expected[mine] @ self.vectors[own].T + self.bias[own], within[mine])
            chance[order] += own_chance
            out[first : first + STRIDE] = chance
        return out / np.log(10)


def _picked(scores: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Each row's log-softmax at one column."""
    own = scores[np.arange(len(scores)), column]
    if scores.size and (scores.max() > 80 or own.min() < -80):
        highest = scores.max(axis=1)
        scores, own = scores - highest[:, None], own - highest
    return own - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))


def _summed(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that share a place."""
    out, order = np.zeros((size, rows.shape[1]), np.float32), np.argsort(at, kind="stable")
    places, first = np.unique(at[order], return_index=True)
    if len(places):
        out[places] = np.add.reduceat(rows[order], first)
    return out


def train(rows: np.ndarray, often: np.ndarray, steps: int = 300, batch: int = 2048) -> Model:
    """Fits the model to windows; ``often`` tells how many tokens each symbol stands for in the corpus.

    In each step, true symbols are told from others drawn by frequency within the same
    class, and true classes from drawn ones. More windows take more steps.
    """
    size = max(1, int(np.sqrt(len(often))))
    order = np.argsort(-often, kind="stable")
    groups = -(-len(often) // size)
    place = np.zeros(len(often), np.int32)
    place[order] = np.arange(len(often))
    mass = np.full(groups * size, 1e-6)
    mass[: len(often)] = often[order] + 0.5
    of_group = mass.reshape(groups, size).sum(axis=1)
    total = np.concatenate([[0], np.cumsum(mass)])
    log_group = np.log(of_group / of_group.sum()).astype(np.float32)
    log_own = np.log(mass / np.repeat(of_group, size)).astype(np.float32)
    rng = np.random.default_rng(2)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    # Symbols as context, a matrix for each distance, symbols and classes as predictions, and their biases.
    values = [normal(len(mass), VECTOR), np.stack([np.eye(VECTOR, dtype=np.float32)] * CONTEXT), normal(len(mass), VECTOR), log_own.copy()[:, None],
              normal(groups, VECTOR), log_group.copy()[:, None]]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    rows = place[rows] if len(rows) else np.zeros((0, CONTEXT + 1), np.int32)
    steps = max(steps, 3 * len(rows) // batch) if len(rows) else 0
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        context, turn, vectors, bias, class_vectors, class_bias = values
        some = rows[rng.integers(0, len(rows), batch)]
        seen, target = some[:, :-1], some[:, -1]
        before = context[seen]
        expected = np.einsum("bkd,kde->be", before, turn, optimize=True)
        group = target // size
        # True symbols first, drawn ones behind them.
        begin = total[group * size][:, None]
        drawn = np.searchsorted(total, begin + rng.random((batch, NOISE)) * of_group[group][:, None], "right") - 1
        at = np.concatenate([target[:, None], np.clip(drawn, (group * size)[:, None], (group * size + size - 1)[:, None])], axis=1)
        score = np.einsum("bd,bnd->bn", expected, vectors[at], optimize=True) + bias[at, 0] - log_own[at] - np.log(NOISE).astype(np.float32)
        pull = -sigmoid(score)
        pull[:, 0] += 1
        others = rng.choice(groups, CLASS_NOISE, p=of_group / of_group.sum())
        shift = log_group + np.log(CLASS_NOISE).astype(np.float32)
        true = 1 - sigmoid((expected * class_vectors[group]).sum(axis=1) + class_bias[group, 0] - shift[group])
        false = -sigmoid(expected @ class_vectors[others].T + class_bias[others, 0] - shift[others])
        back = (np.einsum("bn,bnd->bd", pull, vectors[at], optimize=True) + true[:, None] * class_vectors[group] + false @ class_vectors[others])
        class_at, flat = np.concatenate([group, others]), at.ravel()
        slopes = [
            _summed(np.einsum("be,kde->bkd", back, turn, optimize=True).reshape(-1, VECTOR), seen.ravel(), len(mass)),
            np.einsum("bkd,be->kde", before, back, optimize=True),
            _summed((pull[..., None] * expected[:, None]).reshape(-1, VECTOR), flat, len(mass)),
            np.bincount(flat, pull.ravel(), len(mass))[:, None],
            _summed(np.concatenate([true[:, None] * expected, false.T @ expected]), class_at, groups),
            np.bincount(class_at, np.concatenate([true, false.sum(axis=0)]), groups)[:, None],
        ]
        rate = np.float32(0.01 * min(1, 2 * (1 - step / (steps + 1))))
        for k, slope in enumerate(slopes):
            slope = slope.astype(np.float32) / batch
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            values[k] = values[k] + rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    context, turn, vectors, bias, class_vectors, class_bias = (v.astype(np.float32) for v in values)
    bias[len(often) :] = -1e9
    return Model(place, size, np.stack([context @ one for one in turn]), vectors, bias[:, 0], class_vectors, class_bias[:, 0])


def _stacked(model: Model) -> np.ndarray:
    """All vectors of the model below one another, with their biases in a last column."""
    free = np.zeros((CONTEXT * len(model.vectors), 1), np.float32)
    return np.block([[model.given.reshape(-1, VECTOR), free], [model.vectors, model.bias[:, None]], [model.class_vectors, model.class_bias[:, None]]])


def go_on(model: Model, often: np.ndarray, pieces: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Trains the model further on every window of ``pieces``, each once.

    Returns its vectors as :func:`_stacked` has them, and how often each was met. Classes
    are compared with each other, and each true symbol with one drawn from its class. A
    vector's steps get shorter the more it has moved.
    """
    table, rng = _stacked(model), np.random.default_rng(3)
    places, groups, size = len(model.vectors), len(model.class_bias), model.size
    own, classes = CONTEXT * places, (CONTEXT + 1) * places
    mass = np.full(places, 1e-6)
    mass[model.place] = often + 0.5
    of_group = mass.reshape(groups, size).sum(axis=1)
    log_own = np.log(mass / np.repeat(of_group, size)).astype(np.float32)
    # Symbols drawn for each class in advance, from which steps pick.
    first, spread = np.arange(groups)[:, None] * size, (np.arange(1024) + rng.random(1024)) / 1024
    begin = np.cumsum(of_group) - of_group
    draws = np.clip(np.searchsorted(np.cumsum(mass), begin[:, None] + spread * of_group[:, None], "right"), first, first + size - 1)
    met, moved, width = np.zeros(len(table), np.int64), np.ones(len(table), np.float32), np.arange(VECTOR + 1)
    for rows in pieces:
        rows = model.place[rows[rng.permutation(len(rows))]].astype(np.int64)
        for start in range(0, len(rows), STRIDE):
            some = rows[start : start + STRIDE]
            target, group = some[:, -1], some[:, -1] // size
            at = [some[:, k] + k * places for k in range(CONTEXT)]
            expected = sum(table.take(one, axis=0) for one in at)
            expected[:, -1] = 1
            chance = expected @ table[classes:].T
            chance = np.exp(chance - chance.max(), out=chance) + np.float32(1e-30)
            miss = chance * (-1 / (chance @ np.ones(groups, np.float32)))[:, None]
            miss[np.arange(len(some)), group] += 1
            back, slopes = miss @ table[classes:], []
            for true, one in ((1, target), (0, draws[group, rng.integers(0, draws.shape[1], len(some))])):
                vectors = table.take(one + own, axis=0)
                score = np.einsum("bd,bd->b", expected, vectors) - log_own[one]
                pull = (true - 1 / (1 + np.exp(-np.clip(score, -30, 30))))[:, None]
                back += pull * vectors
                at.append(one + own)
                slopes.append(pull * expected)
            back[:, -1] = 0
            slope = np.zeros(table.shape, np.float32)
            for one, by in zip(at, [back] * CONTEXT + slopes):
                for k in range(0, len(one), 1024):
                    np.add.at(slope.reshape(-1), (one[k : k + 1024, None] * (VECTOR + 1) + width).reshape(-1), by[k : k + 1024].reshape(-1))
            slope[classes:] = miss.T @ expected
            times = np.bincount(np.concatenate(at), minlength=len(table))
            times[classes:] = len(some)
            met += times
            touched = np.flatnonzero(times)
            slope = slope.take(touched, axis=0)
            moved[touched] += np.einsum("bd,bd->b", slope, slope) / VECTOR
            table[touched] += RATE * slope / np.sqrt(moved[touched])[:, None]
    return table, met


def learn(docs: DataFrame, words: Vocabulary) -> Model:
    """The model of all texts of ``docs``."""
    model = train(sample_windows(docs, words), words.often)
    shared = docs.sparkSession.sparkContext.broadcast((words, model))
    names = [f"v{k}" for k in range(VECTOR + 1)]

    def run(batches):
        words, model = shared.value
        pieces = (windows(*word_codes(block), words)[0] for batch in batches for _, _, block in blocks(batch.column(0)))
        table, met = go_on(model, words.often, pieces)
        at = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(met[at]), *(pa.array(column) for column in table[at].T)], names=["at", "met", *names])

    mean = [(F.sum(F.col(name) * F.col("met")) / F.sum("met")).cast("float").alias(name) for name in names]
    found = (docs.select("text").mapInArrow(run, "at long, met long, " + ", ".join(f"{name} float" for name in names))
             .groupBy("at").agg(*mean).toArrow())
    table, places = _stacked(model), len(model.vectors)
    table[found["at"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], axis=1)
    given, own, classes = np.split(table, [CONTEXT * places, (CONTEXT + 1) * places])
    bias = own[:, -1].copy()
    bias[len(words.often) :] = -1e9
    return model._replace(given=given[:, :-1].reshape(model.given.shape).copy(), vectors=own[:, :-1].copy(), bias=bias,
                          class_vectors=classes[:, :-1].copy(), class_bias=classes[:, -1].copy())


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Scores every text of ``docs`` with a model learned from the texts of ``learn_from``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens with
    the end, those seen in learning, tokens learned from, and log10 probabilities
    under smoothed single-word counts and under the model. Null texts count as empty;
    they hold the end only.
    """
    counted = count_words(learn_from).checkpoint()
    n_texts = learn_from.count()
    words = build_vocabulary(counted, n_texts)
    shared = docs.sparkSession.sparkContext.broadcast((words, learn(learn_from, words)))

    def score(block):
        words, model = shared.value
        codes, ending, bounds = word_codes(block)
        lo, hi = bounds[:-1], bounds[1:]
        rows, after = windows(codes, ending, bounds, words)
        count = words.counts.get(codes, 0)
        smoothed = np.log10(count + SMOOTHING) * (count > 0)
        now = rows[:, -1]
        by_ending = (now >= len(words.words.keys)) & (now != words.end)
        single = ~by_ending[now != words.end]
        gain = spans_sum(model.log_chances(rows) - np.where(by_ending, words.ending_mass[now], 0), after[:-1], after[1:])
        rare = np.flatnonzero(count == 0)
        ends = np.searchsorted(rare, bounds)
        return [hi - lo + 1, spans_sum(count > 0, lo, hi), spans_sum(smoothed, lo, hi), gain - spans_sum(smoothed * single, lo, hi),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[rare]))]

    scored = add_text_columns(docs, score, "n_tokens long, n_frequent long, frequent double, gain double, rare array<long>")
    scored = scored.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = (scored.select("_row", F.explode("rare").alias("code")).join(counted.select("code", "n"), "code", "left")
            .groupBy("_row").agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("smoothed")))
    # The end of a text is a token too, seen once for each text learned from.
    end = float(np.log10(n_texts + SMOOTHING))
    total = float(np.log10(words.n_tokens + SMOOTHING * (words.n_distinct + 1)))
    counts = F.col("frequent") + F.coalesce("smoothed", F.lit(0.0))
    return scored.drop("rare").join(rare, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("seen", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(words.n_tokens).cast("long").alias("train_tokens"), (counts + end - F.col("n_tokens") * total).alias("base_score"),
        (counts + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Query: log-probabilities of every document; a tenth of them is held out from learning."""
    docs = read_corpus(spark, folder)
    held_out = fold_of("doc_id", 10) == 0
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
