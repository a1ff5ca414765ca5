"""Quality rules: which lines of a document are content, and whether enough are.

A linear-chain conditional random field labels every line as content or
boilerplate from how it is written (symbols, capitals, digits, repeated words).
Its weights are learned from documents judged good or bad; Viterbi decoding finds
the likeliest labels, and a document stays if the words in content lines are at
least half of its words. Simple word counts reject very short and very repetitive
documents first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.text import (
    PLAIN_WORDS, Block, add_text_columns, byte_table, keep_texts, mixed, read_corpus, some_rows,
    span_codes, spans_sum, text_of_rows, word_runs, word_spans,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
# Labelled documents and runs of lines the field is fitted on, at most.
TRAINING_DOCUMENTS = 4000
TRAINING_RUNS = 4000
RUN_LINES = 16

_ANY_BYTE = byte_table()


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


_SYMBOLS = _marks(b"#*$%&|<>")
_CAPITALS = _marks(bytes(range(65, 91)))
_DIGITS = _marks(bytes(range(48, 58)))
_SHOUTS = _marks(b"!")
_STOPS = _marks(b".?!:\"'")
_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80

FEATURES = ("constant", "symbols", "capitals", "digits", "shouts", "repeated neighbours", "no full stop",
            "short", "very short words", "long words", "seen before")


class Lines(NamedTuple):
    """The lines with a word of some texts, and per-text counts of words."""

    features: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def read_lines(block: Block) -> Lines:
    """Measures the words and lines of a block of texts."""
    data, offsets = block.data, block.offsets
    starts, ends, bounds = word_spans(block, PLAIN_WORDS)
    codes = span_codes(data, PLAIN_WORDS, starts, ends)
    n_words = np.diff(bounds)

    # Words in a window of three words that the text holds at least twice.
    texts = text_of_rows(bounds).astype(np.uint64)
    windows = word_runs(codes, 3)
    repeated = np.zeros(len(codes), bool)
    if len(windows):
        own = texts[2:] == texts[:-2]
        at = np.flatnonzero(own)
        keys = mixed(windows[at] + texts[at] * np.uint64(0xA24BAED4963EE407))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        for k in range(3):
            repeated[at[twice] + k] = True

    # Lines end at each line feed and at each text's end; only those with a word count.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[np.maximum(line_ends - 1, 0)] == 10)) if len(data) else line_ends
    first = np.searchsorted(starts, line_starts)
    past = np.append(first[1:], len(starts))
    full = past > first
    line_starts, line_ends, first, past = line_starts[full], line_ends[full], first[full], past[full]
    words = past - first
    line_bounds = np.searchsorted(line_starts, offsets)
    of_text = text_of_rows(line_bounds).astype(np.uint64)
    line_keys = mixed(span_codes(data, _ANY_BYTE, line_starts, line_ends) + of_text * np.uint64(0xA24BAED4963EE407))
    _, earliest = np.unique(line_keys, return_index=True)
    seen = np.ones(len(line_keys), bool)
    seen[earliest] = False

    size = np.maximum(line_ends - line_starts, 1)
    share = lambda table: spans_sum(table[data], line_starts, line_ends)
    neighbours = np.zeros(len(codes), bool)
    neighbours[1:] = codes[1:] == codes[:-1]
    letters = spans_sum((ends - starts), first, past)
    last = data[np.maximum(ends[past - 1] - 1, 0)] if len(past) else np.zeros(0, np.uint8)
    features = np.column_stack([
        np.ones(len(words)),
        np.minimum(share(_SYMBOLS) / words, 1),
        share(_CAPITALS) / size,
        share(_DIGITS) / size,
        np.minimum(share(_SHOUTS) / words, 1),
        spans_sum(neighbours, first, past) / words,
        ~_STOPS[last],
        words < 4,
        letters / words < 2.5,
        letters / words > 14,
        seen,
    ]).astype(np.float32)
    return Lines(
        features, words, line_bounds, n_words, block.count(_CHARACTER_STARTS & (PLAIN_WORDS != 0)),
        block.count(_SYMBOLS), spans_sum(seen, line_bounds[:-1], line_bounds[1:]),
        spans_sum(repeated, bounds[:-1], bounds[1:]),
    )


class LineModel(NamedTuple):
    """A linear-chain field: what each feature adds to content over boilerplate, and
    the gain of each (label, next label) pair; label 1 is content."""

    weights: np.ndarray
    steps: np.ndarray


NEUTRAL = LineModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))


def fit_lines(runs: np.ndarray, lengths: np.ndarray, content: np.ndarray, rounds: int = 150) -> LineModel:
    """Fits the field to runs of lines, each wholly content or wholly boilerplate.

    ``runs`` is (runs, lines, features), padded behind ``lengths``. The penalised
    log-likelihood, with both kinds weighing equally, is climbed with
    forward-backward gradients. Without both kinds the neutral field results.
    """
    if not content.any() or content.all():
        return NEUTRAL
    weights, steps = np.zeros(runs.shape[2]), np.zeros((2, 2))
    speed_w, speed_s = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)
    share = np.where(content, 0.5 / content.sum(), 0.5 / (~content).sum())
    inside = np.arange(runs.shape[1])[None] < lengths[:, None]
    label = content.astype(int)
    for _ in range(rounds):
        gain = runs @ weights
        ahead = np.zeros((*gain.shape, 2))
        behind = np.zeros_like(ahead)
        ahead[:, 0, 1] = gain[:, 0]
        for t in range(1, gain.shape[1]):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
            ahead[:, t, 1] += gain[:, t]
        for t in range(gain.shape[1] - 2, -1, -1):
            later = behind[:, t + 1].copy()
            later[:, 1] += gain[:, t + 1]
            onward = np.logaddexp(steps[:, 0] + later[:, :1], steps[:, 1] + later[:, 1:])
            behind[:, t] = np.where(inside[:, t + 1 : t + 2], onward, 0)
        total = np.logaddexp(*np.moveaxis(ahead[np.arange(len(runs)), lengths - 1], 1, 0))
        is_content = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * inside
        up_w = np.einsum("n,nt,ntf->f", share, (label[:, None] * inside - is_content), runs) - 1e-3 * weights
        up_s = -1e-2 * steps
        for a in (0, 1):
            for b in (0, 1):
                pair = ahead[:, :-1, a] + steps[a, b] + behind[:, 1:, b] + b * gain[:, 1:] - total[:, None]
                true = ((label == a) & (label == b))[:, None]
                up_s[a, b] += share @ ((true - np.exp(np.minimum(pair, 0))) * inside[:, 1:]).sum(axis=1)
        speed_w += up_w**2
        speed_s += up_s**2
        weights = weights + 0.3 * up_w / np.sqrt(speed_w)
        steps = steps + 0.1 * up_s / np.sqrt(speed_s)
    return LineModel(weights, steps)


def likeliest_labels(gains: list[float], steps: list[list[float]]) -> list[bool]:
    """Viterbi decoding: the best label sequence for lines with these gains; ties are content."""
    (stay_out, enter), (leave, stay_in) = steps
    out, into, back = 0.0, gains[0], []
    for gain in gains[1:]:
        from_out, from_in = out + stay_out, into + leave
        to_out, to_in = out + enter, into + stay_in
        back.append((from_in >= from_out, to_in >= to_out))
        out, into = max(from_out, from_in), max(to_out, to_in) + gain
    label = into >= out
    labels = [label]
    for choice in reversed(back):
        label = choice[label]
        labels.append(label)
    return labels[::-1]


def judge(block: Block, model: LineModel) -> tuple[Lines, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its lines, whether the word counts reject it, its content share and the verdict."""
    lines = read_lines(block)
    gains, steps = (lines.features @ model.weights).tolist(), np.asarray(model.steps).tolist()
    content = np.zeros(len(gains), bool)
    for lo, hi in zip(lines.bounds[:-1].tolist(), lines.bounds[1:].tolist()):
        if hi > lo:
            content[lo:hi] = likeliest_labels(gains[lo:hi], steps)
    share = spans_sum(content * lines.words, lines.bounds[:-1], lines.bounds[1:]) / np.maximum(lines.n_words, 1)
    failed = (lines.n_words < MIN_WORDS) | (100 * lines.n_repeat_words > MAX_REPEATED_PERCENT * lines.n_words)
    return lines, failed, share, ~failed & (share >= MIN_CONTENT_SHARE)


def learn_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fits the field on at most ``TRAINING_DOCUMENTS`` documents with a ``quality``
    label (1 good, 0 bad). Their lines are cut into runs of ``RUN_LINES``."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = F.broadcast(some_rows(known, "doc_id", TRAINING_DOCUMENTS))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text")

    def runs(block):
        lines = read_lines(block)
        return [[[lines.features[at : min(at + RUN_LINES, hi)].ravel() for at in range(lo, hi, RUN_LINES)]
                 for lo, hi in zip(lines.bounds[:-1], lines.bounds[1:])]]

    found = (add_text_columns(texts, runs, "runs array<array<float>>", keep=("doc_id", "quality"))
             .select("doc_id", "quality", F.posexplode("runs").alias("at", "run"))
             .orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at").limit(TRAINING_RUNS).toArrow().to_pandas())
    if not len(found):
        return NEUTRAL
    lengths = np.array([len(x) // len(FEATURES) for x in found["run"]])
    padded = np.zeros((len(found), RUN_LINES, len(FEATURES)))
    for k, run in enumerate(found["run"]):
        padded[k, : lengths[k]] = np.reshape(run, (-1, len(FEATURES)))
    return fit_lines(padded, lengths, found["quality"].to_numpy() == 1)


def judge_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The counts and the verdict for every document.

    A null text counts as empty; texts without a word have no lines and are
    rejected as too short. Repeated rows are judged alike.
    """
    def score(block):
        lines, failed, share, kept = judge(block, model)
        return [lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words,
                failed, kept, share]

    return add_text_columns(docs, score, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                            "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


def keep_good_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return keep_texts(docs, lambda block: judge(block, model)[3])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Query: counts and verdict for every document, with a field learned from the labels."""
    docs = read_corpus(spark, folder)
    return judge_documents(docs, learn_line_model(docs, read_corpus(spark, folder, "labels")))
