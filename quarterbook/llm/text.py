"""Whole Arrow batches of text as flat byte arrays.

Operators here read long texts by the million. Instead of a Python string per
document, a column's UTF-8 bytes are viewed as one numpy array and words are found
and coded (64-bit polynomial codes) for the whole array at once. Blocks are cut
by bytes, so memory depends on the block size and the longest single text only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarterbook.session import ship_package
from quarterbook.sources.inputs import table_path

BLOCK_BYTES = 1 << 20

# A random odd multiplier for polynomial codes, and its inverse modulo 2^64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Block:
    """Some consecutive texts: their bytes and where each begins (one more at the end)."""

    data: np.ndarray
    offsets: np.ndarray
    nulls: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked in the 256-entry table ``wanted``."""
        return spans_sum(wanted[self.data], self.offsets[:-1], self.offsets[1:])


def spans_sum(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each span [start, end)."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cuts a string column into ``(first row, past the last row, block)``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    rows = len(texts)
    if not rows:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + rows + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    nulls = texts.is_null().to_numpy(zero_copy_only=False)
    lo = 0
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi, Block(flat[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], nulls[lo:hi])
        lo = hi


def byte_table(words: bytes | None = None, separators: bytes = b"", fold_case: bool = False) -> np.ndarray:
    """Codes of the bytes that words consist of; 0 marks separators.

    All bytes but ``separators`` belong to words, or only ``words`` if given.
    With ``fold_case``, A-Z count as a-z.
    """
    table = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    if words is not None:
        table[np.setdiff1d(np.arange(256), np.frombuffer(words, np.uint8))] = 0
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


# Words separated by blanks and ASCII control white space, as written.
PLAIN_WORDS = byte_table(separators=b" \t\n\x0b\x0c\r")
# Runs of letters and digits, and of all characters beyond ASCII; A-Z count as a-z.
FOLDED_WORDS = byte_table(words=bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]), fold_case=True)


def word_spans(block: Block, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word number (one more at the end)."""
    if not len(block.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(block) + 1, np.int64)
    inside = (table != 0)[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for k, factor in enumerate((_BASE, _INVERSE)):
            grown = np.full(max(size, 1 << 20), factor)
            grown[0] = 1
            _powers[k] = np.cumprod(grown, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_codes(data: np.ndarray, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes of each span; spans ascend and do not overlap.

    Equal byte sequences (under ``table``) get equal codes; different ones meet
    with a chance of about 2^-64 a pair. An empty span has code 0.
    """
    out = np.zeros(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        first = starts[k]
        after = max(k + 1, int(np.searchsorted(ends, first + (1 << 20), "right")))
        last = ends[after - 1]
        power, inverse = _power(int(last - first) + 1)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(table[data[first:last]] * power[: last - first], out=sums[1:])
        lo, hi = starts[k:after] - first, ends[k:after] - first
        out[k:after] = mixed((sums[hi] - sums[lo]) * inverse[lo])
        k = after
    return out


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scrambles codes so that all their bits depend on each other; 0 stays 0."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def word_runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for each run of ``length`` consecutive words (fewer runs than words)."""
    count = max(0, len(codes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _BASE + codes[k : k + count]
    return mixed(out)


def text_of_rows(bounds: np.ndarray) -> np.ndarray:
    """For items grouped by text (``bounds`` as from :func:`word_spans`), each item's text number."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def add_text_columns(docs: DataFrame, score: Callable[[Block], list], schema: str,
                     keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns of every row, with new columns computed from blocks of its text.

    ``score`` gets a :class:`Block` and returns one array for each column of
    ``schema``. Other columns of ``docs`` are not read, whatever their names.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    width = len(keep)

    def run(batches):
        for batch in batches:
            for lo, hi, block in blocks(batch.column(width)):
                fresh = [pa.array(x, t) if isinstance(x, list) else (x if isinstance(x, pa.Array) else pa.array(x)).cast(t)
                         for x, t in zip(score(block), types)]
                columns = [batch.column(k).slice(lo, hi - lo) for k in range(width)] + fresh
                yield pa.RecordBatch.from_arrays(columns, names=names)

    out_schema = f"{fields}, {schema}"
    made = StructType.fromDDL(out_schema).fields
    names, types = [f.name for f in made], [to_arrow_type(f.dataType) for f in made[width:]]
    return docs.select(*keep, F.col(text)).mapInArrow(run, out_schema)


def keep_texts(docs: DataFrame, wanted: Callable[[Block], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text ``wanted`` accepts (one boolean for each)."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            for lo, hi, block in blocks(batch.column(at)):
                yield batch.slice(lo, hi - lo).filter(pa.array(wanted(block)))

    return docs.mapInArrow(run, docs.schema)


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold_of(column: str, folds: int):
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id's text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def some_rows(labelled: DataFrame, key: str, rows: int) -> DataFrame:
    """A repeatable sample of at most ``rows`` rows, by a hash of ``key``.

    Where there are far more rows, a range of the hash that holds somewhat more than
    enough is taken first, so sorting sees few rows of each partition.
    """
    total, spread = labelled.count(), 1 << 30
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(spread))
    if total > 2 * rows:
        labelled = labelled.where(draw < int(spread * (1.2 * rows + 100) / total))
    return labelled.orderBy(draw, key).limit(rows)
