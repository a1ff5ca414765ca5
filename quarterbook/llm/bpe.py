"""Byte-pair encoding and decoding of whole texts with a given tokenizer.

The tokenizer splits text at white space, so each distinct piece between blanks is
encoded once per task and looked up afterwards. A long piece without any split is
encoded as a tree: its halves are encoded in parallel, then each join is mended by
re-encoding a growing window around it until the window's outermost tokens equal
those of both sides. Tokens whose neighbours all agree are what encoding the whole
at once gives, so the result is exact.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from quarterbook.llm.text import Block, add_text_columns, read_corpus

TOKENIZER_FILE = "word_bpe_49k.json"
# Unsplit pieces beyond this many characters are encoded as trees of such leaves.
LEAF = 2048
# Pieces that are remembered, and the characters that they and their tokens may have together.
REMEMBERED = 250_000
REMEMBERED_CHARACTERS = 10_000_000
ROWS_AT_ONCE = 500
# Lower-case words as most are: letters, then maybe punctuation (no apostrophe). The two
# parts are encoded apart.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class PieceEncoder:
    """Encodes and decodes texts with a tokenizer that drops white space.

    ``spec`` is the tokenizer's JSON. Tokenizers with a decoder, or for which a
    blank changes the tokens beside it, are refused.
    """

    def __init__(self, spec: str, leaf: int = LEAF):
        self.leaf = leaf
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()
        encode = lambda text: self.whole.encode(text, add_special_tokens=False).ids
        if self.whole.decoder is not None or encode("a b") != encode("a") + encode("b"):
            raise ValueError("only tokenizers that drop white space and join tokens by blanks are supported")
        parts = json.loads(spec)
        model = parts["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # The same merges, for text that ends a word and for text that goes on.
        self.ending = Tokenizer(BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"]))
        self.inner = Tokenizer(BPE(model["vocab"], merges))
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in parts["added_tokens"]) + ")") \
            if parts["added_tokens"] else None
        # Ids and tokens, each joined by blanks, of what was met before. Plain strings in
        # separate dictionaries leave Python's garbage collector nothing to trace.
        self.ids: dict[str, str] = {}
        self.tokens: dict[str, str] = {}
        self.part_ids: dict[str, str] = {}
        self.part_tokens: dict[str, str] = {}
        self.characters = 0
        self.plain = bool(self.suffix) and all(encode(a + b) == encode(a.lower()) + encode(b) for a, b in (("The", ",.."), ("É", "#")))

    def _join(self, left: list[str], right: list[str], ends: bool) -> list[str]:
        """Tokens of two encoded halves as one: see the module's text."""
        width = 2
        coder = self.ending if ends else self.inner
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = "".join(left[a:]) + "".join(right[:b])
            if b == len(right) and ends:
                tokens = coder.encode(window.removesuffix(self.suffix), add_special_tokens=False).tokens
            else:
                tokens = self.inner.encode(window, add_special_tokens=False).tokens
            if (a == 0 or tokens[0] == left[a]) and (b == len(right) or tokens[-1] == right[b - 1]):
                return left[:a] + tokens + right[b:]
            width *= 2

    def tree(self, piece: str) -> list[str]:
        """Tokens of one unsplit piece (already in the tokenizer's byte letters)."""
        leaves = [piece[k : k + self.leaf] for k in range(0, len(piece), self.leaf)]
        inner = self.inner.encode_batch(leaves[:-1], add_special_tokens=False)
        parts = [x.tokens for x in inner] + [self.ending.encode(leaves[-1], add_special_tokens=False).tokens]
        while len(parts) > 1:
            pairs = [self._join(parts[k], parts[k + 1], k + 2 == len(parts)) for k in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(parts) - len(parts) % 2 :]
        return parts[0]

    def _long(self, text: str) -> list[str]:
        """Tokens of a long text between blanks."""
        tokens = []
        for part in self.special.split(text) if self.special else [text]:
            if self.special and self.special.fullmatch(part):
                tokens.append(part)
                continue
            for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(part)):
                tokens += self.tree(piece)
        return tokens

    def _learn_parts(self, parts: list[str]) -> None:
        """Encodes words and runs of punctuation many at a time; each ends with a token that says so."""
        for k in range(0, len(parts), 200):
            group = parts[k : k + 200]
            found = self.whole.encode(" ".join(group), add_special_tokens=False)
            ids, tokens, at = list(map(str, found.ids)), found.tokens, 0
            ends = [j for j, token in enumerate(tokens, 1) if token.endswith(self.suffix)]
            for part, end in zip(group, ends, strict=True):
                self.part_ids[part], self.part_tokens[part] = " ".join(ids[at:end]), " ".join(tokens[at:end])
                at = end

    def _learn(self, words: set[str]) -> list[str]:
        """Encodes pieces not met before; returns those too long to be remembered."""
        plain, letters, marks, short, long = [], [], [], [], []
        for word in words:
            if word not in self.ids:
                found = self.plain and len(word) <= self.leaf and _PLAIN.fullmatch(word.lower())
                if found:
                    plain.append(word)
                    letters.append(found[1])
                    marks.append(found[2])
                else:
                    (short if len(word) <= self.leaf else long).append(word)
        self._learn_parts([p for p in {*letters, *marks} if p and p not in self.part_ids])
        for word, a, b in zip(plain, letters, marks):
            self.ids[word] = f"{self.part_ids[a]} {self.part_ids[b]}" if b else self.part_ids[a]
            self.tokens[word] = f"{self.part_tokens[a]} {self.part_tokens[b]}" if b else self.part_tokens[a]
        for word, found in zip(short, self.whole.encode_batch(short, add_special_tokens=False)):
            self.ids[word], self.tokens[word] = " ".join(map(str, found.ids)), " ".join(found.tokens)
        for word in long:
            tokens = self._long(word)
            self.ids[word] = " ".join(str(self.whole.token_to_id(t)) for t in tokens)
            self.tokens[word] = " ".join(tokens)
        self.characters += sum(len(word) + len(self.ids[word]) + len(self.tokens[word]) for word in plain + short)
        return long

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each text its ids and the decoded text, the ids joined by blanks."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        long = self._learn(set().union(*split))
        out = [(" ".join(filter(None, map(self.ids.__getitem__, words))),
                " ".join(filter(None, map(self.tokens.__getitem__, words)))) for words in split]
        for word in long:
            del self.ids[word], self.tokens[word]
        if len(self.ids) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.characters = 0
            for known in (self.ids, self.tokens, self.part_ids, self.part_tokens):
                known.clear()
        return out


@lru_cache(maxsize=2)
def encoder(spec: str) -> PieceEncoder:
    return PieceEncoder(spec)


def tokenizer_spec(path: str | None = None) -> str:
    """The JSON of a tokenizer; by default the word tokenizer in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _texts(block: Block) -> list[list[str]]:
    """The texts in small groups; null texts are empty."""
    data, at = block.data.tobytes(), block.offsets.tolist()
    texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
    return [texts[k : k + ROWS_AT_ONCE] for k in range(0, len(texts), ROWS_AT_ONCE)]


def digest_tokens(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, the number of tokens and digests of the ids and of the decoded text.

    Null and empty texts have no tokens and the digests of the empty string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def digests(block):
        coder, rows = encoder(shared.value), []
        for texts in _texts(block):
            for ids, decoded in coder.encode(texts):
                rows.append((ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
        return [list(x) for x in zip(*rows)]

    return add_text_columns(docs, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, source`` and the token ids of every document, ready for training files."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def ids(block):
        coder = encoder(shared.value)
        found = [np.array(ids.split(), np.int32) for texts in _texts(block) for ids, _ in coder.encode(texts)]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))]

    return add_text_columns(docs, ids, "ids array<int>", keep=("doc_id", "source"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Query: every document encoded and decoded with the word tokenizer."""
    return digest_tokens(read_corpus(spark, folder), tokenizer_spec())
