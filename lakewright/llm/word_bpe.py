"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` model file.

Words are merged together, not one by one: the symbols of many words lie in one
flat array, each round looks every neighbouring pair up by binary search in the
sorted pair keys, and every word merges its pair of lowest rank.  Words repeat, so
each is merged once per task and then read from a cache.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakewright.llm.batches import text_slices, texts_of

#: Scripts whose character classes are the same in Python and in the tokenizers library: everything up to Cyrillic,
#: and general punctuation.  Texts with other characters are split by the library itself.
COMMON = (range(0x0530), range(0x2000, 0x206F))
CACHED_WORDS = 400_000
CONTRACTIONS = "'(?:s|t|re|ve|m|ll|d)"


def _char_class(test) -> str:
    """The common characters that pass ``test``, as ranges for a regular expression."""
    codes = np.array([c for r in COMMON for c in r if test(chr(c))])
    breaks = np.flatnonzero(np.diff(codes) != 1)
    return "".join(
        f"{re.escape(chr(a))}-{re.escape(chr(b))}"
        for a, b in zip(codes[[0, *(breaks + 1)]], codes[[*breaks, len(codes) - 1]])
    )


LETTERS = _char_class(lambda c: unicodedata.category(c)[0] == "L")
NUMBERS = _char_class(lambda c: unicodedata.category(c)[0] == "N")
SPACES = _char_class(lambda c: c in "\t\n\v\f\r\x85" or unicodedata.category(c)[0] == "Z")
ONLY_COMMON = re.compile(f"[{_char_class(lambda c: c != 'Σ')}]*")
#: How the two kinds of model cut a text into words: with and without the white space before them.
SPACED_WORDS = re.compile(
    f"{CONTRACTIONS}| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
BARE_WORDS = re.compile(f"{CONTRACTIONS}|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a byte-level BPE model file's content (``model``: its JSON text)."""

    def __init__(self, model: str):
        spec = json.loads(model)
        bpe = spec["model"]
        vocab, self.suffix = bpe["vocab"], bpe.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in bpe["merges"]]
        left, right, merged = (np.array([vocab[t] for t in side]) for side in zip(*((a, b, a + b) for a, b in pairs)))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, merged
        symbols = byte_symbols()
        self.first = np.array([vocab[s] for s in symbols])
        self.last = np.array([vocab[s + self.suffix] for s in symbols])
        self.byte_of = {s: b for b, s in enumerate(symbols)}
        self.model, self.library = model, None
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def _ranks_at(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol in ``at`` with its right neighbour in the same word."""
        right = np.minimum(at + 1, len(symbol) - 1)
        key = symbol[at] << 32 | symbol[right]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (word[at] == word[right]) & (right > at)
        return np.where(known, self.ranks[found], len(self.keys))

    def merge(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit numbers; ``words`` are not empty."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol, word = self.first[data], np.repeat(np.arange(len(raw)), lengths)
        ends = np.cumsum(lengths) - 1
        symbol[ends] = self.last[data[ends]]
        none = len(self.keys)  # the rank of a pair that never merges
        rank = self._ranks_at(symbol, word, np.arange(len(symbol)))
        done_symbols, done_words = [], []
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            finished = lowest == none
            done_symbols.append(symbol[finished])
            done_words.append(word[finished])
            chosen = (rank == lowest) & ~finished
            # In a run of overlapping pairs (one symbol repeated), every other pair merges, from the left.
            index = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), index, 0))
            hits = np.flatnonzero(chosen & ((index - run_start) % 2 == 0))
            symbol[hits] = self.merged[rank[hits]]
            keep = ~finished
            keep[hits + 1] = False
            moved = (np.cumsum(keep) - 1)[hits]
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            rank[changed] = self._ranks_at(symbol, word, changed)
        symbol, word = np.concatenate(done_symbols), np.concatenate(done_words)
        symbol = symbol[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        bounds = 4 * np.append(0, np.cumsum(np.bincount(word, minlength=len(raw))))
        return [symbol[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def _words(self, text: str) -> list[str]:
        if self.suffix:
            plain = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
        else:
            plain = text
        if ONLY_COMMON.fullmatch(plain) and (plain is text or "Σ" not in text):
            return (BARE_WORDS if self.suffix else SPACED_WORDS).findall(plain)
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.model)
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers; a special token's name in a text becomes its id."""
        parts = []
        for text in texts:
            if self.split_special and "<" in text and len(cut := self.split_special.split(text)) > 1:
                parts.append([w for i, p in enumerate(cut) for w in ([(p,)] if i % 2 else self._words(p))])
            else:
                parts.append(self._words(text))
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        if not self.cache:
            self.cache |= {(s,): i.to_bytes(4, "little") for s, i in self.special.items()}
        if new := list(set().union(*parts) - self.cache.keys()):
            self.cache.update(zip(new, self.merge(new)))
        return [b"".join(map(self.cache.__getitem__, words)) for words in parts]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: tokens of a model with word ends are joined by a space, others are read as bytes."""
        tokens = map(self.tokens.__getitem__, ids)
        if self.suffix:
            return " ".join(tokens)
        pieces = (t.encode() if t in self.special else bytes(map(self.byte_of.__getitem__, t)) for t in tokens)
        return b"".join(pieces).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``key, ids array<int>, decoded string``.

    ``model`` is the content of a ``tokenizers`` JSON file.  Each input row gives one row, repeated rows too; a
    null text counts as empty and gives no ids.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in text_slices(batches):
            encoded = bpe.encode(texts_of(batch))
            ids = np.frombuffer(b"".join(encoded), "<i4")
            bounds = np.append(0, np.cumsum([len(e) // 4 for e in encoded])).astype(np.int32)
            numbers = ids.tolist()
            decoded = [bpe.decode(numbers[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            columns = [batch.column(0), pa.ListArray.from_arrays(bounds, ids), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])

    key_type = docs.schema[key].dataType.simpleString()
    return (
        docs.select(docs[key].alias("key"), docs[text].alias("text"))
        .mapInArrow(run, f"key {key_type}, ids array<int>, decoded string")
        .withColumnRenamed("key", key)
    )
