"""Tell a text's language by character language models with interpolated Kneser-Ney smoothing.

One model per language is learnt from labelled texts; its n-grams lie in sorted hash
arrays.  A text gets the language with the lowest cross-entropy per character, and is
rejected if even that is further from the labelled texts than a calibrated limit.
Words are scored once per task, with a mark before and after them, and texts add up
the scores of their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.llm.batches import text_slices, texts_of

ORDER = 5
DISCOUNT = 0.75
#: By default, labelled texts per language that the models learn from, and as many to calibrate on.
SAMPLE = 150
#: High, so that ordinary prose on other matters than the labelled texts is kept.
LENIENCY = 0.75
UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
#: Words whose scores a worker keeps: some 15 MB.
CACHED_WORDS = 60_000


class CharModels:
    """Character models of several languages side by side, learnt from word counts.

    ``counts`` has ``language, word, n``.  A word's characters are predicted from at most ``ORDER - 1`` characters
    before them, from the mark that begins the word up to the mark that ends it.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["language"].unique())
        text = [self._characters(c["word"].tolist()) for _, c in counts.groupby("language")]
        self.alphabet = np.unique(np.concatenate(text))
        tables = [
            self._kneser_ney(characters, c["n"].to_numpy()) for characters, (_, c) in zip(text, counts.groupby("language"))
        ]
        self.orders = [
            (self._side_by_side([t[n][0] for t in tables], 0.0), self._side_by_side([t[n][1] for t in tables], 1.0))
            for n in range(ORDER)
        ]

    @staticmethod
    def _characters(words: list[str]) -> np.ndarray:
        """The words' code points in one array, with a 0 before, between and after them."""
        return np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)

    @staticmethod
    def _grams(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each order the end positions of n-grams inside one word, and the hashes of n-gram and context."""
        for order in range(1, ORDER + 1):
            at = np.arange(max(order - 1, 1), len(text))
            for back in range(1, order - 1):
                at = at[text[at - back] != 0]
            key = np.full(len(at), order, np.uint64)
            context = key
            for back in range(order - 1, -1, -1):
                context = key
                key = (key ^ text[at - back]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            yield at, key, context

    def _kneser_ney(self, text: np.ndarray, counts: np.ndarray) -> list[tuple[pd.Series, pd.Series]]:
        """For each order the discounted probability by n-gram and the weight of the next lower order by context."""
        weight = np.repeat(counts, np.diff(np.flatnonzero(text == 0)))
        found, shorter = [], None
        for order, (at, key, context) in enumerate(self._grams(text), 1):
            frame = pd.DataFrame({"at": at, "key": key, "context": context, "n": weight[at - 1]})
            frame["starts"] = text[at - order + 1] == 0 if order > 1 else False
            frame["suffix"] = 0 if shorter is None else shorter.reindex(at).to_numpy()
            shorter = pd.Series(key, at)
            found.append(frame.groupby("key").agg({"context": "first", "suffix": "first", "starts": "first", "n": "sum"}))
        tables = []
        for order, grams in enumerate(found, 1):
            if order < ORDER:
                # Below the highest order, an n-gram counts once for each character seen before it.
                before = found[order].groupby("suffix").size().reindex(grams.index, fill_value=0)
                grams["n"] = grams["n"].where(grams["starts"], before).clip(lower=1)
            by_context = grams.groupby("context")["n"].agg(["sum", "size"])
            total = by_context["sum"].reindex(grams["context"]).to_numpy()
            tables.append(((grams["n"] - DISCOUNT) / total, DISCOUNT * by_context["size"] / by_context["sum"]))
        return tables

    @staticmethod
    def _side_by_side(columns: list[pd.Series], missing: float) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes and a row for each with every language's value; a last row is for hashes not found."""
        table = pd.concat(columns, axis=1).fillna(missing).sort_index()
        rows = np.vstack([table.to_numpy(np.float32), np.full(len(columns), missing, np.float32)])
        return table.index.to_numpy(np.uint64), rows

    def bits(self, words: list[str]) -> np.ndarray:
        """The cross-entropy of each word with its end mark, in bits, by language."""
        text = self._characters(words)
        chance = np.full((len(text), len(self.languages)), 1 / (len(self.alphabet) + 1), np.float32)
        for (at, key, context), (grams, contexts) in zip(self._grams(text), self.orders):
            (own, rest) = (self._find(*table, wanted) for table, wanted in ((grams, key), (contexts, context)))
            chance[at] = own + rest * chance[at]
        return -np.add.reduceat(np.log2(chance[1:]), np.flatnonzero(text == 0)[:-1], axis=0)

    @staticmethod
    def _find(keys: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return rows[np.where(keys[at] == wanted, at, len(keys))]


class Scorer:
    """Scores whole texts with ``models``; keeps the scores of words it has seen."""

    def __init__(self, models: CharModels):
        self.models = models
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, len(models.languages) + 1))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character by language, and the characters scored; texts without letters have none."""
        words = [WORDS.findall(t.lower()) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.rows = {}, self.rows[:0]
        if new := list(set().union(*words) - self.known.keys()):
            spelt = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in new]
            size = np.array([len(w) + 1 if w else 0 for w in spelt])
            scores = np.column_stack([self.models.bits(spelt) * (size > 0)[:, None], size])
            self.known.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.rows = np.concatenate([self.rows, scores])
        rows = self.rows[[self.known[w] for ws in words for w in ws]]
        sums = np.zeros((len(texts), self.rows.shape[1]))
        np.add.at(sums, np.repeat(np.arange(len(texts)), [len(ws) for ws in words]), rows)
        size = sums[:, -1]
        return sums[:, :-1] / np.maximum(size, 1)[:, None], size


def drawn_texts(labelled: DataFrame, text: str, label: str, most: int) -> DataFrame:
    """``language, text, rank`` of at most ``most`` texts per language, chosen by their hashes.

    The hashes alone settle which texts are drawn, so no task receives more texts than that, whatever the input's size.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[label].cast("string").alias("language")).dropna()
    hashed = rows.withColumn("draw", F.xxhash64("text"))
    by_hash = Window.partitionBy("language").orderBy("draw")
    first = hashed.select("language", "draw").distinct().withColumn("rank", F.row_number().over(by_hash))
    last = first.where(F.col("rank") <= most).groupBy("language").agg(F.max("draw").alias("last"))
    order = Window.partitionBy("language").orderBy("draw", "text")
    near = hashed.join(last, "language").where("draw <= last")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("language", "text", "rank")


def learn(labelled: DataFrame, text: str, label: str, sample: int = SAMPLE) -> tuple[CharModels, float] | None:
    """Character models and the rejection limit in bits per character, from at most ``2 * sample`` texts a language.

    Half of them teach the models.  The limit lies ``LENIENCY`` of the way from the other half's mean cross-entropy
    to that of words of the same lengths made of random letters.
    """
    spelt = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    words = (
        drawn_texts(labelled, text, label, 2 * sample)
        .select("language", (F.col("rank") % 2).alias("held"), F.explode(spelt).alias("word"))
        .groupBy("language", "held", "word")
        .agg(F.count("*").alias("n"))
        .toArrow()
        .to_pandas()
        .sort_values(["language", "word"])
    )
    taught = words[words["held"] == 1]
    if taught.empty:
        return None
    models = CharModels(taught)
    held = words if (words["held"] == 1).all() else words[words["held"] == 0]
    characters = np.array([chr(c) for c in models.alphabet if c])
    lengths = held["word"].str.len().to_numpy()
    drawn = "".join(np.random.default_rng(0).choice(characters, lengths.sum()))
    noise = [drawn[end - n : end] for n, end in zip(lengths.tolist(), np.cumsum(lengths).tolist())]
    share = held["n"].to_numpy() / (held["n"] * (lengths + 1)).sum()
    likely, random = (float(models.bits(w).min(axis=1) @ share) for w in (held["word"].tolist(), noise))
    return models, likely + LENIENCY * (random - likely)


def identify(
    docs: DataFrame,
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    keep: tuple[str, ...] = ("doc_id",),
    sample: int = SAMPLE,
) -> DataFrame:
    """Predict the language of every text: the ``keep`` columns, ``lang_pred, score, bits, rejected``.

    ``labelled`` holds the texts and labels to learn from; rows without either are ignored, and at most ``2 * sample``
    texts of each language are used.  ``score`` is the share of
    the predicted language among all when each weighs 2 to the power of -10 bits per character.  A null text and one
    without letters is ``und`` with a score of 0 and rejected; other texts always get a language, and are rejected if
    no model explains them better than the calibrated limit.  Without labelled rows every text is ``und``.  Each input
    row gives one row.  Kept columns named like a result are left out.
    """
    found = learn(labelled, text, label, sample)
    shared = docs.sparkSession.sparkContext.broadcast(found)
    kept = [c for c in keep if c not in ("lang_pred", "score", "bits", "rejected")]
    # A text that is kept travels once.
    sent = kept if text in kept else [*kept, text]
    place = sent.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, limit = shared.value or (None, 0.0)
        scorer = Scorer(models) if models else None
        for batch in text_slices(batches, place):
            if scorer:
                bits, size = scorer(texts_of(batch, place))
                best, lowest = bits.argmin(axis=1), bits.min(axis=1)
                names = np.where(size > 0, np.array(models.languages, object)[best], UNKNOWN)
                score = np.where(size > 0, 1 / np.exp2(10 * (lowest[:, None] - bits)).sum(axis=1), 0.0)
            else:
                lowest, size = np.zeros(len(batch)), np.zeros(len(batch))
                names, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            result = [pa.array(names, pa.string()), pa.array(score), pa.array(lowest), pa.array((size == 0) | (lowest > limit))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *result], [*kept, "lang_pred", "score", "bits", "rejected"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    result = "lang_pred string, score double, bits double, rejected boolean"
    return docs.select(*sent).mapInArrow(run, ", ".join([*fields, result]))
