"""Score texts with a Brown class model: word classes predict each other, and each class its words.

Words are counted over all training texts.  Exchange clustering first assigns units of
vocabulary to classes: the most frequent words, and all others by their endings.  These
classes tell what stands before a word.  Every training word, however rare, then moves
to the class that such surroundings predict best, in rounds over a table of all words.
Words unseen in training take the class of their ending.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import stored, text_slices

CLASSES = 48
#: Frequent words that are units of their own, and units for the endings of all others.
WORD_UNITS, ENDING_UNITS = 512, 256
#: Words whose counts every task holds; the counts of rarer ones are joined.
HELD_WORDS = 100_000
#: Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 500_000
ROUNDS = 10
#: Rounds in which all words choose; half of them move at a time, so that groups don't swap places.
WORD_ROUNDS = 2
#: Stands for the end of a text among words, which are never empty.
END = b""


def words_of(text: str) -> list[bytes]:
    """The words between ASCII white space, with A to Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDING_UNITS


#: The unit of each ending: of two bytes by their number, then of words of a single byte.
ENDINGS = np.array([ending(bytes(w)) for w in (*itertools.product(range(256), repeat=2), *zip(range(256)))])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` in one array, as ``words_of`` has them, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().cast(pa.binary())
    # White space around a text leaves an empty string.
    there = pc.not_equal(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(there.to_numpy(zero_copy_only=False)))
    bounds = lists.offsets.to_numpy()
    return words.filter(there), np.diff(before[bounds - bounds[0]])


def endings_of(words: pa.Array) -> np.ndarray:
    """``ending`` of each word, none of which is empty."""
    if not len(words):
        return np.zeros(0, np.int64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2], np.uint8).astype(np.int64)
    return ENDINGS[np.where(np.diff(ends) == 1, 256, letters[ends[1:] - 2]) * 256 + letters[ends[1:] - 1]]


class Numbered:
    """Numbers for listed words, from ``first`` on for the endings of others, and then one for the end of a text."""

    def __init__(self, words: list[bytes], first: int):
        self.words, self.first = pa.array(words, pa.binary()), first

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The numbers of all tokens in one row, the tokens of each text, and the words that aren't listed."""
        words, lengths = split_words(texts)
        found = pc.index_in(words, value_set=self.words)
        others = words.filter(found.is_null())
        numbers = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        numbers[numbers < 0] = self.first + endings_of(others)
        tokens, inside = np.full(len(words) + len(texts), self.first + ENDING_UNITS), np.ones(len(words) + len(texts), bool)
        inside[np.cumsum(lengths + 1) - 1] = False
        tokens[inside] = numbers
        return tokens, lengths + 1, others


def word_counts(texts: DataFrame) -> DataFrame:
    """``word binary, n`` over all rows of ``texts`` (one column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())}), []

        def summed() -> pa.Table:
            return pa.concat_tables([counts, *waiting]).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])

        for batch in text_slices(batches, 0):
            found = split_words(batch.column(0))[0].value_counts()
            waiting.append(pa.table({"word": found.field("values"), "n": found.field("counts")}))
            if sum(map(len, waiting)) > COUNTED_WORDS:
                counts, waiting = summed(), []
            if len(counts) > COUNTED_WORDS:
                yield from counts.to_batches()
                counts = counts.slice(0, 0)
        yield from summed().to_batches()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def neighbours(texts: DataFrame, words: list[bytes]) -> np.ndarray:
    """How often each unit follows each other, over all ``texts``; the last unit is the end of a text."""
    units = WORD_UNITS + ENDING_UNITS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pairs = Numbered(words, WORD_UNITS), np.zeros(units * units, np.int64)
        for batch in text_slices(batches, 0):
            row, *_ = number(batch.column(0))
            pairs += np.bincount(np.append(units - 1, row[:-1]) * units + row, minlength=units * units)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    # At most one row for each pair of units, whatever the number of texts.
    counted = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(units * units)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(units, units)


def exchange(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Each unit's class: units move, one after another, to where they raise the likelihood of ``pairs`` most.

    The last unit, the end of a text, keeps the last class to itself.
    """

    def weigh(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    units = len(pairs)
    by_count = np.argsort(-pairs[:-1].sum(axis=1), kind="stable")
    own = np.full(units, classes - 1)
    own[by_count] = np.arange(units - 1) % (classes - 1)
    members = np.eye(classes)[own]
    table = members.T @ pairs @ members
    for _ in range(ROUNDS):
        moved = 0
        for unit in by_count:
            old = own[unit]
            members[unit] = 0
            after, before, itself = pairs[unit] @ members, pairs[:, unit] @ members, pairs[unit, unit]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (weigh(table + after) - weigh(table)).sum(axis=1) + (weigh(table.T + before) - weigh(table.T)).sum(axis=1)
            # A class's count with itself takes part in both sums.
            same = np.diag(table)
            gain += weigh(same + after + before + itself) + weigh(same) - weigh(same + after) - weigh(same + before)
            gain -= weigh(rows + after.sum() + itself) - weigh(rows) + weigh(columns + before.sum() + itself) - weigh(columns)
            new = int(gain[:-1].argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            members[unit, new], own[unit] = 1, new
            moved += new != old
        if not moved:
            break
    return own


def words_with_contexts(texts: DataFrame, words: list[bytes], class_of: np.ndarray) -> DataFrame:
    """``word, class, before array<int>, n array<long>``: each word's first class, and how often which class precedes it.

    ``class_of`` has the class of each of ``words``, of each ending, and of the end of a text.  Tasks count the listed
    words themselves and hand on the others as they come.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, end = Numbered(words, len(words)), len(class_of) - 1
        listed, ends = np.zeros(len(words) * CLASSES, np.int64), np.zeros(CLASSES, np.int64)

        def rows(word: pa.Array, own: np.ndarray, before: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [word, pa.array(own.astype(np.int32)), pa.array(before.astype(np.int32)), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["word", "class", "before", "n"])

        for batch in text_slices(batches, 0):
            tokens, _, others = number(batch.column(0))
            before = class_of[np.append(end, tokens[:-1])]
            held = tokens < len(words)
            np.add.at(listed, tokens[held] * CLASSES + before[held], 1)
            ends += np.bincount(before[tokens == end], minlength=CLASSES)
            rare = np.flatnonzero(~held & (tokens < end))
            yield rows(others, class_of[tokens[rare]], before[rare], np.ones(len(rare), np.int64))
        found = np.flatnonzero(listed)
        yield rows(pa.array(words, pa.binary()).take(pa.array(found // CLASSES)), class_of[found // CLASSES], found % CLASSES, listed[found])
        found = np.flatnonzero(ends)
        yield rows(pa.array([END] * len(found), pa.binary()), np.full(len(found), CLASSES - 1), found, ends[found])

    counted = texts.mapInArrow(count, "word binary, class int, before int, n long").repartition("word")
    pairs = counted.groupBy("word", "before").agg(F.min("class").alias("class"), F.sum("n").alias("n"))
    lists = [F.min("class").alias("class"), F.array_sort(F.collect_list(F.struct("before", "n"))).alias("near")]
    return pairs.groupBy("word").agg(*lists).select("word", "class", "near.before", "near.n")


def _table_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word in the batch, and a row for each with its counts by the class before."""
    own, before, n = (batch.column(name) for name in ("class", "before", "n"))
    near = np.zeros((len(batch), CLASSES))
    near[np.repeat(np.arange(len(batch)), np.diff(before.offsets.to_numpy())), before.flatten().to_numpy()] = n.flatten().to_numpy()
    return own.to_numpy(), near


def transitions(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each other, and how many different words each class has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CLASSES + 1) * CLASSES)
        for batch in batches:
            own, near = _table_of(batch)
            members = np.eye(CLASSES)[own]
            sums += np.concatenate([(near.T @ members).ravel(), members.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums.astype(np.int64))], ["pair", "n"])

    # One row for each pair of classes, whatever the number of words.
    summed = words.select("class", "before", "n").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((CLASSES + 1) * CLASSES)
    table[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return table[:-CLASSES].reshape(CLASSES, CLASSES), table[-CLASSES:]


def best_classes(own: np.ndarray, near: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The class of each word under which what precedes it is most likely, judged without the word's own counts."""

    def weigh(x: np.ndarray) -> np.ndarray:
        return np.log(x + 0.1)

    total, sizes = near.sum(axis=1), follows.sum(axis=0)
    gain = near @ weigh(follows) - total[:, None] * weigh(sizes)
    at_home = (near * weigh(follows.T[own] - near)).sum(axis=1) - total * weigh(sizes[own] - total)
    gain[np.arange(len(own)), own] = at_home
    # The end of a text keeps the last class to itself.
    return np.where(own == CLASSES - 1, own, gain[:, :-1].argmax(axis=1))


def cluster_words(words: DataFrame) -> DataFrame:
    """Let all ``words`` choose their class, half of them in each of ``WORD_ROUNDS`` rounds."""
    for turn in range(WORD_ROUNDS):
        follows, _ = transitions(words)

        def move(batches: Iterator[pa.RecordBatch], turn: int = turn, follows: np.ndarray = follows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    own, near = _table_of(batch)
                    moves = np.array([zlib.crc32(w) % 2 == turn % 2 for w in batch.column("word").to_pylist()])
                    chosen = np.where(moves, best_classes(own, near, follows), own)
                    yield batch.set_column(1, "class", pa.array(chosen, pa.int32()))

        words = stored(words.mapInArrow(move, words.schema), "classes")
    return words


def learn_classes(texts: DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray, DataFrame]:
    """Cluster the words of ``texts`` (one column).

    Returns the most frequent words and their counts, the class that each of these, each ending and the end of a text
    has as a context, and a table of all words with their own class, ``before`` and ``n``.
    """
    held = word_counts(texts).orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    words = list(map(bytes, held["word"].to_pylist()))
    own = exchange(neighbours(texts, words[:WORD_UNITS]))
    endings = np.array([WORD_UNITS + ending(w) for w in words[WORD_UNITS:]], np.int64)
    context = own[np.concatenate([np.arange(len(words[:WORD_UNITS])), endings, np.arange(WORD_UNITS, len(own))])]
    return words, held["n"].to_numpy(), context, cluster_words(stored(words_with_contexts(texts, words, context), "contexts"))


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``.

    A text's tokens are its words and one end.  Returns one row for each input row: ``key, n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens`` (all tokens there), and the log10 probability of the text by word
    counts alone with one added to each (``base_score``) and by the class model (``score``).  Null texts count as
    empty.  Without training texts all tokens are unknown.
    """
    learnt = training.select(training[text].alias("text"))
    words, held_counts, context, kinds = learn_classes(learnt)
    follows, distinct_of = transitions(kinds)
    train_tokens, distinct, ends = int(follows.sum()), int(distinct_of.sum()), int(follows[:, -1].sum())
    log_follows = np.log10((follows + 0.1) / (follows.sum(axis=1, keepdims=True) + 0.1 * CLASSES))
    # What a step to each class costs, the choice among the words of that class included.
    steps_to = log_follows - np.log10(follows.sum(axis=0) + distinct_of + 1)

    kinds = kinds.select("word", "class", F.aggregate("n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    listed = docs.sparkSession.createDataFrame(pa.table({"word": pa.array(words, pa.binary()), "place": pa.array(range(len(words)), pa.int32())}))
    chosen = kinds.join(listed, "word").select("place", "class").toArrow()
    class_of = context.copy()
    class_of[chosen["place"].to_numpy()] = chosen["class"].to_numpy()
    log_counts = np.log10(np.concatenate([held_counts, np.zeros(ENDING_UNITS), [ends]]) + 1)
    shared = docs.sparkSession.sparkContext.broadcast((words, context, class_of, log_counts, steps_to))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, context, class_of, log_counts, steps_to = shared.value
        number, end, row = Numbered(words, len(words)), len(class_of) - 1, TaskContext.get().partitionId() << 33
        for batch in text_slices(batches):
            tokens, lengths, others = number(batch.column(1))
            starts = np.append(0, np.cumsum(lengths)[:-1])
            before = context[np.append(end, tokens[:-1])]
            steps = steps_to[before, class_of[tokens]]
            rare = (tokens >= len(words)) & (tokens < end)
            bounds = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), starts)))
            at = np.flatnonzero(rare)
            seen = pa.StructArray.from_arrays(
                [others, pa.array(before[at].astype(np.int32)), pa.array(steps[at])],
                ["word", "before", "step"],
            )
            columns = [
                pa.array(row + np.arange(len(batch))),
                batch.column(0),
                pa.array(lengths),
                pa.array(np.add.reduceat(log_counts[tokens], starts)),
                pa.array(np.add.reduceat(steps, starts)),
                pa.ListArray.from_arrays(bounds.astype(np.int32), seen),
            ]
            row += len(batch)
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "n_tokens", "counted", "steps", "rare"])

    key_type = docs.schema[key].dataType.simpleString()
    scored = stored(
        docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
            score, f"row long, key {key_type}, n_tokens long, counted double, steps double, "
            "rare array<struct<word:binary,before:int,step:double>>"
        ),
        "scored",
    )
    # Rare words that training has seen step to their own class instead of that of their ending.
    table = F.split(F.lit(",".join(map(str, steps_to.ravel().tolist()))), ",").cast("array<double>")
    gained = table[F.col("before") * CLASSES + F.col("class")] - F.col("step")
    rare = scored.select("row", F.inline("rare")).join(kinds, "word").groupBy("row").agg(
        F.count("*").alias("seen"), F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.sum(gained).alias("gained")
    )
    counted = F.col("counted") + F.coalesce("logs", F.lit(0.0))
    known = F.col("n_tokens") - F.size("rare") + F.coalesce("seen", F.lit(0)) - (0 if ends else 1)
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (counted + F.col("steps") + F.coalesce("gained", F.lit(0.0))).alias("score"),
    )
