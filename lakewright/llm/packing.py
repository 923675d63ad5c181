"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are spread over partitions of bounded size and packed there by best-fit
decreasing.  A dual-feasible-function lower bound tells how many sequences a
partition needs at least; partitions that use more than that hand the documents of
their loosely filled sequences to a common pool, which is dealt out anew and packed
again, until a round saves nothing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import stored, text_slices, texts_of
from lakewright.llm.word_bpe import ONLY_COMMON, WordBpe

#: How byte-level models split a text into words, for the tiktoken library.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that one packing task holds.
PARTITION_PIECES = 50_000


class FastEncoder:
    """Ids of a byte-level ``tokenizers`` model, by tiktoken where both split a text alike."""

    def __init__(self, model: str):
        import tiktoken

        self.bpe = WordBpe(model)
        ranks = {
            bytes(map(self.bpe.byte_of.__getitem__, token)): i
            for i, token in enumerate(self.bpe.tokens)
            if token not in self.bpe.special
        }
        self.fast = tiktoken.Encoding(
            "corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.bpe.special
        )

    def ids(self, text: str) -> np.ndarray:
        if ONLY_COMMON.fullmatch(text):
            return self.fast.encode_to_numpy(text, allowed_special="all")
        return np.frombuffer(self.bpe.encode([text])[0], "<u4")


def cut_documents(docs: DataFrame, model: str, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """Tokenise every text, append ``end_id``, and cut what is longer than ``capacity`` into pieces.

    Only the first piece of a cut document may be shorter than ``capacity``.  Returns ``row, key, piece, start,
    length, ids_crc32``; ``row`` is unique.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = FastEncoder(shared.value), TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4")
        for batch in text_slices(batches):
            found = []
            for at, text in enumerate(texts_of(batch)):
                ids = np.concatenate([encoder.ids(text), end]).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    found.append((row + len(found), at, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            row += len(found)
            rows, at, *rest = (np.array(c, np.int64) for c in zip(*found))
            columns = [pa.array(rows), batch.column(0).take(pa.array(at)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "piece", "start", "length", "ids_crc32"])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"row long, key {key_type}, piece long, start long, length long, ids_crc32 long"
    )


def least_tokens(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the room, in tokens, of the sequences that ``lengths`` need.

    For each e up to half the capacity, the function that counts a length above ``capacity - e`` as a full sequence
    and one below e as nothing is dual feasible: its sum over any one sequence is at most ``capacity``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    e = np.arange(1, capacity // 2 + 1)
    bounds = (len(lengths) - pieces[capacity - e]) * capacity + tokens[capacity - e] - tokens[e - 1]
    return int(max(bounds.max(initial=0), tokens[-1]))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each length's sequence (from 0) and offset there: the longest first, each into the fullest sequence it fits."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by the room they have left
    rooms = made = 0  # bit r of rooms: a sequence with r tokens of room is open
    order = np.argsort(-lengths, kind="stable")
    for at, length in zip(order.tolist(), lengths[order].tolist()):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_with[room].pop()
            if not open_with[room]:
                rooms ^= 1 << room
        else:
            room, target, made = capacity, made, made + 1
        sequence[at], offset[at] = target, capacity - room
        if left := room - length:
            open_with[left].append(target)
            rooms |= 1 << left
    return sequence, offset


def pack_groups(pieces: DataFrame, groups: int, first: int, capacity: int) -> DataFrame:
    """Deal ``pieces`` (``row, length``) into groups numbered from ``first`` and pack each for itself.

    Adds ``sequence_id, offset``, the tokens in the piece's sequence (``fill``) and by how many tokens the group's
    sequences exceed its lower bound (``gap``; 0 certifies that no packing of the group uses fewer).
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(sequence, weights=lengths).astype(np.int64)
        return group[["row", "length"]].assign(
            sequence_id=(group["group"] * 2**31 + sequence) * 2,
            offset=offset,
            fill=fill[sequence],
            gap=len(fill) * capacity - least_tokens(lengths, capacity),
        )

    group = F.pmod(F.xxhash64("row", F.lit(first)), F.lit(groups)) + first
    return (
        pieces.select("row", "length", group.alias("group"))
        .groupBy("group")
        .applyInPandas(run, "row long, length long, sequence_id long, offset long, fill long, gap long")
    )


def pack_documents(
    docs: DataFrame,
    model: str,
    capacity: int = 2048,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    loose: float = 0.99,
    rounds: int = 5,
) -> DataFrame:
    """Lay out all documents in sequences of at most ``capacity`` tokens.

    ``model`` is the content of a byte-level ``tokenizers`` file; ``end_id`` follows every document.  Returns one
    row per piece: ``key, piece, start, length, ids_crc32, sequence_id, offset``.  A null text counts as empty and
    still takes its ``end_id``; repeated rows are packed each for itself, and an empty table gives no rows.

    Groups that exceed their lower bound put the documents of sequences filled below ``loose`` into a pool, which
    the next of at most ``rounds`` rounds packs again, as long as that takes fewer sequences.
    """
    pieces = stored(cut_documents(docs, model, capacity, end_id, key, text), "pieces")
    placed = ["row", "sequence_id", "offset"]
    full = pieces.where(F.col("length") == capacity)
    # Full pieces take odd sequence numbers, packed groups even ones.
    layout = full.select("row", (F.col("row") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pool, used, first = pieces.where(F.col("length") < capacity), None, 0
    for _ in range(rounds):
        groups = math.ceil(pool.count() / PARTITION_PIECES) or 1
        packed = stored(pack_groups(pool, groups, first, capacity), "packed")
        if used is not None and packed.select("sequence_id").distinct().count() >= used:
            break
        open_again = (F.col("fill") < loose * capacity) & (F.col("gap") > 0)
        layout = layout.unionByName(packed.where(~open_again).select(placed))
        pool, first = packed.where(open_again), first + groups
        used = pool.select("sequence_id").distinct().count()
        if used < 2:
            break
    return pieces.join(layout.unionByName(pool.select(placed)), "row").select(
        F.col("key").alias(key), F.col("piece").cast("int"), "start", "length", "ids_crc32", "sequence_id", "offset"
    )
