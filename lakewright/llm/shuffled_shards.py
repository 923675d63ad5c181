"""Reproducible shuffling into shards: a row's shard and slot follow from its number alone.

Rows get global numbers in the order of their keys.  A Feistel network permutes the numbers: a number is a cell of a
grid with about as many rows as columns, and each round shifts one coordinate by a hash of the other.  The grid has
slightly more cells than there are numbers, so a number that lands on a spare cell walks on until it leaves them.
Places are then dealt to the shards in turn, which keeps their row counts at most one apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.llm.batches import stored

#: Double rounds of the network; three already make every coordinate depend on all of a number.
ROUNDS = 4
#: Bits that ``monotonically_increasing_id`` uses for a row's place within its partition.
PLACE_BITS = 33


def _permuted(number: Column, rows: int, seed: int, turn: Callable, order: Sequence[int]) -> Column:
    """Take ``number`` through the rounds in ``order``, again and again until it lies below ``rows``."""
    if rows >= 1 << 52:
        raise ValueError("row numbers must stay exact as doubles")
    height = math.isqrt(max(rows, 1) - 1) + 1
    width = -(-max(rows, 1) // height)
    keys = F.array(*(F.lit(seed * ROUNDS + i).cast("long") for i in order))

    def step(at: Column) -> Column:
        cell = F.struct(F.floor(at / width).alias("y"), (at % width).alias("x"))
        moved = F.aggregate(keys, cell, lambda cell, key: F.struct(*turn(cell, key, height, width)))
        return moved["y"] * width + moved["x"]

    once, spare = step(number.cast("long")), height * width - rows
    if spare <= 0 or not rows:
        return once
    # A walk meets each spare cell at most once, and only a walk that met one goes on.
    spares = F.sequence(F.lit(1), F.lit(spare))
    return F.when(once < rows, once).otherwise(F.aggregate(spares, once, lambda at, _: F.when(at < rows, at).otherwise(step(at))))


def _shift(by: Column, key: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(key, by), F.lit(size).cast("long"))


def shuffled_place(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` (from 0) in the shuffled order of ``rows`` rows: a permutation fixed by ``seed``."""

    def turn(cell: Column, key: Column, height: int, width: int) -> tuple[Column, Column]:
        y = (cell["y"] + _shift(cell["x"], key, height)) % height
        return y.alias("y"), ((cell["x"] + _shift(y, key, width)) % width).alias("x")

    return _permuted(number, rows, seed, turn, range(ROUNDS))


def row_at_place(place: Column, rows: int, seed: int = 0) -> Column:
    """The number of the row that ``shuffled_place`` puts at ``place``."""

    def turn(cell: Column, key: Column, height: int, width: int) -> tuple[Column, Column]:
        x = (cell["x"] + width - _shift(cell["y"], key, width)) % width
        return ((cell["y"] + height - _shift(x, key, height)) % height).alias("y"), x.alias("x")

    return _permuted(place, rows, seed, turn, range(ROUNDS)[::-1])


def number_rows(rows: DataFrame, order: Sequence[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows from 0 in the order of the columns ``order`` and count them.

    Numbers come from ranges of the order: places within a range, plus the rows of all ranges before it.  They don't
    depend on where the ranges are cut.  Rows equal in ``order`` can swap numbers between runs.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(sorted_rows.withColumn(name, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(name, PLACE_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("part").alias("__part"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("__start"))
    # One row per partition, so the table of starts is small whatever the number of rows.
    joined = placed.join(F.broadcast(starts), part == F.col("__part"))
    within = F.col(name).bitwiseAND((1 << PLACE_BITS) - 1)
    return joined.select(*rows.columns, (F.col("__start") + within).alias(name)), placed.count()


def shard_rows(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Deal all rows to ``shards`` shards in shuffled order: ``key, size, text_crc32, shard, slot`` and the ``keep`` columns.

    ``size`` is the text's UTF-8 bytes, ``slot`` counts from 0 without gaps in each shard.  The result depends on the
    rows and ``seed`` only.  Rows with an equal or missing key are told apart by their text; rows equal in both swap
    places freely.  A null text counts as empty; an empty table gives no rows.  Columns of ``docs`` that aren't asked for don't matter; ``keep``
    can't name an output column.
    """
    if clash := {key, "size", "text_crc32", "shard", "slot", "__hash", "__row"} & set(keep):
        raise ValueError(f"columns can't be kept under these names: {sorted(clash)}")
    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[key],
        F.octet_length(whole).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.xxhash64(whole).alias("__hash"),
        *(docs[c] for c in keep),
    )
    numbered, count = number_rows(rows, [key, "__hash", "text_crc32", "size"], "__row")
    place = F.col("place")
    return numbered.withColumn("place", shuffled_place(F.col("__row"), count, seed)).select(
        key, "size", "text_crc32", (place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot"), *keep
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write rows with ``shard`` and ``slot`` to one folder per shard, in the order of their slots.

    A large shard is split over several tasks and files, whose names sort in the order of their slots.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
