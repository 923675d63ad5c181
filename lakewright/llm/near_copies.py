"""Group documents whose texts are equal or nearly so.

Texts are compared by their shingles, runs of five words.  ProbMinHash draws each
signature: a shingle's arrivals form a Poisson process whose rate grows with the
logarithm of its count, so that one phrase said over and over does not fill it; every
arrival falls into one slot, and the shingle that arrives first keeps it; drawing ends
once later arrivals could not win any slot.  The share of equal slots estimates the
probability Jaccard similarity.  Texts that repeat shingles have a second signature, in
which all count alike: it finds copies that repeat a passage more or less often.  Bands
of slots propose pairs, and the exact share of common shingles confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.llm.batches import stored, text_slices, texts_of
from lakewright.llm.components import components

WORDS = 5
SLOTS = 128
#: At a similarity of 0.8, 40 bands of 8 slots propose 99.9 % of pairs; at 0.4, as with a passage in common, 3 %.
BANDS, ROWS = 40, 8
#: The slots of each band.  Every slot serves in two or three bands.
BAND_SLOTS = np.concatenate([np.random.default_rng(i).permutation(SLOTS) for i in range(3)])[: BANDS * ROWS].reshape(BANDS, ROWS)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of fewer than 65,536 texts: text number, 48-bit hash and count, in that order.

    A text of fewer than five words has one shingle, a text without words none.
    """
    words = [w + [""] * (WORDS - len(w)) if 0 < len(w) < WORDS else w for w in map(str.split, texts)]
    flat = np.array([w for ws in words for w in ws], object)
    if not len(flat):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, distinct = pd.factorize(flat)
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    runs = np.zeros(len(flat) - WORDS + 1, np.uint64)
    for i in range(WORDS):
        runs = (runs + hashes[i : i + len(runs)]) * GOLDEN
    inside = text[: len(runs)] == text[WORDS - 1 :]
    keys = (text[: len(runs)][inside].astype(np.uint64) << np.uint64(48)) | (mix(runs[inside]) >> np.uint64(16))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def signatures(texts: int, text: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The shingle that keeps each of a text's slots; texts without shingles keep zeros."""
    rate = 1 + np.log(count)
    first, kept = np.full(texts * SLOTS, np.inf), np.zeros(texts * SLOTS, np.uint64)
    arrival, limit, step = np.zeros(len(text)), np.full(texts, np.inf), 0
    while len(text):
        step += 1
        drawn = mix(shingle + np.uint64(step * int(GOLDEN) % 2**64))
        arrival = arrival - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
        early = arrival < limit[text]
        text, shingle, rate, arrival, drawn = (x[early] for x in (text, shingle, rate, arrival, drawn))
        slot = text * SLOTS + ((mix(drawn) >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(first, slot, arrival)
        won = first[slot] == arrival
        kept[slot[won]] = shingle[won]
        drawing = np.unique(text)
        limit[drawing] = first.reshape(texts, SLOTS)[drawing].max(axis=1)
    return kept.reshape(texts, SLOTS)


def bands_of(slots: np.ndarray) -> np.ndarray:
    """One number for the content of each band of each signature."""
    band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(slots), 1))
    for column in BAND_SLOTS.T:
        band = mix(band * GOLDEN + slots[:, column])
    return band


def sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, same1, same2, bands array<long>, shingles array<int>`` of every document.

    Equal texts have equal ``same`` values; texts without words have no bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            of, shingle, count = weighted_shingles(texts_of(batch))
            sizes = np.bincount(of, minlength=len(batch))
            # Without repeated shingles both signatures are the same.
            repeats = np.bincount(of, count > 1, len(batch)) > 0
            again = repeats[of]
            weighted = signatures(len(batch), of, shingle, count)
            plain = signatures(len(batch), of[again], shingle[again], np.ones(again.sum(), np.int64))
            band = np.hstack([bands_of(weighted), bands_of(plain)])
            used = np.repeat(np.column_stack([sizes > 0, repeats]), BANDS, axis=1)
            ends = np.append(0, np.cumsum(used.sum(axis=1)))
            bounds = np.append(0, np.cumsum(sizes))
            columns = [
                *(batch.column(i) for i in (0, 2, 3)),
                pa.ListArray.from_arrays(ends.astype(np.int32), band[used].view(np.int64)),
                pa.ListArray.from_arrays(bounds.astype(np.int32), shingle.astype(np.uint32).view(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "same1", "same2", "bands", "shingles"])

    full = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[key].cast("long").alias("id"), full.alias("text"), F.xxhash64(full), F.xxhash64(F.lit(1), full)
    )
    return rows.mapInArrow(run, "id long, same1 long, same2 long, bands array<long>, shingles array<int>")


def compared(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (``a, b``) with the distinct shingles of each and in common, and those that only b has."""
    pairs = stored(pairs, "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
    shingles = sketches.select("id", "shingles").join(wanted, "id", "left_semi")
    both = pairs.join(shingles.toDF("a", "a_shingles"), "a").join(shingles.toDF("b", "b_shingles"), "b")
    own = both.withColumn("own", F.array_except("b_shingles", "a_shingles"))
    sizes = own.select("a", "b", "own", F.size("a_shingles").alias("a_size"), F.size("b_shingles").alias("size"))
    return sizes.withColumn("common", F.col("size") - F.size("own"))


def similar(common: Column, sizes: Column, least: float) -> Column:
    """Whether two sets with ``sizes`` elements in sum have at least the share ``least`` of them in common."""
    return common >= least * (sizes - common)


def links_between(led: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of different components that may be similar; no similar pair under one leader is left out.

    ``led`` has documents ``b`` compared with their leader ``a``, and their ``component``.  What two of them have in
    common the leader has too, or it is among the shingles that the leader lacks.  Similar texts need so much in common
    that some of the latter must be shared, unless both have enough in common with the leader.  Ordered from rare to
    common, a shared one then comes among the first of both: all but as many as they need, and one more.
    """
    mixed = led.groupBy("a").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("size").alias("smallest")
    )
    led = led.join(stored(mixed.where("x <> y").select("a", "smallest"), "mixed"), "a")
    least_common = F.ceil(least / (1 + least) * (F.col("size") + F.col("smallest")) - 1e-9)
    needed = F.greatest(least_common - F.col("common"), F.lit(1))
    own = led.select("a", "b", "component", (F.size("own") - needed + 1).alias("first"), F.explode("own").alias("own"))
    own = own.where("first > 0")
    own = own.join(own.groupBy("a", "own").agg(F.count("*").alias("texts")), ["a", "own"])
    rare_first = Window.partitionBy("a", "b").orderBy("texts", "own")
    own = own.withColumn("rank", F.row_number().over(rare_first)).where("rank <= first and texts > 1")
    one = stored(own.select("a", "own", "b", "component"), "rare")
    apart = F.col("component") != F.col("component2")
    shared = one.join(one.toDF("a", "own", "b2", "component2"), ["a", "own"]).where(apart & F.expr("b < b2"))

    close = F.col("common") >= least_common
    beyond = ~similar(F.col("common"), F.col("size") + F.col("a_size"), least)
    two = led.select("a", "b", "component", "size", "common").toDF("a", "b2", "component2", "size2", "common2")
    enough = similar(F.least("common", "common2"), F.col("size") + F.col("size2"), least)
    by_leader = led.where(close & beyond).join(two, "a").where(apart & enough)
    return (
        shared.select("b", "b2")
        .unionByName(by_leader.select("b", "b2"))
        .select(F.least("b", "b2").alias("a"), F.greatest("b", "b2").alias("b"))
        .distinct()
    )


def undecided(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` (leader ``a``, ``b``) of leaders whose documents aren't all in the leader's own group yet."""
    named = pairs.join(groups.toDF("a", "a_group"), "a", "left").join(groups.toDF("b", "b_group"), "b", "left")
    apart = ~F.coalesce("a_group", "a").eqNullSafe(F.coalesce("b_group", "b"))
    return pairs.join(named.where(apart).select("a").distinct(), "a", "left_semi").select("a", "b")


def copy_classes(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, class_id`` for every row of ``docs``: the smallest key of the documents it is linked to, itself included.

    Two documents are linked if their texts are equal or share at least ``least`` of their distinct shingles; classes
    are the connected groups.  Null texts count as empty, and all empty texts are one class.  Repeated rows give
    repeated rows; a row without a key gets the class of equal texts, or null.

    Each bucket of a band compares its smallest key, the leader, with all others.  That unites large groups of copies
    without a row for each pair; links between groups under one leader are then searched for.  A document that has
    several leaders meets the lowest one first, and the others only if that leaves something open.
    """
    sketches = stored(sketched(docs, key, text), "sketches")
    texts = sketches.groupBy("same1", "same2").agg(F.min("id").alias("first"))
    texts = stored(sketches.select("id", "same1", "same2").join(texts, ["same1", "same2"]).select("id", "first"), "texts")
    banded = sketches.select("id", "bands").join(texts.where("id = first").select("id"), "id", "left_semi")
    bands = banded.select("id", F.explode(F.array_distinct("bands")).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("low")).where("size > 1")
    buckets = stored(bands.join(shared.select("band", "low"), "band"), "buckets")

    pairs = stored(buckets.where("id <> low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    close = similar(F.col("common"), F.col("a_size") + F.col("size"), least)
    lowest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    first_links = stored(compared(lowest, sketches).where(close).select("a", "b"), "links")
    led = stored(compared(undecided(pairs, components(first_links)), sketches), "led")
    links = first_links.union(led.where(close).select("a", "b"))
    groups = components(links).toDF("b", "component")
    led = led.join(groups, "b", "left").withColumn("component", F.coalesce("component", "b"))
    more = compared(links_between(led, least), sketches).where(close).select("a", "b")
    groups = components(links.unionByName(more)).toDF("first", "component")
    return texts.join(groups, "first", "left").select(
        F.col("id").alias(key), F.coalesce("component", "first").alias("class_id")
    )
