"""Fingerprint texts by consistent weighted sampling, with SQL functions only.

A word's weight is its count in the text, taken as so many terms of weight one: its first
occurrence, its second and so on.  Two texts have as many terms in common as the smaller of
each word's weights, so the terms' similarity is the generalised Jaccard similarity.
Gamma-distributed numbers that depend on the term alone give its rank, and each slot of the
fingerprint keeps the term of lowest rank among those that hash to it.  The share of equal
slots estimates the similarity, with every occurrence drawn once instead of once per slot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

SLOT_BITS = 7  # 128 slots
#: Sets of gamma variables that words draw from.
DRAWS = 1024


def _ranks() -> Column:
    """The rank that each draw gives a term of weight one: ln(c) - r * (1 - b), with gamma variables r and c.

    Ranks lie between -128 and 128.  They are whole numbers below 2**40 here, with 16 bits of room for the sample, in an
    array constant that is passed as one text, so that Spark evaluates it once.
    """
    draw = np.random.default_rng(0)
    r, c, b = draw.gamma(2, size=DRAWS), draw.gamma(2, size=DRAWS), draw.random(DRAWS)
    ranks = ((np.log(c) - r * (1 - b) + 128) * 2.0**32).astype(np.int64) << 16
    return F.split(F.lit(",".join(map(str, ranks.tolist()))), ",").cast("array<bigint>")


def _new_at(values: Column, part: int = 0) -> Column:
    """The positions in a sorted array where ``value >> part`` differs from the one before."""

    def changed(i: Column) -> Column:
        here, before = values[i], values[i - 1]
        return (i == 0) | (F.shiftright(here, part) != F.shiftright(before, part) if part else here != before)

    positions = F.sequence(F.lit(0), F.size(values) - 1)
    return F.when(F.size(values) > 0, F.filter(positions, changed)).otherwise(F.array().cast("array<int>"))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name array<long>``, the samples kept of ``text``: the slot times 2**16 plus a hash of the term."""
    ranks, step, first = _ranks(), f"{name}_step", f"{name}_first"
    words = F.array_remove(F.split(text, r"\s+"), "")
    df = df.withColumn(step, F.sort_array(F.transform(words, lambda w: F.xxhash64(w))))
    df = df.withColumn(first, _new_at(F.col(step)))
    ends = F.concat(F.slice(first, 2, F.size(step) + 1), F.array(F.size(step)))

    def sampled(term: Column) -> Column:
        """Slot, rank and sample in one number, so that sorting brings each slot's lowest rank first."""
        slot = F.shiftleft(F.shiftrightunsigned(term, 64 - SLOT_BITS), 56)
        rank = ranks[term.bitwiseAND(F.lit(DRAWS - 1)).cast("int")]
        return slot + rank + F.shiftright(term, 10).bitwiseAND(F.lit(65535))

    def terms(start: Column, end: Column) -> Column:
        """The word at ``start`` itself, then a hash of it and each further occurrence."""
        word = F.col(step)[start]
        again = F.transform(F.sequence(F.lit(1), end - start - 1), lambda n: F.xxhash64(word, n))
        return F.transform(F.when(end - start == 1, F.array(word)).otherwise(F.concat(F.array(word), again)), sampled)

    counted = F.when(F.size(step) > 0, F.flatten(F.zip_with(first, ends, terms)))
    df = df.withColumn(step, F.coalesce(F.sort_array(counted), F.array().cast("array<long>")))
    sample = F.col(step)

    def kept(i: Column) -> Column:
        return F.shiftleft(F.shiftright(sample[i], 56), 16) + sample[i].bitwiseAND(F.lit(2**16 - 1))

    return df.withColumn(first, _new_at(sample, 56)).withColumn(name, F.transform(first, kept)).drop(step, first)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples among the slots that either fingerprint fills; 1 if both are empty."""
    slots = (F.transform(kept, lambda x: F.shiftright(x, 16)) for kept in (a, b))
    filled = F.size(F.array_union(*slots))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(kept: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each sample."""
    return F.array_join(F.transform(kept, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def _in_order() -> WindowSpec:
    """Documents in the order of their keys, and after them those that visit from the next range."""
    return Window.partitionBy("range").orderBy("visits", "place", "text")


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text, next_text, range, place`` of every document, where the next text is that of the next larger key.

    The last document is followed by the first.  Null texts are empty, null keys come first, and rows of one key are
    ordered by text.  Documents are dealt into ranges of keys, and the first of each range also visits the range
    before it, so no task sees more than one range.  ``range, place`` order the rows, with ``visits`` for such copies.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        docs[key].alias("key"),
        F.coalesce(docs[key].cast("long"), F.lit(-(2**63))).alias("place"),
        F.coalesce(docs[text], F.lit("")).alias("text"),
    )
    shares = [i / ranges for i in range(1, ranges)]
    # One bound and one first key for each range, whatever the number of documents.
    bounds = sorted(set(rows.agg(F.percentile_approx("place", shares)).first()[0] or []))
    own = F.size(F.filter(F.lit(bounds).cast("array<bigint>") if bounds else F.array(), lambda b: b <= F.col("place")))
    starts = sorted(rows.groupBy(own.alias("range")).agg(F.min("place").alias("place")).collect())
    before = {place: starts[i - 1].range for i, (_, place) in enumerate(starts)}
    visited = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.create_map()
    visit = F.struct(F.element_at(visited.cast("map<bigint,int>"), F.col("place")).alias("range"), F.lit(True).alias("visits"))
    stays = F.struct(own.alias("range"), F.lit(False).alias("visits"))
    dealt = rows.withColumn("at", F.explode(F.array(stays, visit))).where("at.range is not null")
    dealt = dealt.select("key", "text", "place", "at.range", "at.visits")
    return dealt.withColumn("next_text", F.lead("text").over(_in_order()))


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every text with an edited version of itself and with the next document's text, by fingerprint.

    The edited text has the last half of the characters (rounded down) replaced by as many from the start of the next
    text.  Returns ``key, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``, one row for each
    input row; null texts count as empty.
    """
    ordered = with_next_text(docs, key, text)
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    marked = with_fingerprint(ordered.withColumn("edited", F.coalesce(edited, F.lit(""))), "text", "own")
    marked = marked.withColumn("next", F.lead("own").over(_in_order())).where("not visits")
    marked = with_fingerprint(marked, "edited", "changed")
    return marked.select(
        F.col("key").alias(key),
        length.cast("long").alias("n_chars"),
        "edited",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
