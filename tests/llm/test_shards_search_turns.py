"""Sharding, ranked search and turn repair against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakewright.llm import jobs, ranked_search, shuffled_shards, turn_repair

# Invented texts: null, empty, blank, repeated, accented, with symbols, very long.
TEXTS = [None, "", "  ", "one two", "one two", "ONE, two! three", "Été été ete", "漢字 one", "two " * 9000, "x1-x2_x1", "\x7f~one\x00"]


def documents(spark, texts=TEXTS):
    """Documents whose extra columns have names that the operators use inside."""
    rows = [(None if i == 9 else i, t, "a", 1, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, place string, shard int, id string")


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 50, 997])
def test_shuffling_is_a_permutation_with_an_inverse(spark, rows):
    place = shuffled_shards.shuffled_place(F.col("id"), rows, seed=5)
    moved = spark.range(rows).select("id", place.alias("place"))
    found = moved.select("id", "place", shuffled_shards.row_at_place(F.col("place"), rows, seed=5).alias("back")).collect()
    assert sorted(r.place for r in found) == list(range(rows))
    assert all(r.back == r.id for r in found)
    if rows > 100:
        assert abs(sum(r.id * r.place for r in found) / rows - (rows / 2) ** 2) < rows**2 / 50  # no trace of the old order
        assert len({r.place - r.id for r in found}) > rows / 3


def test_shards_are_even_gapless_and_reproducible(spark, tmp_path):
    docs = documents(spark, TEXTS * 10)
    found = shuffled_shards.shard_rows(docs, 4, keep=["text"])
    rows = sorted(map(tuple, found.collect()), key=str)
    again = shuffled_shards.shard_rows(docs.repartition(7), 4, keep=["text"])
    assert sorted(map(tuple, again.collect()), key=str) == rows
    counts = Counter(r[3] for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r[4] for r in rows if r[3] == s) == list(range(n)) for s, n in counts.items())
    assert all(r[1:3] == (len((r[5] or "").encode()), zlib.crc32((r[5] or "").encode())) for r in rows)
    assert Counter(r[5] for r in rows) == Counter(TEXTS * 10)
    shuffled_shards.write_shards(found, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert shuffled_shards.shard_rows(documents(spark, []), 4).count() == 0
    with pytest.raises(ValueError):
        shuffled_shards.shard_rows(docs, 4, keep=["shard"])


def test_sharded_documents_count_text_and_record_bytes(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.sharded_documents(spark, str(tmp_path)).select("doc_id", "size", "text_crc32").collect()
    texts = [(None if i == 9 else i, (t or "").encode()) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, found), key=str) == sorted(((i, len(t) + 16, zlib.crc32(t)) for i, t in texts), key=str)


def plain_ranking(docs, queries, k):
    """Score every document for every query by the formula."""

    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    for query, text in queries:
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n // total
            held = [t for t in terms(text) if t in c]
            w = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in held}
            scores.append((-sum(w[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in held), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(best, 1))


@pytest.mark.parametrize("pass_bytes", [1_000_000, 10])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(ranked_search, "PASS_BYTES", pass_bytes)
    rng = random.Random(7)
    texts = TEXTS + [" ".join(rng.choices("one two three four five six seven".split(), [9, 8, 5, 3, 2, 1, 1], k=rng.randrange(40))) for _ in range(300)]
    asked = ["one seven seven", "ETE Été x1", "nowhere", "", None, "five six two three", "漢字"]
    queries = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = ranked_search.rank_documents(documents(spark, texts).repartition(3), queries, k=5)
    stored = [(None if i == 9 else i, t) for i, t in enumerate(texts)]
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(stored, enumerate(asked), 5))
    assert ranked_search.rank_documents(documents(spark, []), queries).count() == 0
    assert ranked_search.rank_documents(documents(spark), queries.limit(0)).count() == 0


def every_repair(turns):
    """The cheapest edits among all sequences of edits, for turns given as (initial, fault)."""
    for edits in itertools.chain.from_iterable(itertools.product("DIKR", repeat=n) for n in range(len(turns) + 4)):
        if len(edits) - edits.count("I") != len(turns):
            continue
        left, roles, cost = iter(turns), "", 0
        for edit in edits:
            initial, fault = (None, 0) if edit == "I" else next(left)
            cost += {"D": 2, "I": 5, "K": 0, "R": 1}[edit] + (5 if fault == 1 and edit != "D" else 0)
            if edit != "D":
                cost += 1000 * (fault > 1)
                roles += initial if edit == "K" else "a" if roles.endswith("u") else "u"
        if cost < 1000 and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, "".join(edits)


def test_cheapest_edits_equal_trying_all(spark):
    rng = random.Random(3)
    for _ in range(120):
        turns = [(rng.choice("suuaaa-"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(5))]
        codes = "".join(chr(65 + 4 * fault + "sua-".index(initial)) for initial, fault in turns)
        assert turn_repair.cheapest_edits(codes) == min(every_repair(turns))


# Made-up turns: repeats, blanks, nulls in each column, equal turn numbers, gaps and roles out of order.
TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"), (1, 5, "assistant", "No!"),
    (2, None, "system", "Be kind."), (2, 0, "assistant", "Hello?"), (2, 1, None, "What?"), (2, 2, "assistant", None),
    (3, 0, "user", " \n"), (None, 3, "user", "Lost."), (None, 4, "assistant", "Found. "), (4, None, "tool", "x" * 100_000),
]


def test_repaired_conversations(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", 1)  # conversations of more than two turns span blocks
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, place int")
    plans = turn_repair.stored(turn_repair.plan_repairs(turns.repartition(3)), "plans")
    found = {r[0]: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (2, 0, 1, 1, 1, 6, "KDDDK")
    assert found[2] == (0, 1, 0, 0, 3, 4, "KRRD")
    assert found[3] == (0, 1, 0, 0, 0, 2, "D")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[4] == (0, 0, 0, 1, 0, 2, "D")
    repaired = turn_repair.apply_repairs(turns, plans).orderBy("conv_id", "place").collect()
    by_key = {k: [r for r in repaired if r.conv_id == k] for k in (None, 1, 2, 3, 4)}
    assert [(r.role, r.text) for r in by_key[1]] == [("user", "Hi."), ("assistant", "No!")]
    assert by_key[3] == by_key[4] == []
    for rows in by_key.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in rows))
        lines = "\n".join(f"{r.role}:{r.text}" for r in rows)
        assert not rows or rows[-1].sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert turn_repair.plan_repairs(turns.limit(0)).count() == 0
