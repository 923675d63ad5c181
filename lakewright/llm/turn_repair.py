"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is empty, or a system turn if there is one and then pairs of a user's and an assistant's turn.
The cost to repair the rest of a conversation depends on the next turn and on who spoke last.  These costs are worked
out from the end; only every square root of the length is one kept, and each stretch between two kept ones is worked
out again while the edits are read off from the start.  So a long conversation needs little more than one byte a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import stored, text_slices

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A turn's code counts from ``A``: 4 times its fault (see ``FAULTS``) plus the place of its role's initial here.
INITIALS = "sua"
FAULTS = ("none", "truncated", "blank", "duplicate")
#: Turns whose codes are put together in one step, before all steps of a conversation are.
BLOCK_BITS = 16

Costs = tuple[int, int, int, int]
#: Costs by who spoke last: nobody, system, user, assistant.  The end may follow on nobody or the assistant.
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)
#: Who speaks next when a turn is inserted or gets another role.
NEXT = (2, 2, 3, 2)
LEGAL_PAIRS = {"su", "ua", "au"}


def _choices(code: str, last: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost with all that follows, and who spoke last then."""
    fault, initial = divmod(ord(code) - 65, 4)
    yield "D", DELETE + after[last], last
    if fault < 2:
        cost, speaker = TRUNCATED * fault, initial + 1
        if speaker == NEXT[last] or (speaker == 1 and last == 0):
            yield "K", cost + after[speaker], speaker
        yield "R", cost + REROLE + after[NEXT[last]], NEXT[last]


@lru_cache(100_000)  # short conversations meet the same few costs again and again
def _before(code: str, after: Costs) -> Costs:
    """The costs from a turn on, given those from the next."""
    nobody, system, user, assistant = (min(cost for _, cost, _ in _choices(code, last, after)) for last in range(4))
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(nobody, INSERT + user), min(system, INSERT + user), user, assistant


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost to repair turns with these codes, and the ASCII-least initials of edits that reach it."""
    span, costs = isqrt(len(codes)) + 1, AT_END
    kept = {len(codes): costs}
    for at in range(len(codes) - 1, -1, -1):
        costs = _before(codes[at], costs)
        if at % span == 0:
            kept[at] = costs
    edits, last, total = [], 0, costs[0]
    for start in range(0, len(codes), span):
        end = min(start + span, len(codes))
        block = [kept[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(_before(codes[at], block[-1]))
        for at in range(start, end):
            now = block.pop()
            while True:
                choices = [("I", INSERT + now[NEXT[last]], NEXT[last]), *_choices(codes[at], last, block[-1])]
                edit, _, last = min(c for c in choices if c[1] == now[last])
                edits.append(edit)
                if edit != "I":
                    break
    edits.append("I" * (AT_END[last] // INSERT))
    return total, "".join(edits)


def _report(codes: str) -> tuple[int, int, int, int, int, str]:
    initials = "".join((INITIALS + "-")[(ord(c) - 65) % 4] for c in codes)
    faults = [(ord(c) - 65) // 4 for c in codes]
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    return faults.count(2), faults.count(3), faults.count(1), illegal, *cheapest_edits(codes)


def plan_repairs(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that repair it.

    Returns ``key, gaps, blank, duplicate, truncated, illegal, cost, audit``.  ``gaps`` counts the missing numbers
    between the first and last ``order``; ``illegal`` the neighbours whose roles can't follow each other.  A turn has at
    most one fault, the first that fits: blank (white space only), duplicate (role and text occur earlier), truncated
    (doesn't end in ``.``, ``!`` or ``?``).  ``audit`` has one initial for each edit: Keep costs 0, Rerole 1, Delete 2 and
    Insert 5; a truncated turn that stays costs 5 more; blank and duplicate turns are always deleted.

    Turns follow ``order``, nulls first, then role and text.  Null roles and texts count as empty, a null key is a
    conversation of its own, and other columns don't matter.  Texts of one conversation never meet in one task; its
    codes, one byte a turn, do, because ``audit`` is one value.
    """
    rows = turns.select(
        turns[key].alias("key"), turns[order].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text"),
    )
    # Ranges are cut by the heads of texts, since a sample of the values goes to the driver.
    ranged = rows.repartitionByRange("key", "turn", "role", F.left("text", F.lit(40)))
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    marked = stored(
        ranged.sortWithinPartitions("key", "turn", "role", "text").select(
            "key", "turn",
            F.monotonically_increasing_id().alias("at"),
            F.when(shown == "", 2).when(~F.right(shown, F.lit(1)).isin(*".!?"), 1).otherwise(0).alias("fault"),
            F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(3).alias("initial"),
            F.sha2(F.to_json(F.struct("key", "role", "text")), 256).alias("content"),
        ),
        "turns",
    )
    repeated = marked.groupBy("content").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    fault = F.when((F.col("at") > F.col("first")) & (F.col("fault") != 2), 3).otherwise(F.col("fault"))
    coded = marked.join(repeated, "content", "left").select(
        "key", "at", F.shiftright("at", BLOCK_BITS).alias("block"), F.char(65 + 4 * fault + F.col("initial")).alias("code")
    )

    def in_order(place: str, part: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, part))), lambda x: x[part]), "").alias("code")

    codes = coded.groupBy("key", "block").agg(in_order("at", "code")).groupBy("key").agg(in_order("block", "code"))
    kind = marked.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = lru_cache(10_000)(_report)  # most conversations are short and many are alike
        for batch in batches:
            found = [report(codes) if len(codes) < 50 else _report(codes) for codes in batch.column(1).to_pylist()]
            columns = [pa.array(v, pa.string() if i == 5 else pa.int64()) for i, v in enumerate(zip(*found))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", *COUNTS, "audit"])

    planned = codes.mapInArrow(run, f"key {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string")
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    gaps = marked.select("key", "turn").distinct().groupBy(F.col("key").alias("of")).agg(missing.alias("gaps"))
    return planned.join(gaps, F.col("key").eqNullSafe(F.col("of"))).select(F.col("key").alias(key), "gaps", *COUNTS, "audit")


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def apply_repairs(
    turns: DataFrame, plans: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: ``key, place`` (from 0), ``role, text, sha256``.

    ``plans`` must come from ``plan_repairs`` of the same turns.  ``sha256`` is the digest of all ``role:text`` lines up to
    this turn, so the last one stands for the whole conversation.  Conversations that lose all turns have no rows.  Each
    conversation streams through one task, which holds one batch of it at a time.
    """
    empty = F.lit(None).cast("string")
    rows = turns.select(
        turns[key].alias("key"), turns[order].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text"), empty.alias("audit"),
    )
    heads = plans.select(plans[key], F.lit(None).cast(turns.schema[order].dataType), empty, empty, "audit")
    merged = rows.union(heads).repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), "turn", "role", "text")
    kind = turns.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = _Conversation(None, "")
        for batch in text_slices(batches, 2):
            done: list[tuple] = []
            for of, said_by, said, audit in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is None:
                    done.extend(conversation.turn(said_by, said))
                else:
                    done.extend(conversation.inserted())
                    conversation = _Conversation(of, audit)
            yield _batch(done, batch.schema.field(0).type)
            types = batch.schema.field(0).type
        if rest := list(conversation.inserted()):
            yield _batch(rest, types)

    found = merged.select("key", "role", "text", "audit").mapInArrow(run, f"key {kind}, place long, role string, text string, sha256 string")
    return found.withColumnsRenamed({"key": key, "role": role, "text": text})


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 5
    types = (kind, pa.int64(), pa.string(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "place", "role", "text", "sha256"])


class _Conversation:
    """Applies one conversation's edits to its turns as they come."""

    def __init__(self, key: object, audit: str):
        self.key, self.edits, self.next = key, iter(audit), None
        self.place, self.last, self.digest = 0, "", hashlib.sha256()
        self.next = next(self.edits, None)

    def _emit(self, role: str, text: str) -> tuple:
        self.digest.update(f"{chr(10) * (self.place > 0)}{role}:{text}".encode())
        self.place, self.last = self.place + 1, role[:1]
        return self.key, self.place - 1, role, text, self.digest.hexdigest()

    def _answer(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def inserted(self) -> Iterator[tuple]:
        while self.next == "I":
            self.next = next(self.edits, None)
            yield self._emit(self._answer(), "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit, self.next = self.next, next(self.edits, None)
        if edit != "D":
            yield self._emit(role if edit == "K" else self._answer(), text)
