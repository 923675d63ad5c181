"""Find personal data in texts, and terms that give it away, with SQL functions only.

Patterns find e-mail and IP addresses, card and phone numbers.  All words near them are
then judged by how much they tell about one such value: over the whole corpus, the
pointwise mutual information of word and value, as a share of all there is to know
about the value.  Words above a threshold are marked too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import stored

#: What each kind of personal data looks like.  The quantifiers never give back what they took, and addresses begin
#: where their run of characters does or where the last match ended, so that long texts take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text can't hold the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Matches whose places are added up together.
BLOCK = 256
SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Characters before and after a value that count as its surroundings.
NEAR = 80
#: Sightings of a term without the value that are assumed on top of the real ones, as a few prove little.
DOUBT = 0.25
DISCLOSURE = 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])(?:\.|$)){4}")
    if kind == "card":
        return F.when(length.between(13, 19), _luhn(_digits(value))).otherwise(False)
    return length.between(9, 15) if kind == "phone" else F.lit(True)


def spans_of(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` from left to right, with their places in code points (the end exclusive)."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")
    )

    def length(x: Column) -> Column:
        return F.char_length(x["gap"]) + F.coalesce(F.char_length(x["found"]), F.lit(0))

    def step(a: Column, x: Column) -> Column:
        begin, end = a["at"] + F.char_length(x["gap"]), a["at"] + length(x)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    def placed(block: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(block, start, step, lambda a: a["spans"])

    # Each step copies the spans before it, so long lists are placed in blocks.
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(pieces, i * BLOCK + 1, F.lit(BLOCK)),
    )
    lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + length(x)))
    begins = F.aggregate(
        lengths, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)), lambda a: F.slice(a, 1, F.size(a) - 1)
    )
    return F.filter(F.flatten(F.zip_with(blocks, begins, placed)), lambda s: s["value"].isNotNull())


def base_spans(text: Column) -> Column:
    """The personal data that patterns find, by kind and then by place; matches that fail their check are left out."""
    none = F.array().cast(f"array<{SPAN}>")

    def found(kind: str, pattern: str) -> Column:
        possible = text.contains(NEEDS[kind]) if kind in NEEDS else F.lit(True)
        spans = F.when(possible & text.rlike(pattern), spans_of(text, F.lit(pattern), kind))
        return F.coalesce(F.filter(spans, lambda s: _valid(kind, s["value"])), none)

    return F.concat(*(found(kind, pattern) for kind, pattern in PATTERNS.items()))


def telling_terms(texts: DataFrame) -> DataFrame:
    """``id, terms``: for each text with any, the words in it that tell too much about a value in the corpus.

    ``texts`` has ``id, text, spans``.  Everything is counted in different texts, as copies say nothing new.  Of N texts,
    n(e) hold the value e, n(t) the term t and n(t, e) both; every term that stands near e in one of them is judged.
    The information is ln(n(t, e) N / (n(t) n(e))) of ln(N / n(e)), with ``DOUBT`` added to n(t).
    """
    same = F.xxhash64("text").alias("same")
    found = texts.where(F.size("spans") > 0).select(same, "text", F.explode("spans").alias("span"))
    start, end = F.col("span.start"), F.col("span.end")
    from_ = F.greatest(start - NEAR, F.lit(0))
    before = F.substring("text", from_ + 1, start - from_)
    after = F.substring("text", end + 1, F.lit(NEAR))
    # A word that the window may have cut is left out.
    before = F.when(from_ > 0, F.regexp_replace(before, r"^\p{L}+", " ")).otherwise(before)
    after = F.when(F.char_length(after) == NEAR, F.regexp_replace(after, r"\p{L}+$", " ")).otherwise(after)
    around = F.lower(F.concat(before, F.lit(" "), after))
    value = F.xxhash64("span.kind", F.lower("span.value"))
    near = stored(found.select("same", value.alias("value"), around.alias("around")).distinct(), "surroundings")
    held = stored(near.select("same", "value").distinct(), "values")
    words = F.array_distinct(F.regexp_extract_all("around", F.lit(r"\p{L}{3,}"), F.lit(0)))
    pairs = near.select("value", F.explode(words).alias("term")).distinct()

    spelt = F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("term")
    everywhere = texts.select("text").distinct().select(spelt).groupBy("term").agg(F.count("*").alias("of_term"))
    total = float(texts.select(same).distinct().count())
    # The share of a term's texts that must hold the value.  Terms in too many texts can't reach it.
    of_value = held.groupBy("value").agg(F.count("*").alias("of_value"))
    least = F.pow(F.col("of_value") / total, F.lit(1 - DISCLOSURE))
    possible = pairs.join(of_value, "value").join(everywhere, "term").withColumn("least", least * (F.col("of_term") + DOUBT))
    possible = stored(possible.where(F.least("of_value", "of_term") >= F.col("least")), "candidates")

    holds = texts.select("id", same, spelt).join(possible.select("term").distinct(), "term")
    holds = stored(holds, "terms")
    both = holds.select("same", "term").distinct().join(possible, "term").join(held, ["same", "value"])
    both = both.groupBy("term", "value").agg(F.count("*").alias("both"), F.first("least").alias("least"))
    telling = both.where(F.col("both") >= F.col("least")).select("term").distinct()
    return holds.join(telling, "term").groupBy("id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def masked(text: Column, spans: Column) -> Column:
    """The text with a mark such as ``<email>`` in place of each span; overlapping spans share the first one's mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        apart = s["start"] >= a["at"]
        mark = F.concat(F.lit("<"), s["kind"], F.lit(">"))
        parts = F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), mark)
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(apart, F.concat(a["parts"], parts)).otherwise(a["parts"]).alias("parts"),
        )

    def finish(a: Column) -> Column:
        return F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, step, finish))


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``key``, the ``keep`` columns, ``spans`` and ``clean_text`` of every document.

    Spans are ``kind, start, end, value`` with places in code points: first what patterns find (``email``, ``ip``,
    ``card``, ``phone``), then words that disclose such values (``term``).  ``clean_text`` has a mark in place of each.
    Null texts count as empty.  Each input row gives one row; rows that share a key share their disclosing words, and
    rows without a key have none.  Kept columns must not be called ``spans`` or ``clean_text``.
    """
    full = F.coalesce(docs[text], F.lit(""))
    texts = docs.select(docs[key].alias("id"), full.alias("text"), F.struct(docs[key], *keep).alias("kept"))
    terms = stored(telling_terms(texts.select("id", "text", base_spans(F.col("text")).alias("spans"))), "telling")
    term = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    spans = F.concat(
        base_spans(F.col("text")),
        F.when(F.col("terms").isNotNull(), spans_of(F.col("text"), term, "term")).otherwise(F.array().cast(f"array<{SPAN}>")),
    )
    found = texts.join(terms, "id", "left").select("kept", "text", spans.alias("spans"))
    return found.select("kept.*", "spans", masked(F.col("text"), F.col("spans")).alias("clean_text"))
