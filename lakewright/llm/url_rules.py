"""Judge URLs by allow and block rules on hosts and paths.

Every URL is expanded into the expressions that could name it in a rule: each host
suffix joined with each path prefix, in the sizes that rules have.  Expressions meet
rules in an equi-join on a short prefix of their hash; the full digest confirms a
match, and the longest matching rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8
RESULT = ["host", "path", "rule", "verdict"]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_part(url: Column, part: int) -> Column:
    """The host (1) or path (2) of a URL; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _numbers(values: list[int]) -> Column:
    return F.array(*map(F.lit, sorted(values))).cast("array<int>")


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",), default: str = "allow"
) -> DataFrame:
    """Give every row of ``pages`` the verdict of its longest matching rule, or ``default``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  Rules without a host or verdict never apply; a null path fits every path.  Of one rule listed with
    several verdicts, ``block`` wins.

    Returns one row per input row, repeated rows too: the ``keep`` columns, then ``host, path, rule, verdict``.  A
    null URL, or one without ``://``, has an empty host and path and gets ``default``.  A kept column with the name
    of a result column is left out.
    """
    listed = (
        rules.select(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where("host != '' and verdict is not null")
        .select("*", F.concat("host", "path").alias("rule"))
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX))
    )
    # At most as many numbers as the longest host has labels and the longest path has characters.
    labels, lengths = listed.agg(
        F.collect_set(_labels(F.col("host"))), F.collect_set(F.char_length("path"))
    ).first()

    urls = pages.select(
        F.struct(*[pages[c] for c in keep if c not in RESULT]).alias("kept"),
        lower_ascii(url_part(pages[url], 1)).alias("host"),
        url_part(pages[url], 2).alias("path"),
    )
    suffixes = F.transform(
        F.filter(_numbers(labels), lambda n: n <= _labels(F.col("host"))),
        lambda n: F.array_join(F.slice(F.split("host", r"\."), -n, n), "."),
    )
    prefixes = F.transform(
        F.filter(_numbers(lengths), lambda n: n <= F.char_length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = (
        urls.where("host != ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", F.explode(F.transform("prefixes", lambda p: F.concat("suffix", p))).alias("named"))
        .withColumn("named_digest", F.sha2("named", 256))
        .withColumn("named_short", F.substring("named_digest", 1, HASH_PREFIX))
    )
    wins = F.struct(F.char_length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    judged = (
        expressions.join(listed.drop("host", "path"), F.col("named_short") == F.col("short"))
        .where("named_digest = digest")
        .groupBy("host", "path")
        .agg(F.max(wins).alias("best"))
    )
    return urls.join(judged, ["host", "path"], "left").select(
        "kept.*", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
