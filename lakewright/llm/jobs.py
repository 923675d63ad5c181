"""The corpus jobs: each applies one operator to a whole table of ``data_dir`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm import (
    class_model,
    fingerprints,
    language,
    main_text,
    near_copies,
    packing,
    ranked_search,
    sanitise,
    shuffled_shards,
    top_scores,
    url_rules,
    word_bpe,
)

#: Rules for crawled pages: host, path prefix, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Bytes that a document takes in its shard besides those of its text.
RECORD_BYTES = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), r))) for r in PAGE_RULES))
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), spark.range(1).select(F.inline(rows)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    coded = word_bpe.encode_texts(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, on components in 1/1024ths."""
    table = _table(spark, data_dir, "embeddings").where(top_scores.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = table.select("vec_id", whole.alias("vector"))
    return top_scores.top_scores(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    found = main_text.extract_text(_table(spark, data_dir, "pages"))
    return found.select("*", F.char_length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def _remainder(divisor: int) -> Column:
    """A fixed share of documents by their number, to hold out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(docs, docs.where(_remainder(3) != 1))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "bits", "rejected")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of equal and nearly equal texts that every document belongs to."""
    return near_copies.copy_classes(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it an edited text and the next document are."""
    found = fingerprints.edited_likeness(_table(spark, data_dir, "documents"))
    edited = F.sha2("edited", 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", edited, *found.columns[3:])


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under models learnt from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = class_model.score_texts(docs, docs.where(_remainder(7) != 2))
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), *scored.columns[1:])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts, a digest of what patterns find, and all places."""
    found = sanitise.find_personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, sanitise.PATTERNS),
        F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 40 and its slot there, in shuffled order, with equal row counts.

    ``size`` is what a document takes in its shard: its text and ``RECORD_BYTES``.
    """
    sharded = shuffled_shards.shard_rows(_table(spark, data_dir, "documents"), 40)
    size = (F.col("size") + RECORD_BYTES).alias("size")
    grown = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", size, "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
