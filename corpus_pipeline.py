"""Turn raw documents into packed training sequences, one stored stage after another.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the one before
it kept, and returns the columns of ``documents``; the last returns the packed layout.
Stages that work in Python bound the session's Arrow batches; ``run`` restores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm import language, near_copies, packing, sanitise
from lakewright.llm.batches import SLICE_BYTES, stored
from lakewright.llm.jobs import tokenizer_file

#: How many bytes of rows Spark gathers before it hands them to Python.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have rows reach Python a few slices at a time.

    By default up to 64 MB are gathered, which every task then holds both in Spark's buffers and in its Python worker.
    """
    spark.conf.set(BATCH_BYTES, str(4 * SLICE_BYTES))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like one of the labelled languages, and label them with it."""
    bound_batches(spark)
    kept = ("doc_id", "text", "source", "n_chars")
    found = language.identify(docs, docs, keep=kept).where("not rejected")
    return found.select("doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near copies: the one with the smallest ``doc_id``, if any has one.

    Rows are told apart by a number of their own, as a ``doc_id`` can be missing or stand on several.
    """
    bound_batches(spark)
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    classes = near_copies.copy_classes(numbered, key="row").join(numbered.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = stored(classes.groupBy("class_id").agg(first).select("first.row"), "kept")
    # Merging serves at every size; a broadcast of the kept rows would stop fitting as the corpus grows.
    return numbered.join(kept.hint("merge"), "row", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put marks in place of personal data and of words that disclose it."""
    found = sanitise.find_personal_data(docs, keep=("lang", "source"))
    length = F.char_length("clean_text").cast("long").alias("n_chars")
    return found.select("doc_id", F.col("clean_text").alias("text"), "lang", "source", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near-copy removal", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed layout."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    batch_bytes = spark.conf.get(BATCH_BYTES)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_BYTES, batch_bytes)
    return docs
