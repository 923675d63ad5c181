"""Binary objects: a day-partitioned blob store, file scans and URL fetches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.workspace import run_folder


def dated_blob_sink(blobs: DataFrame, store: str) -> None:
    """Store ``path, content`` rows in a Parquet blob store split by ``day``.

    One object per path: when several rows share a path the one with the
    greatest ``image_id`` is kept, as a later upload overwrites an earlier file.
    The winner of each path is found from ``(path, image_id)`` alone, with
    partial aggregation, and the bytes are then joined on the unique
    ``image_id``; many uploads sharing one path never send their bytes to one task.
    """
    winners = blobs.groupBy("path").agg(F.max("image_id").alias("image_id"))
    latest = blobs.join(winners, ["path", "image_id"], "left_semi")
    latest.select("path", "content", "day").sortWithinPartitions("day").write.mode("append").partitionBy("day").parquet(store)


def read_blob_store(spark: SparkSession, store: str) -> DataFrame:
    """Every stored object: ``path``, its ``length`` in bytes and its ``content``."""
    df = spark.read.parquet(store)
    return df.select("path", F.octet_length("content").cast("long").alias("length"), "content")


def image_file_scan(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read stored image files as ``path, modificationTime, length, content`` rows."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", "true").load(path)


def read_file_url(url: str) -> bytes:
    """Read a plain path or ``file://`` URL that the executor can open.  Give it only links from trusted places."""
    if "://" in url and not url.startswith("file://"):
        raise ValueError(f"not a file: {url}")
    with open(url.removeprefix("file://"), "rb") as file:
        return file.read()


def fetched_answers(links: DataFrame, fetch: Callable[[str], bytes]) -> DataFrame:
    """Ask ``fetch`` for each distinct, non-null link once over all tasks: ``url, content, error``.

    ``fetch`` runs on the executors.  What it raises becomes the link's ``error`` and fails nothing else.  Answers are
    stored before use, so no later step asks again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                try:
                    answer = (url, fetch(url), None)
                except Exception as failure:
                    answer = (url, None, str(failure) or type(failure).__name__)
                yield pd.DataFrame([answer], columns=["url", "content", "error"])

    spark = links.sparkSession
    folder = run_folder(spark, "stores/fetched")
    asked = links.toDF("url").where("url IS NOT NULL").distinct()
    asked.mapInPandas(run, "url string, content binary, error string").write.parquet(folder)
    return spark.read.parquet(folder)


def landed_answers(responses: DataFrame) -> DataFrame:
    """What landed web responses (``url, status, body``, one per link) answer: ``url, content, error``."""
    good = F.col("status") == 200
    return responses.select(
        "url", F.when(good, F.col("body")).alias("content"),
        F.when(~good | F.col("status").isNull(), F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("missing")))).alias("error"),
    )


def attach_blobs(df: DataFrame, url_col: str, answers: DataFrame) -> DataFrame:
    """The answer to every row's link: ``url, content, error``, one row per input row.

    Links match exactly, case included.  A link without an answer and a missing link are errors of their own.
    """
    found = df.select(F.col(url_col).alias("url")).join(answers.withColumn("answered", F.lit(True)), "url", "left")
    error = F.when(F.col("url").isNull(), "missing url").when(F.col("answered").isNull(), "no answer").otherwise(F.col("error"))
    return found.select("url", "content", error.alias("error"))
