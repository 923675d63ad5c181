"""Streaming sources: broker topics, or landed tables read as a stream of files."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.sources.files import find_files
from lakewright.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder``, picking up files that arrive later.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from ``folder`` with a file-name
    filter.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(f.is_folder for f in find_files(spark, path)):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def topic_source(
    spark: SparkSession,
    topics: Sequence[str] | None = None,
    *,
    bootstrap_servers: str | None = None,
    landed_folder: str | None = None,
    landed_name: str = "broker_messages",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to broker topics from the earliest offsets, headers included.

    With ``bootstrap_servers`` this is Spark's Kafka source.  With
    ``landed_folder`` it streams a landed copy of the same eight columns
    (``key, value, topic, partition, offset, timestamp, timestampType,
    headers``), which is how jobs are replayed and tested without a broker.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
        )
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    if not landed_folder:
        raise ValueError("give bootstrap_servers or landed_folder")
    df = table_stream(spark, landed_folder, landed_name)
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def publish(df: DataFrame, topic: str, *, bootstrap_servers: str | None = None, folder: str | None = None) -> str:
    """Publish ``key``/``value`` rows to ``topic``; returns where they went.

    Kafka when servers are given; otherwise a Parquet folder per topic under
    ``folder`` holding the same columns, for offline runs and tests.
    """
    rows = df.select("key", "value")
    if bootstrap_servers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
        return f"kafka:{topic}"
    if not folder:
        raise ValueError("give bootstrap_servers or folder")
    path = os.path.join(folder, topic)
    rows.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
    return path
