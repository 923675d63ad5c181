"""Change data capture: envelopes, capture filters, topic routing and snapshot diffs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.time import MICROS_PER_HOUR, utc_date, utc_hour_start


def cdc_after_image(df: DataFrame) -> DataFrame:
    """The row state after each change: ``after.*``; an update is simply another row."""
    return df.select("after.*")


def cdc_unwrap(df: DataFrame) -> DataFrame:
    """Flatten envelopes to the new row state, dropping deletes and tombstones (NULL ``after``)."""
    return cdc_after_image(df.filter(F.col("after").isNotNull()))


def cdc_capture_filter(
    df: DataFrame,
    databases: Sequence[str],
    schemas: Sequence[str],
    tables: Sequence[str],
    table_pattern: str | None,
    ops: Sequence[str],
) -> DataFrame:
    """Keep changes of the captured databases, schemas, tables and operations.

    ``tables`` are exact names; ``table_pattern`` additionally admits names the
    regular expression matches in full.  Comparison is case-sensitive and NULL
    fails every test.
    """
    table = F.col("source.table")
    table_ok = table.isin(list(tables))
    if table_pattern:
        table_ok = table_ok | table.rlike(rf"^(?:{table_pattern})\z")
    cond = (
        F.col("source.db").isin(list(databases))
        & F.col("source.schema").isin(list(schemas))
        & table_ok
        & F.col("op").isin(list(ops))
    )
    return df.filter(F.coalesce(cond, F.lit(False)))


def route_topics(topic: Column, pattern: str, replacement: str) -> Column:
    """Rename topics that match ``pattern`` in full; others keep their name.

    The pattern is anchored at both ends, so ``(.*)``-style patterns cannot
    also match an empty tail.
    """
    anchored = rf"^(?:{pattern})\z"
    return F.when(topic.rlike(anchored), F.regexp_replace(topic, anchored, replacement)).otherwise(topic)


def route_chunks(df: DataFrame, chunk_map: DataFrame, topic_col: str = "topic") -> DataFrame:
    """Map physical chunk topics to their logical topic with a small mapping table.

    ``chunk_map`` has ``chunk_topic, logical_topic``; it is one row per chunk
    of a table (bounded by the table's chunk count).
    Unmapped topics keep their name.
    """
    m = chunk_map.select(F.col("chunk_topic").alias("__chunk"), F.col("logical_topic").alias("__logical"))
    joined = df.join(m, F.col(topic_col) == F.col("__chunk"), "left")
    return joined.withColumn("logical_topic", F.coalesce("__logical", F.col(topic_col))).drop("__chunk", "__logical")


def topic_columns(df: DataFrame, header_bytes: int = 5) -> DataFrame:
    """Topic, partition, offset and key as text; the value without its schema header."""
    return df.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.expr(f"substring(value, {header_bytes + 1})").alias("value"),
    )


def latest_version(df: DataFrame, key: str, order: Sequence[str], payload: str, where: Column | None = None,
                   prefix: str = "") -> list[Column]:
    """Aggregates giving the newest ``payload`` per group under ``order`` and the version count."""
    best = F.struct(*[F.col(c) for c in order], F.col(payload).alias("__payload"))
    if where is not None:
        best = F.when(where, best)
        n = F.count(F.when(where, F.lit(1)))
    else:
        n = F.count(F.lit(1))
    return [F.max(best).alias(f"{prefix}best"), n.alias(f"{prefix}versions")]


def snapshot_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Insert, update and delete events between two keyed snapshots.

    Keys only in ``new`` are inserts, only in ``old`` deletes; keys in both are
    updates when any of ``columns`` differs, NULL equal to NULL.  One full
    outer join.
    """
    o = old.select(F.col(key).alias("__k"), F.struct(*columns).alias("__old"))
    n = new.select(F.col(key).alias("__k"), F.struct(*columns).alias("__new"))
    j = o.join(n, "__k", "full_outer")
    same = F.col("__old").eqNullSafe(F.col("__new"))
    change = (
        F.when(F.col("__old").isNull(), F.lit("insert"))
        .when(F.col("__new").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return j.select(F.col("__k").alias(key), change.alias("change"), "__old", "__new").filter(F.col("change").isNotNull())


def daily_growth(df: DataFrame, group: str, ts: Column, group_name: str) -> DataFrame:
    """Rows added per group and UTC day, every day from the group's first to its last included.

    ``rate`` is the day's rows divided by 86,400 seconds, truncated.  The day
    range of each group is expanded with ``sequence``, so empty days appear.
    """
    counted = df.select(F.col(group).alias(group_name), utc_date(ts).alias("day")).groupBy(group_name, "day").count()
    spans = counted.groupBy(group_name).agg(F.min("day").alias("__lo"), F.max("day").alias("__hi"))
    days = spans.select(group_name, F.explode(F.sequence("__lo", "__hi")).alias("day"))
    return days.join(counted, [group_name, "day"], "left").select(
        group_name, "day",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"),
        F.floor(F.coalesce(F.col("count"), F.lit(0)) / F.lit(86_400)).cast("long").alias("rate"),
    )


def hourly_offset_growth(df: DataFrame) -> DataFrame:
    """Messages per topic and UTC hour, summed over partitions, empty hours included.

    ``messages`` is the growth of the topic's end offset over the hour (the
    number of messages timestamped in it) and ``rate`` that growth divided by
    3,600 seconds, truncated.
    """
    counted = df.select("topic", utc_hour_start(F.col("timestamp")).alias("hour")).groupBy("topic", "hour").count()
    spans = counted.groupBy("topic").agg(F.min("hour").alias("__lo"), F.max("hour").alias("__hi"))
    hours = spans.select(
        "topic",
        F.explode(F.sequence(F.unix_micros("__lo"), F.unix_micros("__hi"), F.lit(MICROS_PER_HOUR))).alias("__h"),
    ).select("topic", F.timestamp_micros("__h").alias("hour"))
    msgs = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return hours.join(counted, ["topic", "hour"], "left").select(
        "topic", "hour", msgs.alias("messages"), F.floor(msgs / F.lit(3600)).cast("long").alias("rate")
    )


def topic_tail(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` messages with the greatest offsets of every topic partition.

    The ``row_number() <= n`` filter is applied per task before the shuffle,
    so even one huge partition sends only ``n`` rows per task.
    """
    w = Window.partitionBy("topic", "partition").orderBy(F.col("offset").desc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def route_by_map(topic: Column, mapping: Mapping[str, str]) -> Column:
    """Rename exact topic names from a literal mapping; others keep their name."""
    expr = topic
    for src, dst in mapping.items():
        expr = F.when(topic == F.lit(src), F.lit(dst)).otherwise(expr)
    return expr


def probe_rates(samples: DataFrame, key: str, time_col: str, value_col: str, n: int = 10) -> DataFrame:
    """Per-second growth of a counter sampled over time, as a monitoring probe reports it.

    For every key, consecutive samples give ``(value - previous value) div
    (seconds - previous seconds)``, truncated, and NULL when no time passed;
    the result is the mean of the last ``n`` such rates, truncated.  Samples
    of several partitions of one key should be summed per time first.
    """
    w = Window.partitionBy(key).orderBy(time_col, value_col)
    secs = F.unix_seconds(F.col(time_col))
    prev_secs = F.lag(secs).over(w)
    delta_v = F.col(value_col) - F.lag(value_col).over(w)
    elapsed = secs - prev_secs
    rated = samples.select(
        key, time_col, value_col,
        F.when(elapsed != 0, (delta_v / elapsed).cast("long")).alias("rate"),
    ).filter(F.col("rate").isNotNull())
    newest = Window.partitionBy(key).orderBy(F.col(time_col).desc(), F.col(value_col).desc())
    last = rated.withColumn("__r", F.row_number().over(newest))
    return last.filter(F.col("__r") <= n).groupBy(key).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("rate").cast("long").alias("rate")
    )
