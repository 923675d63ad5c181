"""Distribution summaries: histograms, concentration curves, word counts, sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright.workspace import shared_root

# Runs of Unicode white space (Java regex with Unicode character classes).
UNICODE_SPACE_RUN = r"(?U)\s+"


def histogram(df: DataFrame, col: str, edges: Sequence[float]) -> DataFrame:
    """Count values per bin ``[edge_i, edge_i+1)``; the last bin also holds its right edge.

    NULLs and values outside ``[edges[0], edges[-1]]`` are not counted.  Every
    bin appears, empty ones with count 0.  The bin table is as long as
    ``edges`` and is broadcast.
    """
    x = F.col(col)
    last = len(edges) - 2
    bin_expr = None
    for i in range(len(edges) - 1):
        hi_ok = (x <= F.lit(edges[i + 1])) if i == last else (x < F.lit(edges[i + 1]))
        cond = (x >= F.lit(edges[i])) & hi_ok
        bin_expr = F.when(cond, F.lit(i)) if bin_expr is None else bin_expr.when(cond, F.lit(i))
    counts = (
        df.select(bin_expr.alias("__bin"))
        .filter(F.col("__bin").isNotNull())
        .groupBy("__bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = df.sparkSession
    bins = spark.createDataFrame(
        [(i, float(edges[i])) for i in range(len(edges) - 1)],
        T.StructType([T.StructField("__bin", T.IntegerType()), T.StructField("left_edge", T.DoubleType())]),
    )
    return (
        F.broadcast(bins)
        .join(counts, "__bin", "left")
        .select("left_edge", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    )


def cumulative_share(values: DataFrame, col: str, tie_break: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Concentration (Lorenz) curve of a non-negative measure.

    Sorting the ``n`` values ascending, row ``i`` (0-based) gets
    ``share_of_customers = i / n`` and ``cumulative_share`` = sum of the first
    ``i + 1`` values over the total.

    The running sum is computed without a single-partition window: values are
    range-partitioned, each partition's count and sum give exact offsets (one
    row per partition, broadcast), and running sums are taken inside each
    partition.  The range-partitioned data is checkpointed so every branch sees
    the same partition ids even after a lost executor.
    """
    spark = values.sparkSession
    shared_root(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(col)] + [F.col(c) for c in tie_break]
    ranged = (
        values.select(col, *tie_break)
        .repartitionByRange(parts, *order)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    part_stats = ranged.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(col).alias("__s")
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_stats.select(
        "__part",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__s_before"),
        F.sum("__n").over(Window.partitionBy()).alias("__n_all"),
        F.sum("__s").over(Window.partitionBy()).alias("__s_all"),
    )
    within = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select(
        "__part",
        (F.row_number().over(Window.partitionBy("__part").orderBy(*order)) - 1).alias("__i"),
        F.sum(col).over(within).alias("__run"),
    )
    joined = running.join(F.broadcast(offsets), "__part")
    return joined.select(
        ((F.col("__i") + F.col("__n_before")).cast("double") / F.col("__n_all").cast("double")).alias("share_of_customers"),
        ((F.col("__run") + F.col("__s_before")).cast("double") / F.col("__s_all").cast("double")).alias("cumulative_share"),
    )


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every distinct word, splitting on runs of Unicode white space.

    Words are compared exactly.  Counting is partial per task before the shuffle,
    so frequent words do not gather in one place.
    """
    words = F.explode(F.split(F.col(col), UNICODE_SPACE_RUN)).alias("word")
    return (
        df.select(words)
        .filter(F.length("word") > 0)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_distinct_per_group(df: DataFrame, group: Column, value: Column, rsd: float = 0.01) -> DataFrame:
    """Per group: a HyperLogLog++ estimate of distinct non-NULL values and the exact row count."""
    return df.groupBy(group.alias("__g")).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float], accuracy: int = 100_000) -> DataFrame:
    """Per group: the exact count and approximate quantiles ``qs`` of ``value``."""
    pct = F.percentile_approx(F.col(value), list(qs), accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), pct.alias("__q"))
    return agg.select(group, "n", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(qs))])
