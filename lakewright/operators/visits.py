"""Visits: who was seen from when to when, out of single sightings that may arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sightings_by_slot(sightings: DataFrame, who: str, at: str, gap_minutes: int) -> DataFrame:
    """Sightings added up per person and slot of ``gap_minutes``: ``who, slot, first, last, sightings``.

    Sightings in one slot are always less than the gap apart, so they belong to one visit whatever else arrives.  That
    makes the slots a state that a stream can keep up to date, in which late events count like others.
    """
    slot = F.window(at, f"{gap_minutes} minutes")
    counted = sightings.where(F.col(who).isNotNull()).groupBy(who, slot.alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("sightings")
    )
    return counted.withColumn("slot", F.col("slot.start"))


def visits(slots: DataFrame, who: str, gap_minutes: int) -> DataFrame:
    """Join slots less than ``gap_minutes`` apart into visits: ``who, started, ended, sightings``.

    A person has at most one row per slot here, however often they were seen.
    """
    in_order = Window.partitionBy(who).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    marked = slots.withColumn("begins", F.coalesce((pause >= gap_minutes * 60_000_000).cast("int"), F.lit(1)))
    numbered = marked.withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy(who, "visit").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("sightings").alias("sightings")
    ).drop("visit")
