"""Connected components of a graph whose edges are the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b long``); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one, then its
    smaller neighbours and itself.  Each step keeps components and shortens paths, so that only stars remain; tables
    never hold more rows than there are edges, however large a component is.  Every step is stored, which keeps plans short:
    planning and compiling long ones takes much of the driver's memory, however few edges there are.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = stored(edges, "edges"), None
    while True:
        both = edges.selectExpr("inline(array(struct(u, v), struct(v AS u, u AS v)))")
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = stored(large.distinct(), "edges")
        small = large.join(_lowest(large), "u").selectExpr("inline(array(struct(u, low AS v), struct(v AS u, low AS v)))")
        edges = stored(small.where("u <> v").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stored(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots), "components")
