"""Values mapped to others, distinct counts and pages of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def case_when(col: Column, cases: Mapping[object, object], default: object) -> Column:
    """Map exact values of ``col`` to results; anything else, NULL included, gets ``default``."""
    expr = None
    for value, result in cases.items():
        cond = col == F.lit(value)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def distinct_count(df: DataFrame, col: str, name: str = "distinct_values") -> DataFrame:
    """Number of distinct values of ``col``, NULL counting as one value when present."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(name))


def page_rows(df: DataFrame, order_by: Sequence[Column], limit: int, offset: int = 0,
              position: str = "row_number") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of a total order, with their 1-based position.

    Only the first ``offset + limit`` rows are ever gathered (a per-task top-k),
    and positions are numbered over that bounded set.
    """
    head = df.orderBy(*order_by).limit(offset + limit)
    w = Window.orderBy(*order_by)
    numbered = head.withColumn(position, F.row_number().over(w).cast("long"))
    return numbered.filter(F.col(position) > offset)
