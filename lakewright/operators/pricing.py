"""Pricing state: the latest version of every order from its change messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.functions.time import iso_instant
from lakewright.operators.billing import PRICING_COLUMNS, TIME_COLUMNS

# Order of precedence between versions of one order: commit time, then broker
# time, then position in the topic.
VERSION_ORDER = ["ts_ms", "timestamp", "partition", "offset"]


def order_versions(changes: DataFrame, where: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates over one order's messages: the winning version and the message count.

    Works on batch and streaming DataFrames alike; in a stream the state store
    keeps one small struct per order.
    """
    best = F.struct(*[F.col(c) for c in VERSION_ORDER], F.col("after").alias("after"))
    count = F.lit(1)
    if where is not None:
        best = F.when(where, best)
        count = F.when(where, F.lit(1))
    return [F.max(best).alias(f"{prefix}best"), F.count(count).alias(f"{prefix}versions")]


def current_pricing(changes: DataFrame) -> DataFrame:
    """One row per non-NULL order id: its latest after image, times parsed, with version count."""
    keyed = changes.filter(F.col("after.order_id").isNotNull())
    agg = keyed.groupBy(F.col("after.order_id").alias("order_id")).agg(*order_versions(keyed))
    return pricing_state_columns(agg)


def pricing_state_expressions(prefix: str = "") -> dict[str, Column]:
    """The 18 pricing columns, ``last_ts_ms`` and ``versions`` of aggregated versions, as expressions."""
    after = F.col(f"{prefix}best.after")
    cols = {}
    for c in PRICING_COLUMNS:
        v = after.getField(c)
        cols[c] = iso_instant(v) if c in TIME_COLUMNS else v
    cols["last_ts_ms"] = F.col(f"{prefix}best.ts_ms")
    cols["versions"] = F.col(f"{prefix}versions").cast("long")
    return cols


def pricing_state_columns(agg: DataFrame, prefix: str = "") -> DataFrame:
    """Project aggregated versions to the 18 pricing columns plus ``last_ts_ms`` and ``versions``."""
    return agg.select(*[v.alias(k) for k, v in pricing_state_expressions(prefix).items()])


def pricing_versions(changes: DataFrame) -> DataFrame:
    """Every version of every order with the time in which it held.

    Messages count in ``VERSION_ORDER``, so late ones take the place of their commit time, and a message that changes
    nothing makes no version.  Returns the 18 pricing columns, times parsed, with ``version`` (from 1), ``valid_from``
    and ``valid_to`` (NULL for the version that still holds).  An order's spans join without gap or overlap.
    """
    in_order = Window.partitionBy("order_id").orderBy(*VERSION_ORDER)
    messages = changes.filter(F.col("after.order_id").isNotNull()).select(F.col("after.order_id").alias("order_id"), *VERSION_ORDER, "after")
    kept = messages.withColumn("before", F.lag("after").over(in_order)).where(~F.col("before").eqNullSafe(F.col("after")))
    since = F.timestamp_millis("ts_ms")
    values = {c: F.col("after").getField(c) for c in PRICING_COLUMNS}
    return kept.select(
        *((iso_instant(v) if c in TIME_COLUMNS else v).alias(c) for c, v in values.items()),
        F.row_number().over(in_order).alias("version"),
        since.alias("valid_from"),
        F.lead(since).over(in_order).alias("valid_to"),
    )
