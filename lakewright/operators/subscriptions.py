"""Subscriptions over time: how many orders, cameras and accounts are in service on each day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.functions.time import MICROS_PER_DAY, utc_date


def service_days(orders: DataFrame, offset_hours: int) -> DataFrame:
    """Add the ``first`` and ``last`` calendar day on which each order is active; orders that never are drop out.

    An order is active from its start up to, but not including, its end.  Without either, or if the end isn't after the
    start, it never is.
    """
    last_instant = F.timestamp_micros(F.unix_micros("end_date_time") - 1)
    return orders.where("end_date_time > start_date_time").select(
        "*", utc_date(F.col("start_date_time"), offset_hours).alias("first"), utc_date(last_instant, offset_hours).alias("last")
    )


def disjoint_spans(spans: DataFrame, key: str) -> DataFrame:
    """Days that each ``key`` is covered, as spans ``first`` to ``last`` that don't overlap; null keys drop out.

    Each span keeps the days that no earlier one reaches.  Spans that begin on one day are merged beforehand, so even
    the busiest key brings no more rows to the window than there are days.
    """
    longest = spans.where(F.col(key).isNotNull()).groupBy(key, "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(key).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest("first", F.date_add(F.max("last").over(earlier), 1))
    return longest.select(key, new.alias("first"), "last").where("first <= last")


def active_per_day(orders: DataFrame, offset_hours: int) -> DataFrame:
    """Orders, distinct cameras and distinct accounts in service on every day with any: ``day, orders, cameras, accounts``.

    Counts rise where a span begins and fall after it ends, so no row per order and day is made.
    """
    spans = service_days(orders.select("camera_sn", "account_id", "start_date_time", "end_date_time"), offset_hours)
    counted = {"orders": spans, "cameras": disjoint_spans(spans, "camera_sn"), "accounts": disjoint_spans(spans, "account_id")}

    def steps(name: str, held: DataFrame) -> DataFrame:
        def change(day: Column, by: int) -> DataFrame:
            columns = [F.sum(F.lit(by if c == name else 0)).alias(c) for c in counted]
            return held.groupBy(day.alias("day")).agg(*columns)

        return change(F.col("first"), 1).union(change(F.date_add("last", 1), -1))

    changes = reduce(DataFrame.union, (steps(*c) for c in counted.items())).groupBy("day").agg(*(F.sum(c).alias(c) for c in counted))
    # One row per day on which anything changes: few enough for a single partition.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(
        "day", F.lead("day").over(Window.orderBy("day")).alias("next"), *(F.sum(c).over(so_far).alias(c) for c in counted)
    )
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return levels.where("orders > 0").select(days.alias("day"), *counted)


def renewals_per_month(orders: DataFrame, newest: Column, offset_hours: int, days: int = 30) -> DataFrame:
    """How many orders ended per month and package type, and how many were renewed: with the share as ``renewal_rate``.

    An order is renewed if another one of the same account and service ends later and starts at most ``days`` after its
    end.  Orders that ended less than ``days`` before ``newest`` (microseconds) are left out, as they still may be.

    Only the earliest start among later ends matters.  It is found within each day first and then over one row per day,
    so a busy account brings no more rows to one window than there are days.
    """
    same = ["account_id", "service"]
    ended = orders.where("end_date_time > start_date_time").select(
        *same, "package_type", F.unix_micros("start_date_time").alias("start"), F.unix_micros("end_date_time").alias("end"),
        utc_date(F.col("end_date_time")).alias("day"), utc_date(F.col("end_date_time"), offset_hours).alias("local_day"),
    )
    before = Window.partitionBy(*same).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    by_day = ended.groupBy(*same, "day").agg(F.min("start").alias("start"))
    other_days = by_day.select(*same, "day", F.min("start").over(before).alias("other_day"))
    later = Window.partitionBy(*same, "day").orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, -1)
    limit = days * MICROS_PER_DAY
    judged = ended.withColumn("same_day", F.min("start").over(later)).where(F.col("end") <= newest - limit)
    # Orders without an account or a service find no partner here.
    following = F.when(F.col("account_id").isNotNull() & F.col("service").isNotNull(), F.least("same_day", "other_day"))
    renewed = F.coalesce(F.count_if(following <= F.col("end") + limit), F.lit(0))
    return (
        judged.join(other_days, [*same, "day"], "left")
        .groupBy(F.trunc("local_day", "month").alias("month"), "package_type")
        .agg(F.count("*").alias("ended"), renewed.alias("renewed"))
        .withColumn("renewal_rate", F.col("renewed") / F.col("ended"))
    )
