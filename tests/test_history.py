"""Order histories and active subscriptions, against SQL and on made-up late, repeated and empty cases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from compare import assert_matches_sql
from pyspark.sql import functions as F

from lakewright.operators.billing import PRICING_COLUMNS
from lakewright.operators.pricing import pricing_versions
from lakewright.operators.subscriptions import active_per_day
from lakewright.plans import cdc

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_and_daily_counts_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(cdc.pricing_history(spark, data), data, cdc.PRICING_HISTORY_SQL)
    assert_matches_sql(cdc.subscriptions_active_daily(spark, data), data, cdc.ACTIVE_DAILY_SQL)


def test_versions_of_late_and_repeated_messages(spark, sf0001):
    """Made-up messages of one order: a late one, a retry, a tie in commit time, and a return to an earlier value."""
    schema = spark.read.parquet(f"{sf0001}/pricing_changes.parquet").schema
    prices = [(10, 5), (30, 7), (30, 7), (20, 5), (40, None), (40, 5), (50, 5)]  # in order of arrival: commit time, price
    rows = [(i, ts, price) for i, (ts, price) in enumerate(prices)]
    after = F.struct(*(F.lit({"order_id": "o"}.get(c)).alias(c) if c != "price" else F.col("p").alias(c) for c in PRICING_COLUMNS))
    made = spark.createDataFrame(rows, "offset long, ts_ms long, p int").select(
        "offset", "ts_ms", F.lit(0).alias("partition"), F.timestamp_millis("offset").alias("timestamp"),
        after.cast(schema["after"].dataType).alias("after"))
    found = pricing_versions(made).orderBy("version").select("version", "price", F.unix_millis("valid_from"), F.unix_millis("valid_to"))
    assert [tuple(r) for r in found.collect()] == [(1, 5, 10, 30), (2, 7, 30, 40), (3, None, 40, 40), (4, 5, 40, None)]


def test_last_version_is_the_current_state(spark, sf0001):
    last = cdc.pricing_history(spark, sf0001).where("valid_to IS NULL").select(*PRICING_COLUMNS)
    current = cdc.pricing_current_state(spark, sf0001).select(*PRICING_COLUMNS)
    assert last.exceptAll(current).count() == current.exceptAll(last).count() == 0


def test_active_days_equal_counting_each_day(spark):
    """Made-up orders: overlapping, nested, touching at midnight, without a camera, without times, ending before they start."""

    def at(day, hour=0):
        return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour - 7)

    orders = [("a", "x", at(0), at(9)), ("a", "x", at(2), at(3)), ("a", "y", at(8), at(12)), ("b", "y", at(12), at(13, 1)), (None, None, at(20), at(21)),
              ("c", "x", at(5), at(5)), ("c", "x", at(6), at(1)), ("c", None, None, at(4)), ("a", "x", at(1), at(2)), ("b", "x", at(12, 5), at(12, 6))]
    expected = defaultdict(list)
    for day in range(-1, 30):
        held = [o for o in orders if o[2] and o[3] > o[2] and o[2] < at(day + 1) and o[3] > at(day)]
        if held:
            expected[dt.date(2024, 1, 1) + dt.timedelta(days=day)] = [len(held), len({o[0] for o in held} - {None}), len({o[1] for o in held} - {None})]
    table = spark.createDataFrame(orders, "camera_sn string, account_id string, start_date_time timestamp, end_date_time timestamp")
    assert {r.day: list(r)[1:] for r in active_per_day(table, 7).collect()} == expected
    assert active_per_day(table.limit(0), 7).count() == 0
