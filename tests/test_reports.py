"""Reports on sales, renewals, visits, detections and document fields, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from compare import assert_matches_sql
from pyspark.sql import functions as F

from lakewright.operators.accuracy import class_confusion
from lakewright.operators.detection import box_overlap
from lakewright.operators.subscriptions import renewals_per_month
from lakewright.operators.visits import sightings_by_slot, visits
from lakewright.plans import cdc, detection, orders, warehouse

JOBS = {
    warehouse.fact_transaction_audit: warehouse.FACT_AUDIT_SQL,
    warehouse.sales_monthly_by_market: warehouse.MONTHLY_SALES_SQL,
    cdc.subscription_renewals_monthly: cdc.RENEWALS_SQL,
    orders.face_visits: orders.FACE_VISITS_SQL,
}
UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_report_matches_sql(spark, request, job, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, JOBS[job])


def test_audit_accounts_for_every_fact_row(spark, sf0001):
    listed = warehouse.fact_transaction_audit(spark, sf0001)
    rows, ids = listed.agg(F.sum("fact_rows"), F.count("*")).first()
    sent = spark.read.parquet(f"{sf0001}/raw_transaction.parquet").select("Transaction_ID").distinct().count()
    assert rows + sent - ids == warehouse.fact_transaction_build(spark, sf0001).count()


def test_renewals_equal_comparing_all_orders(spark):
    """Made-up orders of two accounts with ends on few days, some at the same instant, and some without an account."""
    draw, start, day = random.Random(3), dt.datetime(2024, 1, 1, tzinfo=UTC), dt.timedelta(days=1)
    made = []
    for _ in range(250):
        begins = start + draw.randrange(300) * day
        made.append((draw.choice(["a", "b", None]), draw.choice(["s", "t", None]), draw.choice(["p", None]), begins, begins + draw.choice([0.5, 7, 30]) * day))
    newest = start + 200 * day
    expected = Counter()
    for a, s, p, b, e in made:
        if e <= newest - 30 * day:
            month = (e + dt.timedelta(hours=7)).date().replace(day=1)
            again = any(x == a is not None and y == s is not None and f > e and c <= e + 30 * day for x, y, _, c, f in made)
            expected.update({(month, p, "ended"): 1, (month, p, "renewed"): int(again)})
    table = spark.createDataFrame(made, "account_id string, service string, package_type string, start_date_time timestamp, end_date_time timestamp")
    found = renewals_per_month(table, F.lit(int(newest.timestamp() * 1e6)), 7).collect()
    assert {(r.month, r.package_type, k): r[k] for r in found for k in ("ended", "renewed")} == dict(expected)


def test_visits_join_over_slots_and_midnight(spark):
    """Made-up minutes at which two people were seen; exactly half an hour ends a visit."""
    seen = [(1, 0), (1, 29), (1, 58), (1, 88), (1, 1430), (1, 1445), (2, 29), (2, 31), (2, 31), (None, 5)]
    rows = [(who, dt.datetime(2024, 5, 1, tzinfo=UTC) + dt.timedelta(minutes=m)) for who, m in seen]
    slots = sightings_by_slot(spark.createDataFrame(rows, "who int, at timestamp"), "who", "at", 30)
    minute = lambda t: (t - dt.datetime(2024, 5, 1)).total_seconds() / 60
    found = {(r.who, minute(r.started), minute(r.ended), r.sightings) for r in visits(slots, "who", 30).collect()}
    assert found == {(1, 0, 58, 3), (1, 88, 88, 1), (1, 1430, 1445, 2), (2, 29, 31, 3)}


def confusion(published, true):
    """Match the boxes of one image, best overlap first."""
    pairs = sorted((-box_overlap(t[2:6], p[2:6]), p[0], t[0], t[1], p[1]) for t in true for p in published)
    found, gone = Counter(), set()
    for order, p, t, true_class, predicted in pairs:
        if order <= -0.5 and not {("p", p), ("t", t)} & gone:
            gone |= {("p", p), ("t", t)}
            found[true_class, predicted] += 1
    found.update((t[1], None) for t in true if ("t", t[0]) not in gone)
    found.update((None, p[1]) for p in published if ("p", p[0]) not in gone)
    return found


def test_confusion_equals_matching_each_image(spark, sf001):
    boxes = "idx", "class_id", "ymin", "xmin", "ymax", "xmax"
    sides = [detection.suppress_overlaps(spark, sf001), spark.read.parquet(f"{sf001}/ground_truth.parquet")]
    images = [{}, {}]
    for side, held in zip(sides, images):
        for r in side.select("image_id", *boxes).collect():
            held.setdefault(r.image_id, []).append(tuple(r)[1:])
    expected = sum((confusion(*(side.get(i, []) for side in images)) for i in images[0] | images[1]), Counter())
    assert any(None not in pair and pair[0] != pair[1] for pair in expected)
    found = detection.detection_confusion(spark, sf001).collect()
    assert {(r.true_class, r.predicted_class): r.boxes for r in found} == expected
    assert class_confusion(sides[0].limit(0), sides[1].limit(0)).count() == 0
