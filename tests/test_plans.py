"""Plan shape and partitioning independence of the core jobs."""

import random

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from lakewright.plans import billing as B
from lakewright.plans import cdc as C
from lakewright.plans import detection as D
from lakewright.plans import warehouse as W

PYTHON_NODES = ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")

JVM_ONLY = [
    W.customer_average_measures, W.customer_with_averages, W.distinct_count_with_null, W.page_rows,
    B.billing_time_range, B.billing_attribute_filter, B.account_distinct_approx, B.billing_note_word_count,
    C.package_revenue_daily, C.snapshot_changes, C.table_growth_rate, C.pricing_topic_routing,
    C.cdc_capture_filter, C.topic_offset_rate, C.topic_tail,
    D.category_table, D.validate_categories, D.detections_by_class,
    D.merge_box_captions, D.box_centers, D.score_histogram, D.fixed_length_batches, D.crop_keypoints,
    D.enclosing_boxes, D.augment_keypoints, D.keypoint_weights, D.skeleton_edges, D.regroup_annotations,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_suppression_reads_only_box_columns_and_pushes_the_score_filter(spark, sf0001):
    plan = _plan(D.suppress_overlaps(spark, sf0001))
    assert "GreaterThan(score,0.6)" in plan
    assert "keypoints" not in plan


def test_fact_trims_duplicates_before_the_shuffle(spark, sf0001):
    from lakewright.operators.warehouse import fact_transaction
    from lakewright.sources.tables import read_table

    fact = fact_transaction(read_table(spark, sf0001, "raw_transaction"), read_table(spark, sf0001, "raw_customer"),
                            read_table(spark, sf0001, "raw_master_product"))
    plan = fact._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def _random_candidates(seed: int, images: int):
    rnd = random.Random(seed)
    rows = []
    for image in range(images):
        for idx in range(rnd.randint(0, 40)):
            y, x = rnd.random(), rnd.random()
            h, w = rnd.choice([0.0, rnd.random() / 2]), rnd.random() / 2
            score = rnd.choice([0.61, 0.7, 0.8, 0.9, round(rnd.random(), 3)])
            rows.append((image, idx, y, x, y + h, x + w, score, rnd.randint(1, 95)))
    return rows


def test_suppression_random_property(spark):
    from lakewright.operators.detection import suppress_overlaps
    from test_detection import _greedy

    rows = _random_candidates(7, 150)
    schema = "image_id long, idx int, ymin double, xmin double, ymax double, xmax double, score double, class_id long"
    df = spark.createDataFrame(rows, schema)
    by_image = {}
    for r in rows:
        by_image.setdefault(r[0], []).append((r[1], (r[2], r[3], r[4], r[5]), r[6]))
    want = {i: _greedy(c, k=5) for i, c in by_image.items()}
    got = {}
    for r in suppress_overlaps(df, k=5).collect():
        got.setdefault(r.image_id, []).append((r.rank, r.idx))
    assert {i: [x for _, x in sorted(v)] for i, v in got.items()} == {i: v for i, v in want.items() if v}
    shuffled = suppress_overlaps(df.repartition(13), k=5)
    assert rows_of(shuffled) == rows_of(suppress_overlaps(df.coalesce(1), k=5))


def test_dedupe_is_idempotent_and_partition_independent(spark, sf001):
    from lakewright.operators.warehouse import latest_transactions
    from lakewright.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_transaction")
    once = latest_transactions(raw)
    assert rows_of(latest_transactions(once)) == rows_of(once)
    assert rows_of(latest_transactions(raw.repartition(17, "Customer_ID"))) == rows_of(once)
    assert once.groupBy("Transaction_ID").count().filter(F.col("count") > 1).count() == 0
