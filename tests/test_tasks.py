import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck, rows_of
from lakewright.plans import tasks as T

CASES = [
    (T.upload_admission, T.UPLOAD_ADMISSION_SQL),
    (T.stored_image_scan, T.STORED_IMAGES_SQL),
    (T.task_state_current, T.TASK_STATE_SQL),
    (T.task_status_lookup, T.TASK_STATUS_LOOKUP_SQL),
    (T.task_status_daily_counts, T.TASK_DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_task_id_example(spark):
    import datetime as dt

    from lakewright.operators.tasks import task_id

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, 179575),)], "ts timestamp")
    assert df.select(task_id(F.col("ts"))).collect()[0][0] == "310470fe-44fc-53b3-88cd-2d8f24983529"


def test_task_ids_match_python_uuid5(spark):
    import datetime as dt
    import uuid

    from lakewright.operators.tasks import task_id

    stamps = [dt.datetime(2024, 5, 6, 13, 4, 5), dt.datetime(2024, 12, 31, 23, 59, 59, 1), dt.datetime(2024, 2, 29, 1, 2, 3, 400000)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = [r[0] for r in df.select(task_id(F.col("ts"))).collect()]
    want = [str(uuid.uuid5(uuid.NAMESPACE_OID, "ml_celery_" + str(s.replace(tzinfo=dt.timezone.utc)))) for s in stamps]
    assert got == want


def test_latency_quantiles_within_one_percent(spark, sf001):
    got = {r.day: r for r in T.detection_latency_quantiles(spark, sf001).collect()}
    _, rows = duck(sf001, f"""
        WITH s AS ({T.TASK_STATE_SQL}),
        t AS (SELECT CAST(timezone('UTC', make_timestamptz(CAST(round(CAST("time".start_upload AS DOUBLE) * 1000000) AS BIGINT))) AS DATE) AS day,
                     CAST("time".end_detection AS DOUBLE) - CAST("time".start_detection AS DOUBLE) AS latency
              FROM s WHERE status.general_status = 'SUCCESS' AND TRY_CAST("time".start_upload AS DOUBLE) IS NOT NULL
                AND TRY_CAST("time".start_detection AS DOUBLE) IS NOT NULL AND TRY_CAST("time".end_detection AS DOUBLE) IS NOT NULL)
        SELECT day, list(latency ORDER BY latency) FROM t GROUP BY day""")
    assert len(got) == len(rows)
    for day, lat in rows:
        n = len(lat)
        for q, field in ((0.5, "p50"), (0.95, "p95")):
            exact = next(v for i, v in enumerate(lat) if (i + 1) / n >= q)
            assert got[day].tasks == n
            assert getattr(got[day], field) == pytest.approx(exact, rel=0.01)


def test_task_state_stream_equals_batch(spark, sf0001):
    streamed = T.task_state_current(spark, sf0001)
    batch = T.current_tasks(spark, sf0001)
    assert rows_of(streamed) == rows_of(batch.select(*streamed.columns))


def test_task_results_follow_the_rules(spark, sf001):
    from lakewright.plans import detection as D

    res = {r.image_id: r for r in T.detection_task_results(spark, sf001).collect()}
    adm = {r.image_id: r for r in T.upload_admission(spark, sf001).collect()}
    _, ups = duck(sf001, "SELECT image_id, endpoint FROM uploads")
    process = {i for i, e in ups if e == "process" and adm[i].accepted}
    assert set(res) == process
    decoded = {r.image_id: r.ok for r in D.decode_images(spark, sf001).collect()}
    labels = {}
    for r in D.label_lookup(spark, sf001).collect():
        labels.setdefault(r.image_id, []).append(r.known)
    pixels = {}
    for r in D.boxes_to_pixels(spark, sf001).collect():
        pixels[(r.image_id, r.idx)] = r.box
    ranks = {}
    for r in D.suppress_overlaps(spark, sf001).collect():
        ranks.setdefault(r.image_id, []).append((r.rank, r.idx, r.score))
    for image_id, r in res.items():
        assert r.task_id == adm[image_id].task_id
        assert r.draw_path.startswith("/storages/object_detection/") and r.draw_path.endswith(f"/{r.task_id}.JPEG")
        good = decoded[image_id] and all(labels.get(image_id, []))
        assert r.status == ("SUCCESS" if good else "FAILED")
        if not good:
            assert r.error and r.results is None
            continue
        assert r.error is None
        if image_id not in ranks:
            assert r.results is None
            continue
        want = [(repr(s) if repr(s) == str(float(s)) else str(s), pixels[(image_id, i)]) for _, i, s in sorted(ranks[image_id])]
        assert [(x.confidence_level, x.box) for x in r.results] == want


def test_result_rules_on_hand_made_rows(spark):
    import datetime as dt

    from lakewright.operators.tasks import detection_results

    # made-up tasks, decode outcomes and boxes for the test
    ts = dt.datetime(2024, 3, 1, 12, 0, 0)
    tasks = spark.createDataFrame([(1, "t1", ts), (2, "t2", ts), (3, "t3", ts), (4, "t4", ts)],
                                  "image_id long, task_id string, received_at timestamp")
    decoded = spark.createDataFrame([(1, True, None), (2, False, "cut short"), (3, True, None), (4, True, None)],
                                    "image_id long, ok boolean, error string")
    boxes = spark.createDataFrame(
        [(3, 2, 0.75, "1,2,3,4", "Cycle", 1, True), (3, 1, 0.962, "5,6,7,8", "Jet", 4, True),
         (4, 1, 0.9, "1,1,2,2", "N/A", 99, False)],
        "image_id long, rank int, score double, box string, class_name string, class_id long, known boolean")
    got = {r.image_id: r for r in detection_results(tasks, decoded, boxes).collect()}
    assert got[1].status == "SUCCESS" and got[1].results is None and got[1].error is None
    assert got[2].status == "FAILED" and got[2].results is None and "cut short" in got[2].error
    assert got[3].status == "SUCCESS"
    assert [tuple(x) for x in got[3].results] == [("0.962", "5,6,7,8", "Jet"), ("0.75", "1,2,3,4", "Cycle")]
    assert got[4].status == "FAILED" and "99" in got[4].error
    assert got[1].draw_path == "/storages/object_detection/2024-03-01/t1.JPEG"


def test_a_finished_task_ends_with_its_result(spark, sf0001):
    latest = {r.task_id: r for r in T.detection_task_status(spark, sf0001).collect()}
    results = T.detection_task_results(spark, sf0001).collect()
    statuses = {}
    for r in results:
        statuses.setdefault(r.task_id, set()).add((r.status, r.error, r.draw_path))
    assert set(latest) == set(statuses) and latest
    for task, record in latest.items():
        assert (record.status.general_status, record.error, record.detection_draw_url) in statuses[task]
        assert record.writes >= 2
