import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import rows_of


def test_jdbc_round_trip_on_embedded_database(spark, sf0001, tmp_path):
    from lakewright.operators.billing import normalize_billing_export
    from lakewright.sources.jdbc import jdbc_append, jdbc_scan
    from lakewright.sources.tables import read_table

    url = f"jdbc:derby:{tmp_path}/db;create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    rows = normalize_billing_export(read_table(spark, sf0001, "billing_export")).drop("info_service_noteVi")
    jdbc_append(rows, url, "pricing", driver=driver)
    jdbc_append(rows, url, "pricing", driver=driver)
    back = jdbc_scan(spark, url, "pricing", driver=driver, partition_column="service_status", lower=0, upper=3,
                     num_partitions=3)
    assert back.count() == 2 * rows.count()
    back = back.select(*rows.columns)
    assert sorted(rows_of(back)) == sorted(rows_of(rows.unionAll(rows)))


def test_paged_api_reads_every_page(spark):
    from lakewright.sources.api import paged_api_scan
    from lakewright.operators.billing import unwrap_api_response

    # made-up API: 23 items served five per page; offset 10 fails once with a server error
    items = [{"order_id": f"O{i}", "price": i} for i in range(23)]

    def fetch(offset, limit):
        if offset == 10:
            return json.dumps({"code": 503, "msg": "busy", "data": None})
        return json.dumps({"code": 200, "msg": "success",
                           "data": {"total": len(items), "data": items[offset:offset + limit]}})

    schema = "code int, msg string, data struct<total bigint, data array<struct<order_id string, price bigint>>>"
    pages = paged_api_scan(spark, fetch, 5, schema)
    assert pages.count() == 5
    got, failed = unwrap_api_response(pages)
    assert sorted(r.order_id for r in got.collect()) == sorted(f"O{i}" for i in range(23) if not 10 <= i < 15)
    assert [(r.request_offset, r.msg) for r in failed.collect()] == [(10, "busy")]


def test_paged_api_has_a_task_per_page_and_keeps_failed_calls(spark):
    from lakewright.sources.api import paged_api_scan

    def fetch(offset, limit):  # a made-up API of 7 items that can't be reached for its second page
        if offset == 3:
            raise TimeoutError("no answer")
        return json.dumps({"data": {"total": 7}})

    pages = paged_api_scan(spark, fetch, 3, "data struct<total bigint>")
    assert pages.select(F.spark_partition_id()).distinct().count() == 3
    assert {r.request_offset: r.fetch_error for r in pages.collect()} == {0: None, 3: "no answer", 6: None}

    def refuse(offset, limit):
        raise PermissionError("wrong key")

    assert [r.fetch_error for r in paged_api_scan(spark, refuse, 3, "code int").collect()] == ["wrong key"]
    empty = paged_api_scan(spark, lambda offset, limit: '{"data": {"total": 0}}', 3, "data struct<total bigint>")
    assert empty.count() == 1


def test_csv_partitioned_write_has_headers(spark, tmp_path):
    from lakewright.sources.text import csv_partitioned_write

    df = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "a", "z, w")], "id int, seg string, v string")
    out = str(tmp_path / "out")
    csv_partitioned_write(df, out, "seg")
    with pytest.raises(Exception):
        csv_partitioned_write(df, out, "seg")
    back = spark.read.schema("id int, v string, seg string").option("header", True).csv(out)
    assert sorted(rows_of(back.select("id", "seg", "v"))) == sorted(rows_of(df))
    first_lines = {open(p).readline().strip() for p in __import__("glob").glob(f"{out}/*/*.csv")}
    assert first_lines == {"id,v"}


def test_day_partitioned_lake_prunes(spark, tmp_path):
    from lakewright.sources.tables import read_day_range, time_partitioned_write

    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (3, None)], "id int, day date")
    time_partitioned_write(df, str(tmp_path / "lake"), "day")
    some = read_day_range(spark, str(tmp_path / "lake"), "day", dt.date(2024, 1, 2), dt.date(2024, 1, 5))
    assert [r.id for r in some.collect()] == [2]
    assert spark.read.parquet(str(tmp_path / "lake")).count() == 3


def test_relational_helpers(spark):
    from lakewright.operators import relational as R

    df = spark.createDataFrame([(1, "Oruma"), (1, None), (None, "x")], "k int, country string")
    assert R.distinct_count(df, "k").collect()[0][0] == 2
    regions = df.select(R.case_when(F.col("country"), {"Oruma": "South"}, "Unknown").alias("r")).collect()
    assert [r.r for r in regions] == ["South", "Unknown", "Unknown"]


def test_route_chunks_and_capture(spark):
    from lakewright.operators.cdc import route_chunks

    df = spark.createDataFrame([("a.chunk_1",), ("a.b",)], "topic string")
    m = spark.createDataFrame([("a.chunk_1", "a.logical")], "chunk_topic string, logical_topic string")
    got = sorted(tuple(r) for r in route_chunks(df, m).collect())
    assert got == [("a.b", "a.b"), ("a.chunk_1", "a.logical")]


def test_time_helpers(spark):
    from lakewright.functions.time import date_keys, epoch_stamp, month_key

    ts = F.timestamp_micros(F.lit(1704067207179575))
    r = spark.range(1).select(*date_keys(ts), epoch_stamp(ts).alias("e"), month_key(F.lit(2024), F.lit(3)).alias("m")).collect()[0]
    assert tuple(r) == ("2024-01-01", "2024-01", "1704067207.179575", "2024-03")


def test_snapshot_diff_rules(spark):
    from lakewright.operators.cdc import snapshot_changes

    old = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, None)], "k string, v int, w string")
    new = spark.createDataFrame([("a", 1, None), ("b", 2, "y"), ("d", 4, None)], "k string, v int, w string")
    got = sorted((r.k, r.change) for r in snapshot_changes(old, new, "k", ["v", "w"]).collect())
    assert got == [("b", "update"), ("c", "delete"), ("d", "insert")]


def test_cdc_unwrap_drops_deletes(spark):
    from lakewright.operators.cdc import cdc_unwrap

    df = spark.createDataFrame(
        [("c", {"id": 1}), ("u", {"id": 1}), ("d", None), (None, None)],
        "op string, after struct<id:int>",
    )
    assert cdc_unwrap(df).count() == 2


def test_keypoint_normalisation_both_ways(spark):
    from lakewright.operators.keypoints import keypoints_to_normalised, keypoints_to_pixels

    pts = spark.createDataFrame([(1, 0, 0, 0.5, 0.25), (2, 0, 0, 50.0, 20.0)], "image_id long, idx int, k int, y double, x double")
    sizes = spark.createDataFrame([(1, 100, 200), (2, 100, 200)], "image_id long, height int, width int")
    px, bad = keypoints_to_pixels(pts, sizes)
    assert [(r.image_id, r.y_px, r.x_px) for r in px.collect()] == [(1, 50.0, 50.0)]
    assert [r.image_id for r in bad.collect()] == [2]
    norm, bad2 = keypoints_to_normalised(pts, sizes)
    assert [(r.image_id, r.y, r.x) for r in norm.collect()] == [(2, 0.5, 0.1)]
    assert [r.image_id for r in bad2.collect()] == [1]


def test_probe_rates_truncate_and_skip_zero_elapsed(spark):
    from lakewright.operators.cdc import probe_rates

    t = [dt.datetime(2024, 1, 1, 0, 0, s) for s in (0, 1, 1, 3, 6)]
    df = spark.createDataFrame([("a", t[0], 0), ("a", t[1], 7), ("a", t[2], 9), ("a", t[3], 14), ("a", t[4], 15)],
                               "k string, at timestamp, n long")
    r = probe_rates(df, "k", "at", "n").collect()[0]
    # rates 7, (zero elapsed: none), 2 (5 div 2), 0 (1 div 3); mean 3
    assert (r.samples, r.rate) == (3, 3)


def test_csv_export_keeps_every_value(spark, tmp_path):
    from lakewright.sources.text import csv_partitioned_read, csv_partitioned_write

    # made-up texts for the test
    texts = [" a ", "x\ny", "x\r\ny", 'say "hi"', '"', '""', "", None, "a,b", "\\", "\\\"", "\ttab", "Ünï"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts if "\r" not in (b or ""))]
    df, schema = spark.createDataFrame(rows, "id long, t string, seg string"), "id long, t string, seg string"
    csv_partitioned_write(df, str(tmp_path / "out"), "seg")
    back = csv_partitioned_read(spark, str(tmp_path / "out"), schema, "seg")
    assert sorted(tuple(r) for r in back.collect()) == rows
