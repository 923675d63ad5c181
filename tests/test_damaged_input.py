"""Damaged or half-missing input gives its defined result.  All messages and records here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F


def test_embedded_json_with_text_after_it_is_unreadable(spark):
    from lakewright.functions.text import json_object_as_map

    texts = ['{"en":"a","vi":null}', '{"en":"a"} x', '{"en":"a"}{"en":"b"}', '{"en":"a"}] [', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_object_as_map(F.col("t"))).collect()] == [{"en": "a", "vi": None}, *[None] * 4]


def test_instants_need_date_time_and_zone(spark):
    from lakewright.functions.time import iso_instant

    texts = ["2024-05-01T10:30:00Z", "2024-05-01T12:30:00.5+02:00", "10:30", "2024", "2024-05-01T10:30:00", "2024-13-01T10:30:00Z", "2024-05-01T10:30:00Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(iso_instant(F.col("t")))).collect()]
    at = int(dt.datetime(2024, 5, 1, 10, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [at, at + 500_000, *[None] * 5]


def test_a_point_that_lacks_a_coordinate_is_missing(spark):
    from lakewright.operators.keypoints import explode_keypoints

    nan = float("nan")
    points = [(0.1, 0.2, 0.9), (nan, 0.2, 0.9), (0.1, nan, 0.9)]
    df = spark.createDataFrame([(1, 0, points)], "image_id long, idx int, keypoints array<struct<y:float,x:float,score:float>>")
    rows = sorted(explode_keypoints(df).collect(), key=lambda r: r.k)
    assert [(r.y is None, r.x is None) for r in rows] == [(False, False), (True, True), (True, True)]


def test_overlong_avro_number_is_an_error():
    from lakewright.functions.avro import AvroError, decode_record

    with pytest.raises(AvroError):
        decode_record(b"\xff" * 9 + b"\x7f", [("id", "long")])


def test_failed_refresh_keeps_the_table(spark, tmp_path):
    from lakewright.sources.tables import replace_table

    replace_table(spark.range(3), "refresh_check", str(tmp_path / "one"))
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("bad row")).cast("long")).alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, "refresh_check", str(tmp_path / "two"))
    assert spark.table("refresh_check").count() == 3
    assert replace_table(spark.range(7), "refresh_check", str(tmp_path / "three")).count() == 7
    assert replace_table(spark.range(2).toDF("other"), "refresh_check", str(tmp_path / "four")).columns == ["other"]


def test_audit_holds_every_batch(spark, tmp_path):
    from lakewright.streaming.landing import land_stream, record_batch_counts, run_to_end

    for i in range(6):
        spark.range(10 * i, 10 * i + 10).coalesce(1).write.parquet(str(tmp_path / f"in/part{i}"))
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        files = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        stream = files.parquet(str(tmp_path / "in"))
        query = run_to_end(land_stream(stream, str(tmp_path / "lake"), str(tmp_path / "check"), name="audit_all"))
        record_batch_counts(spark, query, str(tmp_path / "audit"))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    audit = spark.read.parquet(str(tmp_path / "audit"))
    assert audit.agg(F.sum("landed_rows")).first()[0] == spark.read.parquet(str(tmp_path / "lake")).count() == 60


def test_writes_a_microsecond_apart_count_twice(spark):
    from lakewright.operators.tasks import TASK_RECORD_FIELDS, task_state

    at = dt.datetime(2024, 1, 1)
    rows = [("t", at), ("t", at + dt.timedelta(microseconds=1)), ("t", at)]
    events = spark.createDataFrame(rows, "task_id string, written_at timestamp")
    status = F.struct(F.lit("SUCCESS").alias("general_status")).alias("status")
    others = [F.lit(None).cast("string").alias(c) for c in TASK_RECORD_FIELDS if c != "status"]
    assert task_state(events.select("*", status, *others)).first().writes == 2
