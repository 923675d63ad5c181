import json
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck
from lakewright.functions.avro import AvroError, decode_record, encode_record, frame, split_frame
from lakewright.plans import orders as O


@pytest.mark.parametrize("job,sql", [(O.face_event_decode, O.FACE_EVENT_DECODE_SQL), (O.avro_round_trip, O.AVRO_ROUND_TRIP_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_fixed_avro_bytes():
    sid, body = split_frame(bytes.fromhex("00000000010202" + "31"))
    assert sid == 1
    assert decode_record(body, O.ROUND_TRIP_READER) == [1, "1"]


def test_avro_codec_round_trip_and_strictness():
    # made-up records for the test, including a NULL union and non-ASCII text
    rec = [7, 42, None, "Mẫu", None, "Hà Nội", "X", "addr", 1_700_000_000_000_000, -5, "paid"]
    body = encode_record(rec, O.CAR_ORDER_V2)
    assert decode_record(body, O.CAR_ORDER_V2) == rec
    with pytest.raises(AvroError):
        decode_record(body[:-1], O.CAR_ORDER_V2)
    with pytest.raises(AvroError):
        decode_record(body + b"\x00", O.CAR_ORDER_V2)
    with pytest.raises(AvroError):
        split_frame(b"\x01" + frame(1, body)[1:])


def _brute_force_orders(data_dir):
    """Replay the car-order topic in plain Python: latest message per key id, tombstones delete."""
    _, rows = duck(data_dir, """SELECT "key", "value", "offset", "timestamp" FROM broker_messages
                                 WHERE topic = 'shopsrv.shop.car_orders'""")
    last = {}
    for key, value, offset, ts in rows:
        try:
            sid, kb = split_frame(key)
            if sid != 3:
                continue
            (oid,) = decode_record(kb, [("id", "long")])
        except AvroError:
            continue
        if value is not None:
            try:
                sid, vb = split_frame(value)
                decode_record(vb, O.CAR_ORDER_VALUE_SCHEMAS[sid])
            except (AvroError, KeyError):
                continue
        if oid not in last or (ts, offset) > last[oid][0]:
            last[oid] = ((ts, offset), value is None)
    return {oid: off for oid, ((_, off), deleted) in last.items() if not deleted}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_orders_match_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.id: r.last_offset for r in O.car_orders_current(spark, d).collect()}
    assert got == _brute_force_orders(d)


def test_latest_order_is_newest(spark, sf001):
    cur = O.car_orders_current(spark, sf001).collect()
    best = max(cur, key=lambda r: (r.CREATE_TS is not None, r.CREATE_TS, r.id))
    got = O.latest_car_order(spark, sf001).collect()
    assert [r.id for r in got] == [best.id]


def test_landing_decodes_by_own_schema(spark, sf001):
    rows = O.orders_cdc_landing(spark, sf001)
    _, msgs = duck(sf001, """SELECT "value" FROM broker_messages WHERE topic = 'shopsrv.shop.car_orders' AND "value" IS NOT NULL""")
    good = 0
    for (value,) in msgs:
        try:
            sid, body = split_frame(value)
            decode_record(body, O.CAR_ORDER_VALUE_SCHEMAS[sid])
            good += 1
        except (AvroError, KeyError):
            pass
    assert rows.count() == good
    assert rows.filter((F.col("schema_id") == 1) & F.col("order_status").isNotNull()).count() == 0
    mart = O.orders_mart_load(spark, sf001)
    assert mart.columns == O.MART_COLUMNS and mart.count() == good


def test_published_events_parse_back(spark, sf001):
    decoded = O.face_event_decode(spark, sf001)
    published = O.face_event_publish(spark, sf001).collect()
    assert {r.topic for r in published} == {"face_events_clean"}
    back = []
    for r in published:
        o = json.loads(r.value)
        b = o.get("bbox") or {}
        back.append((b.get("x1"), b.get("y1"), b.get("x2"), b.get("y2"), o.get("distance"), o.get("label"),
                     o.get("track_id"), o.get("user_id"), o.get("search_group"), o.get("event_link")))
    cols = ["x1", "y1", "x2", "y2", "distance", "label", "track_id", "user_id", "search_group", "event_link"]
    assert sorted(back, key=repr) == sorted([tuple(r) for r in decoded.select(*cols).collect()], key=repr)


def test_each_link_is_fetched_once(spark, tmp_path):
    from lakewright.sources.blobs import attach_blobs, fetched_answers, read_file_url

    # made-up file and links for the test
    file, calls = tmp_path / "a.bin", tmp_path / "calls"
    file.write_bytes(b"abc")
    calls.mkdir()

    def fetch(url):
        (calls / uuid.uuid4().hex).write_text(url)
        return read_file_url(url)

    links = [f"file://{file}", str(tmp_path / "missing"), None, "https://example.invalid/x"] * 50
    df = spark.createDataFrame([(link,) for link in links], "link string").repartition(7)
    rows = attach_blobs(df, "link", fetched_answers(df, fetch)).collect()
    assert len(rows) == len(links)
    got = {r.url: (r.content, r.error) for r in rows}
    assert got[f"file://{file}"] == (b"abc", None) and got[None] == (None, "missing url")
    assert all(got[link][0] is None and got[link][1] for link in links[1:4])
    assert sorted(c.read_text() for c in calls.iterdir()) == sorted({link for link in links if link})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_media_come_from_the_landed_responses(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(O.fetch_blobs(spark, data), data, O.FETCHED_MEDIA_SQL)


def test_error_report_counts_damaged_messages(spark, sf001):
    from collections import Counter

    got = {(r.partition, r.reason): r.messages for r in O.car_orders_error_report(spark, sf001).collect()}
    _, msgs = duck(sf001, """SELECT "partition", "value" FROM broker_messages
                             WHERE topic = 'shopsrv.shop.car_orders' AND "value" IS NOT NULL""")
    want = Counter()
    for part, value in msgs:
        try:
            sid, body = split_frame(value)
            if sid not in O.CAR_ORDER_VALUE_SCHEMAS:
                raise AvroError(f"unknown schema id {sid}")
            decode_record(body, O.CAR_ORDER_VALUE_SCHEMAS[sid])
        except AvroError as exc:
            want[(part, str(exc))] += 1
    assert got == dict(want)
