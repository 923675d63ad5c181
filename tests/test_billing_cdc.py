import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck, rows_of
from lakewright.plans import billing as B
from lakewright.plans import cdc as C

CASES = [
    (B.billing_export_load, B.EXPORT_LOAD_SQL),
    (B.billing_api_load, B.API_LOAD_SQL),
    (B.billing_time_range, B.TIME_RANGE_SQL),
    (B.billing_attribute_filter, B.ATTRIBUTE_FILTER_SQL),
    (B.billing_note_word_count, B.NOTE_WORD_COUNT_SQL),
    (C.pricing_cdc_landing, C.PRICING_LAKE_SQL),
    (C.pricing_mart_load, C.PRICING_MART_SQL),
    (C.pricing_current_state, C.PRICING_CURRENT_SQL),
    (C.pricing_lake_by_day, C.PRICING_BY_DAY_SQL),
    (C.package_revenue_daily, C.PACKAGE_REVENUE_SQL),
    (C.snapshot_changes, C.SNAPSHOT_CHANGES_SQL),
    (C.table_growth_rate, C.TABLE_GROWTH_SQL),
    (C.pricing_topic_routing, C.TOPIC_ROUTING_SQL),
    (C.cdc_capture_filter, C.CAPTURE_FILTER_SQL),
    (C.topic_offset_rate, C.TOPIC_OFFSET_RATE_SQL),
    (C.topic_tail, C.TOPIC_TAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_account_estimates_within_tolerance(spark, sf001):
    got = {r.sale_day: (r.accounts_estimate, r.rows) for r in B.account_distinct_approx(spark, sf001).collect()}
    _, exact = duck(sf001, """
        SELECT CAST(to_timestamp(CAST(purchase_date_time AS BIGINT)) AT TIME ZONE 'UTC' + INTERVAL 7 HOUR AS DATE),
               count(DISTINCT account_id), count(*)
        FROM billing_export WHERE regexp_full_match(purchase_date_time, '[+-]?[0-9]+') GROUP BY 1""")
    assert len(got) == len(exact)
    for day, accounts, rows in exact:
        est, n = got[day]
        assert n == rows
        assert abs(est - accounts) <= 0.05 * accounts


def test_replay_keeps_every_message(spark, sf001):
    got = C.topic_source_replay(spark, sf001)
    assert got.count() == duck(sf001, "SELECT count(*) FROM broker_messages")[1][0][0]
    assert got.filter(F.col("offset_text") != F.col("offset").cast("string")).count() == 0


def test_lake_by_day_prunes(spark, sf001):
    lake = C.pricing_lake_by_day(spark, sf001)
    day = dt.date(2024, 3, 1)
    some = lake.filter(F.col("purchase_day") == F.lit(day))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "purchase_day" in plan
    _, want = duck(sf001, f"""SELECT count(*) FROM pricing_changes
        WHERE CAST(timezone('UTC', try_cast(after.purchase_date_time AS TIMESTAMPTZ)) AS DATE) = DATE '{day}'""")
    assert some.count() == want[0][0]


def test_export_price_sentinel_and_bad_values(spark):
    from lakewright.operators.billing import normalize_billing_export

    cols = ["order_id", "transaction_id", "account_id", "phone_number", "purchase_date_time", "start_date_time",
            "end_date_time", "payment_method", "price", "package_type", "package_id", "camera_sn", "service",
            "info_service", "service_status"]
    # made-up billing record for the test; a later copy has a service text missing a key
    info = '{"en": "a", "noteEn": null, "noteVi": "L\\u01b0u", "vi": "b"}'
    base = ["o", "t", "a", "p", "0", "0", "0", "m", "null", "k", "i", "c", "s", info, 1]
    zero = list(base)
    zero[8] = "0"
    df = spark.createDataFrame([tuple(base), tuple(zero)], ", ".join(f"{c} string" if c != "service_status" else f"{c} int" for c in cols))
    rows = normalize_billing_export(df).collect()
    assert sorted((r.price is None, r.price) for r in rows) == [(False, 0), (True, None)]
    assert rows[0].info_service_noteEn is None and rows[0].info_service_noteVi == "Lưu"
    assert rows[0].purchase_date_time == dt.datetime(1970, 1, 1)
    bad = list(base)
    bad[13] = '{"en": "a"}'
    with pytest.raises(Exception):
        normalize_billing_export(spark.createDataFrame([tuple(bad)], df.schema)).collect()


def test_api_service_all_or_nothing(spark):
    from lakewright.operators.billing import normalize_billing_api

    # made-up service maps for the test
    df = spark.createDataFrame(
        [
            ({"en": "a", "noteEn": "b", "vi": "d"},),
            ({"en": "a", "noteEn": "b", "noteVi": None, "vi": "d"},),
            (None,),
        ],
        "info_service map<string,string>",
    )
    for c in ["order_id", "transaction_id", "account_id", "phone_number", "payment_method", "package_type",
              "package_id", "camera_sn", "service", "money_source", "merchant", "invitation_code", "user_id"]:
        df = df.withColumn(c, F.lit("x"))
    for c in ["purchase_date_time", "start_date_time", "end_date_time", "price"]:
        df = df.withColumn(c, F.lit(0).cast("long"))
    df = df.withColumn("service_status", F.lit(1))
    out = normalize_billing_api(df).select("info_service_en", "info_service_noteVi").collect()
    assert [tuple(r) for r in out] == [(None, None), ("a", None), (None, None)]


def test_epoch_zero_wall_clock(spark):
    from lakewright.functions.time import wall_clock

    r = spark.range(1).select(wall_clock(F.timestamp_seconds(F.lit(0)), 7).alias("w"), F.timestamp_seconds(F.lit(0)).alias("t")).collect()[0]
    assert r.w == dt.datetime(1970, 1, 1, 7, 0, 0)
    assert r.t == dt.datetime(1970, 1, 1, 0, 0, 0)


def test_routing_rules(spark):
    from lakewright.operators.cdc import route_topics

    df = spark.createDataFrame([("a.b.c",), ("a.b",), ("a..c",), ("a.b.c.d",)], "topic string")
    got = [r[0] for r in df.select(route_topics(F.col("topic"), C.THREE_PART_TOPIC, "$3")).collect()]
    assert got == ["c", "a.b", "a..c", "a.b.c.d"]


def test_landing_restart_adds_nothing(spark, sf0001, tmp_path):
    from lakewright.operators.cdc import cdc_unwrap
    from lakewright.sources.streams import table_stream
    from lakewright.streaming.landing import land_stream, run_to_end

    lake, ck = str(tmp_path / "lake"), str(tmp_path / "ck")
    for _ in range(2):
        run_to_end(land_stream(cdc_unwrap(table_stream(spark, sf0001, "pricing_changes")), lake, ck))
    assert spark.read.parquet(lake).count() == duck(sf0001, "SELECT count(*) FROM pricing_changes WHERE after IS NOT NULL")[1][0][0]


def test_current_state_stream_equals_batch(spark, sf0001):
    from lakewright.operators.pricing import current_pricing
    from lakewright.sources.tables import read_table

    streamed = C.pricing_current_state(spark, sf0001)
    batch = current_pricing(read_table(spark, sf0001, "pricing_changes"))
    assert rows_of(streamed) == rows_of(batch.select(*streamed.columns))


def test_topic_columns_strip_header(spark):
    from lakewright.operators.cdc import topic_columns

    df = spark.createDataFrame([(b"k", bytes.fromhex("0000000001020231"), "t", 1, 5)],
                               "key binary, value binary, topic string, partition int, offset bigint")
    r = topic_columns(df).collect()[0]
    assert (r.topic, r.partition, r.offset, r.key, r.value) == ("t", "1", "5", "k", bytes.fromhex("020231"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_added_jobs_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(C.pricing_state_compaction(spark, d), d, C.PRICING_CURRENT_SQL)
    assert_matches_sql(B.billing_api_failed_pages(spark, d), d, B.API_FAILED_PAGES_SQL)


def test_batch_counts_listener_sees_every_batch(spark, sf0001, tmp_path):
    import time

    from lakewright.streaming.landing import BatchCounts, land_stream, run_to_end

    src = tmp_path / "in"
    src.mkdir()
    base = spark.read.parquet(f"{sf0001}/pricing_changes.parquet")
    for i in range(3):
        base.filter(F.pmod(F.col("offset"), F.lit(3)) == i).write.parquet(str(src / f"part{i}"))
    stream = spark.readStream.schema(base.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(src))
    listener = BatchCounts({"audit_test"})
    spark.streams.addListener(listener)
    try:
        q = run_to_end(land_stream(stream.select("offset"), str(tmp_path / "lake"), str(tmp_path / "ck"), name="audit_test"))
        deadline = time.time() + 30
        while len(listener.rows) < len(q.recentProgress) and time.time() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    assert sum(r[4] for r in listener.rows) == base.count()
    assert sorted(r[2] for r in listener.rows) == list(range(len(listener.rows)))
    listener.write(spark, str(tmp_path / "audit"))
    assert spark.read.parquet(str(tmp_path / "audit")).count() >= 3


def test_jobs_resume_on_their_folder(spark, sf0001, tmp_path):
    """A second run adds no rows, a new file is picked up once, and a table written anew starts afresh."""
    import shutil

    source = tmp_path / "in" / "pricing_changes.parquet"
    source.mkdir(parents=True)
    shutil.copy(f"{sf0001}/pricing_changes.parquet", source / "part-0.parquet")
    rows = spark.read.parquet(f"{sf0001}/pricing_changes.parquet").count()
    for expected in (rows, rows, 2 * rows, 2 * rows):
        if expected > rows and not (source / "part-1.parquet").exists():
            shutil.copy(source / "part-0.parquet", source / "part-1.parquet")
        assert C.pricing_cdc_landing(spark, str(tmp_path / "in")).count() == expected
        assert C.pricing_current_state(spark, str(tmp_path / "in")).agg(F.sum("versions")).first()[0] == expected
    rewritten = tmp_path / "new"
    (rewritten / "pricing_changes.parquet").mkdir(parents=True)
    spark.read.parquet(str(source)).limit(10).coalesce(1).write.mode("append").parquet(str(rewritten / "pricing_changes.parquet"))
    assert C.pricing_cdc_landing(spark, str(rewritten)).count() == 10
