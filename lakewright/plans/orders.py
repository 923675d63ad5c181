"""Car-order and face-event jobs over broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators import messages, visits
from lakewright.plans.billing import append_with_count
from lakewright.sources.blobs import attach_blobs, landed_answers
from lakewright.sources.streams import publish, topic_source
from lakewright.sources.tables import read_table
from lakewright.streaming.fanout import land_split, run_split_to_end
from lakewright.streaming.landing import run_to_end
from lakewright.streaming.merge import current_rows, merge_changes_into
from lakewright.workspace import job_folder, run_folder, shared_root

CAR_ORDERS_TOPIC = "shopsrv.shop.car_orders"
FACE_EVENTS_TOPIC = "face_events"
FACE_EVENTS_CLEAN_TOPIC = "face_events_clean"

_OPTIONAL_TEXT = ["null", "string"]
# Writer schemas of the car-order topic by registry id: 1 is the original
# record, 2 adds order_status; 3 is the key record.
CAR_ORDER_V1 = [
    ("id", "long"), ("customer_id", "long"), ("order_total_usd", ["null", "double"]),
    ("make", _OPTIONAL_TEXT), ("model", _OPTIONAL_TEXT), ("delivery_city", _OPTIONAL_TEXT),
    ("delivery_company", _OPTIONAL_TEXT), ("delivery_address", _OPTIONAL_TEXT),
    ("CREATE_TS", "long"), ("UPDATE_TS", "long"),
]
CAR_ORDER_V2 = CAR_ORDER_V1 + [("order_status", _OPTIONAL_TEXT)]
CAR_ORDER_VALUE_SCHEMAS = {1: CAR_ORDER_V1, 2: CAR_ORDER_V2}
CAR_ORDER_KEY_SCHEMAS = {3: [("id", "long")]}

ORDER_COLUMNS = ["id", "customer_id", "order_total_usd", "make", "model", "delivery_city",
                 "delivery_company", "delivery_address", "CREATE_TS", "UPDATE_TS", "order_status"]
MART_COLUMNS = ORDER_COLUMNS[:-1]

# Face-event fields: output name, JSON path and type.
FACE_EVENT_FIELDS = [
    ("x1", "$.bbox.x1", "int"), ("y1", "$.bbox.y1", "int"), ("x2", "$.bbox.x2", "int"), ("y2", "$.bbox.y2", "int"),
    ("distance", "$.distance", "double"), ("label", "$.label", "string"), ("track_id", "$.track_id", "string"),
    ("user_id", "$.user_id", "int"), ("search_group", "$.search_group", "string"),
    ("event_link", "$.event_link", "string"),
]

# A person who isn't seen for so long has left.
VISIT_GAP_MINUTES = 30

# Writer and reader schemas of the Avro round trip: the reader renames by position.
ROUND_TRIP_WRITER = [("id", "long"), ("id2", "string")]
ROUND_TRIP_READER = [("col1", "long"), ("col2", "string")]


def _order_times(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "CREATE_TS": F.timestamp_micros("CREATE_TS"),
        "UPDATE_TS": F.timestamp_micros("UPDATE_TS"),
    })


def land_car_orders(spark: SparkSession, data_dir: str) -> str:
    """Stream car-order changes into a lake of decoded rows and an error table; return their folder."""
    run = job_folder(spark, "lake/car_orders", data_dir, "broker_messages")
    msgs = topic_source(spark, [CAR_ORDERS_TOPIC], landed_folder=data_dir).filter(F.col("value").isNotNull())
    decoded = _order_times(messages.decode_framed_avro(msgs, CAR_ORDER_VALUE_SCHEMAS))
    good = F.col("decode_error").isNull()
    routes = {
        "rows": (good, ["topic", "partition", "offset", "schema_id", *ORDER_COLUMNS], f"{run}/lake"),
        "errors": (~good, ["topic", "partition", "offset", F.col("decode_error").alias("reason")], f"{run}/errors"),
    }
    run_split_to_end(spark, land_split(decoded, routes, f"{run}/checkpoint"), f"{run}/audit")
    return run


def orders_cdc_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode framed Avro car-order changes by their own schema id and land the good rows."""
    run = land_car_orders(spark, data_dir)
    return spark.read.parquet(f"{run}/lake")


def car_orders_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable car-order messages per partition and reason, from the landing's error output."""
    run = land_car_orders(spark, data_dir)
    errors = spark.read.parquet(f"{run}/errors")
    return errors.groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def orders_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed car-order rows to the car-orders mart in its ten-column layout."""
    run = land_car_orders(spark, data_dir)
    rows = spark.read.parquet(f"{run}/lake").select(*MART_COLUMNS)
    append_with_count(rows, "car_orders_mart", f"{shared_root(spark)}/tables/car_orders_mart")
    return rows


def car_order_changes(msgs: DataFrame) -> DataFrame:
    """Order id, position, tombstone flag and decoded record of every usable change message."""
    keyed = messages.decode_framed_avro(
        msgs, CAR_ORDER_KEY_SCHEMAS, column="key", keep=["topic", "partition", "offset", "timestamp", "value"]
    ).select("topic", "partition", "offset", "timestamp", "value", F.col("id").alias("order_key"))
    decoded = messages.decode_framed_avro(
        keyed, CAR_ORDER_VALUE_SCHEMAS, keep=["offset", "timestamp", "value", "order_key"]
    )
    tombstone = F.col("value").isNull()
    usable = F.col("order_key").isNotNull() & (tombstone | F.col("decode_error").isNull())
    return _order_times(decoded).filter(usable).select(
        F.col("order_key").alias("id_key"), "timestamp", "offset", tombstone.alias("deleted"),
        F.struct(*ORDER_COLUMNS).alias("record"),
    )


def current_orders(changes: DataFrame) -> DataFrame:
    """Latest change per order id (by timestamp, then offset), deletes included as flags."""
    latest = changes.groupBy("id_key").agg(
        F.max(F.struct("timestamp", "offset", "deleted", "record")).alias("last")
    )
    return latest.select(
        F.col("id_key").alias("id"), F.col("last.deleted").alias("deleted"),
        *[F.col(f"last.record.{c}").alias(c) for c in ORDER_COLUMNS if c != "id"],
        F.col("last.offset").alias("last_offset"),
    )


def car_orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the car-order change stream into a current table: updates replace, tombstones delete."""
    run = job_folder(spark, "state/car_orders_current", data_dir, "broker_messages")
    msgs = topic_source(spark, [CAR_ORDERS_TOPIC], landed_folder=data_dir)
    state = current_orders(car_order_changes(msgs))
    run_to_end(merge_changes_into(state, f"{run}/table", f"{run}/checkpoint", ["id"]))
    return current_rows(spark, f"{run}/table", ["id"], state.schema).filter(~F.col("deleted")).drop("deleted")


def latest_car_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current order with the greatest CREATE_TS, ties to the greater id."""
    msgs = read_table(spark, data_dir, "broker_messages").filter(F.col("topic") == CAR_ORDERS_TOPIC)
    current = current_orders(car_order_changes(msgs)).filter(~F.col("deleted"))
    newest = current.orderBy(F.col("CREATE_TS").desc_nulls_last(), F.col("id").desc()).limit(1)
    return newest.select("id", "customer_id", "order_total_usd", "CREATE_TS", "UPDATE_TS")


def land_face_events(spark: SparkSession, data_dir: str) -> str:
    """Stream face events into a table of typed rows and an error table; return their folder."""
    run = job_folder(spark, "lake/face_events", data_dir, "broker_messages")
    messages.allow_repeated_names(spark)
    msgs = topic_source(spark, [FACE_EVENTS_TOPIC], landed_folder=data_dir)
    keep = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("event_time")]
    decoded = messages.decode_json_events(msgs, FACE_EVENT_FIELDS, keep)
    good = F.col("decode_error").isNull()
    routes = {
        "rows": (good, ["partition", "offset", "event_time", *[n for n, _, _ in FACE_EVENT_FIELDS]], f"{run}/rows"),
        "errors": (~good, ["partition", "offset", F.col("decode_error").alias("reason")], f"{run}/errors"),
    }
    run_split_to_end(spark, land_split(decoded, routes, f"{run}/checkpoint"), f"{run}/audit")
    return run


def face_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed face events stamped with their message time; non-object values go to errors."""
    return spark.read.parquet(f"{land_face_events(spark, data_dir)}/rows")


def face_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decoded face events as keyless JSON messages on the clean topic."""
    events = spark.read.parquet(f"{land_face_events(spark, data_dir)}/rows")
    body = F.struct(
        F.struct("x1", "y1", "x2", "y2").alias("bbox"),
        "distance", "label", "track_id", "user_id", "search_group", "event_link",
    )
    out = messages.json_messages(events, body, FACE_EVENTS_CLEAN_TOPIC)
    sink = publish(out, FACE_EVENTS_CLEAN_TOPIC, folder=run_folder(spark, "topics"))
    return spark.read.parquet(sink).select("topic", F.col("value").cast("string").alias("value"))


def avro_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label items' position and name encoded as Avro records and decoded by position."""
    items = read_table(spark, data_dir, "label_items").select(F.col("position").cast("long"), "name")
    return messages.avro_round_trip(items, ROUND_TRIP_WRITER, ROUND_TRIP_READER)


def fetch_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The media behind every face event's link, from the landed web responses, or why there is none."""
    events = spark.read.parquet(f"{land_face_events(spark, data_dir)}/rows").filter(F.col("event_link").isNotNull())
    return attach_blobs(events, "event_link", landed_answers(read_table(spark, data_dir, "media_responses")))


def face_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was there, from when to when: sightings less than half an hour apart make one visit.

    The stream keeps each person's half hours up to date; the visits are put together from them on reading.
    """
    run = job_folder(spark, "state/face_visits", data_dir, "broker_messages")
    messages.allow_repeated_names(spark)
    msgs = topic_source(spark, [FACE_EVENTS_TOPIC], landed_folder=data_dir)
    fields = [f for f in FACE_EVENT_FIELDS if f[0] == "user_id"]
    seen = messages.decode_json_events(msgs, fields, [F.col("timestamp").alias("event_time")])
    slots = visits.sightings_by_slot(seen, "user_id", "event_time", VISIT_GAP_MINUTES)
    run_to_end(merge_changes_into(slots, f"{run}/table", f"{run}/checkpoint", ["user_id", "slot"]))
    current = current_rows(spark, f"{run}/table", ["user_id", "slot"], slots.schema)
    return visits.visits(current, "user_id", VISIT_GAP_MINUTES)


# DuckDB statements stating what the jobs return, used to test them.

FACE_EVENT_DECODE_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp" AS event_time, try(decode("value")) AS v
  FROM broker_messages WHERE topic = 'face_events'),
o AS (SELECT * FROM m WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT')
SELECT "partition", "offset", event_time,
""" + ",\n".join(
    (
        f"  CASE WHEN json_type(v, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '{p}') AS INTEGER) END AS {n}"
        if t == "int" else
        f"  CASE WHEN json_type(v, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '{p}') AS DOUBLE) END AS {n}"
        if t == "double" else
        f"  CASE WHEN json_type(v, '{p}') = 'VARCHAR' THEN json_extract_string(v, '{p}') END AS {n}"
    )
    for n, p, t in FACE_EVENT_FIELDS
) + "\nFROM o\n"

AVRO_ROUND_TRIP_SQL = "SELECT CAST(position AS BIGINT) AS col1, name AS col2 FROM label_items"

FETCHED_MEDIA_SQL = f"""
SELECT event_link AS url, CASE WHEN status = 200 THEN body END AS content,
       CASE WHEN url IS NULL THEN 'no answer' WHEN status <> 200 THEN 'status ' || status END AS error
FROM ({FACE_EVENT_DECODE_SQL}) LEFT JOIN media_responses ON event_link = url WHERE event_link IS NOT NULL
"""

FACE_VISITS_SQL = f"""
WITH seen AS (SELECT user_id, event_time AS t FROM ({FACE_EVENT_DECODE_SQL}) WHERE user_id IS NOT NULL),
marked AS (SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTE, true) AS begins FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY t)),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked)
SELECT user_id, min(t) AS started, max(t) AS ended, count(*) AS sightings FROM numbered GROUP BY user_id, visit
"""
