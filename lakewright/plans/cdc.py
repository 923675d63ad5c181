"""Change-capture jobs: land the pricing change stream, keep current state, load the mart.

Streams are read from the landed message tables with Structured Streaming and
run with an available-now trigger, so a job processes everything present and
stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright.functions.time import iso_instant, utc_date
from lakewright.operators import billing, cdc, pricing, subscriptions
from lakewright.operators.billing import PRICING_COLUMNS
from lakewright.plans.billing import BILLING_UTC_OFFSET_HOURS, append_with_count
from lakewright.sources.streams import table_stream
from lakewright.sources.tables import read_table, time_partitioned_write
from lakewright.streaming.landing import land_stream, record_batch_counts, run_to_end
from lakewright.streaming.merge import compact, current_rows, merge_changes_into
from lakewright.workspace import job_folder, run_folder, shared_root

# Captured source: database, schemas, tables (exact or chunk pattern) and operations.
CAPTURED_DATABASES = ["camstore"]
CAPTURED_SCHEMAS = ["_ts_internal", "billing"]
CAPTURED_TABLES = ["pricing"]
CAPTURED_CHUNK_PATTERN = r"_hyper_1_[0-9]+_chunk"
CAPTURED_OPS = ["c", "u"]

# Physical chunk topics of the pricing table and the logical topic they map to.
CHUNK_TOPIC_PATTERN = r"camdb\._ts_internal\._hyper_[0-9]+_[0-9]+_chunk"
LOGICAL_PRICING_TOPIC = "camdb.billing.pricing"
# Three non-empty dotted parts; the short name is the third.
THREE_PART_TOPIC = r"([^.]+)\.([^.]+)\.([^.]+)"

# Cut-over of the old snapshot in the change report: 2024-07-01 00:00 UTC, in ms.
SNAPSHOT_CUTOFF_MS = 1719792000000


def land_pricing_changes(spark: SparkSession, data_dir: str) -> str:
    """Stream what is new in ``pricing_changes`` into a Parquet lake of after images; return its path."""
    run = job_folder(spark, "lake/pricing", data_dir, "pricing_changes")
    changes = table_stream(spark, data_dir, "pricing_changes")
    query = land_stream(cdc.cdc_unwrap(changes), f"{run}/lake", f"{run}/checkpoint", name="pricing_landing")
    run_to_end(query)
    record_batch_counts(spark, query, f"{shared_root(spark)}/audit/stream_batches")
    return f"{run}/lake"


def pricing_cdc_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every pricing after image as a lake row, restartable from its checkpoint."""
    return spark.read.parquet(land_pricing_changes(spark, data_dir))


def pricing_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed pricing lake into the mart: parse the three times, count and append."""
    lake = spark.read.parquet(land_pricing_changes(spark, data_dir))
    rows = billing.conform_schema(billing.parse_pricing_times(lake), billing.PRICING_TYPES)
    appended = append_with_count(rows, "pricing_mart", f"{shared_root(spark)}/tables/pricing_mart")
    audit = spark.createDataFrame([("pricing_mart", appended)], "table_name string, rows_appended long")
    audit.write.mode("append").parquet(f"{shared_root(spark)}/audit/mart_loads")
    return rows


def follow_pricing(spark: SparkSession, data_dir: str) -> tuple[str, T.StructType]:
    """Merge what is new in ``pricing_changes`` into the current-state table; return its path and row schema."""
    run = job_folder(spark, "state/pricing_current", data_dir, "pricing_changes")
    state = pricing.current_pricing(table_stream(spark, data_dir, "pricing_changes"))
    run_to_end(merge_changes_into(state, f"{run}/table", f"{run}/checkpoint", ["order_id"]))
    return f"{run}/table", state.schema


def pricing_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pricing change stream into a current-state table keyed by order id."""
    table, schema = follow_pricing(spark, data_dir)
    return current_rows(spark, table, ["order_id"], schema)


def pricing_state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the pricing current-state table up to date and store it as one snapshot with one row per order."""
    table, schema = follow_pricing(spark, data_dir)
    return compact(spark, table, ["order_id"], run_folder(spark, "snapshots/pricing_current"), schema)


def pricing_lake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pricing after images split by UTC purchase day and read the lake back."""
    changes = read_table(spark, data_dir, "pricing_changes")
    rows = cdc.cdc_after_image(changes).select(
        *PRICING_COLUMNS, utc_date(iso_instant(F.col("purchase_date_time"))).alias("purchase_day")
    )
    path = run_folder(spark, "lake/pricing_by_day")
    time_partitioned_write(rows, path, "purchase_day", spread_by=["order_id"])
    schema = T.StructType(rows.schema.fields)
    return spark.read.schema(schema).parquet(path)


def package_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and paid orders per sale day (UTC+7) and package type, from current state."""
    current = pricing.current_pricing(read_table(spark, data_dir, "pricing_changes"))
    day = utc_date(F.col("purchase_date_time"), BILLING_UTC_OFFSET_HOURS).alias("sale_day")
    return current.groupBy(day, "package_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("price").cast("long")).alias("revenue"),
        F.count(F.when(F.col("price") > 0, F.lit(1))).alias("paid_orders"),
    )


def pricing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each order went through, with the time span in which it held."""
    return pricing.pricing_versions(read_table(spark, data_dir, "pricing_changes"))


def subscriptions_active_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, cameras and accounts in service on every day of the billing zone."""
    orders = pricing.current_pricing(read_table(spark, data_dir, "pricing_changes"))
    return subscriptions.active_per_day(orders, BILLING_UTC_OFFSET_HOURS)


def subscription_renewals_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ended and renewed subscriptions per month of the billing zone and package type."""
    changes = read_table(spark, data_dir, "pricing_changes")
    newest = changes.agg(F.max("ts_ms") * 1000).scalar()
    return subscriptions.renewals_per_month(pricing.current_pricing(changes), newest, BILLING_UTC_OFFSET_HOURS)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update and delete events between the pricing state before July 2024 and now.

    Both snapshots come out of one aggregation per order (the old one over
    messages committed before the cut-over), so the comparison is row-wise
    and needs no join.
    """
    changes = read_table(spark, data_dir, "pricing_changes").filter(F.col("after.order_id").isNotNull())
    early = F.col("ts_ms") < F.lit(SNAPSHOT_CUTOFF_MS)
    both = changes.groupBy(F.col("after.order_id").alias("order_id")).agg(
        *pricing.order_versions(changes, where=early, prefix="old_"),
        *pricing.order_versions(changes, prefix="new_"),
    )
    old = pricing.pricing_state_expressions("old_")
    new = pricing.pricing_state_expressions("new_")
    old_row = F.struct(*[old[c].alias(c) for c in PRICING_COLUMNS])
    new_row = F.struct(*[new[c].alias(c) for c in PRICING_COLUMNS])
    has_old, has_new = F.col("old_best").isNotNull(), F.col("new_best").isNotNull()
    change = (
        F.when(~has_old & has_new, F.lit("insert"))
        .when(has_old & ~has_new, F.lit("delete"))
        .when(has_old & has_new & ~old_row.eqNullSafe(new_row), F.lit("update"))
    )
    return both.select(
        "order_id", change.alias("change"),
        F.when(has_old, F.col("old_best.ts_ms")).alias("old_ts_ms"),
        F.when(has_new, F.col("new_best.ts_ms")).alias("new_ts_ms"),
    ).filter(F.col("change").isNotNull())


def table_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added per captured table or chunk and UTC day, with the per-second rate."""
    added = read_table(spark, data_dir, "pricing_changes").filter(F.col("op").isin("c", "r"))
    return cdc.daily_growth(added, "source.table", F.timestamp_millis(F.col("ts_ms")), "source_table")


def pricing_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical topic and short name of every pricing change message."""
    df = read_table(spark, data_dir, "pricing_changes")
    topic = F.col("topic")
    return df.select(
        "topic", "partition", "offset",
        cdc.route_topics(topic, CHUNK_TOPIC_PATTERN, LOGICAL_PRICING_TOPIC).alias("logical_topic"),
        cdc.route_topics(topic, THREE_PART_TOPIC, "$3").alias("short_name"),
    )


def cdc_capture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing changes the capture publishes: inserts and updates of the captured tables."""
    df = read_table(spark, data_dir, "pricing_changes")
    kept = cdc.cdc_capture_filter(
        df, CAPTURED_DATABASES, CAPTURED_SCHEMAS, CAPTURED_TABLES, CAPTURED_CHUNK_PATTERN, CAPTURED_OPS
    )
    return kept.select("topic", "partition", "offset", "op", F.col("source.table").alias("source_table"))


def topic_offset_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly message growth and per-second rate of every topic, summed over partitions."""
    return cdc.hourly_offset_growth(read_table(spark, data_dir, "broker_messages"))


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten messages of every topic partition."""
    df = read_table(spark, data_dir, "broker_messages")
    return cdc.topic_tail(df.select("topic", "partition", "offset", "timestamp", "key", "value"), 10)


def topic_source_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every broker message from the earliest offsets into a lake of raw topic columns."""
    run = job_folder(spark, "lake/broker_replay", data_dir, "broker_messages")
    stream = table_stream(spark, data_dir, "broker_messages")
    rows = stream.select(
        "*",
        F.col("topic").cast("string").alias("topic_text"),
        F.col("partition").cast("string").alias("partition_text"),
        F.col("offset").cast("string").alias("offset_text"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
    )
    query = land_stream(rows, f"{run}/lake", f"{run}/checkpoint", name="broker_replay")
    run_to_end(query)
    record_batch_counts(spark, query, f"{shared_root(spark)}/audit/stream_batches")
    return spark.read.parquet(f"{run}/lake")


# DuckDB statements stating what the jobs return, used to test them.

_AFTER_COLUMNS = ", ".join(f"after.{c} AS {c}" for c in PRICING_COLUMNS)
_PARSED_AFTER = ", ".join(
    f"try_cast(b.after.{c} AS TIMESTAMPTZ) AS {c}" if c.endswith("_date_time") else f"b.after.{c} AS {c}"
    for c in PRICING_COLUMNS
)

PRICING_LAKE_SQL = f"SELECT {_AFTER_COLUMNS} FROM pricing_changes WHERE after IS NOT NULL"

PRICING_MART_SQL = "SELECT " + ", ".join(
    f"try_cast(after.{c} AS TIMESTAMPTZ) AS {c}" if c.endswith("_date_time") else f"after.{c} AS {c}"
    for c in PRICING_COLUMNS
) + " FROM pricing_changes WHERE after IS NOT NULL"

PRICING_CURRENT_SQL = f"""
WITH ranked AS (
  SELECT after AS after, ts_ms,
         row_number() OVER (PARTITION BY after.order_id
                            ORDER BY ts_ms DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY after.order_id) AS versions
  FROM pricing_changes WHERE after.order_id IS NOT NULL)
SELECT {_PARSED_AFTER}, b.ts_ms AS last_ts_ms, b.versions AS versions FROM ranked b WHERE rn = 1
"""

PRICING_BY_DAY_SQL = f"""
SELECT {_AFTER_COLUMNS},
       CAST(timezone('UTC', try_cast(after.purchase_date_time AS TIMESTAMPTZ)) AS DATE) AS purchase_day
FROM pricing_changes
"""

PACKAGE_REVENUE_SQL = f"""
WITH cur AS ({PRICING_CURRENT_SQL})
SELECT CAST(timezone('UTC', purchase_date_time) + INTERVAL 7 HOUR AS DATE) AS sale_day, package_type,
       count(*) AS orders, sum(CAST(price AS BIGINT)) AS revenue, count(*) FILTER (WHERE price > 0) AS paid_orders
FROM cur GROUP BY ALL
"""

_OLD_CURRENT_SQL = PRICING_CURRENT_SQL.replace(
    "FROM pricing_changes WHERE after.order_id IS NOT NULL",
    f"FROM pricing_changes WHERE after.order_id IS NOT NULL AND ts_ms < {SNAPSHOT_CUTOFF_MS}",
)
_ROW = "(" + ", ".join(PRICING_COLUMNS) + ")"

SNAPSHOT_CHANGES_SQL = f"""
WITH o AS ({_OLD_CURRENT_SQL}), n AS ({PRICING_CURRENT_SQL})
SELECT coalesce(o.order_id, n.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.last_ts_ms AS old_ts_ms, n.last_ts_ms AS new_ts_ms
FROM o FULL OUTER JOIN n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL
   OR ({", ".join("o." + c for c in PRICING_COLUMNS)}) IS DISTINCT FROM ({", ".join("n." + c for c in PRICING_COLUMNS)})
"""

PRICING_HISTORY_SQL = f"""
WITH m AS (
  SELECT *, lag(after) OVER w AS was, row_number() OVER w AS place FROM pricing_changes WHERE after.order_id IS NOT NULL
  WINDOW w AS (PARTITION BY after.order_id ORDER BY ts_ms, "timestamp", "partition", "offset")),
b AS (SELECT * FROM m WHERE place = 1 OR was IS DISTINCT FROM after)
SELECT {_PARSED_AFTER}, CAST(row_number() OVER w AS INTEGER) AS version, make_timestamptz(ts_ms * 1000) AS valid_from,
       make_timestamptz(lead(ts_ms) OVER w * 1000) AS valid_to
FROM b WINDOW w AS (PARTITION BY after.order_id ORDER BY place)
"""

# States the counts day by day, with one row per order and day.
ACTIVE_DAILY_SQL = f"""
WITH o AS (
  SELECT camera_sn, account_id, timezone('UTC', start_date_time) + INTERVAL 7 HOUR AS s, timezone('UTC', end_date_time) + INTERVAL 7 HOUR AS e
  FROM ({PRICING_CURRENT_SQL}) WHERE end_date_time > start_date_time),
d AS (SELECT unnest(generate_series(date_trunc('day', min(s)), max(e), INTERVAL 1 DAY)) AS d FROM o)
SELECT CAST(d AS DATE) AS day, count(*) AS orders, count(DISTINCT camera_sn) AS cameras, count(DISTINCT account_id) AS accounts
FROM d JOIN o ON s < d + INTERVAL 1 DAY AND e > d GROUP BY ALL
"""

TABLE_GROWTH_SQL = """
WITH added AS (
  SELECT source."table" AS source_table, CAST(timezone('UTC', make_timestamptz(ts_ms * 1000)) AS DATE) AS day
  FROM pricing_changes WHERE op IN ('c', 'r')),
counted AS (SELECT source_table, day, count(*) AS n FROM added GROUP BY ALL),
spans AS (SELECT source_table, min(day) AS lo, max(day) AS hi FROM counted GROUP BY ALL),
days AS (SELECT source_table, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT d.source_table, d.day, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) // 86400 AS rate
FROM days d LEFT JOIN counted c USING (source_table, day)
"""

TOPIC_ROUTING_SQL = r"""
SELECT topic, "partition", "offset",
       CASE WHEN regexp_full_match(topic, 'camdb\._ts_internal\._hyper_[0-9]+_[0-9]+_chunk')
            THEN 'camdb.billing.pricing' ELSE topic END AS logical_topic,
       CASE WHEN regexp_full_match(topic, '[^.]+\.[^.]+\.[^.]+') THEN split_part(topic, '.', 3) ELSE topic END
         AS short_name
FROM pricing_changes
"""

CAPTURE_FILTER_SQL = r"""
SELECT topic, "partition", "offset", op, source."table" AS source_table FROM pricing_changes
WHERE source.db = 'camstore' AND source.schema IN ('_ts_internal', 'billing')
  AND (source."table" = 'pricing' OR regexp_full_match(source."table", '_hyper_1_[0-9]+_chunk'))
  AND op IN ('c', 'u')
"""

TOPIC_OFFSET_RATE_SQL = """
WITH m AS (SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")) AS hour FROM broker_messages),
counted AS (SELECT topic, hour, count(*) AS n FROM m GROUP BY ALL),
spans AS (SELECT topic, min(hour) AS lo, max(hour) AS hi FROM counted GROUP BY ALL),
hours AS (SELECT topic, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM spans)
SELECT h.topic, timezone('UTC', h.hour) AS hour, coalesce(c.n, 0) AS messages, coalesce(c.n, 0) // 3600 AS rate
FROM hours h LEFT JOIN counted c USING (topic, hour)
"""

TOPIC_TAIL_SQL = """
SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS rn
  FROM broker_messages) WHERE rn <= 10
"""

RENEWALS_SQL = f"""
WITH o AS (
  SELECT account_id, service, package_type, start_date_time AS s, end_date_time AS e FROM ({PRICING_CURRENT_SQL})
  WHERE end_date_time > start_date_time),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM o n WHERE n.account_id = o.account_id AND n.service = o.service
                    AND n.e > o.e AND epoch_us(n.s) <= epoch_us(o.e) + 30 * 86400000000) AS again
  FROM o WHERE epoch_ms(e) <= (SELECT max(ts_ms) FROM pricing_changes) - 30 * 86400000::BIGINT)
SELECT CAST(date_trunc('month', (e AT TIME ZONE 'UTC') + INTERVAL 7 HOUR) AS DATE) AS month, package_type,
       count(*) AS ended, count_if(again) AS renewed, count_if(again) / count(*) AS renewal_rate
FROM judged GROUP BY ALL
"""
