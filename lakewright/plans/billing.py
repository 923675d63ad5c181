"""Billing jobs: clean exports and API pages into the pricing layout, and summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.time import utc_date, whole_seconds
from lakewright.operators import billing, stats
from lakewright.sources.tables import append_table, read_table
from lakewright.workspace import run_folder, shared_root

# The billing zone: sale days are calendar days at UTC+7.
BILLING_UTC_OFFSET_HOURS = 7

# Purchase window of the time-range report: [2024-03-01, 2024-04-01) UTC.
MARCH_2024_START = 1709251200
MARCH_2024_END = 1711929600


def _pricing_location(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/tables/pricing"


def billing_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean exported billing records and append them to the operational pricing table."""
    clean = billing.normalize_billing_export(read_table(spark, data_dir, "billing_export"))
    append_table(clean, "pricing", _pricing_location(spark))
    return clean


def billing_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed API pages into 22 columns; report failed pages; append 18 columns to pricing."""
    items, failures = billing.unwrap_api_response(read_table(spark, data_dir, "billing_api_pages"))
    failures.write.mode("append").parquet(run_folder(spark, "reports/billing_api_failures"))
    rows = billing.normalize_billing_api(items)
    append_table(rows.select(*billing.PRICING_COLUMNS), "pricing", _pricing_location(spark))
    return rows


def billing_api_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed API page that did not succeed, with its offset, code and message."""
    _, failures = billing.unwrap_api_response(read_table(spark, data_dir, "billing_api_pages"))
    return failures


def billing_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported records purchased in March 2024 (UTC), half-open."""
    df = read_table(spark, data_dir, "billing_export")
    inside = billing.time_range_filter(df, "purchase_date_time", MARCH_2024_START, MARCH_2024_END)
    return inside.select(
        "order_id", "account_id",
        F.timestamp_seconds(whole_seconds(F.col("purchase_date_time"))).alias("purchase_time"),
        "price",
    )


def billing_attribute_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """API items of monthly packages whose English service name is 'Cloud storage 7 days'."""
    items = billing.all_page_items(read_table(spark, data_dir, "billing_api_pages"))
    kept = billing.attribute_filter(
        items, "info_service", {"en": "Cloud storage 7 days"}, {"package_type": "monthly"}
    )
    return kept.select("request_offset", "order_id", "account_id")


def account_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying accounts and exact rows per sale day (UTC+7)."""
    df = read_table(spark, data_dir, "billing_export")
    ts = F.timestamp_seconds(whole_seconds(F.col("purchase_date_time")))
    dated = df.select(utc_date(ts, BILLING_UTC_OFFSET_HOURS).alias("sale_day"), "account_id").filter(
        F.col("sale_day").isNotNull()
    )
    out = stats.approx_distinct_per_group(dated, F.col("sale_day"), F.col("account_id"), rsd=0.01)
    return out.select(F.col("__g").alias("sale_day"), F.col("estimate").alias("accounts_estimate"), "rows")


def billing_note_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the Vietnamese service notes of exported records."""
    notes = billing.export_note_text(read_table(spark, data_dir, "billing_export"), "noteVi")
    return stats.word_count(notes, "note")


def append_with_count(df: DataFrame, name: str, location: str) -> int:
    """Append ``df`` to table ``name`` and return how many rows the write appended."""
    obs = Observation(f"append_{name}")
    append_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), name, location)
    return int(obs.get["rows"])


EXPORT_LOAD_SQL = """
SELECT order_id, transaction_id, account_id, phone_number,
       to_timestamp(CAST(purchase_date_time AS BIGINT)) AS purchase_date_time,
       to_timestamp(CAST(start_date_time AS BIGINT)) AS start_date_time,
       to_timestamp(CAST(end_date_time AS BIGINT)) AS end_date_time,
       payment_method, CAST(nullif(price, 'null') AS INTEGER) AS price,
       package_type, package_id, camera_sn, service,
       json_extract_string(info_service, '$.en') AS info_service_en,
       json_extract_string(info_service, '$.noteEn') AS info_service_noteEn,
       json_extract_string(info_service, '$.noteVi') AS info_service_noteVi,
       json_extract_string(info_service, '$.vi') AS info_service_vi,
       service_status
FROM billing_export
"""

API_LOAD_SQL = """
WITH ok AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_offset ORDER BY fetched_at DESC) AS rn
    FROM billing_api_pages WHERE code = 200) WHERE rn = 1),
items AS (SELECT unnest(data.data) AS i FROM ok),
flat AS (
  SELECT i.*, (i.info_service IS NOT NULL
               AND map_contains(i.info_service, 'en') AND map_contains(i.info_service, 'noteEn')
               AND map_contains(i.info_service, 'noteVi') AND map_contains(i.info_service, 'vi')) AS complete
  FROM items)
SELECT order_id, transaction_id, account_id, phone_number,
       to_timestamp(purchase_date_time) AS purchase_date_time,
       to_timestamp(start_date_time) AS start_date_time,
       to_timestamp(end_date_time) AS end_date_time,
       payment_method, CAST(price AS INTEGER) AS price, package_type, package_id, camera_sn, service,
       CASE WHEN complete THEN info_service['en'] END AS info_service_en,
       CASE WHEN complete THEN info_service['noteEn'] END AS info_service_noteEn,
       CASE WHEN complete THEN info_service['noteVi'] END AS info_service_noteVi,
       CASE WHEN complete THEN info_service['vi'] END AS info_service_vi,
       service_status, money_source, merchant, invitation_code, user_id
FROM flat
"""

API_FAILED_PAGES_SQL = """
SELECT request_offset, code, msg FROM billing_api_pages WHERE code IS NULL OR code <> 200
"""

TIME_RANGE_SQL = """
SELECT order_id, account_id, to_timestamp(CAST(purchase_date_time AS BIGINT)) AS purchase_time, price
FROM billing_export
WHERE regexp_full_match(purchase_date_time, '[+-]?[0-9]+')
  AND CAST(purchase_date_time AS BIGINT) >= 1709251200 AND CAST(purchase_date_time AS BIGINT) < 1711929600
"""

ATTRIBUTE_FILTER_SQL = """
WITH items AS (SELECT request_offset, unnest(data.data) AS i FROM billing_api_pages WHERE code = 200)
SELECT request_offset, i.order_id AS order_id, i.account_id AS account_id FROM items
WHERE i.package_type = 'monthly' AND i.info_service IS NOT NULL
  AND map_contains(i.info_service, 'en') AND i.info_service['en'] = 'Cloud storage 7 days'
"""

NOTE_WORD_COUNT_SQL = r"""
WITH notes AS (SELECT json_extract_string(info_service, '$.noteVi') AS note FROM billing_export),
words AS (SELECT unnest(regexp_split_to_array(note, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word FROM notes WHERE note IS NOT NULL)
SELECT word, count(*) AS count FROM words WHERE length(word) > 0 GROUP BY word
"""
