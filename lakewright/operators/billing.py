"""Billing records: cleaning exports and API pages into the pricing layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.text import all_or_nothing, flatten_json_keys, null_sentinel, strict_whole_number
from lakewright.functions.time import iso_instant, strict_epoch_text, whole_seconds
from lakewright.operators.dedupe import dedupe_by_key

# Keys of the embedded service description, and the pricing columns they fill.
SERVICE_KEYS = ["en", "noteEn", "noteVi", "vi"]
SERVICE_COLUMNS = [f"info_service_{k}" for k in SERVICE_KEYS]
TIME_COLUMNS = ["purchase_date_time", "start_date_time", "end_date_time"]

# The 18 columns of the operational pricing table and the pricing mart, in order.
PRICING_COLUMNS = [
    "order_id", "transaction_id", "account_id", "phone_number",
    "purchase_date_time", "start_date_time", "end_date_time",
    "payment_method", "price", "package_type", "package_id", "camera_sn", "service",
    *SERVICE_COLUMNS, "service_status",
]
# Fields the API carries beyond the pricing table.
API_EXTRA_COLUMNS = ["money_source", "merchant", "invitation_code", "user_id"]

PRICING_TYPES = {
    "order_id": "string", "transaction_id": "string", "account_id": "string", "phone_number": "string",
    "purchase_date_time": "timestamp", "start_date_time": "timestamp", "end_date_time": "timestamp",
    "payment_method": "string", "price": "int", "package_type": "string", "package_id": "string",
    "camera_sn": "string", "service": "string", "info_service_en": "string", "info_service_noteEn": "string",
    "info_service_noteVi": "string", "info_service_vi": "string", "service_status": "int",
}


def normalize_billing_export(df: DataFrame) -> DataFrame:
    """Exported billing records in the 18-column pricing layout.

    The JSON text ``info_service`` is flattened into four columns, the three
    epoch-second texts become instants and the price text ``null`` becomes
    NULL.  Text that cannot be read that way fails the job rather than being
    loaded wrong.  One projection, no shuffle.
    """
    service = flatten_json_keys(F.col("info_service"), SERVICE_KEYS, "info_service")
    out = {c: F.col(c) for c in PRICING_COLUMNS if c in df.columns}
    for c in TIME_COLUMNS:
        out[c] = strict_epoch_text(F.col(c), c)
    out["price"] = strict_whole_number(null_sentinel(F.col("price")), "price")
    for name, value in zip(SERVICE_COLUMNS, service):
        out[name] = value
    out["service_status"] = F.col("service_status").cast("int")
    return df.select(*[out[c].alias(c) for c in PRICING_COLUMNS])


def export_note_text(df: DataFrame, key: str = "noteVi") -> DataFrame:
    """The ``key`` text of each record's service JSON; unreadable JSON gives NULL."""
    return df.select(F.from_json(F.col("info_service"), "map<string,string>").getItem(key).alias("note"))


def unwrap_api_response(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed API pages into items and failures.

    Pages with ``code = 200`` are de-duplicated per ``request_offset`` (the
    latest fetch wins) and their ``data.data`` arrays exploded, one row per
    item, tagged with the page offset.  Other pages become failure rows
    ``(request_offset, code, msg)``.
    """
    ok = dedupe_by_key(
        pages.filter(F.col("code") == 200),
        ["request_offset"],
        [F.col("fetched_at").desc()],
    )
    items = ok.select("request_offset", F.explode("data.data").alias("item")).select("request_offset", "item.*")
    failures = pages.filter(F.col("code").isNull() | (F.col("code") != 200)).select("request_offset", "code", "msg")
    return items, failures


def all_page_items(pages: DataFrame) -> DataFrame:
    """Every item of every successful page, each page counted as landed."""
    return pages.filter(F.col("code") == 200).select(
        "request_offset", F.explode("data.data").alias("item")
    ).select("request_offset", "item.*")


def normalize_billing_api(items: DataFrame) -> DataFrame:
    """API items in 22 columns: the pricing layout plus the four API-only fields.

    ``info_service`` is a map; when it is NULL or lacks any of its four keys,
    all four service columns are NULL, otherwise each takes its key's value.
    """
    service = all_or_nothing(F.col("info_service"), SERVICE_KEYS)
    out = {c: F.col(c) for c in PRICING_COLUMNS + API_EXTRA_COLUMNS if c in items.columns}
    for c in TIME_COLUMNS:
        out[c] = F.timestamp_seconds(F.col(c))
    out["price"] = F.col("price").cast("int")
    for name, value in zip(SERVICE_COLUMNS, service):
        out[name] = value
    return items.select(*[out[c].alias(c) for c in PRICING_COLUMNS + API_EXTRA_COLUMNS])


def conform_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Order and cast columns to a target table layout."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def parse_pricing_times(df: DataFrame) -> DataFrame:
    """Pricing rows whose three time columns are ISO-8601 text become instants (NULL when invalid)."""
    return df.withColumns({c: iso_instant(F.col(c)) for c in TIME_COLUMNS})


def time_range_filter(df: DataFrame, col: str, start: int, end: int) -> DataFrame:
    """Rows whose epoch-seconds text lies in ``[start, end)``; unreadable times drop out."""
    secs = whole_seconds(F.col(col))
    return df.filter((secs >= F.lit(start)) & (secs < F.lit(end)))


def attribute_filter(df: DataFrame, map_col: str, pairs: Mapping[str, str], equals: Mapping[str, str]) -> DataFrame:
    """Rows whose map entries and plain columns all equal the given values exactly.

    A NULL map, a missing key or a NULL value fails the test.
    """
    cond = F.lit(True)
    for k, v in pairs.items():
        cond = cond & F.coalesce(F.try_element_at(F.col(map_col), F.lit(k)) == F.lit(v), F.lit(False))
    for c, v in equals.items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return df.filter(cond)
