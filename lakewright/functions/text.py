"""Column helpers for text fields: sentinels, embedded JSON and whole numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())


def null_sentinel(col: Column, sentinel: str = "null") -> Column:
    """NULL where the text is exactly ``sentinel``; other values unchanged."""
    return F.nullif(col, F.lit(sentinel))


def strict_whole_number(text: Column, what: str, to: str = "int") -> Column:
    """Read text as a whole number of type ``to``; NULL stays NULL, other text fails the job."""
    ok = text.rlike(r"^[+-]?[0-9]+\z")
    value = text.try_cast(to)
    return F.when(text.isNull(), F.lit(None).cast(to)).when(
        ok & value.isNotNull(), value
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), text)).cast(to))


def json_object_as_map(text: Column) -> Column:
    """Parse JSON object text to ``map<string,string>``; escapes are decoded, JSON null gives NULL values.

    Text with anything after the object gives NULL: the parser would ignore it, but not inside brackets and braces.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(STRING_MAP))
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), T.StructType([T.StructField("v", STRING_MAP)]))
    return F.when((F.size(listed) == 1) & held["v"].isNotNull(), F.from_json(text, STRING_MAP))


def flatten_json_keys(text: Column, keys: Sequence[str], what: str) -> list[Column]:
    """Values of ``keys`` from JSON object text; unreadable text or a missing key fails the job."""
    m = json_object_as_map(text)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.coalesce(F.map_contains_key(m, F.lit(k)), F.lit(False))
    checked = F.when(
        text.isNotNull() & (m.isNull() | ~complete),
        F.raise_error(F.concat(F.lit(f"{what} is not a JSON object with keys {', '.join(keys)}: "), text)),
    )
    return [F.coalesce(checked.cast("string"), m.getItem(k)) for k in keys]


def all_or_nothing(m: Column, keys: Sequence[str]) -> list[Column]:
    """Values of ``keys`` from map ``m``; all NULL when ``m`` is NULL or lacks any of them."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.map_contains_key(m, F.lit(k))
    return [F.when(m.isNotNull() & complete, m.getItem(k)) for k in keys]
