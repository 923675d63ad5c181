"""Time conversions used by the loaders.

All functions produce or read instants, so results do not depend on the
session time zone; wall-clock views at a fixed offset are explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_compact_date(col: Column) -> Column:
    """Read a ``yyyymmdd`` integer as a date.

    NULL stays NULL; any value that is not a real calendar date (``20230229``)
    raises an error and fails the job, whatever the session's ANSI setting.
    """
    text = col.cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    bad = col.isNotNull() & (parsed.isNull() | (F.length(text) != 8))
    return F.when(bad, F.raise_error(F.concat(F.lit("not a yyyymmdd date: "), text))).otherwise(parsed)


def whole_seconds(text: Column) -> Column:
    """Parse text holding whole epoch seconds as a long; anything else gives NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Instant of epoch seconds (a number)."""
    return F.timestamp_seconds(seconds)


def strict_epoch_text(text: Column, what: str) -> Column:
    """Instant of epoch-seconds text; NULL stays NULL, unreadable text fails the job."""
    secs = whole_seconds(text)
    return F.when(
        text.isNotNull() & secs.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not epoch seconds: "), text)),
    ).otherwise(F.timestamp_seconds(secs))


def wall_clock(ts: Column, offset_hours: int) -> Column:
    """Wall-clock time of instant ``ts`` on the clock ``offset_hours`` ahead of UTC.

    The result is a timestamp without zone; the instant itself is unchanged by
    the offset, only its reading is.
    """
    micros = F.unix_micros(ts) + F.lit(offset_hours * MICROS_PER_HOUR)
    day = utc_date(ts, offset_hours)
    tod = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(tod / F.lit(MICROS_PER_HOUR)).cast("int"),
        F.floor(F.pmod(tod, F.lit(MICROS_PER_HOUR)) / F.lit(60_000_000)).cast("int"),
        (F.pmod(tod, F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)"),
    )


def iso_instant(text: Column) -> Column:
    """Instant named by ISO-8601 text with a full date, a time and a zone; NULL for text that lacks any of them."""
    full = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
    return F.when(text.rlike(full), F.try_to_timestamp(text))


def utc_date(ts: Column, offset_hours: int = 0) -> Column:
    """Calendar date of instant ``ts`` on the clock ``offset_hours`` ahead of UTC."""
    micros = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding instant ``ts``."""
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def date_keys(ts: Column, sep: str = "-") -> tuple[Column, Column]:
    """Zero-padded UTC day key ``yyyy-MM-dd`` and month key ``yyyy-MM`` of ``ts``."""
    day = utc_date(ts)
    return (
        F.date_format(day, f"yyyy{sep}MM{sep}dd"),
        F.date_format(day, f"yyyy{sep}MM"),
    )


def month_key(year: Column, month: Column, sep: str = "-") -> Column:
    """Month key from two integers, zero padded."""
    return F.format_string(f"%04d{sep}%02d", year, month)


def epoch_stamp(ts: Column) -> Column:
    """Instant as epoch seconds text with exactly six fraction digits."""
    micros = F.unix_micros(ts)
    return F.format_string("%d.%06d", F.floor(micros / 1_000_000).cast("long"), F.pmod(micros, F.lit(1_000_000)))
