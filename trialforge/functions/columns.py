"""Column expression helpers shared by every layer.

All helpers are built from Spark's own functions so that they stay inside
whole-stage code generation, and none depends on the session's ANSI or time
zone settings: failed casts give null, and UTC dates and times are computed
from epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000

# The run time used when a job is not given one; results repeat with it.
DEFAULT_RUN_TS = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# A leading YYYY, YYYY-M or YYYY-M-D, optionally followed by 'T' or a space and anything.
LENIENT_DATE_PATTERN = r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_ts_literal(run_ts: datetime | None = None) -> Column:
    """The run time as a timestamp literal (UTC instant)."""
    ts = run_ts or DEFAULT_RUN_TS
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts).cast(T.TimestampType())


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into null."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def strip_text(c: Column | str) -> Column:
    """Text without surrounding white space, Unicode spaces (such as no-break space) included."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def text_to_decimal(c: Column | str) -> Column:
    """Text read as a decimal number, surrounding white space ignored; null when unreadable."""
    return strip_text(col_of(c).cast(T.StringType())).try_cast(T.DecimalType(38, 9))


def text_to_int(c: Column | str) -> Column:
    """Text read as a decimal number and truncated toward zero; null when unreadable or too big."""
    return text_to_decimal(c).try_cast(T.IntegerType())


def to_int(c: Column | str, dtype: T.DataType) -> Column:
    """An integer from either a text or a numeric column."""
    if isinstance(dtype, T.StringType):
        return text_to_int(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(col_of(c)).try_cast(T.IntegerType())
    return col_of(c).try_cast(T.IntegerType())


def to_double(c: Column | str, dtype: T.DataType) -> Column:
    """A double from either a text or a numeric column, NaN as null."""
    if isinstance(dtype, T.StringType):
        return text_to_decimal(c).cast(T.DoubleType())
    return nan_to_null(col_of(c).try_cast(T.DoubleType()))




def lenient_date(c: Column | str) -> Column:
    """Parse a leading YYYY, YYYY-M or YYYY-M-D; missing parts are 1, impossible dates null."""
    c = col_of(c)
    year = F.regexp_extract(c, LENIENT_DATE_PATTERN, 1)
    month = F.regexp_extract(c, LENIENT_DATE_PATTERN, 2)
    day = F.regexp_extract(c, LENIENT_DATE_PATTERN, 3)
    month = F.when(month == "", F.lit("1")).otherwise(month)
    day = F.when(day == "", F.lit("1")).otherwise(day)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "", text.try_cast(T.DateType()))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero, once, on the shortest decimal text of a number; returned as a double."""
    return F.round(col_of(c).cast(T.DoubleType()), digits)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is zero or null."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def utc_micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts).cast(T.TimestampType()))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(utc_micros(ts) / F.lit(MICROS_PER_DAY)).cast(T.IntegerType())
    return F.date_from_unix_date(days)


def utc_year_text(ts: Column | str) -> Column:
    return F.year(utc_date(ts)).cast(T.StringType())


def utc_month_text(ts: Column | str) -> Column:
    return F.lpad(F.month(utc_date(ts)).cast(T.StringType()), 2, "0")


def utc_day_text(ts: Column | str) -> Column:
    return F.lpad(F.dayofmonth(utc_date(ts)).cast(T.StringType()), 2, "0")


def utc_time_on(date: Column | str, hour: int) -> Column:
    """The instant at `hour`:00 UTC on a date."""
    micros = F.unix_date(col_of(date)).cast(T.LongType()) * F.lit(MICROS_PER_DAY) + F.lit(hour * MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def parse_utc_text(c: Column | str) -> Column:
    """ISO timestamp text without a zone, read as UTC."""
    text = F.regexp_replace(strip_text(col_of(c)), " ", "T")
    return F.concat(text, F.lit("Z")).try_cast(T.TimestampType())


def monday_of(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = col_of(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def key60(*parts: Column | str) -> Column:
    """A stable non-negative bigint from 60 bits of the MD5 of the parts; nulls encode distinctly."""
    encoded = [F.coalesce(F.concat(F.lit("v"), col_of(p).cast(T.StringType())), F.lit("n")) for p in parts]
    digest = F.md5(F.concat_ws("\u001f", *encoded))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast(T.LongType())


def uuid_text(c: Column) -> Column:
    """A UUID-shaped text from the MD5 of a value: deterministic, spread evenly."""
    h = F.md5(c)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def key_segments(key: Column | str) -> Column:
    return F.split(col_of(key), "/")


def landing_segment(key: Column | str, index: int, default: Column | None) -> Column:
    """Segment `index` (1-based) of a landing key with at least 4 segments, else `default`."""
    parts = key_segments(key)
    ok = (F.size(parts) >= 4) & (F.get(parts, 0) == F.lit("landing"))
    return F.when(ok, F.get(parts, index - 1)).otherwise(default)


def count_where(cond: Column) -> Column:
    """Number of rows where a condition holds; 0 on no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast(T.LongType())
