"""Epoch and calendar-day conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelframe.functions.numeric import col_of

_MS_PER_DAY = 86_400_000
_US_PER_DAY = 86_400_000_000


# First and last day of the years 1 to 9999, as days since 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def _plausible(ms: Column) -> Column:
    """The instant, or NULL outside the years 1 to 9999 (nanoseconds taken for milliseconds, say)."""
    return F.when(ms.between(_FIRST_DAY * _MS_PER_DAY, (_LAST_DAY - 1) * _MS_PER_DAY), ms)


def epoch_ms_to_utc_date(ms: str | Column) -> Column:
    """Calendar day in UTC of an epoch-millisecond instant; NULL outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_plausible(col_of(ms)) / _MS_PER_DAY).cast("int"))


def epoch_ms_to_local_date(ms: str | Column, tz: str) -> Column:
    """Calendar day of an epoch-millisecond instant in zone ``tz``.

    The instant is built as a zone-less UTC wall-clock time and converted to
    ``tz``, so the session time zone plays no part.
    """
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return epoch_ms_to_utc_date(ms)
    wall_utc = F.timestamp_add("MILLISECOND", _plausible(col_of(ms)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc))


def timestamp_utc_date(ts: str | Column) -> Column:
    """Calendar day in UTC of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / _US_PER_DAY).cast("int"))


def format_day(d: str | Column) -> Column:
    """ISO ``yyyy-MM-dd`` text of a date; NULL stays NULL."""
    return F.date_format(col_of(d), "yyyy-MM-dd")


def week_start_monday(d: str | Column) -> Column:
    """The Monday on or before the given day."""
    return F.next_day(F.date_sub(col_of(d), 7), "Mon")
