"""Time handling: look-back windows, UTC days, durations and ISO-8601 text.

All arithmetic works on absolute instants (``unix_micros``), so results do not
depend on the session time zone. Window bounds are computed once on the driver
and enter the plan as literals, which lets Parquet scans prune on them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=UTC)
DEFAULT_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 as accepted from the API: 'T' with an optional fraction and a zone
# (Z or +HH:MM / -HH:MM), or a space with no zone, read as UTC.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
ISO_SPACE_NO_ZONE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
# Ledger values also use 'T' without a zone (read as UTC).
ISO_T_NO_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"


def as_utc(value: datetime | date | str | None) -> datetime:
    """Turn an ``as_of`` argument into an aware UTC datetime (default 2026-07-01)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def window_start(as_of, days: float | None) -> datetime | None:
    """Start of the look-back window, ``as_of - days * 24h``; None means all time."""
    if days is None:
        return None
    return as_utc(as_of) - timedelta(days=days)


def cutoff_midnight(as_of, days: float | None) -> datetime | None:
    """Midnight UTC of the day ``as_of - days``; None or 0 days means all time."""
    if not days:
        return None
    start = as_utc(as_of) - timedelta(days=days)
    return datetime(start.year, start.month, start.day, tzinfo=UTC)


def since(column: str | Column, start: datetime | None) -> Column:
    """True when the time is at or after ``start``; always true without a start.

    With no start every row counts, null times included; with a start a null
    time is false (never null), so the result can feed ``count_if`` directly.
    """
    if start is None:
        return F.lit(True)
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c >= F.lit(start), F.lit(False))


def keep_since(df, column: str, start: datetime | None):
    """Filter a frame to rows at or after ``start``; the literal reaches the scan."""
    if start is None:
        return df
    return df.where(F.col(column) >= F.lit(start))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    whole_days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(e) - F.unix_micros(s)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``; negative when end is earlier."""
    return micros_between(start, end) / F.lit(float(_MICROS_PER_DAY))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(_MICROS_PER_HOUR))


def week_ending_monday(day: str | Column) -> Column:
    """The Monday on or after a date: weeks run Tuesday to Monday."""
    d = F.col(day) if isinstance(day, str) else day
    return F.next_day(F.date_sub(d, 1), "MON")


def parse_api_time(text: Column) -> Column:
    """Parse API time text strictly; anything not ISO-8601 as accepted gives null."""
    zoned = text.rlike(ISO_WITH_ZONE)
    plain = text.rlike(ISO_SPACE_NO_ZONE)
    return (
        F.when(zoned, F.try_to_timestamp(text))
        .when(plain, F.try_to_timestamp(F.concat(text, F.lit("Z"))))
    )


def parse_ledger_time(text: Column) -> Column:
    """Parse ledger time text: Z or an offset is applied, no zone means UTC."""
    zoned = text.rlike(ISO_WITH_ZONE)
    plain = text.rlike(ISO_SPACE_NO_ZONE) | text.rlike(ISO_T_NO_ZONE)
    return (
        F.when(zoned, F.try_to_timestamp(text))
        .when(plain, F.try_to_timestamp(F.concat(text, F.lit("Z"))))
    )


def format_utc(ts: str | Column, pattern: str) -> Column:
    """``date_format`` rendered in UTC whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), pattern)


def iso_text(ts: str | Column) -> Column:
    """ISO-8601 UTC text with microseconds and a Z, e.g. 2026-06-05T16:07:00.000000Z."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = format_utc(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.lpad(F.pmod(F.unix_micros(c), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.when(c.isNotNull(), F.concat(seconds, F.lit("."), micros, F.lit("Z")))
