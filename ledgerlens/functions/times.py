"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import MICROS_PER_DAY, SECONDS_PER_DAY

# ISO-8601 date-time with an explicit zone: 2023-07-04T10:00:00Z,
# 2023-07-04T10:00:00.123+02:00.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds (integral) as a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(_col(c))


def ntz_to_instant(c: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant, microseconds kept."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))
    return F.timestamp_micros(micros)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def whole_days_between(first: Column | str, last: Column | str) -> Column:
    """Whole 24-hour periods from ``first`` to ``last`` (floored), as bigint."""
    span = F.unix_micros(_col(last)) - F.unix_micros(_col(first))
    return F.floor(span / F.lit(MICROS_PER_DAY)).cast("long")


def seconds_between(first: Column | str, last: Column | str) -> Column:
    """Seconds from ``first`` to ``last`` as a double (fractions kept)."""
    return (F.unix_micros(_col(last)) - F.unix_micros(_col(first))) / F.lit(1_000_000.0)


def parse_event_time(text: Column | str, is_number: Column | None = None) -> Column:
    """Event time sent as epoch seconds or as ISO-8601 text with a zone.

    Digits are epoch seconds.  A minus before them is accepted only where ``is_number``
    says that the value was sent as a number, since such text is no string of digits.
    An ISO date-time with a zone is that instant; anything else is NULL.
    """
    t = _col(text)
    seconds = t.try_cast("long")
    # Beyond these seconds a timestamp's microseconds no longer fit 64 bits.
    fits = F.abs(seconds.cast("double")) < 9.2e12
    whole = t.rlike(r"^[0-9]+\z")
    if is_number is not None:
        whole = whole | (t.rlike(r"^-[0-9]+\z") & is_number)
    return F.when(whole, F.timestamp_seconds(F.when(fits, seconds))).when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(t))
