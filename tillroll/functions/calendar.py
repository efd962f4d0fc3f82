"""Calendar keys derived from the wall-clock invoice time (no time zone is applied)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_date(ts: Column | str = "invoice_ts") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def invoice_year(ts_or_date: Column | str = "invoice_ts") -> Column:
    """Calendar year."""
    return F.year(_col(ts_or_date))


def month_key(ts_or_date: Column | str = "invoice_ts") -> Column:
    """'yyyy-MM': the first seven characters of the ISO date."""
    return F.date_format(_col(ts_or_date), "yyyy-MM")


def year_label(year: Column | str) -> Column:
    """'Y' followed by the year, used as a pivot column name."""
    return F.concat(F.lit("Y"), _col(year).cast("string"))


def month_index(ts_or_date: Column | str) -> Column:
    """Months since year 0, so that differences count whole calendar months."""
    c = _col(ts_or_date)
    return F.year(c) * 12 + F.month(c) - 1


def epoch_day(d: Column | str) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(_col(d))


def iso_weekday(ts: Column | str) -> Column:
    """Day of week, 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7) + 1


def wall_clock_instant(ts: Column | str) -> Column:
    """A wall-clock timestamp (no zone) as the instant with the same UTC reading.

    Event-time watermarks need an instant; reading the wall clock as UTC keeps
    hour boundaries equal to wall-clock hours whatever the session time zone."""
    c = _col(ts)
    seconds = (
        F.unix_date(F.to_date(c)).cast("bigint") * 86400
        + F.hour(c).cast("bigint") * 3600
        + F.minute(c).cast("bigint") * 60
        + F.second(c).cast("bigint")
    )
    return F.timestamp_seconds(seconds)
