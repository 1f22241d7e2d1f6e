"""Time-of-day arithmetic for interval labels.

A report interval is a fixed-width bucket of the time of day. Its label has
no date, so every day folds onto the same buckets, and its end is inclusive:
with a width of 300 s, `04:28:31.154` falls in `04:25:00 - 04:29:59`.

Everything here is integer arithmetic on seconds, so results do not depend on
the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.patterns import SECONDS_PER_DAY, TIME_FORMAT

# Time-only formats read by digit arithmetic. Fields above their range roll
# over (25:61:61 is 02:02:01 of the next day) instead of failing.
_LENIENT_FORMATS = {
    "HH:mm:ss.SSS": r"\A\d{2}:\d{2}:\d{2}\.\d{3}\z",
    "HH:mm:ss": r"\A\d{2}:\d{2}:\d{2}\z",
}


def check_width(interval_seconds: int) -> int:
    """Validate an interval width; a width below one second is rejected."""
    if isinstance(interval_seconds, bool) or not isinstance(interval_seconds, int):
        raise TypeError(f"interval_seconds must be an int, got {interval_seconds!r}")
    if interval_seconds < 1:
        raise ValueError(f"interval_seconds must be at least 1, got {interval_seconds}")
    return interval_seconds


def clock_seconds(ts_text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Seconds encoded by a time capture, as a BIGINT.

    For `HH:mm:ss[.SSS]` this is HH*3600 + MM*60 + SS from the digits, with
    milliseconds ignored and out-of-range fields rolled over. Any other format
    is parsed strictly as a UTC date-time and gives epoch seconds. Text that
    cannot be read fails the query rather than producing a bogus label.
    """
    if time_format in _LENIENT_FORMATS:
        shape = _LENIENT_FORMATS[time_format]
        seconds = (
            F.substring(ts_text, 1, 2).cast("bigint") * 3600
            + F.substring(ts_text, 4, 2).cast("bigint") * 60
            + F.substring(ts_text, 7, 2).cast("bigint")
        )
        return F.when(ts_text.rlike(shape), seconds).otherwise(
            F.raise_error(F.concat(F.lit("unreadable time: "), F.coalesce(ts_text, F.lit("null"))))
        )
    # Pin the zone inside the text so the session time zone plays no part.
    parsed = F.try_to_timestamp(F.concat(ts_text, F.lit(" +0000")), F.lit(time_format + " Z"))
    return F.when(parsed.isNotNull(), F.unix_seconds(parsed)).otherwise(
        F.raise_error(F.concat(F.lit("unreadable time: "), F.coalesce(ts_text, F.lit("null"))))
    )


def interval_start(seconds: Column, interval_seconds: int) -> Column:
    """Second of the day (0..86399) at which the record's interval starts.

    Buckets are aligned on `seconds`, so a width that does not divide a day
    wraps past midnight exactly as the labels show.
    """
    width = check_width(interval_seconds)
    start = seconds - F.pmod(seconds, F.lit(width))
    return F.pmod(start, F.lit(SECONDS_PER_DAY)).cast("int")


def clock_text(second_of_day: Column) -> Column:
    """Zero-padded `HH:MM:SS` for a second of the day."""
    return F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )


def interval_label(start_of_day: Column, interval_seconds: int) -> Column:
    """Label `HH:MM:SS - HH:MM:SS` of the interval starting at `start_of_day`.

    The end is inclusive and taken modulo a day.
    """
    width = check_width(interval_seconds)
    end = F.pmod(start_of_day + F.lit(width - 1), F.lit(SECONDS_PER_DAY))
    return F.concat(clock_text(start_of_day), F.lit(" - "), clock_text(end))


def time_interval(ts_text: Column, interval_seconds: int, time_format: str = TIME_FORMAT) -> Column:
    """Label of the interval a time capture falls in."""
    return interval_label(interval_start(clock_seconds(ts_text, time_format), interval_seconds), interval_seconds)


def valid_clock(ts_text: Column) -> Column:
    """True when a `HH:mm:ss.SSS` capture is a real time (00-23, 00-59, 00-59)."""
    hh = F.substring(ts_text, 1, 2).cast("int")
    mm = F.substring(ts_text, 4, 2).cast("int")
    ss = F.substring(ts_text, 7, 2).cast("int")
    return ts_text.rlike(r"\A\d{2}:\d{2}:\d{2}\.\d{3}\z") & (hh < 24) & (mm < 60) & (ss < 60)


def clock_millis(ts_text: Column) -> Column:
    """Milliseconds since midnight of a valid `HH:mm:ss.SSS` capture."""
    return (
        F.substring(ts_text, 1, 2).cast("bigint") * 3_600_000
        + F.substring(ts_text, 4, 2).cast("bigint") * 60_000
        + F.substring(ts_text, 7, 2).cast("bigint") * 1_000
        + F.substring(ts_text, 10, 3).cast("bigint")
    )
