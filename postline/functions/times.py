"""Stored time text: parsing to timestamps and rendering back to canonical UTC text.

Times are stored as text such as '2026-03-02 00:00:17.049185+00'. Parsing accepts exactly
'YYYY-MM-DD HH:MM:SS', an optional '.' with 1 to 6 digits, and an offset '+HH', '-HH', '+HH:MM' or
'-HH:MM'; anything else (including null and words like 'now') parses to null. Rendering and the
day/hour helpers work on epoch microseconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:\d{2})?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str) -> Column:
    """Parse stored time text to a timestamp (an instant); null when the text has another form."""
    t = _col(text)
    # The cast alone would also accept words such as 'now', so the form is checked first.
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def render_time(ts: Column | str) -> Column:
    """Render a timestamp as 'YYYY-MM-DD HH:MM:SS[.ffffff]+00' in UTC, trailing fraction zeros
    dropped and the fraction left out when it is zero; null stays null."""
    us = F.unix_micros(_col(ts))
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - of_day) / MICROS_PER_DAY).cast("int")).cast("string")
    seconds = (of_day / MICROS_PER_SECOND).cast("long")
    fraction = F.pmod(of_day, F.lit(MICROS_PER_SECOND))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hours = (seconds / 3600).cast("long")
    minutes = (F.pmod(seconds, F.lit(3600)) / 60).cast("long")
    clock = F.concat_ws(":", two(hours), two(minutes), two(F.pmod(seconds, F.lit(60))))
    frac_text = F.when(
        fraction > 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(fraction.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    return F.when(us.isNotNull(), F.concat(day, F.lit(" "), clock, frac_text, F.lit("+00")))


def now_text() -> Column:
    """The current time as stored time text; constant within one query or micro-batch."""
    return render_time(F.current_timestamp())
