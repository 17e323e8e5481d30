"""Time expressions, computed on microseconds so they never depend on a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossguard.config import TIME_FORMAT

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A check time on the wire: exactly yyyy-MM-dd HH:mm:ss with ASCII digits.
CHECK_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def minus_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - seconds.cast("long") * F.lit(MICROS_PER_SECOND))


def minus_hours(ts: Column, hours: Column) -> Column:
    """``ts`` minus a per-row number of hours; a negative count moves forward."""
    return F.timestamp_micros(F.unix_micros(ts) - hours.cast("long") * F.lit(MICROS_PER_HOUR))


def trunc_to_second(ts: Column) -> Column:
    """Truncate down to the whole second."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)))


def utc_day(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_window_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the Unix epoch, holding ``ts``."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def parse_check_time(text: Column) -> Column:
    """Parse a wire time as UTC; NULL unless it is exactly the wire format and a real time."""
    # A text that is not exactly the wire shape becomes "" and fails to parse;
    # the text is referenced once, so the expression that produces it is
    # evaluated once.
    exact = F.regexp_extract(text, CHECK_TIME_PATTERN, 0)
    return F.try_to_timestamp(F.concat(exact, F.lit("+00:00")), F.lit(TIME_FORMAT + "XXX"))


def format_time(ts: Column) -> Column:
    """Wire format of a time; the fraction of a second is dropped. Needs a UTC session."""
    return F.date_format(ts, TIME_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with the microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
