"""Time expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and give the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_hour(ts: Column | str) -> Column:
    """Floor a zone-less wall-clock time (``timestamp_ntz``) to its hour.

    ``date_trunc`` returns a zoned timestamp and would move wall-clock times
    that do not exist in the session zone (02:30 on a spring-forward day);
    rebuilding the value from its own fields never shifts it. NULL stays NULL.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def utc_hour(ts: Column | str) -> Column:
    """Floor an instant (``timestamp``) to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def millis_crossed(start: Column | str, end: Column | str) -> Column:
    """Signed number of millisecond boundaries crossed from ``start`` to ``end``.

    Equals ``floor(end_us / 1000) - floor(start_us / 1000)``: .000900 to .001100
    is 1, the reverse is -1, equal times are 0. ``unix_millis`` floors (also
    before 1970), unlike ``timestampdiff`` which counts whole elapsed units.
    NULL when either side is NULL.
    """
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))
