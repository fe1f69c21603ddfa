"""Wall-clock time.

Meters record local time without a zone. ``timestamp_diff`` and ``date_trunc`` pass such times through
the session's zone and go wrong around daylight saving, and subtracting them builds two calendar objects
per row. Everything here is whole-number arithmetic on microseconds, which does neither.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    to_timestamp_ltz,
    unix_micros,
)

EPOCH = date(1970, 1, 1)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def start_of_day(day: date) -> Column:
    """The first instant of a day."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def epoch_micros(time: Column | str) -> Column:
    """A wall-clock time as microseconds since ``EPOCH``."""
    # Given any pattern, this keeps a time's reading as it is; without one it would apply the session's zone.
    return unix_micros(to_timestamp_ltz(time, lit("yyyy")))


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock time that ``epoch_micros`` stand for."""
    return start_of_day(EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def to_micros(seconds: float) -> int:
    """Seconds as the whole microseconds that ``elapsed_micros`` can be compared with."""
    return round(seconds * MICROS_PER_SECOND)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def elapsed_minute_hundredths(start: Column | str, end: Column | str) -> Column:
    """Hundredths of a minute from ``start`` to a later ``end``, rounded half up."""
    hundredth = MICROS_PER_MINUTE // 100
    return call_function(
        "div", elapsed_micros(start, end) + hundredth // 2, lit(hundredth)
    )


def hour_of_day(time: Column | str) -> Column:
    """The hour that the clock shows, from 0 to 23."""
    return floor(pmod(epoch_micros(time), lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast(
        "int"
    )


def time_bucket_micros(time: Column | str, minutes: int) -> Column:
    """The start of the ``minutes``-long slot that holds ``time``, as ``epoch_micros``."""
    return epoch_micros(time) - pmod(
        epoch_micros(time), lit(minutes * MICROS_PER_MINUTE)
    )


def date_range(first: date, last: date) -> Column:
    """An array of the dates from ``first`` to ``last``."""
    return sequence(lit(first), lit(last))
