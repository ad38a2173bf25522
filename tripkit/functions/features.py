"""Time features of a trip.

Trip times are wall-clock timestamps without a zone (TIMESTAMP_NTZ). Epoch values read
that wall clock as UTC. Every expression here is free of the session time zone (a
zone with daylight saving would otherwise shift results) and is plain integer
arithmetic inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, dropping fractions toward minus infinity.

    ``unix_timestamp`` on a wall-clock timestamp is zone-free but truncates toward
    zero, so a time before 1970 with a fractional second is moved down by one.
    """
    t = _col(ts)
    u = F.unix_timestamp(t)
    before_epoch = t < F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    has_fraction = F.date_part(F.lit("SECOND"), t) != F.second(t)
    return F.when(before_epoch & has_fraction, u - 1).otherwise(u)


def duration_minutes(start_unix, end_unix) -> Column:
    """Minutes between two epoch-second values; a double, negative when end < start."""
    return (_col(end_unix) - _col(start_unix)) / 60.0


def whole_seconds_between(start_ts, end_ts) -> Column:
    """Seconds from start to end after cutting each end to whole seconds."""
    return epoch_seconds(end_ts) - epoch_seconds(start_ts)


def pickup_hour(ts) -> Column:
    """Hour 0 to 23 of the wall-clock time."""
    return F.hour(_col(ts))


def weekday_number(ts) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(ts))


def hour_from_epoch_micros(micros) -> Column:
    """Hour 0 to 23 of an epoch-microsecond value, with no time-zone shift.

    Negative values count back from 1970-01-01 00:00:00.
    """
    return (F.pmod(_col(micros), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")
