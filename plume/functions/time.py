"""UTC time helpers that do not depend on the session or machine time zone.

They work on the epoch microseconds of a timestamp, so the same instant
always lands in the same hour and day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC; null for a null time."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("long").cast("int")


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")
    return F.date_from_unix_date(days.cast("int"))


# ISO-8601 date and time with 'T' or a space, optional seconds and
# fraction, optional zone ('Z' or an offset).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"


def parse_iso_utc(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp string; no zone means UTC; anything else gives null.

    The zone is made explicit before the cast, so the session time zone
    never changes the instant.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))
