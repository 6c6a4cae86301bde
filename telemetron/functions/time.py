"""Time helpers that do not depend on the session time zone.

Bucketing works on microseconds since the Unix epoch, so hours, days and
windows are UTC and epoch-aligned whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# yyyy-MM-ddTHH:mm:ss followed by a fraction of 1 to 9 digits, no zone.
_ISO_LOCAL_FRACTION = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})\.(\d{1,9})\z"
# The same with an optional fraction and a trailing Z.
_ISO_ZULU = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z\z"
# yyyy-MM-dd HH:mm:ss with an optional fraction, no zone.
_WALL_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?\z"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def floor_time(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned window of ``micros`` microseconds holding ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def _fraction6(frac: Column) -> Column:
    """Fraction digits cut or padded to exactly six (microseconds)."""
    return F.rpad(F.substring(F.coalesce(frac, F.lit("")), 1, 6), 6, "0")


def parse_local_iso_utc(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.f`` (1 to 9 fraction digits) read as UTC, cut to micros."""
    base = F.regexp_extract(text, _ISO_LOCAL_FRACTION, 1)
    frac = F.regexp_extract(text, _ISO_LOCAL_FRACTION, 2)
    return F.when(
        text.rlike(_ISO_LOCAL_FRACTION),
        F.try_to_timestamp(
            F.concat(base, F.lit("."), _fraction6(frac), F.lit("Z")),
            F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"),
        ),
    )


def parse_zulu(text: Column) -> Column:
    """ISO text ending in ``Z`` (optional fraction) as a UTC instant, else NULL."""
    base = F.regexp_extract(text, _ISO_ZULU, 1)
    frac = F.regexp_extract(text, _ISO_ZULU, 2)
    return F.when(
        text.rlike(_ISO_ZULU),
        F.try_to_timestamp(
            F.concat(base, F.lit("."), _fraction6(frac), F.lit("Z")),
            F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"),
        ),
    )


def parse_wall_time(text: Column, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` read as wall-clock time in ``zone``, as an instant."""
    base = F.regexp_extract(text, _WALL_TIME, 1)
    frac = F.regexp_extract(text, _WALL_TIME, 2)
    as_utc = F.try_to_timestamp(
        F.concat(base, F.lit("."), _fraction6(frac), F.lit("Z")),
        F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX"),
    )
    return F.when(text.rlike(_WALL_TIME), F.to_utc_timestamp(as_utc, zone))


def format_in_zone(ts: Column, zone: str, pattern: str, session_zone: str) -> Column:
    """Render an instant as wall-clock text in ``zone``.

    ``date_format`` renders in the session zone, so the instant is first shifted
    into ``zone`` and then compensated for the session zone.
    """
    wall = F.from_utc_timestamp(ts, zone)
    return F.date_format(F.to_utc_timestamp(wall, session_zone), pattern)
