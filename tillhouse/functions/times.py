"""Time expressions: ISO instants to naive UTC, and UTC to and from venue wall clocks.

All results are TIMESTAMP_NTZ and none depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The naive timestamp of the Unix epoch, to which an instant's microseconds are added.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_offset(text: Column) -> Column:
    # 'Z', or a sign before '+HH', '+HHMM' or '+HH:MM' at the end; cheaper than a regular expression.
    signs = ("+", "-")
    return ((F.substring(text, -1, 1) == "Z") | F.substring(text, -3, 1).isin(*signs)
            | F.substring(text, -5, 1).isin(*signs) | F.substring(text, -6, 1).isin(*signs))


def parse_instant(c: Column | str) -> Column:
    """Read ISO 8601 text as a naive UTC timestamp, subtracting any explicit offset.

    'Z' and a missing offset both mean UTC. Fractional seconds are kept to the microsecond.
    The text is read as an instant and its microseconds since the epoch are added to the
    naive epoch, so the result does not depend on the session time zone. NULL gives NULL;
    text that is not an instant fails the job instead of becoming NULL.
    """
    text = _col(c)
    absolute = F.when(_has_offset(text), text).otherwise(F.concat(text, F.lit("Z")))
    instant = F.try_to_timestamp(absolute)
    micros = F.unix_micros(instant)
    utc = F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                              (micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(instant.isNull() | ~F.substring(text, 11, 1).isin("T", " "),
              F.raise_error(F.concat(F.lit("not an ISO 8601 instant: "), text)).cast("timestamp_ntz"))
        .otherwise(utc)
    )


def parse_wall(c: Column | str) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' wall-clock text as a naive timestamp, failing on bad text."""
    text = _col(c)
    wall = F.to_timestamp_ntz(text)
    return F.when(text.isNotNull() & wall.isNull(),
                  F.raise_error(F.concat(F.lit("not a wall-clock time: "), text)).cast("timestamp_ntz")
                  ).otherwise(wall)


def utc_to_local(ts_utc: Column | str, tz: Column | str) -> Column:
    """Wall-clock time in the IANA zone tz of a naive UTC timestamp (NULL zone gives NULL)."""
    return F.convert_timezone(F.lit("UTC"), _col(tz), _col(ts_utc))


def local_to_utc(ts_local: Column | str, tz: Column | str) -> Column:
    """Naive UTC of a wall-clock time in zone tz.

    A wall time that occurs twice (the autumn change) maps to the later instant. A wall time
    that does not exist (the spring change) uses the offset in force before the gap, which is
    what the plain conversion does. The later instant of a repeated time is found by
    converting the same wall time one day later, where the clock is unambiguous, and stepping
    back a day; it is used only when it maps back to the given wall time.
    """
    wall, zone = _col(ts_local), _col(tz)
    day = F.make_dt_interval(F.lit(1))
    plain = F.convert_timezone(zone, F.lit("UTC"), wall)
    later = F.convert_timezone(zone, F.lit("UTC"), wall + day) - day
    return F.when(utc_to_local(later, zone) == wall, later).otherwise(plain)


def utc_instant(t: dt.datetime) -> Column:
    """A literal for a UTC instant, the same in every session time zone."""
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
