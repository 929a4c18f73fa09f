"""Column builders for trip records.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation, and none depends on the session time zone: trip times are wall-clock
``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance limits in miles: below the first is short, below the second medium, else long.
CATEGORY_BOUNDS = (2, 10)
# Rush hours as inclusive (first hour, last hour) spans: 07:00-09:59 and 17:00-19:59.
RUSH_HOUR_SPANS = ((7, 9), (17, 19))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_category(distance: Column | str = "trip_distance", bounds: tuple = CATEGORY_BOUNDS) -> Column:
    """'short' below the first bound, 'medium' below the second, else 'long' (NULL too)."""
    d = _col(distance)
    short_below, medium_below = bounds
    return (
        F.when(d < short_below, F.lit("short"))
        .when(d < medium_below, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def pickup_hour(ts: Column | str = "pickup_at") -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(ts))


def is_rush_hour(hour: Column | str, spans: tuple = RUSH_HOUR_SPANS) -> Column:
    """True when the hour lies in one of the inclusive spans; NULL gives false."""
    h = _col(hour)
    test = None
    for first, last in spans:
        part = h.between(first, last)
        test = part if test is None else (test | part)
    return F.when(test, F.lit(True)).otherwise(F.lit(False))


def _epoch_day(ts: Column) -> Column:
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")


def epoch_minutes_ntz(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock timestamp (no time zone applied)."""
    t = _col(ts)
    return _epoch_day(t) * 1440 + F.hour(t) * 60 + F.minute(t)


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp (no time zone applied)."""
    t = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    return epoch_minutes_ntz(t) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def duration_minutes(start: str = "pickup_at", end: str = "dropoff_at") -> Column:
    """Minute boundaries crossed from start to end: 10:00:59 -> 10:01:00 gives 1.

    Both ends are truncated to the minute first, so the value can be negative when
    the end lies before the start, and is NULL when either end is NULL.
    """
    return (epoch_minutes_ntz(end) - epoch_minutes_ntz(start)).cast("bigint")


def trip_date(ts: Column | str = "pickup_at") -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")


def as_timestamp(value: Column | str) -> Column:
    """A date (midnight) or ISO-8601 text as a wall-clock timestamp."""
    return _col(value).cast("timestamp_ntz")
