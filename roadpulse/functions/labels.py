"""Time cut-offs, display labels, day parts and the online status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-part bands by UTC hour and each band's baseline rate (cars per minute):
# hours 7-9 and 17-19 are rush (80), hours 22-23 and 0-5 are night (20),
# all other hours are normal (50).
RUSH_HOURS = [(7, 9), (17, 19)]
NIGHT_HOURS = [(22, 23), (0, 5)]
RUSH_BASELINE = 80
NIGHT_BASELINE = 20
NORMAL_BASELINE = 50

# The dashboard expects this many reporting intersections.
EXPECTED_LOCATIONS = 3


def _as_timestamp(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of)
    raise TypeError(f"as_of must be a timestamp, string or Column, not {type(as_of)!r}")


def cutoff(as_of=None, lookback: str = "2 hours") -> Column:
    """``as_of`` (default: now) minus the lookback interval."""
    return _as_timestamp(as_of) - F.expr(f"INTERVAL {lookback}")


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(duration: str) -> int:
    """Seconds in a duration string such as ``'5 minutes'`` or ``'1 hour'``."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    return int(amount) * _UNIT_SECONDS[unit]


def tumbling_start(ts: Column, duration: str) -> Column:
    """Start of the epoch-aligned tumbling window of ``duration`` holding ``ts``.

    The bucket ``F.window`` assigns, as plain arithmetic on microseconds, for
    use outside a grouping and for several widths in one projection.
    """
    width_us = duration_seconds(duration) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))


def slot_label(ts: Column) -> Column:
    """Hour and minute of a window start, ``HH:mm``, for the heat map."""
    return F.date_format(ts, "HH:mm")


def clock_label(ts: Column) -> Column:
    """Time of day, ``HH:mm:ss``, for the last-update card."""
    return F.date_format(ts, "HH:mm:ss")


def one_decimal(x: Column) -> Column:
    """A number with exactly one decimal; NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string("%.1f", x))


def online_status(active: Column, expected: int = EXPECTED_LOCATIONS) -> Column:
    """'All Online' when exactly ``expected`` locations report, else 'Some Offline'."""
    return F.when(active == F.lit(expected), F.lit("All Online")).otherwise(F.lit("Some Offline"))


def _in_bands(hour: Column, bands) -> Column:
    cond = F.lit(False)
    for lo, hi in bands:
        cond = cond | hour.between(lo, hi)
    return cond


def day_part(ts: Column) -> Column:
    """'rush', 'night' or 'normal' from the UTC hour of ``ts``."""
    hour = F.hour(ts)
    return (F.when(_in_bands(hour, RUSH_HOURS), F.lit("rush"))
             .when(_in_bands(hour, NIGHT_HOURS), F.lit("night"))
             .when(hour.isNotNull(), F.lit("normal")))


def day_part_baseline(ts: Column) -> Column:
    """The baseline rate of the day part of ``ts``."""
    hour = F.hour(ts)
    return (F.when(_in_bands(hour, RUSH_HOURS), F.lit(RUSH_BASELINE))
             .when(_in_bands(hour, NIGHT_HOURS), F.lit(NIGHT_BASELINE))
             .when(hour.isNotNull(), F.lit(NORMAL_BASELINE)))
