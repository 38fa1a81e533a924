"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from pitchbook.functions.timecols import (
    anniversary_weekday,
    band_holds,
    completed_years,
    day_part,
    epoch_micros,
    epoch_seconds,
    format_start,
    literal_seconds_of_day,
    month_start,
    ntz,
    shift,
    parse_day_month_time,
    register_day_part,
    seconds_of_day,
    years_before,
)

__all__ = [
    "anniversary_weekday",
    "band_holds",
    "completed_years",
    "day_part",
    "epoch_micros",
    "epoch_seconds",
    "format_start",
    "literal_seconds_of_day",
    "month_start",
    "ntz",
    "shift",
    "parse_day_month_time",
    "register_day_part",
    "seconds_of_day",
    "years_before",
]
