"""Date and time expressions.

All timestamps of the club are wall-clock ``timestamp_ntz`` values.  These
helpers stay on the zone-free side: no cast to zoned timestamps, so results do
not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, foldable and pushable into the scan."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def shift(value: datetime, **delta: float) -> datetime:
    """``value`` moved by a ``timedelta`` built from ``delta`` (weeks, days, hours...)."""
    return value + timedelta(**delta)


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a timestamp."""
    c = _c(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def literal_seconds_of_day(ts: Column | str) -> Column:
    """Time of day as the legacy format ``%H:%s:%S`` reads it: seconds stand in for minutes.

    18:30:00 becomes 18:00:00 and 18:30:15 becomes 18:15:15, i.e.
    ``hour * 3600 + second * 61``.
    """
    c = _c(ts)
    return F.hour(c) * 3600 + F.second(c) * 61


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock timestamp, as ``bigint``."""
    c = _c(ts)
    days = F.datediff(F.to_date(c), F.lit(_EPOCH)).cast("long")
    return days * 86400 + seconds_of_day(c).cast("long")


def band_holds(t: Column, lo: Column | str, hi: Column | str, wrap: bool = True) -> Column:
    """Whether a price band ``[lo, hi]`` (seconds, both ends included) holds time of day ``t``.

    With ``wrap`` a band whose start lies after its end runs past midnight and
    holds ``t >= lo`` or ``t <= hi``; without it such a band holds nothing.
    """
    lo, hi = _c(lo), _c(hi)
    plain = (t >= lo) & (t <= hi)
    if not wrap:
        return plain
    return F.when(lo <= hi, plain).otherwise((t >= lo) | (t <= hi))


# Parts of the day by hour: night before 6, morning before 12, day before 18, else evening.
DAY_PARTS = (("night", 6), ("morning", 12), ("day", 18), ("evening", 24))


def day_part(ts: Column | str) -> Column:
    """'night', 'morning', 'day' or 'evening' by the hour of ``ts``; NULL stays NULL."""
    h = F.hour(_c(ts))
    expr = F.when(h.isNull(), F.lit(None).cast("string"))
    for label, below in DAY_PARTS:
        expr = expr.when(h < below, F.lit(label))
    return expr


def register_day_part(spark) -> None:
    """Make ``day_part(ts)`` callable from Spark SQL as a temporary SQL function.

    The body is a SQL expression, so it is inlined into the plan like any
    built-in function (no Python at run time).
    """
    cases = " ".join(f"WHEN hour(ts) < {below} THEN '{label}'" for label, below in DAY_PARTS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION day_part(ts TIMESTAMP_NTZ) RETURNS STRING RETURN CASE {cases} END"
    )


def month_start(ts: Column | str) -> Column:
    """First day of the month of ``ts`` as a ``date``."""
    return F.trunc(F.to_date(_c(ts)), "month")


def format_start(ts: Column | str) -> Column:
    """'dd MMMM, HH:mm' with English month names, e.g. '07 March, 18:30'."""
    return F.date_format(_c(ts), "dd MMMM, HH:mm")


def _year_position(c: Column) -> Column:
    """Month, day and time of day folded into one comparable number."""
    return (F.month(c) * 100 + F.dayofmonth(c)).cast("long") * 100000 + seconds_of_day(c).cast("long")


def _whole_years(lo: Column, hi: Column) -> Column:
    """Completed years from ``lo`` to a later ``hi``."""
    return F.year(hi) - F.year(lo) - F.when(_year_position(hi) < _year_position(lo), 1).otherwise(0)


def completed_years(born: Column | str, as_of: datetime) -> Column:
    """Age in completed years at ``as_of``; negative (truncated toward zero) for future dates.

    A 29 February birthday completes its year on 1 March in common years.
    """
    b = _c(born).cast("timestamp_ntz")
    a = ntz(as_of)
    return F.when(b <= a, _whole_years(b, a)).otherwise(-_whole_years(a, b))


def years_before(as_of: datetime, years: int) -> date:
    """The date ``years`` calendar years before ``as_of``'s date; 29 February becomes 28 February."""
    d = as_of.date()
    try:
        return d.replace(year=d.year - years)
    except ValueError:
        return d.replace(year=d.year - years, day=28)


def _is_leap(year: int) -> bool:
    return year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)


def anniversary_weekday(d: Column | str, year: int) -> Column:
    """Weekday (Monday = 0 .. Sunday = 6) of date ``d``'s month and day in ``year``.

    NULL when ``d`` is NULL or the day does not exist in that year (29 February).
    """
    c = _c(d)
    m, day = F.month(c), F.dayofmonth(c)
    moved = F.make_date(F.lit(year), m, day)
    if not _is_leap(year):
        moved = F.when((m == 2) & (day == 29), F.lit(None).cast("date")).otherwise(moved)
    return F.weekday(moved)


# Legacy shop times: day.month.year hour:minute, day/month/hour with one or two digits.
LEGACY_TIME_PATTERN = r"^\s*(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})\s*$"


def parse_day_month_time(text: Column | str) -> Column:
    """Parse 'd.m.yyyy H:mm' text to ``timestamp_ntz``; anything else, or an impossible date, is NULL."""
    c = _c(text)
    ok = c.rlike(LEGACY_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(c, LEGACY_TIME_PATTERN, i).cast("int")

    hour, minute = part(4), part(5)
    stamp = F.try_make_timestamp_ntz(part(3), part(2), part(1), hour, minute, F.lit(0))
    valid = ok & (hour <= 23) & (minute <= 59)
    return F.when(valid, stamp)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, as ``bigint``."""
    c = _c(ts)
    days = F.datediff(F.to_date(c), F.lit(_EPOCH)).cast("long")
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
    fraction = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * 86_400_000_000 + whole + fraction
