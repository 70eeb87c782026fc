"""Dates, sale instants and duration labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col, reusable
from starmart.schema import DATE_LAYOUTS


@reusable
def parse_mixed_dates(c: ColumnOrName, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse text with the first of ``layouts`` that reads the whole value.

    English month names; impossible dates (``2010-02-30``) and anything
    else give NULL.
    """
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in layouts])


def whole_number(c: ColumnOrName) -> Column:
    """All-ASCII-digit text as an int; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


_HMS = r"\A[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


@reusable
def sale_instant(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName,
                 time_of_day: ColumnOrName) -> Column:
    """Zone-free timestamp from year, month and day texts (whole numbers)
    and a 24-hour ``H:m:s`` time; NULL unless they form a valid date-time."""
    t = _col(time_of_day)
    parts = F.split(t, ":")
    h = parts.getItem(0).cast("int")
    m = parts.getItem(1).cast("int")
    s = parts.getItem(2).cast("int")
    ok = t.rlike(_HMS) & (h < 24) & (m < 60) & (s < 60)
    ts = F.try_make_timestamp_ntz(
        whole_number(year), whole_number(month), whole_number(day), h, m, s
    )
    return F.when(ok, ts)


@reusable
def sale_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Calendar date from year, month and day texts; NULL if invalid."""
    return F.try_make_timestamp_ntz(
        whole_number(year), whole_number(month), whole_number(day),
        F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


_TAB = "\t"


def format_duration(ms: ColumnOrName) -> Column:
    """Label a duration in milliseconds as whole hours, then the remaining
    minutes, seconds and milliseconds (3601500 -> 1, 0, 1, 500).

    Layout: ``"hours:" H,<TAB>"minutes:" M,<TAB>"seconds:" S ,<TAB>"milliseconds:" MS``.
    NULL for a NULL duration.
    """
    ms = _col(ms)
    return F.when(ms.isNotNull(), F.format_string(
        '"hours:" %d,' + _TAB + '"minutes:" %d,' + _TAB + '"seconds:" %d ,'
        + _TAB + '"milliseconds:" %d',
        F.floor(ms / 3600000),
        F.floor(F.pmod(ms, F.lit(3600000)) / 60000),
        F.floor(F.pmod(ms, F.lit(60000)) / 1000),
        F.pmod(ms, F.lit(1000)),
    ))


def format_duration_compat(ms: ColumnOrName, whole_days: ColumnOrName) -> Column:
    """The original label: the duration's whole days are left out of the
    hours, and the milliseconds still include the seconds (1.5 s shows as
    1 second and 1500 milliseconds).  A NULL duration leaves the numbers
    blank.
    """
    ms = _col(ms)
    rest = ms - _col(whole_days) * F.lit(86400000)

    def txt(x: Column) -> Column:
        return F.coalesce(x.cast("string"), F.lit(""))

    return F.concat(
        F.lit('"hours:" '), txt(F.floor(rest / 3600000)),
        F.lit(',' + _TAB + '"minutes:" '), txt(F.floor(F.pmod(rest, F.lit(3600000)) / 60000)),
        F.lit(',' + _TAB + '"seconds:" '), txt(F.floor(F.pmod(rest, F.lit(60000)) / 1000)),
        F.lit(' ,' + _TAB + '"milliseconds:" '), txt(F.pmod(rest, F.lit(60000))),
    )


def timestamp_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName,
                         time_of_day: ColumnOrName) -> Column:
    """Alias of :func:`sale_instant` for general date-part columns."""
    return sale_instant(year, month, day, time_of_day)


def wall_clock_millis(ts: ColumnOrName) -> Column:
    """Milliseconds since 1970-01-01 00:00 of a zone-free timestamp, read
    as wall-clock time: no session time zone (and no daylight-saving
    shift) takes part, unlike a cast to a zoned timestamp."""
    ts = _col(ts)
    seconds = F.extract(F.lit("SECOND"), ts)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86400000
            + F.hour(ts).cast("bigint") * 3600000 + F.minute(ts).cast("bigint") * 60000
            + F.floor(seconds * 1000).cast("bigint"))


def time_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (zone-free timestamps,
    wall-clock difference)."""
    return wall_clock_millis(end) - wall_clock_millis(start)
