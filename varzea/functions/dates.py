"""Date and time parsing that never throws under ANSI mode.

Landed dates are ``dd/MM/yyyy`` text and times ``HH:mm``; listing pages show
``dd.MM.`` without a year. Invalid input becomes null instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "dd/MM/yyyy"


def parse_day(text: Column) -> Column:
    """``dd/MM/yyyy`` text to a date; null when unparseable."""
    return F.try_to_date(text, DATE_FORMAT)


def kickoff(date_text: Column, time_text: Column) -> Column:
    """Date text ``dd/MM/yyyy`` plus time ``HH:mm`` as a timestamp without zone.

    Built from its parts with ``try_make_timestamp_ntz`` so the session time
    zone never shifts a wall-clock time; null if either part is null or invalid.
    """
    day = parse_day(date_text)
    hm = F.regexp_extract(time_text, r"^([0-9]{2}):([0-9]{2})$", 0)
    hour = F.when(hm != "", F.substring(hm, 1, 2).cast("int"))
    minute = F.when(hm != "", F.substring(hm, 4, 2).cast("int"))
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0))


def kickoff_sql(date_col: str, time_col: str) -> str:
    """SQL text of :func:`kickoff` over two column names."""
    day = f"try_to_date(`{date_col}`, '{DATE_FORMAT}')"
    return (
        f"CASE WHEN `{time_col}` RLIKE '^[0-9]{{2}}:[0-9]{{2}}$' THEN try_make_timestamp_ntz("
        f"year({day}), month({day}), dayofmonth({day}), "
        f"CAST(substr(`{time_col}`, 1, 2) AS INT), CAST(substr(`{time_col}`, 4, 2) AS INT), 0) END"
    )


def format_day(day: Column) -> Column:
    return F.date_format(day, DATE_FORMAT)


def as_date(value: str | _dt.date | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def day_end(value: str | _dt.date) -> Column:
    """Last instant of a day, as a timestamp without zone (inclusive bound)."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(_dt.datetime.combine(value, _dt.time(23, 59, 59, 999999))).cast("timestamp_ntz")


def within_lookback(day: Column, as_of: Column, days: int | None) -> Column:
    """``as_of - days <= day <= as_of``; both ends count. ``days=None`` keeps all
    non-null days."""
    if days is None:
        return day.isNotNull()
    return day.between(F.date_sub(as_of, days), as_of)


def complete_listing_date(time_text: Column, season: Column, as_of: Column, kind: Column) -> Column:
    """Year-complete the ``dd.MM.`` prefix of a listing time text.

    A season without ``/`` names its year (first four-digit number, else the
    ``as_of`` year). A split season uses the ``as_of`` year, plus one on fixtures
    pages for a month-day before ``as_of``'s and minus one on results pages for a
    month-day after it. Month and day are compared before the date is built, so
    29 February resolves against the target year. Non-existent dates are null.
    """
    dm = F.regexp_extract(time_text, r"^([0-9]{2})\.([0-9]{2})\.", 0)
    day = F.when(dm != "", F.substring(dm, 1, 2).cast("int"))
    month = F.when(dm != "", F.substring(dm, 4, 2).cast("int"))
    md = month * 100 + day
    as_of_md = F.month(as_of) * 100 + F.dayofmonth(as_of)
    named_year = F.regexp_extract(season, r"([0-9]{4})", 1)
    split = season.contains("/")
    year = (
        F.when(~split & (named_year != ""), named_year.cast("int"))
        .when(~split, F.year(as_of))
        .when((kind == "fixtures") & (md < as_of_md), F.year(as_of) + 1)
        .when((kind == "results") & (md > as_of_md), F.year(as_of) - 1)
        .otherwise(F.year(as_of))
    )
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(day.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))
