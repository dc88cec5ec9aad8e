"""Lenient date reading for register dates.

A cell is read with the first of these layouts that gives a real calendar date:
``yyyy-MM-dd`` (optionally followed by `` HH:mm:ss``), ``MM/dd/yyyy``,
``dd/MM/yyyy``, ``dd-MM-yyyy``, ``dd.MM.yyyy`` and ``dd-MMM-yyyy`` with an
English month abbreviation in any case. Anything else, including spreadsheet
serial numbers, is null. Each layout is guarded by a shape test so the parser
never accepts wider fields than the layout names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

# (shape of the text, Spark datetime pattern), in precedence order.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$", "dd.MM.yyyy"),
    (r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$", "dd-MMM-yyyy"),
]


def parse_date(c: Column) -> Column:
    t = strip_ws(c)
    attempts = []
    for shape, pattern in DATE_LAYOUTS:
        parsed = F.call_function("try_to_date", t, F.lit(pattern))
        attempts.append(F.when(t.rlike(shape), parsed))
    return F.coalesce(*attempts)


def slash_dates(c: Column) -> tuple[Column, Column]:
    """A text like 3/4/2024 read with the day first and with the month first; null where that gives no real date."""
    t = strip_ws(c)
    like = t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    day_first, month_first = (F.when(like, F.call_function("try_to_date", t, F.lit(p))) for p in ("d/M/yyyy", "M/d/yyyy"))
    return day_first, month_first


def weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(d) >= 5


def utc_format(ts: Column, pattern: str, session_tz: str) -> Column:
    """Format an instant as UTC wall-clock text whatever the session time zone."""
    if session_tz.upper() in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
        return F.date_format(ts, pattern)
    return F.date_format(F.to_utc_timestamp(ts, session_tz), pattern)
