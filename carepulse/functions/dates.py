"""Work-date parsing and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.functions.text import WHITESPACE


# Spreadsheet serial days count from this date; only serials in this range are accepted, so
# a stray integer is not read as a date thousands of years away.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN, SERIAL_MAX = 20000, 60000

_EIGHT_DIGITS = r"^[0-9]{8}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"
_MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_INTEGER = r"^[0-9]{1,9}$"


def serial_day_to_date(text: Column) -> Column:
    """An all-digit text in [20000, 60000] as days after 1899-12-30, else NULL."""
    n = F.when(text.rlike(_INTEGER), text.cast("int"))
    return F.when(n.between(SERIAL_MIN, SERIAL_MAX), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n))


def work_date_text(col: Column | str) -> Column:
    """A raw date text without outer whitespace and one trailing '.0'."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.btrim(c, F.lit(WHITESPACE))
    return F.when(t.endswith(".0"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """A date from year, month and day texts; NULL for impossible dates such as Feb 31.

    Spark's text-to-date cast checks the calendar and is much cheaper than a pattern-driven
    parser; it is only ever given texts assembled from digits here.
    """
    return F.concat_ws("-", year, month, day).try_cast("date")


def parse_work_date(col: Column | str) -> Column:
    """The first valid reading of a raw work date, else NULL.

    Formats, in order: yyyyMMdd; yyyy-MM-dd optionally followed by a time; M/d/yyyy (one or
    two digit month and day); a spreadsheet serial day in [20000, 60000]. Each format is
    guarded by a pattern so that no parser sees text it would read too eagerly, and impossible
    dates such as 20240231 give NULL instead of an error. The common case (eight digits) is
    tried first and stops the evaluation.
    """
    v = work_date_text(col)
    parts = F.split(v, "/")
    return F.coalesce(
        F.when(v.rlike(_EIGHT_DIGITS), _ymd(v.substr(1, 4), v.substr(5, 2), v.substr(7, 2))),
        F.when(v.rlike(_ISO_DATE), v.substr(1, 10).try_cast("date")),
        F.when(v.rlike(_MONTH_DAY_YEAR), _ymd(parts[2], parts[0], parts[1])),
        serial_day_to_date(v),
    )


def calendar_columns(date_col: Column | str) -> dict[str, Column]:
    """Calendar fields of a date: year, month, yyyy-MM, quarter, full English weekday."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return {
        "year": F.year(d),
        "month": F.month(d),
        "year_month": F.date_format(d, "yyyy-MM"),
        "quarter": F.quarter(d),
        "day_of_week": F.date_format(d, "EEEE"),
    }
