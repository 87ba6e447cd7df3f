"""Calendar expressions: public holidays, period ends and month lengths, all as built-in Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus), as a date."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    ell = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ell) / 451).cast("int")
    month = F.floor((h + ell - 7 * m + 114) / 31).cast("int")
    day = (h + ell - 7 * m + 114) % 31 + 1
    return F.make_date(y, month, day)


def _sunday(d: Column) -> Column:
    return F.weekday(d) == 6


def kings_day(year: Column) -> Column:
    """27 April (26 if the 27th is a Sunday) from 2014; before that 30 April (29 if a Sunday)."""
    y = year.cast("int")
    new = F.make_date(y, F.lit(4), F.lit(27))
    old = F.make_date(y, F.lit(4), F.lit(30))
    return F.when(y >= 2014, F.when(_sunday(new), F.date_sub(new, 1)).otherwise(new)).otherwise(
        F.when(_sunday(old), F.date_sub(old, 1)).otherwise(old)
    )


def is_public_holiday(day: Column) -> Column:
    """True on a Dutch public holiday: New Year, Good Friday, Easter Sunday and Monday,
    Ascension, Whit Sunday and Monday, Christmas and Boxing Day, King's Day, and Liberation
    Day (5 May) in years divisible by 5."""
    y = F.year(day)
    easter = easter_sunday(y)
    offsets = [-2, 0, 1, 39, 49, 50]
    movable = F.lit(False)
    for off in offsets:
        movable = movable | (day == F.date_add(easter, off))
    mmdd = F.date_format(day, "MM-dd")
    fixed = mmdd.isin("01-01", "12-25", "12-26")
    liberation = (mmdd == "05-05") & (y % 5 == 0)
    return movable | fixed | liberation | (day == kings_day(y))


def days_in_month(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def next_year_end(d: Column) -> Column:
    """31 December strictly after ``d``."""
    return F.make_date(F.year(F.date_add(d, 1)), F.lit(12), F.lit(31))


def next_month_end(d: Column) -> Column:
    """Last day of a month strictly after ``d``."""
    return F.last_day(F.date_add(d, 1))
