"""Parsing of exported text: decimal commas and dates, without raising on bad values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_comma(col: str | Column) -> Column:
    """Text with a decimal comma ('12,4') as a double; empty or non-numeric text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(F.translate(c, ",", "."))
    return F.when(text == "", F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def parse_date(col: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in ``fmt``; unparseable text becomes null so it can be quarantined."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, F.lit(fmt)) if hasattr(F, "try_to_date") else F.to_date(c, fmt)


def parse_utc(col: str | Column) -> Column:
    """ISO-8601 text, with or without its 'Z', as the instant it names in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(F.regexp_replace(c, "Z$", ""), F.lit("Z")))


def utc_day(ts: str | Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_instant(moment: dt.datetime) -> Column:
    """A naive date and time, read as UTC."""
    return F.timestamp_seconds(F.lit(int(moment.replace(tzinfo=dt.timezone.utc).timestamp())))
