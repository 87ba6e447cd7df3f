"""Interval allocation: cut readings at period boundaries or spread them over days.

All operators are narrow (``explode`` of a bounded, clamped sequence) except the sweep-line
daily totals, which aggregate boundary events per key and day before one shuffle. None of them
emits a row per covered day per reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Exact sums for the sweep line: +rate and -rate cancel without rounding residue.
SWEEP_DECIMAL = "decimal(38,18)"


def day_count(start: str = "start_date", end: str = "end_date") -> Column:
    """Whole days from start to end, end exclusive (negative when reversed)."""
    return F.datediff(F.col(end), F.col(start))


def safe_rate(quantity: str | Column, days: str | Column) -> Column:
    """quantity / days, null when days is 0 or the quantity is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    d = F.col(days) if isinstance(days, str) else days
    return F.when(d != 0, q / d)


def _year_end_after(d: Column) -> Column:
    """Next 31 December strictly after ``d``."""
    return F.make_date(F.year(F.date_add(d, 1)), F.lit(12), F.lit(31))


def yearly_pieces(df: DataFrame, min_year: int = 2010, start: str = "start_date", end: str = "end_date",
                  rate: str = "rate") -> DataFrame:
    """Cut each reading at every 1 January, with the yearly job's day counting.

    Pieces start at the reading start and at each 1 January after it up to the end. Every
    piece but the last ends on the next 31 December strictly after its start; the last ends
    at the reading end. Pieces crossing a year (a start on 31 December) and pieces before
    ``min_year`` are dropped. A reversed reading is one piece with negative days.
    Adds ``piece_start``, ``piece_end``, ``year``, ``days`` and ``quantity``.
    """
    s, e = F.col(start), F.col(end)
    first_year = F.greatest(F.year(s), F.lit(min_year))
    last_year = F.greatest(F.year(e), F.year(s))
    pieces = (
        df.filter(F.year(e) >= min_year)
        .withColumn("__y1", last_year)
        .withColumn("__y0", first_year)
        .filter(F.col("__y0") <= F.col("__y1"))
        .withColumn("year", F.explode(F.sequence(F.col("__y0"), F.col("__y1"))))
        .withColumn("piece_start", F.when(F.col("year") == F.year(s), s).otherwise(F.make_date("year", F.lit(1), F.lit(1))))
        .withColumn("piece_end", F.when(F.col("year") == F.col("__y1"), e).otherwise(_year_end_after(F.col("piece_start"))))
        .filter(F.year("piece_end") == F.col("year"))
        .withColumn("days", F.datediff("piece_end", "piece_start"))
        .withColumn("quantity", F.coalesce(F.col("days") * F.col(rate), F.lit(0.0)))
        .drop("__y0", "__y1")
    )
    return pieces


def monthly_pieces(df: DataFrame, min_year: int = 2010, start: str = "start_date", end: str = "end_date",
                   rate: str = "rate") -> DataFrame:
    """The yearly rules applied to months: cut at each first of a month.

    Each piece but the last ends on the last day of a month strictly after its start.
    Pieces whose two ends fall in different months, or before ``min_year``, are dropped.
    Adds ``piece_start``, ``piece_end``, ``month`` (first day), ``days`` and ``quantity``.
    """
    s, e = F.col(start), F.col(end)
    m_start = F.year(s) * 12 + F.month(s) - 1
    m_end = F.year(e) * 12 + F.month(e) - 1
    first = F.greatest(m_start, F.lit(min_year * 12))
    last = F.greatest(m_end, m_start)
    pieces = (
        df.filter(F.year(e) >= min_year)
        .withColumn("__m0", first)
        .withColumn("__m1", last)
        .withColumn("__ms", m_start)
        .filter(F.col("__m0") <= F.col("__m1"))
        .withColumn("__m", F.explode(F.sequence(F.col("__m0"), F.col("__m1"))))
        .withColumn(
            "piece_start",
            F.when(F.col("__m") == F.col("__ms"), s).otherwise(
                F.make_date(F.floor(F.col("__m") / 12).cast("int"), (F.col("__m") % 12 + 1).cast("int"), F.lit(1))
            ),
        )
        .withColumn("piece_end", F.when(F.col("__m") == F.col("__m1"), e).otherwise(F.last_day(F.date_add("piece_start", 1))))
        .filter((F.year("piece_end") == F.year("piece_start")) & (F.month("piece_end") == F.month("piece_start")))
        .withColumn("month", F.trunc("piece_start", "month"))
        .withColumn("days", F.datediff("piece_end", "piece_start"))
        .withColumn("quantity", F.coalesce(F.col("days") * F.col(rate), F.lit(0.0)))
        .drop("__m0", "__m1", "__ms", "__m")
    )
    return pieces


def exact_yearly_shares(df: DataFrame, min_year: int = 2010, start: str = "start_date", end: str = "end_date",
                        quantity: str = "consumption") -> DataFrame:
    """Allocate [start, end) to calendar years by exact day overlap; shares sum to the quantity.

    Reversed readings are excluded; a zero-length reading books its quantity on its day's year
    with 0 days. Adds ``year``, ``days`` and ``quantity`` (the share).
    """
    s, e = F.col(start), F.col(end)
    length = F.datediff(e, s)
    last_year = F.when(length > 0, F.year(F.date_sub(e, 1))).otherwise(F.year(s))
    out = (
        df.filter(s.isNotNull() & e.isNotNull() & (e >= s) & F.col(quantity).isNotNull())
        .withColumn("__len", length)
        .withColumn("__y1", last_year)
        .withColumn("__y0", F.greatest(F.year(s), F.lit(min_year)))
        .filter(F.col("__y0") <= F.col("__y1"))
        .withColumn("year", F.explode(F.sequence(F.col("__y0"), F.col("__y1"))))
        .withColumn(
            "days",
            F.when(F.col("__len") == 0, F.lit(0)).otherwise(
                F.datediff(
                    F.least(e, F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))),
                    F.greatest(s, F.make_date("year", F.lit(1), F.lit(1))),
                )
            ),
        )
        .withColumn(
            "__share",
            F.when(F.col("__len") == 0, F.col(quantity)).otherwise(F.col(quantity) * F.col("days") / F.col("__len")),
        )
    )
    return out.withColumn("quantity", F.col("__share")).drop("__len", "__y0", "__y1", "__share")


def inclusive_year_overlap(df: DataFrame, min_date: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Days of [least(start, end), greatest(start, end)] (both ends included) per calendar year.

    This is the yearly total of a per-day spread without materialising the days: the daily
    rate times ``days`` equals the sum of that rate over the year's covered days. Only days on
    or after ``min_date`` count. Adds ``year`` and ``days``.
    """
    lo_all = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    lo = F.greatest(lo_all, F.to_date(F.lit(min_date)))
    return (
        df.withColumn("__lo", lo)
        .withColumn("__hi", hi)
        .filter(F.col("__lo") <= F.col("__hi"))
        .withColumn("year", F.explode(F.sequence(F.year("__lo"), F.year("__hi"))))
        .withColumn(
            "days",
            F.datediff(
                F.least(F.col("__hi"), F.make_date("year", F.lit(12), F.lit(31))),
                F.greatest(F.col("__lo"), F.make_date("year", F.lit(1), F.lit(1))),
            )
            + 1,
        )
        .drop("__lo", "__hi")
    )


def sweep_daily_totals(df: DataFrame, keys: Sequence[str], first_day: str, last_day: str, value: str,
                       out: str = "total") -> DataFrame:
    """Per key and day, the sum of ``value`` over intervals [first_day, last_day] covering that day.

    Sweep line: each interval emits (+value, +1) on its first day and (-value, -1) on the day
    after its last. Events are summed per key and day (combined map-side, so a key holding many
    identical intervals shrinks before the shuffle), a running sum over each key's event days
    gives the level of every segment between events, and only covered segments are expanded to
    days. Output size is the result size; no per-reading day rows exist. Sums run in decimal so
    that a level returning to zero is exactly zero. Intervals with last_day < first_day are
    ignored. A null value counts as 0 but still covers its days.
    """
    v = F.coalesce(F.col(value), F.lit(0.0)).cast(SWEEP_DECIMAL)
    base = df.filter(F.col(first_day).isNotNull() & F.col(last_day).isNotNull() & (F.col(first_day) <= F.col(last_day)))
    # Both boundary events of an interval come from one pass over the input (no union, no rescan).
    both = F.array(
        F.struct(F.col(first_day).alias("day"), v.alias("dv"), F.lit(1).alias("dn")),
        F.struct(F.date_add(F.col(last_day), 1).alias("day"), (-v).alias("dv"), F.lit(-1).alias("dn")),
    )
    events = (
        base.select(*keys, F.explode(both).alias("__e"))
        .select(*keys, "__e.day", "__e.dv", "__e.dn")
        .groupBy(*keys, "day")
        .agg(F.sum("dv").alias("dv"), F.sum("dn").alias("dn"))
    )
    w = Window.partitionBy(*keys).orderBy("day")
    levels = (
        events.withColumn("level", F.sum("dv").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("cover", F.sum("dn").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_day", F.lead("day").over(w))
        .filter((F.col("cover") > 0) & F.col("next_day").isNotNull())
    )
    return levels.select(
        *keys,
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("day"),
        F.col("level").cast("double").alias(out),
    )
