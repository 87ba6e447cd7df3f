"""Watches over meters and network: uncovered periods, suspected leaks, register faults and water that no meter accounts for.

An object may hold a large share of all readings. Its readings are therefore reduced map-side, by day, by value or to a
few totals, before anything is done in the order of its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapwise.functions.parse import utc_day
from tapwise.operators.stats import exact_quantiles
from tapwise.plans.readings import distinct_readings

OBJECT = "object_id"
ZONE = "zone_id"
READINGS_A_TASK = 500_000


def tasks_for(readings: DataFrame) -> int:
    """As many tasks as keep the readings of each few, and no fewer than the session's shuffle partitions."""
    return max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-readings.count() // READINGS_A_TASK))


def dated_readings(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per reading id that covers at least a day, with its ``days``."""
    dealt = readings.filter(F.col("start_date") < F.col("end_date")).select("consumption_id", OBJECT, "start_date", "end_date", "consumption")
    rows = distinct_readings(dealt.repartition(tasks or tasks_for(readings), "consumption_id"))
    return rows.withColumn("days", F.datediff("end_date", "start_date"))


def missing_consumption_estimates(readings: DataFrame) -> DataFrame:
    """Periods within an object's history that no reading covers, with its mean daily consumption over them.

    A reading adds one on its first day and takes one off behind its last. Summed by day, these changes give the
    number of readings that cover each day, so overlapping and nested readings need no comparison with each other.
    """
    known = F.col("consumption").isNotNull()
    change = lambda day, by, days, amount: F.struct(F.col(day).alias("day"), F.lit(by).alias("by"), days.alias("days"), amount.alias("amount"))
    nothing = F.lit(None).cast("double")
    ends = F.array(
        change("start_date", 1, F.when(known, F.col("days")), F.col("consumption")), change("end_date", -1, nothing.cast("int"), nothing)
    )
    tasks = tasks_for(readings)
    changes = dated_readings(readings, tasks).select(OBJECT, F.explode(ends).alias("e")).select(OBJECT, "e.*").repartition(tasks, OBJECT, "day")
    by_day = changes.groupBy(OBJECT, "day").agg(F.sum("by").alias("by"), F.sum("days").alias("days"), F.sum("amount").alias("amount")).repartition(tasks, OBJECT)
    history, whole = Window.partitionBy(OBJECT).orderBy("day"), Window.partitionBy(OBJECT)
    rows = by_day.select(
        OBJECT, "day", F.sum("by").over(history).alias("covering"), F.lead("day").over(history).alias("next"),
        (F.sum("amount").over(whole) / F.sum("days").over(whole)).alias("rate"),
    ).filter("covering = 0 AND next IS NOT NULL")
    days = F.datediff("next", "day")
    return rows.select(OBJECT, F.col("day").alias("gap_start"), F.date_sub("next", 1).alias("gap_end"), days.alias("days"), (days * F.col("rate")).alias("estimate"))


def object_leak_suspects(readings: DataFrame, least_history: int = 4, k: float = 1.5) -> DataFrame:
    """Objects whose latest reading lies above the upper fence of their earlier daily rates."""
    rows = dated_readings(readings).filter("consumption IS NOT NULL").withColumn("rate", F.col("consumption") / F.col("days"))
    order = F.struct("end_date", "start_date", "consumption_id")
    latest = rows.groupBy(OBJECT).agg(F.max(F.struct(order.alias("place"), "rate", "days")).alias("last"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > least_history)
    history = rows.join(latest.select(OBJECT, F.col("last.place.consumption_id").alias("last_id")), OBJECT).filter(F.col("consumption_id") != F.col("last_id"))
    fences = exact_quantiles(history, [OBJECT], "rate", [0.25, 0.75]).select(OBJECT, (F.col("q1") + k * (F.col("q1") - F.col("q0"))).alias("upper"))
    found = latest.join(fences, OBJECT).filter(F.col("last.rate") > F.col("upper"))
    return found.select(
        OBJECT, "last.place.consumption_id", "last.place.end_date", "last.rate", "upper", ((F.col("last.rate") - F.col("upper")) * F.col("last.days")).alias("excess")
    )


def register_reconciliation(register: DataFrame, readings: DataFrame) -> DataFrame:
    """Every point on which the object register and the readings disagree, one row per object and issue."""
    rows = distinct_readings(readings, ["consumption_id", OBJECT, "start_date", "end_date", "object_type"])
    place = F.when(F.col("object_type").isNotNull(), F.struct("end_date", "start_date", "consumption_id", "object_type"))
    metered = rows.groupBy(OBJECT).agg(F.count(F.lit(1)).alias("n"), F.max(place)["object_type"].alias("read_type"))
    listed = register.select(OBJECT, F.col("object_type").alias("listed_type"), "readings_count", F.lit(True).alias("listed"))
    both, text = metered.join(listed, OBJECT, "full"), lambda c: F.col(c).cast("string")
    issue = lambda name, when, registered, found: F.when(when, F.struct(F.lit(name).alias("issue"), registered.alias("registered"), found.alias("found")))
    in_both = F.col("listed").isNotNull() & F.col("n").isNotNull()
    issues = F.array(
        issue("not_in_register", F.col("listed").isNull(), F.lit(None).cast("string"), text("n")),
        issue("never_read", F.col("n").isNull(), text("readings_count"), F.lit("0")),
        issue("count_differs", in_both & (F.col("readings_count") != F.col("n")), text("readings_count"), text("n")),
        issue("type_differs", in_both & (F.col("listed_type") != F.col("read_type")), F.col("listed_type"), F.col("read_type")),
    )
    return both.select(OBJECT, F.explode(F.array_compact(issues)).alias("i")).select(OBJECT, "i.*")


def supply_billing_balance(monthly: DataFrame, readings: DataFrame, first: str = "2010-01-31", last: str = "2020-08-31") -> DataFrame:
    """Water supplied and metered per month, and the share over a year that no meter accounts for.

    A reading is spread evenly over its days; each month it touches gets its share.
    """
    months = lambda lo, hi: F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month")))
    start, end = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    # Only months in range are opened, so a reading is never more than these rows.
    rows = dated_readings(readings).filter(F.col("consumption").isNotNull() & (F.col("end_date") > F.trunc(start, "month")) & (F.col("start_date") <= end))
    touched = rows.withColumn("month", months(F.greatest("start_date", start), F.least(F.date_sub("end_date", 1), end)))
    inside = F.datediff(F.least("end_date", F.add_months("month", 1)), F.greatest("start_date", "month"))
    metered = touched.groupBy(F.last_day("month").alias("month_end")).agg(F.sum(F.col("consumption") / F.col("days") * inside).alias("metered"))
    supplied = monthly.groupBy("month_end").agg(F.sum("demand").alias("supplied"))
    every = monthly.sparkSession.range(1).select(months(start, end).alias("m")).select(F.last_day("m").alias("month_end"))
    table = every.join(supplied, "month_end", "left").join(metered, "month_end", "left").na.fill(0.0, ["supplied", "metered"]).withColumn("unmetered", F.col("supplied") - F.col("metered"))
    # One row per month of the fixed range, so a single ordered window is small at any data size.
    year = Window.orderBy("month_end").rowsBetween(-11, 0)
    share = F.sum("unmetered").over(year) / F.nullif(F.sum("supplied").over(year), F.lit(0.0))
    return table.withColumn("share_12m", F.when(F.count(F.lit(1)).over(year) == 12, share))


def local_clock(ts: str) -> tuple[Column, Column]:
    """Local date and hour of an instant: UTC+1, and UTC+2 between the last Sundays of March and October."""
    day, hour = utc_day(ts), F.floor(F.unix_micros(ts) / 3_600_000_000)
    change = lambda month: F.unix_date(F.date_sub(F.next_day(F.make_date(F.year(day), F.lit(month), F.lit(31)), "Sun"), 7)) * 24 + 1
    local = hour + F.when((hour >= change(3)) & (hour < change(10)), 2).otherwise(1)
    return F.date_from_unix_date(F.floor(local / 24).cast("int")), F.pmod(local, F.lit(24))


def middle(values: Column) -> Column:
    """Median of an array; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def zone_night_flow(telemetry: DataFrame, nights: tuple[int, int] = (2, 5)) -> DataFrame:
    """Median flow at night per zone and local month, and how far it exceeds the zone's usual share of all flow.

    A zone's month is bounded by its minutes, so its median is taken in one group.
    """
    day, hour = local_clock("ts")
    rows = telemetry.filter("demand_m3 IS NOT NULL").select(ZONE, "demand_m3", F.last_day(day).alias("month_end"), ((hour >= nights[0]) & (hour < nights[1])).alias("night"))
    months = rows.groupBy(ZONE, "month_end").agg(F.median(F.when(F.col("night"), F.col("demand_m3"))).alias("night_flow"), F.median("demand_m3").alias("all_flow")).filter("night_flow IS NOT NULL")
    number = F.year("month_end") * 12 + F.month("month_end")
    before = Window.partitionBy(ZONE).orderBy(number).rangeBetween(-12, -1)
    shares = F.collect_list(F.col("night_flow") / F.nullif("all_flow", F.lit(0.0))).over(before)
    return months.withColumn("usual_share", middle(shares)).withColumn("excess", F.col("night_flow") - F.col("usual_share") * F.col("all_flow"))
