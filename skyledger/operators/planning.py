"""Maintenance planning: conflicts, use of planned ground time, and recurring work.

Intervals are half-open, ``[start, end)``; those that do not end after they
start are ignored.  They are cut at calendar borders before anything is
grouped, so a group never holds more than one aircraft's day or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import day_start, plus_seconds, ratio, seconds_between
from skyledger.operators.merge import latest_by_key
from skyledger.sources.schemas import SCHEDULED_EVENT_KINDS

MICROSECONDS_PER_DAY = 86400 * 10**6


def _by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Each interval once for every day it touches."""
    valid = intervals.where(F.col(end) > F.col(start))
    return valid.withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))


def slot_overlaps(maintenance_slots: DataFrame, flights: DataFrame) -> DataFrame:
    """Maintenance slots that share time with another slot or a scheduled flight.

    Both sides meet on (aircraft, day) and a pair is reported on the day its
    shared time begins, so each pair appears once and an aircraft's whole
    history is never compared with itself.  Repeated slots count once and a
    flight counts as last loaded.
    """
    planned = maintenance_slots.select(
        "aircraft_registration",
        F.col("scheduled_departure").alias("slot_start"),
        F.col("scheduled_arrival").alias("slot_end"),
    ).distinct()
    slots = _by_day(planned, "slot_start", "slot_end")
    current = latest_by_key(
        flights.select("flight_id", "loaded_at", "aircraft_registration", "scheduled_departure", "scheduled_arrival"),
        "flight_id",
    )
    partners = _by_day(
        planned.select(
            "aircraft_registration",
            F.lit("maintenance").alias("other"),
            F.lit(None).cast("string").alias("flight_id"),
            F.col("slot_start").alias("other_start"),
            F.col("slot_end").alias("other_end"),
        ).unionByName(
            current.select(
                "aircraft_registration",
                F.lit("flight").alias("other"),
                "flight_id",
                F.col("scheduled_departure").alias("other_start"),
                F.col("scheduled_arrival").alias("other_end"),
            )
        ),
        "other_start",
        "other_end",
    )
    start, end = F.greatest("slot_start", "other_start"), F.least("slot_end", "other_end")
    in_order = F.struct("slot_start", "slot_end") < F.struct("other_start", "other_end")
    return (
        slots.join(partners, ["aircraft_registration", "day"])
        .where((start < end) & (F.to_date(start) == F.col("day")) & ((F.col("other") == "flight") | in_order))
        .select(
            "aircraft_registration",
            "slot_start",
            "slot_end",
            "other",
            "flight_id",
            "other_start",
            "other_end",
            seconds_between(start, end).alias("overlap_seconds"),
        )
    )


def _steps(intervals: DataFrame, planned: int, actual: int) -> DataFrame:
    """(aircraft, month, instant, planned, actual): +1 where an interval's part of a month begins, -1 where it ends."""
    months = intervals.where(F.col("end") > F.col("start")).withColumn(
        "month_start",
        F.explode(
            F.sequence(F.trunc(F.to_date("start"), "month"), F.trunc(F.to_date("end"), "month"), F.expr("INTERVAL 1 MONTH"))
        ),
    )
    lo = F.greatest(F.col("start"), day_start("month_start"))
    hi = F.least(F.col("end"), day_start(F.add_months("month_start", 1)))
    ends = F.array(F.struct(lo.alias("at"), F.lit(1).alias("step")), F.struct(hi.alias("at"), F.lit(-1).alias("step")))
    return months.where(lo < hi).select("aircraft_registration", "month_start", F.explode(ends).alias("e")).select(
        "aircraft_registration",
        "month_start",
        "e.at",
        (F.col("e.step") * planned).alias("planned"),
        (F.col("e.step") * actual).alias("actual"),
    )


def planned_ground_time_use(maintenance_slots: DataFrame, events: DataFrame) -> DataFrame:
    """Planned maintenance time, actual scheduled maintenance, and the time that is both, per aircraft-month.

    Running totals of open intervals tell at each instant whether time is
    planned, used or both, so overlapping or repeated intervals count once.
    Only instants at which something begins or ends reach the window.
    """
    planned = maintenance_slots.select(
        "aircraft_registration", F.col("scheduled_departure").alias("start"), F.col("scheduled_arrival").alias("end")
    )
    actual = events.where(F.col("kind").isin(*SCHEDULED_EVENT_KINDS)).select(
        "aircraft_registration", F.col("start_time").alias("start"), plus_seconds("start_time", "duration_seconds").alias("end")
    )
    key = ["aircraft_registration", "month_start"]
    instants = (
        _steps(planned, 1, 0)
        .unionByName(_steps(actual, 0, 1))
        .groupBy(*key, "at")
        .agg(F.sum("planned").alias("planned"), F.sum("actual").alias("actual"))
    )
    in_order = Window.partitionBy(*key).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = instants.select(
        *key,
        F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(in_order)).alias("length"),
        (F.sum("planned").over(so_far) > 0).alias("is_planned"),
        (F.sum("actual").over(so_far) > 0).alias("is_actual"),
    )
    days = lambda when: F.coalesce(F.sum(F.when(when, F.col("length"))), F.lit(0)) / MICROSECONDS_PER_DAY
    per_month = spans.groupBy(*key).agg(
        days(F.col("is_planned")).alias("planned_days"),
        days(F.col("is_actual")).alias("actual_days"),
        days(F.col("is_planned") & F.col("is_actual")).alias("used_days"),
    )
    return per_month.select(
        "aircraft_registration",
        F.year("month_start").cast("smallint").alias("year"),
        F.month("month_start").cast("smallint").alias("month"),
        "planned_days",
        "actual_days",
        "used_days",
        ratio(F.col("used_days"), F.col("planned_days")).alias("used_share"),
    )


def _flights_since(orders: DataFrame, flights: DataFrame, as_of) -> DataFrame:
    """(aircraft_registration, execution_date, flown): flights after each date on which an order was executed.

    Flights are counted per aircraft and day first; the running total then
    sees at most one row per aircraft and day.
    """
    columns = ["flight_id", "loaded_at", "aircraft_registration", "scheduled_departure", "cancelled"]
    day = F.to_date("scheduled_departure")
    flown = latest_by_key(flights.select(*columns), "flight_id").where(~F.col("cancelled") & (day < as_of))
    per_day = flown.groupBy("aircraft_registration", day.alias("execution_date")).agg(F.count("*").alias("n"))
    dates = orders.select("aircraft_registration", "execution_date", F.lit(0).cast("bigint").alias("n"))
    points = per_day.unionByName(dates).groupBy("aircraft_registration", "execution_date").agg(F.sum("n").alias("n"))
    later = Window.partitionBy("aircraft_registration").orderBy(F.desc("execution_date")).rowsBetween(Window.unboundedPreceding, -1)
    return points.select("aircraft_registration", "execution_date", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("flown"))


def recurring_orders_due(forecasted_orders: DataFrame, flights: DataFrame, as_of: str) -> DataFrame:
    """How much of its interval each recurring order has used at ``as_of``, and whether it is due.

    An executed order is due again once its days or flights are used up; for
    other units nothing is known.  One never executed is due past its deadline.
    """
    at = F.lit(as_of).cast("date")
    executed = F.coalesce(F.col("execution_date") < at, F.lit(False))
    by_flights = forecasted_orders.where(executed & (F.col("frequency_units") == "Flights"))
    counted = _flights_since(by_flights, flights, at)
    used = F.when(executed & (F.col("frequency_units") == "Days"), F.date_diff(at, F.col("execution_date"))).when(
        executed & (F.col("frequency_units") == "Flights"), F.coalesce("flown", F.lit(0))
    )
    rows = forecasted_orders.join(counted, ["aircraft_registration", "execution_date"], "left").withColumn("used", used.cast("bigint"))
    remaining = F.col("frequency") - F.col("used")
    return rows.select(
        "work_order_id",
        "aircraft_registration",
        "frequency",
        "frequency_units",
        "forecasted_man_hours",
        "used",
        remaining.alias("remaining"),
        F.when(executed, remaining <= 0).otherwise(F.coalesce(F.col("deadline") < at, F.lit(False))).alias("due"),
    )
