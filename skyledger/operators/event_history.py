"""What belongs to a maintenance event, and how long parts lasted between failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import seconds_between
from skyledger.operators.merge import latest_by_key
from skyledger.sources.schemas import UNSCHEDULED_EVENT_KINDS

EVENT_RECORD = ["aircraft_registration", "kind", "start_time", "duration_seconds"]


def event_case_files(maintenance_events: DataFrame, operation_interruptions: DataFrame, attachments: DataFrame) -> DataFrame:
    """Each event's current record, the flights it hit and the files attached to it.

    Attachments of events that no table has get a row with ``known`` false.
    Records, flights and files are stacked and meet in one aggregation, whose
    partial results drop repeats before the shuffle.
    """
    newest_first = ["loaded_at", "duration_seconds", "start_time", "aircraft_registration", "kind"]
    record = F.struct(*newest_first)
    parts = [
        maintenance_events.select("maintenance_id", record.alias("record")),
        operation_interruptions.select("maintenance_id", record.alias("record"), "flight_id"),
        attachments.select(F.col("event").alias("maintenance_id"), F.lower("file").alias("file")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    cases = stacked.where(F.col("maintenance_id").isNotNull()).groupBy(F.rtrim("maintenance_id").alias("maintenance_id"))
    return cases.agg(
        F.max("record").alias("record"),
        F.array_sort(F.collect_set("flight_id")).alias("flight_ids"),
        F.array_sort(F.collect_set("file")).alias("files"),
    ).select("maintenance_id", F.col("record").isNotNull().alias("known"), *[F.col(f"record.{c}").alias(c) for c in EVENT_RECORD], "flight_ids", "files")


def failures(events: DataFrame) -> DataFrame:
    """Distinct unplanned events per aircraft, subsystem and start, in their last loaded version.

    ``events`` is the parent scan.  Events without an id have no other versions.
    """
    newest = F.max("loaded_at").over(Window.partitionBy("maintenance_id"))
    named = events.where(F.col("maintenance_id").isNotNull()).withColumn("newest", newest).where("loaded_at = newest").drop("newest")
    counting = named.unionByName(events.where(F.col("maintenance_id").isNull()))
    found = counting.where(F.col("kind").isin(*UNSCHEDULED_EVENT_KINDS) & F.col("start_time").isNotNull())
    return found.select("aircraft_registration", F.rtrim("subsystem").alias("subsystem"), "start_time").where("subsystem <> ''").distinct()


def flown_before(moments: DataFrame, flights: DataFrame) -> DataFrame:
    """Seconds and cycles that each aircraft had flown before each moment (aircraft_registration, start_time).

    Like a meter reading: the flights of the moment's month before it, plus the
    totals of the earlier months.  So no task needs all flights of one aircraft.
    """
    aircraft, month = "aircraft_registration", F.trunc(F.to_date("start_time"), "month")
    legs = flights.select(aircraft, F.col("scheduled_departure").alias("start_time"), F.lit(1).alias("leg"), F.coalesce("seconds", F.lit(0)).alias("seconds"), F.coalesce(F.when(~F.col("cancelled"), 1), F.lit(0)).alias("cycles"))
    points = moments.select(aircraft, "start_time").distinct().select("*", *[F.lit(0).alias(c) for c in ("leg", "seconds", "cycles")])
    both = legs.unionByName(points).withColumn("month", month)
    # At the same second, a moment comes before the flight.
    until = Window.partitionBy(aircraft, "month").orderBy("start_time", "leg").rowsBetween(Window.unboundedPreceding, 0)
    readings = both.select(aircraft, "start_time", "month", "leg", *[F.sum(c).over(until).alias(c) for c in ("seconds", "cycles")]).where("leg = 0")
    earlier = Window.partitionBy(aircraft).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = both.groupBy(aircraft, "month").agg(F.sum("seconds").alias("s"), F.sum("cycles").alias("c"))
    months = months.select(aircraft, "month", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("s", "c")])
    return readings.join(months, [aircraft, "month"]).select(
        aircraft, "start_time", (F.col("seconds") + F.col("s_before")).alias("seconds"), (F.col("cycles") + F.col("c_before")).alias("cycles")
    )


def hours_between_failures(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Hours and cycles flown between each failure of a subsystem and the one before.

    Flights count in their last loaded version, by their scheduled departure.
    Both figures are NULL for a subsystem's first failure.
    """
    flown = seconds_between("actual_departure", "actual_arrival").alias("seconds")
    legs = latest_by_key(flights.select("flight_id", "loaded_at", "aircraft_registration", "scheduled_departure", "cancelled", flown), "flight_id")
    found = failures(events)
    read = found.join(flown_before(found, legs), ["aircraft_registration", "start_time"])
    part = Window.partitionBy("aircraft_registration", "subsystem").orderBy("start_time")
    since = lambda c: F.col(c) - F.lag(c).over(part)
    return read.select(
        "aircraft_registration",
        "subsystem",
        "start_time",
        F.lag("start_time").over(part).alias("previous_start"),
        (since("seconds") / 3600).alias("hours_between"),
        since("cycles").alias("cycles_between"),
    )
