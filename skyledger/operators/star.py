"""Star schema: aircraft and calendar dimensions and the three facts.

Facts keep one row per source row (tables are bags: exact repeats are real
facts and are never removed) and carry durations as whole seconds, so every
later sum is exact; hours, minutes and days appear only in outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import blank_to_null, date_key, seconds_between
from skyledger.sources.schemas import SCHEDULED_EVENT_KINDS, UNSCHEDULED_EVENT_KINDS

# Delay bounds of the SQL rule (15 minutes to 6 hours, inclusive), in seconds.
DELAY_MIN_SECONDS = 900
DELAY_MAX_SECONDS = 21600


def dim_aircraft(fleet: DataFrame) -> DataFrame:
    """One row per registration with its model and manufacturer.

    The lookup may list a registration several times with different models.
    The registration's most frequent (model, manufacturer) pair wins, exact
    repeats counting; ties go to the lowest model, then the lowest
    manufacturer, NULL ranking last.  Strings are trimmed, empty ones NULL.
    """
    pairs = fleet.select(
        blank_to_null("aircraft_reg_code").alias("aircraft_registration"),
        blank_to_null("aircraft_model").alias("model"),
        blank_to_null("manufacturer").alias("manufacturer"),
    ).groupBy("aircraft_registration", "model", "manufacturer").count()
    pick = Window.partitionBy("aircraft_registration").orderBy(
        F.desc("count"), F.asc_nulls_last("model"), F.asc_nulls_last("manufacturer")
    )
    return (
        pairs.withColumn("_rank", F.row_number().over(pick))
        .where(F.col("_rank") == 1)
        .select("aircraft_registration", "model", "manufacturer")
    )


def activity_dates(flights: DataFrame, logbook_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Dates of activity: flight departures, logbook reports and event starts."""
    return (
        flights.select(F.to_date("scheduled_departure").alias("date"))
        .unionByName(logbook_orders.select(F.col("reporting_date").alias("date")))
        .unionByName(events.select(F.to_date("start_time").alias("date")))
    )


def activity_range(flights: DataFrame, logbook_orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row: first and last activity day (``first_date``, ``last_date``)."""
    return activity_dates(flights, logbook_orders, events).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def calendar(flights: DataFrame, logbook_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last activity day, without gaps.

    The range is a one-row global aggregate (partial per task, so it scales),
    then expanded in place with ``sequence``; days without activity appear too.
    """
    return activity_range(flights, logbook_orders, events).select(
        F.explode(F.sequence("first_date", "last_date")).alias("date")
    )


def dim_time(days: DataFrame) -> DataFrame:
    """Star calendar: integer key yyyyMMdd with day, month and year."""
    return days.select(
        date_key("date").alias("time_id"),
        F.dayofmonth("date").cast("smallint").alias("day"),
        F.month("date").cast("smallint").alias("month"),
        F.year("date").cast("smallint").alias("year"),
    )


def fact_flight(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per flight record, with durations in whole seconds.

    ``flight_seconds`` is actual arrival minus actual departure and
    ``delay_seconds`` actual minus scheduled departure (negative when early);
    both NULL without the times they need.  ``delayed`` applies the prose rule
    (a delay code and strictly between 15 minutes and 6 hours); ``departed``
    tells whether the flight has an actual departure.  The day is the
    scheduled departure date and the airport the departure airport.
    ``keep`` names source columns to carry along (such as ``loaded_at``).
    """
    delay = seconds_between("scheduled_departure", "actual_departure")
    return flights.select(
        "flight_id",
        "aircraft_registration",
        date_key(F.to_date("scheduled_departure")).alias("time_id"),
        F.col("departure_airport").alias("airport_id"),
        seconds_between("actual_departure", "actual_arrival").alias("flight_seconds"),
        delay.alias("delay_seconds"),
        "cancelled",
        F.coalesce(
            F.col("delay_code").isNotNull() & (delay > DELAY_MIN_SECONDS) & (delay < DELAY_MAX_SECONDS),
            F.lit(False),
        ).alias("delayed"),
        F.col("actual_departure").isNotNull().alias("departed"),
        *keep,
    )


def scheduled_flag(kind: str = "kind"):
    """True for planned kinds, False for unplanned ones, NULL for unknown kinds."""
    k = F.col(kind)
    return F.when(k.isin(*SCHEDULED_EVENT_KINDS), F.lit(True)).when(k.isin(*UNSCHEDULED_EVENT_KINDS), F.lit(False))


def fact_maintenance(events: DataFrame) -> DataFrame:
    """One row per out-of-service event with a start, booked to its start day.

    ``events`` is the parent scan of maintenance events and interruptions.
    The whole duration is booked to the start day, even when it runs on.
    """
    return events.where(F.col("start_time").isNotNull()).select(
        "maintenance_id",
        "aircraft_registration",
        date_key(F.to_date("start_time")).alias("time_id"),
        F.rtrim("airport").alias("airport_id"),
        "kind",
        scheduled_flag().alias("scheduled"),
        F.col("duration_seconds").alias("out_of_service_seconds"),
    )


def fact_logbook(logbook_orders: DataFrame) -> DataFrame:
    """One row per technical-logbook report, booked to its reporting day."""
    return logbook_orders.select(
        "work_order_id",
        "aircraft_registration",
        date_key("reporting_date").alias("time_id"),
        F.trim("execution_place").alias("airport_id"),
        "reporter_id",
        "reporter_class",
    )
