"""Snowflake schema: day -> month calendar, people, and pre-aggregated daily facts.

Unlike the star, which books an out-of-service event to its start day, the
snowflake splits each event across the calendar days it covers, so monthly
figures of the two schemas differ when events cross month ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import (
    day_start,
    days_in_month,
    month_id,
    normalize_serial,
    person_id,
    plus_seconds,
    positive_ratio,
    seconds_between,
)
from skyledger.operators.kpis import cancellation_rate, delay_rate, dispatch_reliability
from skyledger.operators.star import DELAY_MAX_SECONDS, DELAY_MIN_SECONDS
from skyledger.sources.schemas import SCHEDULED_EVENT_KINDS, UNSCHEDULED_EVENT_KINDS


def dim_day(days: DataFrame) -> DataFrame:
    """Each calendar day with its month key 'yyyy-MM'."""
    return days.select("date", month_id("date").alias("month_id"))


def dim_month(dim_day: DataFrame) -> DataFrame:
    """Each month key of the day dimension with its year."""
    return (
        dim_day.groupBy("month_id")
        .agg(F.min("date").alias("_first"))
        .select("month_id", F.year("_first").cast("int").alias("year"))
    )


def dim_people(logbook_orders: DataFrame) -> DataFrame:
    """One row per reporter: six-digit person key, home airport and role.

    The airport is the reporter's most frequent (trimmed, non-NULL) execution
    place, ties to the lowest; the role is 'P' when PIREP is the reporter's
    most frequent class and 'M' when MAREP is, a tie going to 'M'.
    Counting happens per (reporter, place) first, so the per-reporter step
    sees at most one row per airport, never the reporter's raw rows.
    """
    per_place = logbook_orders.groupBy("reporter_id", F.trim("execution_place").alias("place")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("reporter_class") == "PIREP").alias("pireps"),
        F.count_if(F.col("reporter_class") == "MAREP").alias("mareps"),
    )
    by_reporter = Window.partitionBy("reporter_id")
    top_place = by_reporter.orderBy(F.col("place").isNull(), F.desc("n"), F.asc("place"))
    ranked = per_place.select(
        "reporter_id",
        "place",
        F.sum("pireps").over(by_reporter).alias("p"),
        F.sum("mareps").over(by_reporter).alias("m"),
        F.row_number().over(top_place).alias("_rank"),
    ).where(F.col("_rank") == 1)
    p, m = F.col("p"), F.col("m")
    return ranked.select(
        person_id("reporter_id").alias("person_id"),
        F.col("place").alias("airport"),
        F.when(p > m, F.lit("P")).when((m >= p) & (m > 0), F.lit("M")).alias("role"),
    )


def serial_truth(airframe_masters: DataFrame) -> DataFrame:
    """Per normalized serial: the model and file all master rows agree on.

    ``model`` is NULL when the rows name different models (or a NULL one),
    ``source_file`` NULL when they name several files.
    """
    m = airframe_masters.select(
        normalize_serial("manufacturer_serial_number").alias("serial_number"),
        F.trim("aircraft_model").alias("model"),
        "source_file",
    )
    return m.groupBy("serial_number").agg(
        F.when(
            (F.count_distinct("model") == 1) & (F.count("model") == F.count("*")), F.min("model")
        ).alias("model"),
        F.when(
            (F.count_distinct("source_file") == 1) & (F.count("source_file") == F.count("*")),
            F.min("source_file"),
        ).alias("source_file"),
    )


def dim_aircraft_from_masters(fleet: DataFrame, airframe_masters: DataFrame) -> DataFrame:
    """Fleet registrations resolved to model and master file through the serial number."""
    pairs = (
        fleet.where(F.col("manufacturer_serial_number").isNotNull())
        .select(
            F.trim("aircraft_reg_code").alias("aircraft_registration"),
            normalize_serial("manufacturer_serial_number").alias("serial_number"),
        )
        .distinct()
    )
    return pairs.join(serial_truth(airframe_masters), "serial_number", "left").select(
        "aircraft_registration", "serial_number", "model", "source_file"
    )


def out_of_service_by_day(events: DataFrame) -> DataFrame:
    """Split each event ``[start, start + duration)`` into the days it touches.

    Each row's days come from ``sequence`` over its own first and last day, so
    the split is a narrow, per-row expansion with no shuffle.  The end is
    exclusive: an event ending at midnight does not touch the next day.
    Events without a start or with a non-positive duration are left out.
    """
    valid = events.where(F.col("start_time").isNotNull() & (F.col("duration_seconds") > 0))
    end = plus_seconds("start_time", "duration_seconds")
    last = plus_seconds("start_time", F.col("duration_seconds") - 1)
    days = valid.select(
        "maintenance_id",
        "aircraft_registration",
        "kind",
        "start_time",
        end.alias("_end"),
        F.explode(F.sequence(F.to_date("start_time"), F.to_date(last))).alias("date"),
    )
    lo = F.greatest(F.col("start_time"), day_start("date"))
    hi = F.least(F.col("_end"), day_start(F.date_add("date", 1)))
    return days.select(
        "maintenance_id", "aircraft_registration", "kind", "date", seconds_between(lo, hi).alias("seconds")
    )


def fact_aircraft_utilization(
    fact_flight: DataFrame, out_of_service_by_day: DataFrame, dim_aircraft: DataFrame
) -> DataFrame:
    """Daily fact per aircraft: out-of-service days, hours, cycles, delays, cancellations.

    Flight rows and per-day out-of-service pieces are stacked and reduced by
    one aggregation on (aircraft, date); every measure without contributions
    is 0.  Only registrations of the aircraft dimension are kept; the filter
    runs on the aggregated rows, which are far fewer than the flights.
    """
    null = F.lit(None)
    flights = fact_flight.select(
        "aircraft_registration",
        F.to_date(F.col("time_id").cast("string"), "yyyyMMdd").alias("date"),
        "flight_seconds",
        "delay_seconds",
        "cancelled",
        null.cast("string").alias("kind"),
        null.cast("bigint").alias("seconds"),
    )
    pieces = out_of_service_by_day.select(
        "aircraft_registration",
        "date",
        null.cast("bigint").alias("flight_seconds"),
        null.cast("bigint").alias("delay_seconds"),
        null.cast("boolean").alias("cancelled"),
        "kind",
        "seconds",
    )
    in_band = F.col("delay_seconds").between(DELAY_MIN_SECONDS, DELAY_MAX_SECONDS)
    zero = F.lit(0)
    per_day = (
        flights.unionByName(pieces)
        .groupBy("aircraft_registration", "date")
        .agg(
            (F.coalesce(F.sum(F.when(F.col("kind").isin(*SCHEDULED_EVENT_KINDS), F.col("seconds"))), zero) / 86400)
            .alias("scheduled_out_of_service"),
            (
                F.coalesce(F.sum(F.when(F.col("kind").isin(*UNSCHEDULED_EVENT_KINDS), F.col("seconds"))), zero)
                / 86400
            ).alias("unscheduled_out_of_service"),
            (F.coalesce(F.sum("flight_seconds"), zero) / 3600).alias("flight_hours"),
            F.count_if(~F.col("cancelled")).alias("flight_cycles"),
            F.count_if(in_band).alias("delays"),
            (F.coalesce(F.sum(F.when(in_band, F.col("delay_seconds"))), zero) / 60).alias("delayed_minutes"),
            F.count_if(F.col("cancelled")).alias("cancellations"),
        )
    )
    return per_day.join(dim_aircraft.select("aircraft_registration"), "aircraft_registration", "left_semi")


def fact_logbook_reporting(logbook_orders: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Number of logbook reports per aircraft, month and person (both classes)."""
    counts = logbook_orders.groupBy(
        "aircraft_registration",
        month_id("reporting_date").alias("month_id"),
        person_id("reporter_id").alias("person_id"),
    ).agg(F.count("*").alias("counter"))
    return counts.join(dim_aircraft.select("aircraft_registration"), "aircraft_registration", "left_semi")


SNOWFLAKE_MEASURES = [
    "flight_hours",
    "flight_cycles",
    "delays",
    "delayed_minutes",
    "cancellations",
    "scheduled_out_of_service",
    "unscheduled_out_of_service",
]


def snowflake_monthly_utilization(utilization: DataFrame, dim_day: DataFrame, dim_month: DataFrame) -> DataFrame:
    """Monthly utilization and reliability from the daily fact.

    Month and year are reached through the day and month dimensions, as the
    snowflake requires.  The daily fact is summed per (aircraft, month) first,
    so the month dimension joins an aggregated frame.
    """
    # An event can run past the last activity day, beyond the calendar of the
    # day dimension; such days keep their own month key rather than vanish.
    monthly = (
        utilization.join(dim_day, "date", "left")
        .withColumn("month_id", F.coalesce(F.col("month_id"), month_id("date")))
        .groupBy("aircraft_registration", "month_id")
        .agg(*[F.sum(c).alias(c) for c in SNOWFLAKE_MEASURES])
        .join(dim_month, "month_id", "left")
        .withColumn("year", F.coalesce(F.col("year"), F.substring("month_id", 1, 4).cast("int")))
    )
    y, mo = F.col("year"), F.substring("month_id", 6, 2).cast("int")
    dis = days_in_month(y, mo) - (F.col("scheduled_out_of_service") + F.col("unscheduled_out_of_service"))
    to, dy, cn = F.col("flight_cycles"), F.col("delays"), F.col("cancellations")
    return monthly.select(
        "aircraft_registration",
        "month_id",
        "year",
        *SNOWFLAKE_MEASURES,
        dis.alias("days_in_service"),
        positive_ratio(F.col("flight_hours"), dis).alias("du"),
        positive_ratio(to, dis).alias("dc"),
        delay_rate(dy, to).alias("dyr"),
        cancellation_rate(cn, to).alias("cnr"),
        dispatch_reliability(dy, cn, to).alias("tdr"),
    )
