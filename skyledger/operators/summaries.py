"""The stored summaries: daily, monthly and maintenance-report rates.

Each summary aggregates its fact once (Spark runs a partial aggregate per task
before the shuffle, so a busy aircraft never lands whole in one task) and
joins the small aggregated result to the aircraft dimension afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import days_in_month, differs, key_day, key_month, key_year, ratio
from skyledger.operators.star import DELAY_MAX_SECONDS, DELAY_MIN_SECONDS

DAILY_COLUMNS = [
    "aircraft_registration",
    "model",
    "year",
    "month",
    "day",
    "flight_hours",
    "total_operations",
    "cn",
    "dy",
    "tdd",
]

MONTHLY_COLUMNS = [
    "aircraft_registration",
    "model",
    "year",
    "month",
    "flight_hours",
    "total_operations",
    "cancellation_count",
    "delay_count",
    "total_delay_duration",
    "adoss",
    "adosu",
    "ados",
    "adis",
    "total_logbook_count",
    "pilot_logbook_count",
]


def daily_flight_measures(only: Column | None = None) -> list:
    """Aggregates of the daily summary over fact_flight rows (SQL delay rule).

    ``only`` restricts every measure to the rows meeting it, so several
    versions of the summary can come out of one aggregation.
    """
    keep = F.lit(True) if only is None else only
    in_band = F.col("delay_seconds").between(DELAY_MIN_SECONDS, DELAY_MAX_SECONDS)
    return [
        (F.sum(F.when(keep, F.col("flight_seconds"))) / 3600).alias("flight_hours"),
        F.count_if(keep & ~F.col("cancelled")).alias("total_operations"),
        F.count_if(keep & F.col("cancelled")).alias("cn"),
        F.count_if(keep & in_band).alias("dy"),
        (F.sum(F.when(keep, F.when(in_band, F.col("delay_seconds")).otherwise(F.lit(0)))) / 60).alias("tdd"),
    ]


def daily_summary(fact_flight: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Per aircraft and scheduled departure day: hours, operations, cancellations, delays.

    Cancellations and operations follow the ``cancelled`` flag (NULL counts
    as neither); delays are 15 to 360 minutes inclusive whatever the delay
    code or cancellation.  Registrations missing from the dimension drop out.
    """
    per_day = fact_flight.groupBy("aircraft_registration", "time_id").agg(
        *daily_flight_measures()
    )
    return per_day.join(dim_aircraft.select("aircraft_registration", "model"), "aircraft_registration").select(
        "aircraft_registration",
        "model",
        key_year("time_id").alias("year"),
        key_month("time_id").alias("month"),
        key_day("time_id").alias("day"),
        "flight_hours",
        "total_operations",
        "cn",
        "dy",
        "tdd",
    )


def monthly_summary(
    daily: DataFrame, fact_maintenance: DataFrame, fact_logbook: DataFrame, dim_aircraft: DataFrame
) -> DataFrame:
    """Per aircraft and month: flight, out-of-service and logbook measures side by side.

    The three parts (daily summary rolled up, maintenance facts by start month,
    logbook facts by reporting month) are stacked into one frame and reduced by
    a single aggregation on (aircraft, year, month): one shuffle instead of the
    two full outer joins a key list plus left joins would need.  A part absent
    for an aircraft-month leaves its measures NULL; ADIS is days in the month
    minus ADOS and exists only where maintenance rows exist.
    """
    null = F.lit(None)
    flights = daily.select(
        "aircraft_registration",
        "year",
        "month",
        F.lit("F").alias("part"),
        "flight_hours",
        "total_operations",
        "cn",
        "dy",
        "tdd",
        null.cast("boolean").alias("scheduled"),
        null.cast("bigint").alias("seconds"),
        null.cast("string").alias("reporter_class"),
    )
    maintenance = fact_maintenance.select(
        "aircraft_registration",
        key_year("time_id").alias("year"),
        key_month("time_id").alias("month"),
        F.lit("M").alias("part"),
        null.cast("double").alias("flight_hours"),
        null.cast("bigint").alias("total_operations"),
        null.cast("bigint").alias("cn"),
        null.cast("bigint").alias("dy"),
        null.cast("double").alias("tdd"),
        "scheduled",
        F.col("out_of_service_seconds").alias("seconds"),
        null.cast("string").alias("reporter_class"),
    )
    logbook = fact_logbook.select(
        "aircraft_registration",
        key_year("time_id").alias("year"),
        key_month("time_id").alias("month"),
        F.lit("L").alias("part"),
        null.cast("double").alias("flight_hours"),
        null.cast("bigint").alias("total_operations"),
        null.cast("bigint").alias("cn"),
        null.cast("bigint").alias("dy"),
        null.cast("double").alias("tdd"),
        null.cast("boolean").alias("scheduled"),
        null.cast("bigint").alias("seconds"),
        "reporter_class",
    )
    part = F.col("part")
    is_m = part == "M"
    is_l = part == "L"
    # CASE WHEN scheduled THEN seconds ELSE 0 END: an unknown kind adds 0,
    # a NULL duration is skipped, so the sum is NULL only if every term is.
    adoss_s = F.sum(F.when(is_m, F.when(F.col("scheduled"), F.col("seconds")).otherwise(F.lit(0))))
    adosu_s = F.sum(F.when(is_m, F.when(~F.col("scheduled"), F.col("seconds")).otherwise(F.lit(0))))
    merged = (
        flights.unionByName(maintenance)
        .unionByName(logbook)
        .groupBy("aircraft_registration", "year", "month")
        .agg(
            F.sum("flight_hours").alias("flight_hours"),
            F.sum("total_operations").alias("total_operations"),
            F.sum("cn").alias("cancellation_count"),
            F.sum("dy").alias("delay_count"),
            F.sum("tdd").alias("total_delay_duration"),
            (adoss_s / 86400).alias("adoss"),
            (adosu_s / 86400).alias("adosu"),
            F.max(is_m).alias("_has_maintenance"),
            F.sum(F.when(is_l, F.lit(1))).alias("total_logbook_count"),
            F.sum(F.when(is_l, F.when(F.col("reporter_class") == "PIREP", 1).otherwise(0))).alias(
                "pilot_logbook_count"
            ),
        )
    )
    ados = F.col("adoss") + F.col("adosu")
    return merged.join(dim_aircraft.select("aircraft_registration", "model"), "aircraft_registration").select(
        "aircraft_registration",
        "model",
        "year",
        "month",
        "flight_hours",
        "total_operations",
        "cancellation_count",
        "delay_count",
        "total_delay_duration",
        "adoss",
        "adosu",
        ados.alias("ados"),
        F.when(
            F.col("_has_maintenance"), days_in_month("year", "month") - F.coalesce(ados, F.lit(0.0))
        ).alias("adis"),
        "total_logbook_count",
        "pilot_logbook_count",
    )


def lifetime_totals(daily: DataFrame) -> DataFrame:
    """Per aircraft, lifetime flight hours and departures from the daily summary."""
    return daily.groupBy("aircraft_registration", "model").agg(
        F.sum("flight_hours").alias("total_flight_hours"),
        F.sum("total_operations").alias("total_departures"),
    )


def _with_rates(df: DataFrame) -> DataFrame:
    n = F.col("maintenance_logbook_count")
    return df.withColumn("mrrh", ratio(1000 * n, F.col("total_flight_hours"))).withColumn(
        "mrrc", ratio(100 * n, F.col("total_departures"))
    )


def maintenance_reports(fact_logbook: DataFrame) -> DataFrame:
    """Number of maintenance reports per airport and aircraft, 0 where pilots alone reported."""
    return fact_logbook.groupBy("airport_id", "aircraft_registration").agg(
        F.count_if(F.col("reporter_class") == "MAREP").alias("maintenance_logbook_count")
    )


def with_marep_rates(counts: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Report counts per airport beside the aircraft's lifetime totals, and their ratios."""
    return _with_rates(counts.join(lifetime, "aircraft_registration")).select(
        "airport_id",
        "aircraft_registration",
        "model",
        "maintenance_logbook_count",
        "total_flight_hours",
        "total_departures",
        "mrrh",
        "mrrc",
    )


def marep_rate_summary(fact_logbook: DataFrame, daily: DataFrame) -> DataFrame:
    """Maintenance reports per airport and aircraft against lifetime hours and departures.

    The per-aircraft denominators repeat on each airport row; they must never
    be summed across airports.  A NULL airport is a group of its own, an
    airport with only pilot reports counts 0, and aircraft without daily
    summary rows drop out.
    """
    return with_marep_rates(maintenance_reports(fact_logbook), lifetime_totals(daily))


def marep_by_person(fact_logbook: DataFrame, daily: DataFrame) -> DataFrame:
    """Maintenance reports per reporter and aircraft against lifetime totals."""
    counts = (
        fact_logbook.where(F.col("reporter_class") == "MAREP")
        .groupBy("reporter_id", "aircraft_registration")
        .agg(F.count("*").alias("maintenance_logbook_count"))
    )
    return _with_rates(counts.join(lifetime_totals(daily), "aircraft_registration")).select(
        "reporter_id",
        "aircraft_registration",
        "model",
        "maintenance_logbook_count",
        "total_flight_hours",
        "total_departures",
        "mrrh",
        "mrrc",
    )


def _same(a: Column, b: Column, approximate: bool) -> Column:
    both_null = a.isNull() & b.isNull()
    if approximate:
        return both_null | (a.isNotNull() & b.isNotNull() & ~differs(a, b))
    return a.eqNullSafe(b)


def stale_daily_rows(fact_flight: DataFrame, dim_aircraft: DataFrame, stored_before: Column) -> DataFrame:
    """Rows of a stored daily summary that a rebuild would change, both ways.

    The stored summary is the one built from the fact rows meeting
    ``stored_before`` (rows loaded before a cutoff); the rebuild uses every
    row.  Both versions come from a single aggregation with conditional
    measures, so the facts are read and shuffled once.  Side 'stale' lists
    stored rows with no identical rebuilt row, side 'missing' rebuilt rows
    with no identical stored row; doubles are equal within 1e-9 relative.
    """
    old = [m.alias("old_" + n) for m, n in zip(daily_flight_measures(stored_before), DAILY_COLUMNS[5:])]
    both = fact_flight.groupBy("aircraft_registration", "time_id").agg(
        *daily_flight_measures(), *old, F.count_if(stored_before).alias("_old_rows")
    )
    both = both.join(dim_aircraft.select("aircraft_registration", "model"), "aircraft_registration")
    measures = DAILY_COLUMNS[5:]
    approximate = {"flight_hours", "tdd"}
    same = F.lit(True)
    for m in measures:
        same = same & _same(F.col(m), F.col("old_" + m), m in approximate)
    old_exists = F.col("_old_rows") > 0
    keys = [
        "aircraft_registration",
        "model",
        key_year("time_id").alias("year"),
        key_month("time_id").alias("month"),
        key_day("time_id").alias("day"),
    ]
    stale = both.where(old_exists & ~same).select(
        F.lit("stale").alias("side"), *keys, *[F.col("old_" + m).alias(m) for m in measures]
    )
    missing = both.where(~old_exists | ~same).select(F.lit("missing").alias("side"), *keys, *measures)
    return stale.unionByName(missing)
