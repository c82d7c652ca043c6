"""Fleet KPIs as column expressions over additive measures.

Ratios are computed last, from sums, and never averaged: a coarser grain sums
the measures first and recomputes the ratio.  A zero denominator gives NULL;
daily utilization and cycles also need a positive number of days in service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import days_in_month, key_month, key_year, positive_ratio, ratio, seconds_between


def delay_rate(dy, to):
    return ratio(100 * dy, to)


def cancellation_rate(cn, to):
    return ratio(100 * cn, to)


def dispatch_reliability(dy, cn, to):
    """Technical dispatch reliability: 100 - 100 (DY + CN) / TO; may be negative."""
    return F.lit(100.0) - ratio(100 * (dy + cn), to)


def kpi_utilization(fact_flight: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Flight hours and cycles per aircraft and day, cycles under both rules.

    ``cycles`` counts non-cancelled flights; ``cycles_departed`` counts
    flights with an actual departure, cancelled or not.
    """
    per_day = fact_flight.groupBy("aircraft_registration", "time_id").agg(
        (F.sum("flight_seconds") / 3600).alias("fh"),
        F.count_if(~F.col("cancelled")).alias("cycles"),
        F.count_if(F.col("departed")).alias("cycles_departed"),
    )
    return per_day.join(dim_aircraft.select("aircraft_registration"), "aircraft_registration").select(
        "aircraft_registration",
        F.to_date(F.col("time_id").cast("string"), "yyyyMMdd").alias("date"),
        "fh",
        "cycles",
        "cycles_departed",
    )


def filled_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly summary with missing measures taken as 0 and ADIS recomputed.

    An aircraft-month without maintenance is wholly in service, so ADIS is the
    days in the month minus ADOS after the fill.
    """
    z = F.lit(0)
    adoss = F.coalesce("adoss", z.cast("double"))
    adosu = F.coalesce("adosu", z.cast("double"))
    return monthly.select(
        "aircraft_registration",
        "model",
        "year",
        "month",
        F.coalesce("flight_hours", z.cast("double")).alias("fh"),
        F.coalesce("total_operations", z.cast("bigint")).alias("to"),
        F.coalesce("cancellation_count", z.cast("bigint")).alias("cn"),
        F.coalesce("delay_count", z.cast("bigint")).alias("dy"),
        F.coalesce("total_delay_duration", z.cast("double")).alias("tdd"),
        adoss.alias("adoss"),
        adosu.alias("adosu"),
        (adoss + adosu).alias("ados"),
        (days_in_month("year", "month") - (adoss + adosu)).alias("adis"),
        F.coalesce("total_logbook_count", z.cast("bigint")).alias("total_logbook_count"),
        F.coalesce("pilot_logbook_count", z.cast("bigint")).alias("pilot_logbook_count"),
    )


def reliability_ratios() -> list:
    fh, to, cn, dy, tdd, adis = (F.col(c) for c in ("fh", "to", "cn", "dy", "tdd", "adis"))
    return [
        positive_ratio(fh, adis).alias("du"),
        positive_ratio(to, adis).alias("dc"),
        delay_rate(dy, to).alias("dyr"),
        cancellation_rate(cn, to).alias("cnr"),
        dispatch_reliability(dy, cn, to).alias("tdr"),
        ratio(tdd, dy).alias("add_minutes"),
        ratio(10 * tdd, dy).alias("add_x10"),
    ]


def kpi_reliability(monthly: DataFrame) -> DataFrame:
    """Monthly reliability KPIs per aircraft (SQL delay rule)."""
    return filled_monthly(monthly).select(
        "aircraft_registration",
        "model",
        "year",
        "month",
        "fh",
        "to",
        "cn",
        "dy",
        "tdd",
        "adoss",
        "adosu",
        "ados",
        "adis",
        *reliability_ratios(),
    )


def kpi_reliability_spec(monthly: DataFrame, fact_flight: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Monthly delay KPIs under the prose rule: a delay code and 15 min < delay < 6 h.

    Operations and cancellations come from the monthly summary; delays are
    recounted from the flight fact of known aircraft, cancelled or not.
    """
    prose = fact_flight.where(F.col("delayed")).join(
        dim_aircraft.select("aircraft_registration"), "aircraft_registration", "left_semi"
    )
    recount = prose.groupBy(
        "aircraft_registration", key_year("time_id").alias("year"), key_month("time_id").alias("month")
    ).agg(F.count("*").alias("dy"), (F.sum("delay_seconds") / 60).alias("tdd"))
    base = monthly.select(
        "aircraft_registration",
        "year",
        "month",
        F.coalesce("total_operations", F.lit(0).cast("bigint")).alias("to"),
        F.coalesce("cancellation_count", F.lit(0).cast("bigint")).alias("cn"),
    )
    joined = base.join(recount, ["aircraft_registration", "year", "month"], "left").select(
        "aircraft_registration",
        "year",
        "month",
        "to",
        "cn",
        F.coalesce("dy", F.lit(0).cast("bigint")).alias("dy"),
        F.coalesce("tdd", F.lit(0.0)).alias("tdd"),
    )
    dy, cn, to, tdd = F.col("dy"), F.col("cn"), F.col("to"), F.col("tdd")
    return joined.select(
        "aircraft_registration",
        "year",
        "month",
        "to",
        "cn",
        "dy",
        "tdd",
        delay_rate(dy, to).alias("dyr"),
        dispatch_reliability(dy, cn, to).alias("tdr"),
        ratio(tdd, dy).alias("add_minutes"),
    )


def kpi_report_rates(monthly: DataFrame) -> DataFrame:
    """Logbook reports and pilot reports per 1,000 flight hours and per 100 cycles."""
    m = filled_monthly(monthly)
    n, p, fh, to = (F.col(c) for c in ("total_logbook_count", "pilot_logbook_count", "fh", "to"))
    return m.select(
        "aircraft_registration",
        "year",
        "month",
        ratio(1000 * n, fh).alias("rrh"),
        ratio(100 * n, to).alias("rrc"),
        ratio(1000 * p, fh).alias("prrh"),
        ratio(100 * p, to).alias("prrc"),
    )


def adis_from_slots(maintenance_slots: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Days in service per aircraft-month from planned maintenance slots.

    Each slot ``[departure, arrival)`` is cut at month boundaries (the same as
    cutting at midnights and summing by month) with ``sequence`` over the
    months it touches; overlapping slots are summed, not merged.
    """
    s = maintenance_slots.where(F.col("scheduled_arrival") > F.col("scheduled_departure")).join(
        dim_aircraft.select("aircraft_registration"), "aircraft_registration", "left_semi"
    )
    last_instant = F.timestamp_add("SECOND", F.lit(-1), F.col("scheduled_arrival"))
    months = s.select(
        "aircraft_registration",
        "scheduled_departure",
        "scheduled_arrival",
        F.explode(
            F.sequence(
                F.trunc(F.to_date("scheduled_departure"), "month"),
                F.trunc(F.to_date(last_instant), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month_start"),
    )
    piece_start = F.greatest(F.col("scheduled_departure"), F.col("month_start").cast("timestamp_ntz"))
    piece_end = F.least(F.col("scheduled_arrival"), F.add_months("month_start", 1).cast("timestamp_ntz"))
    per_month = months.groupBy(
        "aircraft_registration",
        F.year("month_start").cast("smallint").alias("year"),
        F.month("month_start").cast("smallint").alias("month"),
    ).agg((F.sum(seconds_between(piece_start, piece_end)) / 86400).alias("slot_days"))
    return per_month.select(
        "aircraft_registration",
        "year",
        "month",
        "slot_days",
        (days_in_month("year", "month") - F.col("slot_days")).alias("adis_slots"),
    )
