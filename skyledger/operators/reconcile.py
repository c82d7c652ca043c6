"""Reconciliation of the star and snowflake schemas.

Both schemas are built from the same facts, so their flight measures must
agree per aircraft-month; out-of-service days differ where events cross a
month end, because the star books an event to its start day and the
snowflake splits it by day.  Listing the disagreements checks both loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import differs


def star_snowflake_comparison(monthly: DataFrame, snowflake_monthly: DataFrame) -> DataFrame:
    """Aircraft-months where any compared measure of the two schemas differs.

    A side missing an aircraft-month, and any NULL value, count as 0.
    """
    star = monthly.select(
        "aircraft_registration",
        "year",
        "month",
        F.col("flight_hours").alias("star_flight_hours"),
        F.col("total_operations").alias("star_operations"),
        F.col("delay_count").alias("star_delays"),
        F.col("cancellation_count").alias("star_cancellations"),
        F.col("ados").alias("star_ados"),
    )
    snow = snowflake_monthly.select(
        "aircraft_registration",
        F.substring("month_id", 1, 4).cast("smallint").alias("year"),
        F.substring("month_id", 6, 2).cast("smallint").alias("month"),
        F.col("flight_hours").alias("snow_flight_hours"),
        F.col("flight_cycles").alias("snow_cycles"),
        F.col("delays").alias("snow_delays"),
        F.col("cancellations").alias("snow_cancellations"),
        (F.col("scheduled_out_of_service") + F.col("unscheduled_out_of_service")).alias("snow_ados"),
    )
    j = star.join(snow, ["aircraft_registration", "year", "month"], "full")
    doubles = ["star_flight_hours", "snow_flight_hours", "star_ados", "snow_ados"]
    longs = ["star_operations", "snow_cycles", "star_delays", "snow_delays", "star_cancellations", "snow_cancellations"]
    filled = j.select(
        "aircraft_registration",
        "year",
        "month",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in doubles],
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in longs],
    )
    c = F.col
    any_diff = (
        differs(c("star_flight_hours"), c("snow_flight_hours"))
        | (c("star_operations") != c("snow_cycles"))
        | (c("star_delays") != c("snow_delays"))
        | (c("star_cancellations") != c("snow_cancellations"))
        | differs(c("star_ados"), c("snow_ados"))
    )
    return filled.where(any_diff).select(
        "aircraft_registration",
        "year",
        "month",
        "star_flight_hours",
        "snow_flight_hours",
        "star_operations",
        "snow_cycles",
        "star_delays",
        "snow_delays",
        "star_cancellations",
        "snow_cancellations",
        "star_ados",
        "snow_ados",
    )
