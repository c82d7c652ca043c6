"""How many different reporters and airports, at any level, from sketches that can be merged.

Distinct counts cannot be summed: a person who reports on two aircraft is still
one.  A sketch of each aircraft-month is small, however many rows it stands for,
and merging sketches gives the count of the union, within about 2 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cube import ALL_LEVELS, LEVEL_COLUMNS, level_names

COUNTED = ["reporters", "airports"]


def monthly_sketches(logbook_orders: DataFrame, flights: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """A sketch of the reporters and one of the departure airports of each aircraft and month."""
    reports = logbook_orders.select("aircraft_registration", F.col("reporting_date").alias("date"), F.col("reporter_id").cast("int").alias("reporter"))
    served = flights.select("aircraft_registration", F.to_date("scheduled_departure").alias("date"), F.col("departure_airport").alias("airport"))
    month = [F.year("date").cast("smallint").alias("year"), F.month("date").cast("smallint").alias("month")]
    sketches = (
        reports.unionByName(served, allowMissingColumns=True)
        .groupBy("aircraft_registration", *month)
        .agg(F.hll_sketch_agg("reporter").alias("reporters"), F.hll_sketch_agg("airport").alias("airports"))
    )
    return sketches.join(dim_aircraft, "aircraft_registration").select(*LEVEL_COLUMNS, *COUNTED)


def distinct_at_all_levels(sketches: DataFrame) -> DataFrame:
    """Estimated distinct reporters and airports at every aircraft and time level."""
    merged = sketches.groupingSets(ALL_LEVELS, *LEVEL_COLUMNS).agg(*[F.hll_union_agg(c).alias(c) for c in COUNTED], *level_names())
    return merged.select("level_aircraft", "level_time", *LEVEL_COLUMNS, *[F.hll_sketch_estimate(c).alias(c) for c in COUNTED])
