"""Error measures between two versions of a value: planned and actual, earlier and final."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import seconds_between

CREW_COLUMNS = ["passengers", "cabin_crew", "flight_crew"]
PUNCTUAL_MINUTES = 15


def error_measures(rows: DataFrame, differences: dict[str, tuple[Column, float]]) -> DataFrame:
    """Mean absolute error and share within tolerance, for each attribute, in one pass.

    ``differences`` gives each attribute's difference and the largest one that is
    tolerated.  A NULL difference is not compared; without any, mean and share
    are NULL.  There is a row for every attribute, also without input rows.
    """
    figures = ["compared", "mean_absolute_error", "within_tolerance"]
    sizes = {name: (F.abs(difference.cast("double")), tolerance) for name, (difference, tolerance) in differences.items()}
    totals = rows.agg(
        *[
            F.struct(*[f.alias(a) for f, a in zip((F.count(size), F.avg(size), F.count_if(size <= tolerance)), figures)]).alias(name)
            for name, (size, tolerance) in sizes.items()
        ]
    )
    by_name = [F.struct(F.lit(name).alias("attribute"), *[F.col(name)[f].alias(f) for f in figures]) for name in sizes]
    share = F.try_divide(F.col("within_tolerance").cast("double"), F.col("compared"))
    return totals.select(F.inline(F.array(*by_name))).withColumn("share", share)


def flight_versions(flights: DataFrame) -> DataFrame:
    """Each loaded version of a flight once, with the final version as ``final``.

    Copies are combined first, so however often a version was loaded, only one
    of it reaches the flight's other versions.
    """
    values = [c for c in flights.columns if c not in ("flight_id", "loaded_at")]
    versions = flights.groupBy("flight_id", "loaded_at").agg(F.max(F.struct(*values)).alias("values"))
    final = F.max(F.struct("loaded_at", "values")).over(Window.partitionBy("flight_id"))
    return versions.select("flight_id", "loaded_at", "values.*", final.alias("final"))


def accuracy_of_plans(flights: DataFrame, forecasted_orders: DataFrame) -> DataFrame:
    """How far plans and first reports were from what finally happened, per attribute.

    Scheduled against actual times of flights in their final version (minutes,
    15 tolerated), planned against actual days of work orders, and head counts
    of earlier versions of a flight against the final one.
    """
    times = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]
    versions = flight_versions(flights.select("flight_id", "loaded_at", *times, *CREW_COLUMNS))
    is_final = F.col("loaded_at") == F.col("final.loaded_at")
    late = lambda what: F.when(is_final, seconds_between(f"scheduled_{what}", f"actual_{what}") / 60)
    differences = {what: (late(what), PUNCTUAL_MINUTES) for what in ("departure", "arrival")}
    for c in CREW_COLUMNS:
        differences[c] = (F.when(~is_final, F.col(c).cast("int") - F.col(f"final.values.{c}")), 0)
    work = error_measures(forecasted_orders, {"work_date": (F.datediff("execution_date", "planned"), 0)})
    return error_measures(versions, differences).unionByName(work)
