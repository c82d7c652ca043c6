"""Maintenance-report rates from lifetime totals that can be added to.

Rates divide an aircraft's maintenance reports by its hours and departures since
it entered service.  Instead of reading all reports and flights again, every
load batch keeps its own totals in its own partition.  An increment reads only
its own rows; applying it again replaces what it wrote before; and the rates
come from the few totals of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import summaries
from skyledger.plans.storage import LOAD_BATCH, add_batch, at_once, read_table, write_table

FULL_LOAD = "full"


def _paths(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/{name}" for name in ("report_totals", "flight_totals")}


def _write(totals: DataFrame, path: str, batch: str | None) -> None:
    if batch is None:
        write_table(totals.withColumn(LOAD_BATCH, F.lit(FULL_LOAD)), path, partition_by=[LOAD_BATCH])
    else:
        add_batch(totals, path, batch)


def add_totals(out_dir: str, fact_logbook: DataFrame, fact_flight: DataFrame, batch: str | None = None) -> None:
    """Store the totals of one batch of facts; without ``batch``, of a full load that replaces all."""
    paths = _paths(out_dir)
    flown = fact_flight.groupBy("aircraft_registration").agg(F.sum("flight_seconds").alias("flight_seconds"), F.count_if(~F.col("cancelled")).alias("departures"))
    at_once(
        lambda: _write(summaries.maintenance_reports(fact_logbook), paths["report_totals"], batch),
        lambda: _write(flown, paths["flight_totals"], batch),
    )


def marep_rates(spark: SparkSession, out_dir: str, dim_aircraft: DataFrame) -> DataFrame:
    """The maintenance-report summary from the stored totals of all batches."""
    reports, flown = (read_table(spark, p) for p in _paths(out_dir).values())
    counts = reports.groupBy("airport_id", "aircraft_registration").agg(F.sum("maintenance_logbook_count").alias("maintenance_logbook_count"))
    lifetime = flown.groupBy("aircraft_registration").agg(
        (F.sum("flight_seconds") / 3600).alias("total_flight_hours"), F.sum("departures").alias("total_departures")
    )
    models = dim_aircraft.select("aircraft_registration", "model")
    return summaries.with_marep_rates(counts, lifetime.join(models, "aircraft_registration"))
