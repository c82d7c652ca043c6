"""Upserts of load batches into stored current-state tables.

A new version of a flight or an event may belong to any row stored before, so
merging each batch into all of them would cost more with every batch.  Each
batch is therefore stored as a partition of its own, and versions are merged
when the table is read.  Once enough batches have gathered they are merged into
one.  Storing a batch again replaces it, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import latest_by_key
from skyledger.plans.storage import BATCHES_APART, LOAD_BATCH, add_batch, merge_batches, read_table, table_exists
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.scans import all_maintenance_events

#: Batches that are kept apart before they are merged into one.
EVENT_BATCHES = BATCHES_APART


def _add_versions(spark: SparkSession, path: str, rows: DataFrame, key: str, batch_id: str) -> None:
    """Store a batch of row versions, after merging earlier batches if that is due."""
    merge_batches(spark, path, lambda stored: latest_by_key(stored, key), batch_id, EVENT_BATCHES)
    add_batch(rows, path, batch_id)


def upsert_flights(spark: SparkSession, target: str, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of flight records into the current-state table at ``target``."""
    _add_versions(spark, target, batch.select(*FLIGHTS.fieldNames()), "flight_id", batch_id)


def upsert_events(spark: SparkSession, target: str, batch: DataFrame, batch_id: str) -> None:
    """Add one batch of events (``is_interruption`` flagged) to the tables under ``target``.

    Events without an id cannot be matched, so all of them stay.
    """
    named = F.col("maintenance_id").isNotNull()
    _add_versions(spark, f"{target}/named", batch.where(named), "maintenance_id", batch_id)
    add_batch(batch.where(~named), f"{target}/unnamed", batch_id)


CURRENT_EVENT_COLUMNS = [
    "maintenance_id",
    "aircraft_registration",
    "airport",
    "subsystem",
    "start_time",
    "duration_seconds",
    "kind",
    "loaded_at",
    "is_interruption",
    "open",
]


def current_flights(spark: SparkSession, target: str) -> DataFrame:
    """The last loaded version of each flight; none before the first batch."""
    stored = read_table(spark, target) if table_exists(spark, target) else spark.createDataFrame([], FLIGHTS)
    return latest_by_key(stored.select(*FLIGHTS.fieldNames()), "flight_id")


def current_events(spark: SparkSession, target: str) -> DataFrame:
    """The last loaded version of each event, and all events without an id; open when no duration yet."""
    named, unnamed = (read_table(spark, f"{target}/{name}").drop(LOAD_BATCH) for name in ("named", "unnamed"))
    events = latest_by_key(named, "maintenance_id").unionByName(unnamed)
    return events.withColumn("open", F.col("duration_seconds").isNull()).select(*CURRENT_EVENT_COLUMNS)


def load_periods(df: DataFrame) -> list[int]:
    """Distinct load years of ``df`` in order: one short label per batch."""
    return [r[0] for r in df.select(F.year("loaded_at").alias("p")).distinct().orderBy("p").collect()]


def loaded_in(year: int) -> Column:
    """Rows loaded in ``year``, as a range that the scan can use to skip data."""
    first = lambda y: F.lit(f"{y}-01-01").cast("timestamp_ntz")
    return (F.col("loaded_at") >= first(year)) & (F.col("loaded_at") < first(year + 1))


def merge_flights_in_load_order(spark: SparkSession, flights: DataFrame, target: str) -> DataFrame:
    """Merge flight records batch by batch, one batch per load period, in order."""
    for period in load_periods(flights):
        batch = flights.where(loaded_in(period))
        upsert_flights(spark, target, batch, f"load-{period}")
    return current_flights(spark, target)


def merge_events_in_load_order(
    spark: SparkSession, maintenance_events: DataFrame, operation_interruptions: DataFrame, target: str
) -> DataFrame:
    """Merge both event tables batch by batch, one batch per load period."""
    events = all_maintenance_events(maintenance_events, operation_interruptions)
    periods = load_periods(events)
    for period in periods:
        upsert_events(spark, target, events.where(loaded_in(period)), f"load-{period}")
    if not periods:
        upsert_events(spark, target, events, "load")
    return current_events(spark, target)
