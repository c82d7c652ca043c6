"""Streaming jobs: keep summaries and current-state tables up to date as rows load.

Each job reads a landing folder of Parquet files as a Structured Streaming
file source (new files are picked up in arrival order) and writes through
``foreachBatch`` into a stored table, where each micro-batch is a partition
of its own.

Aggregating streams keep no state store.  Each micro-batch is aggregated on
its own and its totals are stored beside those of earlier ones; they are added
up when the table is read, and now and then in the table itself.  The stored
table is the running state and its size is not bounded by executor memory.
Totals are kept as exact integers (seconds, counts); hours and minutes are
derived when the table is read, so the result does not depend on the order
in which rows arrive.

Durability comes from two places.  The query's checkpoint records which
files each micro-batch read, and a micro-batch's partition is named after it.
A restart from the checkpoint re-runs at most the last unfinished micro-batch,
which replaces whatever it had stored, so no row is lost or counted twice.
No watermark is set: late rows are never dropped, they update the day or
month they belong to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import key_day, key_month, key_year, month_id, person_id
from skyledger.operators import star
from skyledger.operators.star import DELAY_MAX_SECONDS, DELAY_MIN_SECONDS
from skyledger.plans import upserts
from skyledger.plans.storage import add_batch, merge_batches, read_table
from skyledger.sources.schemas import FLIGHTS, LOGBOOK_ORDERS, MAINTENANCE_EVENTS, OPERATION_INTERRUPTIONS
from skyledger.sources.scans import all_maintenance_events


def read_landing(spark: SparkSession, path: str, schema, files_per_batch: int) -> DataFrame:
    """A landing folder of Parquet files as a stream with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _batch_tag(checkpoint: str, epoch: int) -> str:
    """Stable id of one micro-batch of one query (its checkpoint and epoch)."""
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{epoch}"


def _run(stream: DataFrame, checkpoint: str, sink, output_mode: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _added_up(totals: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """One row per key with its totals.

    A sum of NULL terms stays NULL, so a total is NULL only if every row that
    ever contributed to it was NULL.
    """
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def _add_into(spark: SparkSession, target: str, delta: DataFrame, keys: list[str], sums: list[str], tag: str) -> None:
    """Add a micro-batch's totals to those stored at ``target``."""
    merge_batches(spark, target, lambda stored: _added_up(stored, keys, sums), tag)
    add_batch(delta.select(*keys, *sums), target, tag)


DAILY_KEYS = ["aircraft_registration", "model", "year", "month", "day"]
DAILY_TOTALS = ["flight_seconds", "total_operations", "cn", "dy", "delay_seconds"]


def daily_totals(fact_flight: DataFrame, dim: DataFrame) -> DataFrame:
    """Additive daily totals (seconds and counts) of known aircraft."""
    in_band = F.col("delay_seconds").between(DELAY_MIN_SECONDS, DELAY_MAX_SECONDS)
    per_day = fact_flight.groupBy("aircraft_registration", "time_id").agg(
        F.sum("flight_seconds").alias("flight_seconds"),
        F.count_if(~F.col("cancelled")).alias("total_operations"),
        F.count_if(F.col("cancelled")).alias("cn"),
        F.count_if(in_band).alias("dy"),
        F.sum(F.when(in_band, F.col("delay_seconds")).otherwise(F.lit(0))).alias("delay_seconds"),
    )
    return per_day.join(dim, "aircraft_registration").select(
        "aircraft_registration",
        "model",
        key_year("time_id").alias("year"),
        key_month("time_id").alias("month"),
        key_day("time_id").alias("day"),
        *DAILY_TOTALS,
    )


def daily_summary_from_totals(totals: DataFrame) -> DataFrame:
    """The daily summary's columns from stored additive totals."""
    return _added_up(totals, DAILY_KEYS, DAILY_TOTALS).select(
        *DAILY_KEYS,
        (F.col("flight_seconds") / 3600).alias("flight_hours"),
        "total_operations",
        "cn",
        "dy",
        (F.col("delay_seconds") / 60).alias("tdd"),
    )


def stream_daily_summary(
    spark: SparkSession, landing: str, fleet: DataFrame, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the daily summary current from a stream of flight records.

    Each micro-batch's flights are reduced to per aircraft-day totals, which
    are added to the stored ones.
    """
    flights = read_landing(spark, landing, FLIGHTS, files_per_batch)
    dim = star.dim_aircraft(fleet).select("aircraft_registration", "model")

    def sink(batch: DataFrame, epoch: int) -> None:
        delta = daily_totals(star.fact_flight(batch), dim)
        _add_into(spark, target, delta, DAILY_KEYS, DAILY_TOTALS, _batch_tag(checkpoint, epoch))

    _run(flights, checkpoint, sink, "append")
    return daily_summary_from_totals(read_table(spark, target))


def stream_logbook_reporting(
    spark: SparkSession, landing: str, fleet: DataFrame, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep report counts per aircraft, month and person current from a stream."""
    reports = read_landing(spark, landing, LOGBOOK_ORDERS, files_per_batch)
    known = star.dim_aircraft(fleet).select("aircraft_registration")
    keys = ["aircraft_registration", "month_id", "person_id"]

    def sink(batch: DataFrame, epoch: int) -> None:
        delta = (
            batch.groupBy(
                "aircraft_registration",
                month_id("reporting_date").alias("month_id"),
                person_id("reporter_id").alias("person_id"),
            )
            .agg(F.count("*").alias("counter"))
            .join(known, "aircraft_registration", "left_semi")
        )
        _add_into(spark, target, delta, keys, ["counter"], _batch_tag(checkpoint, epoch))

    _run(reports, checkpoint, sink, "append")
    return _added_up(read_table(spark, target), keys, ["counter"])


def stream_flight_upsert(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Merge a stream of flight records into the current-state table by flight id."""
    flights = read_landing(spark, landing, FLIGHTS, files_per_batch)

    def sink(batch: DataFrame, epoch: int) -> None:
        upserts.upsert_flights(spark, target, batch, _batch_tag(checkpoint, epoch))

    _run(flights, checkpoint, sink, "append")
    return upserts.current_flights(spark, target)


def stream_maintenance_events_merge(
    spark: SparkSession,
    events_landing: str,
    interruptions_landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Merge one stream of events and interruptions into the current-state table."""
    events = all_maintenance_events(
        read_landing(spark, events_landing, MAINTENANCE_EVENTS, files_per_batch),
        read_landing(spark, interruptions_landing, OPERATION_INTERRUPTIONS, files_per_batch),
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        rows = batch.persist()
        upserts.upsert_events(spark, target, rows, _batch_tag(checkpoint, epoch))
        rows.unpersist()

    _run(events, checkpoint, sink, "append")
    return upserts.current_events(spark, target)
