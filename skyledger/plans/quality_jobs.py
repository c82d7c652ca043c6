"""Quality jobs that store their results: validated loads and the scorecard.

A validated load tags every row with the first declared rule it breaks and
writes accepted and quarantined rows in one pass, partitioned by status, so
the source is read once.  Counts read, accepted and rejected are taken in the
same pass and recorded next to the tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.plans.storage import read_table, write_table
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import Sources


def store_checked(df: DataFrame, checks, path: str) -> dict[str, int]:
    """Write ``df`` with its rejection reason, split into status partitions.

    Returns the rows read, accepted and rejected, counted while they are written.
    """
    tagged = quality.with_reason(df, checks).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    counts = Observation()
    rejected = F.col("reason").isNotNull()
    figures = [F.count(F.lit(1)).alias("read"), F.count_if(~rejected).alias("accepted"), F.count_if(rejected).alias("rejected")]
    write_table(tagged.observe(counts, *figures), path, partition_by=["status"])
    return counts.get


def accepted_rows(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows that passed every rule, on the source's columns and types."""
    return read_table(spark, path).where(F.col("status") == "accepted").select(*columns)


def rejected_rows(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Quarantined rows, unchanged, with the rule they broke first."""
    return read_table(spark, path).where(F.col("status") == "rejected").select(*columns, "reason")


def record_counts(spark: SparkSession, counts: dict[str, dict[str, int]], path: str) -> DataFrame:
    """Store the rows read, accepted and rejected of each validated table at ``path``."""
    rows = [(name, c["read"], c["accepted"], c["rejected"]) for name, c in counts.items()]
    write_table(spark.createDataFrame(rows, "table_name string, read long, accepted long, rejected long").coalesce(1), path)
    return read_table(spark, path)


def load_flights_validated(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Typed flight load: store checked rows and counts, return accepted rows."""
    path = f"{out_dir}/flights_checked"
    counts = store_checked(flights, quality.flight_checks(), path)
    record_counts(spark, {"flights": counts}, f"{out_dir}/load_counts")
    return accepted_rows(spark, path, flights.columns)


def load_maintenance_ops_validated(
    spark: SparkSession,
    maintenance_events: DataFrame,
    operation_interruptions: DataFrame,
    logbook_orders: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Typed load of the maintenance tables; returns the quarantined rows."""
    parts = {
        "maintenance_events": (maintenance_events, quality.event_checks(False), "maintenance_id"),
        "operation_interruptions": (operation_interruptions, quality.event_checks(True), "maintenance_id"),
        "logbook_orders": (logbook_orders, quality.logbook_checks(), "work_order_id"),
    }
    paths = {name: f"{out_dir}/{name}_checked" for name in parts}
    counts = {name: store_checked(df, checks, paths[name]) for name, (df, checks, _) in parts.items()}
    record_counts(spark, counts, f"{out_dir}/load_counts")
    return quality.union_all(
        [
            read_table(spark, paths[name])
            .where(F.col("status") == "rejected")
            .select(F.lit(name).alias("table_name"), F.col(idc).cast("string").alias("id"), "reason")
            for name, (_, _, idc) in parts.items()
        ]
    )


def store_quality_scorecard(spark: SparkSession, sources: Sources, out_dir: str) -> DataFrame:
    """Write the scorecard stamped with the run time; return its rows."""
    card = quality.quality_scorecard(sources.all(), Warehouse(sources).dim_people)
    run_at = datetime.now(timezone.utc).replace(tzinfo=None)
    path = f"{out_dir}/quality_scorecard"
    write_table(card.withColumn("run_at", F.lit(run_at)).coalesce(1), path)
    return read_table(spark, path).drop("run_at")
