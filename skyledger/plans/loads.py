"""Warehouse loads that store tables: star schema, snowflake schema, nightly refresh.

Facts and summaries are stored partitioned by year and month of their day
key, so a query on a time range reads only its months (partition pruning),
and each file is sorted by day (Parquet min/max statistics skip the rest).
Facts are written straight from the scan with a local sort (no shuffle);
aggregated summaries are range-partitioned on (year, month, day, aircraft)
before writing, so every task writes one contiguous stretch of time and a
busy month is spread over many tasks instead of landing whole in one.

Each job writes a new version of its tables, so a rerun over the
same sources replaces earlier output and returns the same counts.  Summaries
are computed from the stored star tables, not from the sources, which cuts
the lineage between the stages of the nightly refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import key_month, key_year, month_id
from skyledger.operators import summaries
from skyledger.operators.quality import union_all
from skyledger.plans.report_totals import FULL_LOAD, add_totals, marep_rates
from skyledger.plans.storage import at_once, overwrite_partitions, read_table, table_exists, write_table
from skyledger.plans.warehouse import Warehouse

PARTITION_COLUMNS = ["year", "month"]


def with_time_partitions(df: DataFrame, time_id: str = "time_id") -> DataFrame:
    return df.withColumn("year", key_year(time_id)).withColumn("month", key_month(time_id))


def write_fact(df: DataFrame, path: str, batch: str | None = None) -> None:
    """Store a fact partitioned by year, month and load batch, each file sorted by day.

    A fact is a one-to-one projection of its source, so it is written without
    a shuffle: each task sorts its rows by month and day and writes one file
    per month it holds.  Extracts arrive in load order, which follows the
    operational day, so a task holds few months.  (A range repartition would
    first run a sampling pass over the whole input, reading the sources twice.)

    Without ``batch`` the whole table is replaced (a full load).  With it,
    the rows are added as that batch's own partitions by dynamic partition
    overwrite, so older data is never rewritten and writing the same batch
    again replaces exactly what it wrote before.
    """
    laid_out = (
        with_time_partitions(df)
        .withColumn("load_batch", F.lit(batch or FULL_LOAD))
        .sortWithinPartitions("year", "month", "time_id", "aircraft_registration")
    )
    store = write_table if batch is None else overwrite_partitions
    store(laid_out, path, [*PARTITION_COLUMNS, "load_batch"])


def range_laid_out(df: DataFrame, *cols: str) -> DataFrame:
    """Range-partition and sort on ``cols`` so tasks write contiguous, balanced stretches."""
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, rows) of stored tables, counted from the stored files."""
    return union_all(
        [
            read_table(spark, p).agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
            for n, p in paths.items()
        ]
    )


def star_paths(out_dir: str) -> dict[str, str]:
    names = ["dim_aircraft", "dim_time", "fact_flight", "fact_logbook", "fact_maintenance"]
    return {n: f"{out_dir}/{n}" for n in names}


def load_star_schema(wh: Warehouse, out_dir: str) -> DataFrame:
    """Store both star dimensions and the three facts; return their row counts."""
    spark = wh.src.spark
    paths = star_paths(out_dir)
    at_once(
        lambda: write_fact(wh.fact_flight, paths["fact_flight"]),
        lambda: write_fact(wh.fact_logbook, paths["fact_logbook"]),
        lambda: write_fact(wh.fact_maintenance, paths["fact_maintenance"]),
        lambda: write_table(wh.dim_aircraft, paths["dim_aircraft"]),
        lambda: write_table(wh.dim_time.coalesce(1), paths["dim_time"]),
    )
    return row_counts(spark, paths)


class StoredStar:
    """The stored star tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.paths = star_paths(out_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("spark", "paths"):
            raise AttributeError(name)
        return read_table(self.spark, self.paths[name])


SUMMARY_NAMES = ["daily_summary", "monthly_summary", "marep_rate_summary"]


def summary_paths(out_dir: str) -> dict[str, str]:
    return {n: f"{out_dir}/{n}" for n in SUMMARY_NAMES}


def store_daily_summary(spark: SparkSession, daily: DataFrame, out_dir: str) -> DataFrame:
    """Write the daily summary partitioned by year and month; return the stored rows."""
    path = summary_paths(out_dir)["daily_summary"]
    write_table(
        range_laid_out(daily, "year", "month", "day", "aircraft_registration"), path, partition_by=PARTITION_COLUMNS
    )
    return read_time_partitioned(spark, path, summaries.DAILY_COLUMNS)


def store_monthly_summary(spark: SparkSession, monthly: DataFrame, out_dir: str) -> DataFrame:
    """Write the monthly summary partitioned by year and month; return the stored rows."""
    path = summary_paths(out_dir)["monthly_summary"]
    write_table(range_laid_out(monthly, "year", "month", "aircraft_registration"), path, partition_by=PARTITION_COLUMNS)
    return read_time_partitioned(spark, path, summaries.MONTHLY_COLUMNS)


def store_marep_rate_summary(spark: SparkSession, marep: DataFrame, out_dir: str) -> DataFrame:
    path = summary_paths(out_dir)["marep_rate_summary"]
    write_table(marep, path)
    return read_table(spark, path)


def refresh_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rebuild the three summaries from the stored star, in dependency order.

    The daily summary is written first, and the monthly summary reads it back.
    The maintenance-report summary comes from lifetime totals, which are stored
    so that increments can be added to them.
    """
    star = StoredStar(spark, out_dir)
    withdraw_months(spark, out_dir)
    daily = store_daily_summary(spark, summaries.daily_summary(star.fact_flight, star.dim_aircraft), out_dir)
    monthly = summaries.monthly_summary(daily, star.fact_maintenance, star.fact_logbook, star.dim_aircraft)

    def store_monthly() -> None:
        store_monthly_summary(spark, monthly, out_dir)
        record_months(spark, out_dir)

    def store_rates() -> None:
        add_totals(out_dir, star.fact_logbook, star.fact_flight)
        store_marep_rate_summary(spark, marep_rates(spark, out_dir, star.dim_aircraft), out_dir)

    at_once(store_monthly, store_rates)
    return row_counts(spark, summary_paths(out_dir))


def store_marep_rates(wh: Warehouse, out_dir: str) -> DataFrame:
    """Store the aircraft dimension, the lifetime totals and the maintenance-report summary."""
    spark = wh.src.spark
    write_table(wh.dim_aircraft, star_paths(out_dir)["dim_aircraft"])
    add_totals(out_dir, wh.fact_logbook, wh.fact_flight)
    return store_marep_rate_summary(spark, marep_rates(spark, out_dir, StoredStar(spark, out_dir).dim_aircraft), out_dir)


def store_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write a star fact by year and month; return its stored rows on its own columns."""
    write_fact(fact, path)
    return read_table(spark, path).select(*fact.columns)


def nightly_refresh_full(wh: Warehouse, out_dir: str) -> DataFrame:
    """Load the star schema, then rebuild and replace the stored summaries."""
    load_star_schema(wh, out_dir)
    return refresh_summaries(wh.src.spark, out_dir)


def with_declared_partitions(df: DataFrame) -> DataFrame:
    """Give year and month, read back from folder names, their declared type."""
    return df.withColumn("year", F.col("year").cast("smallint")).withColumn("month", F.col("month").cast("smallint"))


def read_time_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return with_declared_partitions(read_table(spark, path)).select(*columns)


def stored_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_time_partitioned(spark, summary_paths(out_dir)["monthly_summary"], summaries.MONTHLY_COLUMNS)


def stored_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_time_partitioned(spark, summary_paths(out_dir)["daily_summary"], summaries.DAILY_COLUMNS)


# -- list of complete months ------------------------------------------------------------


def month_list_path(out_dir: str) -> str:
    return f"{summary_paths(out_dir)['monthly_summary']}_months"


def record_months(spark: SparkSession, out_dir: str) -> None:
    """List the stored months as complete; the row without a month has the total."""
    monthly = stored_monthly(spark, out_dir)
    total = monthly.agg(F.count("*").alias("aircraft")).select(F.lit(None).cast("int").alias("month_number"), "aircraft")
    per_month = monthly.groupBy(month_number().alias("month_number")).agg(F.count("*").alias("aircraft"))
    write_table(total.unionByName(per_month).coalesce(1), month_list_path(out_dir))


def withdraw_months(spark: SparkSession, out_dir: str) -> None:
    """Take all months off the list, before a refresh changes any."""
    if table_exists(spark, month_list_path(out_dir)):
        write_table(spark.createDataFrame([], "month_number int, aircraft long"), month_list_path(out_dir))


def month_number() -> Column:
    return F.col("year").cast("int") * 12 + F.col("month") - 1


# -- snowflake schema -----------------------------------------------------------------

UTILIZATION_COLUMNS = [
    "aircraft_registration",
    "date",
    "scheduled_out_of_service",
    "unscheduled_out_of_service",
    "flight_hours",
    "flight_cycles",
    "delays",
    "delayed_minutes",
    "cancellations",
]


def write_utilization(df: DataFrame, path: str) -> None:
    """Store the daily utilization fact, partitioned by the month of its date."""
    laid_out = (
        df.withColumn("part_month", month_id("date"))
        .repartitionByRange("date", "aircraft_registration")
        .sortWithinPartitions("part_month", "date", "aircraft_registration")
    )
    write_table(laid_out, path, partition_by=["part_month"])


def snowflake_paths(out_dir: str) -> dict[str, str]:
    names = [
        "dim_month",
        "dim_day",
        "dim_aircraft_from_masters",
        "dim_aircraft",
        "dim_people",
        "fact_aircraft_utilization",
        "fact_logbook_reporting",
    ]
    return {n: f"{out_dir}/{n}" for n in names}


def store_utilization_with_dimensions(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the daily utilization fact with its day, month and aircraft dimensions."""
    spark, paths = wh.src.spark, snowflake_paths(out_dir)
    at_once(
        lambda: write_utilization(wh.fact_aircraft_utilization, paths["fact_aircraft_utilization"]),
        lambda: write_table(wh.dim_day.coalesce(1), paths["dim_day"]),
        lambda: write_table(wh.dim_month.coalesce(1), paths["dim_month"]),
        lambda: write_table(wh.dim_aircraft, paths["dim_aircraft"]),
    )
    return read_table(spark, paths["fact_aircraft_utilization"]).select(*UTILIZATION_COLUMNS)


def store_logbook_reporting_with_people(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the logbook-reporting fact with the people dimension."""
    spark, paths = wh.src.spark, snowflake_paths(out_dir)
    write_table(wh.dim_people, paths["dim_people"])
    write_table(wh.fact_logbook_reporting, paths["fact_logbook_reporting"])
    return read_table(spark, paths["fact_logbook_reporting"])


def load_snowflake_schema(wh: Warehouse, out_dir: str) -> DataFrame:
    """Store the four snowflake dimensions and two facts; return their row counts."""
    spark = wh.src.spark
    paths = {
        n: f"{out_dir}/{n}"
        for n in [
            "dim_month",
            "dim_day",
            "dim_aircraft_from_masters",
            "dim_people",
            "fact_aircraft_utilization",
            "fact_logbook_reporting",
        ]
    }
    at_once(
        lambda: write_utilization(wh.fact_aircraft_utilization, paths["fact_aircraft_utilization"]),
        lambda: write_table(wh.fact_logbook_reporting, paths["fact_logbook_reporting"]),
        lambda: write_table(wh.dim_month.coalesce(1), paths["dim_month"]),
        lambda: write_table(wh.dim_day.coalesce(1), paths["dim_day"]),
        lambda: write_table(wh.dim_aircraft_from_masters, paths["dim_aircraft_from_masters"]),
        lambda: write_table(wh.dim_people, paths["dim_people"]),
    )
    return row_counts(spark, paths)
