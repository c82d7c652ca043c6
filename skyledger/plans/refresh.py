"""Incremental refresh of the stored star facts, summaries and daily utilization.

New source rows (an increment of loads) touch a small set of aircraft-months
(or aircraft-days).  Their fact rows are added as partitions of their own
load batch.  Only the touched keys are recomputed, and only the summary
partitions holding them are rewritten, through ``storage.replace_partitions``:
the new partition contents are staged and logged before being swapped in.
Applying the same increment again is skipped by the commit log, and a run
stopped part-way resumes from the staged copy, so nothing is lost or counted
twice.  The result equals a full rebuild over all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import month_id, plus_seconds
from skyledger.operators import snowflake, star, summaries
from skyledger.operators.quality import union_all
from skyledger.plans import loads
from skyledger.plans.report_totals import add_totals, marep_rates
from skyledger.plans.storage import (
    at_once,
    read_table,
    replace_partitions,
    rows_in_partitions,
    touched_partitions,
    write_table,
)
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import Sources

KEY = ["aircraft_registration", "year", "month"]


def _append_fact(path: str, new_rows: DataFrame, batch_id: str) -> None:
    """Add an increment's fact rows as the batch's own partitions."""
    loads.write_fact(new_rows, path, batch=batch_id)


def _replace_keys(
    spark: SparkSession, path: str, fresh: DataFrame, keys: DataFrame, parts: list[tuple], step: str
) -> None:
    """Swap recomputed rows for the affected keys into their partitions."""

    def build(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return fresh
        kept = rows_in_partitions(existing, loads.PARTITION_COLUMNS, parts).join(keys, KEY, "left_anti")
        return kept.unionByName(fresh.select(*kept.columns))

    replace_partitions(spark, path, step, build, loads.PARTITION_COLUMNS)


def _keep_keys(spark: SparkSession, keys: DataFrame, path: str) -> DataFrame:
    """Store the keys an increment touches, so that later steps don't derive them from its rows again."""
    write_table(keys, path)
    return read_table(spark, path)


def refresh_incremental(spark: SparkSession, increment: Sources, out_dir: str, batch_id: str) -> DataFrame:
    """Apply an increment of new source rows to a warehouse built by the nightly refresh.

    1. The increment's fact rows are added to the stored facts as partitions
       of their own load batch; older fact files are never rewritten.
    2. Aircraft-months touched by any new fact row are recomputed from the
       stored facts (only those months are read) and swapped into the daily
       and monthly summaries.
    3. The maintenance-report summary uses lifetime totals, so the increment's
       own totals are added to the stored ones and it is rebuilt from those.
    Returns the stored monthly summary.
    """
    new = Warehouse(increment)
    paths = loads.star_paths(out_dir)
    sums = loads.summary_paths(out_dir)
    loads.withdraw_months(spark, out_dir)
    new_facts = {
        "fact_flight": new.fact_flight,
        "fact_maintenance": new.fact_maintenance,
        "fact_logbook": new.fact_logbook,
    }
    at_once(*[partial(_append_fact, paths[name], rows, batch_id) for name, rows in new_facts.items()])

    affected = union_all(
        [loads.with_time_partitions(df).select(*KEY) for df in new_facts.values()]
    ).distinct()
    affected = _keep_keys(spark, affected, f"{sums['monthly_summary']}_touched")
    parts = touched_partitions(affected, loads.PARTITION_COLUMNS)
    if not parts:
        loads.record_months(spark, out_dir)
        return loads.stored_monthly(spark, out_dir)

    stored = loads.StoredStar(spark, out_dir)
    dim = stored.dim_aircraft

    def months_of(df: DataFrame) -> DataFrame:
        return rows_in_partitions(df, loads.PARTITION_COLUMNS, parts).join(
            affected, ["aircraft_registration", "year", "month"], "left_semi"
        )

    daily = summaries.daily_summary(months_of(stored.fact_flight), dim)
    _replace_keys(spark, sums["daily_summary"], daily, affected, parts, f"daily-{batch_id}")

    daily_now = loads.stored_daily(spark, out_dir)
    monthly = summaries.monthly_summary(
        months_of(daily_now), months_of(stored.fact_maintenance), months_of(stored.fact_logbook), dim
    )
    _replace_keys(spark, sums["monthly_summary"], monthly, affected, parts, f"monthly-{batch_id}")

    at_once(
        lambda: refresh_marep_rates(new, out_dir, batch_id),
        lambda: _extend_calendar(spark, paths["dim_time"], new),
        lambda: loads.record_months(spark, out_dir),
    )
    return loads.stored_monthly(spark, out_dir)


def refresh_marep_rates(new: Warehouse, out_dir: str, batch_id: str) -> DataFrame:
    """Add the rows of ``new``, one load batch, to the lifetime totals and rebuild the rates from them.

    Every step replaces what it writes, so after a stop the same call is made again.
    """
    spark = new.src.spark
    add_totals(out_dir, new.fact_logbook, new.fact_flight, batch_id)
    return loads.store_marep_rate_summary(spark, marep_rates(spark, out_dir, loads.StoredStar(spark, out_dir).dim_aircraft), out_dir)


def _extend_calendar(spark: SparkSession, path: str, new: Warehouse) -> None:
    """Widen the stored calendar to cover the increment's activity days.

    The new range is two dates from a one-row aggregate; the calendar is
    rebuilt from them.
    """
    old = read_table(spark, path).select(F.to_date(F.col("time_id").cast("string"), "yyyyMMdd").alias("date"))
    both = old.unionByName(star.activity_dates(new.src.flights, new.src.logbook_orders, new.events))
    lo, hi = both.agg(F.min("date"), F.max("date")).first()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    write_table(star.dim_time(days).coalesce(1), path)


# -- snowflake daily utilization ----------------------------------------------------------

UTILIZATION_KEY = ["aircraft_registration", "date"]


def month_runs(months: list[str]) -> list[tuple[date, date]]:
    """First day and end (exclusive) of each run of neighbouring months, given as yyyy-MM."""
    runs: list[tuple[date, date]] = []
    for month in sorted(months):
        first = date.fromisoformat(f"{month}-01")
        end = (first + timedelta(days=31)).replace(day=1)
        if runs and runs[-1][1] == first:
            runs[-1] = (runs[-1][0], end)
        else:
            runs.append((first, end))
    return runs


def _in_months(months: list[str], within: Callable[[Column, Column], Column]) -> Column:
    """Whether ``within(start, end)`` holds for a run of the given months; plain ranges that a scan can use."""
    as_time = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    return reduce(lambda a, b: a | b, [within(as_time(lo), as_time(hi)) for lo, hi in month_runs(months)], F.lit(False))


def refresh_utilization_incremental(
    spark: SparkSession, everything: Sources, increment: Sources, path: str, batch_id: str
) -> DataFrame:
    """Recompute the aircraft-days touched by an increment in the stored utilization fact.

    Touched days are the scheduled days of new flights and every day a new
    event covers.  They are recomputed from the rows of the touched months
    only, so one late row does not reopen all months since, then swapped into
    their month partitions.  Returns the stored fact.
    """
    new = Warehouse(increment)
    touched = (
        new.fact_flight.select(
            "aircraft_registration", F.to_date(F.col("time_id").cast("string"), "yyyyMMdd").alias("date")
        )
        .unionByName(new.out_of_service_by_day.select(*UTILIZATION_KEY))
        .distinct()
        .withColumn("part_month", month_id("date"))
    )
    touched = _keep_keys(spark, touched, f"{path}_touched")
    parts = touched_partitions(touched, ["part_month"])
    if not parts:
        return read_table(spark, path).select(*loads.UTILIZATION_COLUMNS)
    months = [p[0] for p in parts if p[0] is not None]

    full = Warehouse(everything)
    departure, event_end = F.col("scheduled_departure"), plus_seconds("start_time", "duration_seconds")
    flights = star.fact_flight(full.src.flights.where(_in_months(months, lambda lo, hi: (departure >= lo) & (departure < hi))))
    # Only events overlapping the touched months can contribute to them.
    overlapping = full.events.where(_in_months(months, lambda lo, hi: (F.col("start_time") < hi) & (event_end > lo)))
    pieces = snowflake.out_of_service_by_day(overlapping)
    fresh = snowflake.fact_aircraft_utilization(flights, pieces, full.dim_aircraft).join(
        touched.select(*UTILIZATION_KEY), UTILIZATION_KEY, "left_semi"
    ).withColumn("part_month", month_id("date"))

    def build(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return fresh
        kept = rows_in_partitions(existing, ["part_month"], parts).join(
            touched.select(*UTILIZATION_KEY), UTILIZATION_KEY, "left_anti"
        )
        return kept.unionByName(fresh.select(*kept.columns))

    replace_partitions(spark, path, f"utilization-{batch_id}", build, ["part_month"])
    return read_table(spark, path).select(*loads.UTILIZATION_COLUMNS)
