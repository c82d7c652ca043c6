"""Jobs runnable against one extract folder: ``run_<name>(spark, root)``.

Each function reads the source tables stored as ``{root}/{table}.parquet``
and returns the named result as a DataFrame.  Jobs that store tables write
them under a fresh folder of the shared root (see ``storage.shared_root``)
and return what the stored tables hold.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import interval_seconds
from skyledger.operators import accuracy, cube, defects, distinct_counts, event_history, flight_id, planning, quality, reconcile, snowflake, star, summaries, trends
from skyledger.plans import fleet_report, loads, monthly_reports, quality_jobs, refresh, upserts
from skyledger.plans.storage import at_once, job_dir, new_run_dir, read_table, write_table
from skyledger.plans.warehouse import Warehouse
from skyledger.sources import scans
from skyledger.sources.tables import LoadedBefore, LoadedSince, Sources


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(Sources(spark, root))


# -- star schema and summaries ------------------------------------------------
def run_dim_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft dimension: one row per registration with its most frequent model and manufacturer."""
    return _wh(spark, root).dim_aircraft


def run_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Star calendar: every day of the activity range with its yyyyMMdd key."""
    return _wh(spark, root).dim_time


def run_fact_flight(spark: SparkSession, root: str) -> DataFrame:
    """Flight fact, stored partitioned by year and month."""
    path = new_run_dir(spark, "fact_flight") + "/fact_flight"
    return loads.store_fact(spark, _wh(spark, root).fact_flight, path)


def run_fact_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance fact, stored partitioned by year and month."""
    path = new_run_dir(spark, "fact_maintenance") + "/fact_maintenance"
    return loads.store_fact(spark, _wh(spark, root).fact_maintenance, path)


def run_fact_logbook(spark: SparkSession, root: str) -> DataFrame:
    """Logbook fact, stored partitioned by year and month."""
    path = new_run_dir(spark, "fact_logbook") + "/fact_logbook"
    return loads.store_fact(spark, _wh(spark, root).fact_logbook, path)


def run_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary, stored partitioned by year and month."""
    return loads.store_daily_summary(spark, _wh(spark, root).daily_summary, new_run_dir(spark, "daily_summary"))


def run_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly summary computed from the stored daily summary, then stored itself."""
    wh, out = _wh(spark, root), new_run_dir(spark, "monthly_summary")
    daily = loads.store_daily_summary(spark, wh.daily_summary, out)
    return loads.store_monthly_summary(spark, wh.monthly_summary_from(daily), out)


def run_marep_rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance-report rates computed from the stored daily summary, then stored."""
    wh, out = _wh(spark, root), new_run_dir(spark, "marep_rate_summary")
    daily = loads.store_daily_summary(spark, wh.daily_summary, out)
    return loads.store_marep_rate_summary(spark, summaries.marep_rate_summary(wh.fact_logbook, daily), out)


def run_marep_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance reports per reporter and aircraft against lifetime hours and departures."""
    return _wh(spark, root).marep_by_person


# -- KPIs ---------------------------------------------------------------------
def run_kpi_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Flight hours and cycles (both rules) per aircraft and day."""
    return _wh(spark, root).kpi_utilization


def run_kpi_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reliability KPIs per aircraft (SQL delay rule)."""
    return _wh(spark, root).kpi_reliability


def run_kpi_reliability_spec(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delay KPIs per aircraft under the prose delay rule."""
    return _wh(spark, root).kpi_reliability_spec


def run_kpi_report_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly logbook and pilot report rates per aircraft."""
    return _wh(spark, root).kpi_report_rates


def run_adis_from_slots(spark: SparkSession, root: str) -> DataFrame:
    """Days in service per aircraft-month from planned maintenance slots."""
    return _wh(spark, root).adis_from_slots


# -- snowflake schema ---------------------------------------------------------
def run_dim_day(spark: SparkSession, root: str) -> DataFrame:
    """Snowflake day dimension with its month key."""
    return _wh(spark, root).dim_day


def run_dim_month(spark: SparkSession, root: str) -> DataFrame:
    """Snowflake month dimension with its year."""
    return _wh(spark, root).dim_month


def run_dim_people(spark: SparkSession, root: str) -> DataFrame:
    """People dimension: reporter key, home airport and role."""
    return _wh(spark, root).dim_people


def run_dim_aircraft_from_masters(spark: SparkSession, root: str) -> DataFrame:
    """Fleet registrations resolved to model and master file through serial numbers."""
    return _wh(spark, root).dim_aircraft_from_masters


def run_out_of_service_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-service events split into the calendar days they touch."""
    return _wh(spark, root).out_of_service_by_day


def run_fact_aircraft_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Daily utilization fact, stored with its day, month and aircraft dimensions."""
    return loads.store_utilization_with_dimensions(_wh(spark, root), new_run_dir(spark, "fact_aircraft_utilization"))


def run_fact_logbook_reporting(spark: SparkSession, root: str) -> DataFrame:
    """Logbook-reporting fact, stored with the people dimension."""
    return loads.store_logbook_reporting_with_people(_wh(spark, root), new_run_dir(spark, "fact_logbook_reporting"))


def run_snowflake_monthly_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Monthly utilization and reliability from the snowflake daily fact."""
    return _wh(spark, root).snowflake_monthly_utilization


# -- parent scans -------------------------------------------------------------
def run_all_maintenance_events(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance events including interruptions, on the parent's columns."""
    return _wh(spark, root).events


def run_all_slots(spark: SparkSession, root: str) -> DataFrame:
    """All aircraft time slots including flights and maintenance slots."""
    s = Sources(spark, root)
    return scans.all_slots(s.slots, s.flights, s.maintenance_slots)


def run_all_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """All work orders: logbook and forecasted orders."""
    s = Sources(spark, root)
    return scans.all_work_orders(s.logbook_orders, s.forecasted_orders)


# -- data quality -------------------------------------------------------------
def run_split_flight_id(spark: SparkSession, root: str) -> DataFrame:
    """Flight ids split into their parts and checked against each row."""
    return flight_id.split_flight_id(Sources(spark, root).flights)


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the columns the warehouse load depends on."""
    return quality.check_not_null(Sources(spark, root).all())


def run_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Identifier values held by several rows, and NULL identifiers."""
    return quality.check_primary_key(Sources(spark, root).all())


def run_check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references to fleet, flights and work packages."""
    return quality.check_foreign_key(Sources(spark, root).all())


def run_check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Values outside declared enumerations and code formats."""
    return quality.check_domain(Sources(spark, root).all())


def run_check_width(spark: SparkSession, root: str) -> DataFrame:
    """Values too long for declared widths, and oversized delays."""
    return quality.check_width(Sources(spark, root).all())


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of present values per column and of complete rows, per table."""
    return quality.completeness(Sources(spark, root).all())


def run_accuracy_fleet_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of fleet models against the manufacturers' masters."""
    s = Sources(spark, root)
    return quality.accuracy_fleet_models(s.fleet, s.airframe_masters)


def run_accuracy_of_plans(spark: SparkSession, root: str) -> DataFrame:
    """Mean error of plans and earlier reports against what finally happened, per attribute."""
    s = Sources(spark, root)
    return accuracy.accuracy_of_plans(s.flights, s.forecasted_orders)


def run_timeliness(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Freshness of each time-stamped table at ``as_of``: mean age, score, late rows."""
    return quality.timeliness(Sources(spark, root).all(), as_of)


def run_consistency_flights(spark: SparkSession, root: str) -> DataFrame:
    """Share of flight rows meeting each business rule."""
    return quality.consistency_flights(Sources(spark, root).flights)


def run_consistency_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Share of work-order rows meeting the maintenance rules."""
    wh = _wh(spark, root)
    return quality.consistency_work_orders(wh.src.logbook_orders, wh.src.forecasted_orders, wh.dim_people)


def run_impute_missing_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Missing passenger counts filled with the route mean, flagged."""
    return quality.impute_missing_passengers(Sources(spark, root).flights)


def run_stale_summary_rows(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Daily-summary rows a rebuild changes, against one stored from rows loaded before ``cutoff``."""
    s = Sources(spark, root)
    ff = star.fact_flight(s.flights, keep=("loaded_at",))
    before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return summaries.stale_daily_rows(ff, star.dim_aircraft(s.fleet), before)


def run_flights_validated(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight load: accepted rows returned, rejected rows quarantined."""
    out = new_run_dir(spark, "flights_validated")
    return quality_jobs.load_flights_validated(spark, Sources(spark, root).flights, out)


def run_maintenance_ops_validated(spark: SparkSession, root: str) -> DataFrame:
    """Typed maintenance load: the quarantined rows with their reason."""
    s = Sources(spark, root)
    out = new_run_dir(spark, "maintenance_ops_validated")
    return quality_jobs.load_maintenance_ops_validated(
        spark, s.maintenance_events, s.operation_interruptions, s.logbook_orders, out
    )


def run_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and check, stored with the run time."""
    out = new_run_dir(spark, "quality_scorecard")
    return quality_jobs.store_quality_scorecard(spark, Sources(spark, root), out)


# -- cube operations and reconciliation ----------------------------------------
def run_rollup_by_model_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reliability per model, ratios recomputed from sums."""
    return cube.rollup_by_model_month(_wh(spark, root).kpi_reliability)


def run_rollup_by_manufacturer_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly reliability per manufacturer, ratios recomputed from sums."""
    wh = _wh(spark, root)
    return cube.rollup_by_manufacturer_year(wh.kpi_reliability, wh.dim_aircraft)


def run_rollup_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Summed measures at every aircraft and time level at once."""
    wh = _wh(spark, root)
    return cube.rollup_all_levels(wh.kpi_reliability, wh.dim_aircraft)


def run_densify_aircraft_months(spark: SparkSession, root: str) -> DataFrame:
    """Every aircraft in every month of the range, idle months marked."""
    wh = _wh(spark, root)
    # The activity range is one aggregated row: two dates, not data.
    first, last = wh.activity_range.first()
    return cube.densify_aircraft_months(wh.monthly_summary, wh.dim_aircraft, first and str(first), last and str(last))


def run_change_base_to_serial(spark: SparkSession, root: str) -> DataFrame:
    """Monthly summary re-keyed to serial numbers; pairs that are not one-to-one are stored as a report."""
    wh = _wh(spark, root)
    report = job_dir(spark, "change_base_to_serial", root) + "/ambiguous_serial_pairs"
    write_table(cube.ambiguous_serial_pairs(wh.src.fleet), report)
    return cube.change_base_to_serial(wh.monthly_summary, wh.src.fleet)


def run_check_summarizability(spark: SparkSession, root: str) -> DataFrame:
    """Where the registration-model-manufacturer hierarchy is not disjoint or complete."""
    return cube.check_summarizability(Sources(spark, root).fleet)


def run_star_snowflake_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft-months where star and snowflake measures disagree."""
    wh = _wh(spark, root)
    return reconcile.star_snowflake_comparison(wh.monthly_summary, wh.snowflake_monthly_utilization)


def run_drill_across_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Star and snowflake measures side by side per aircraft-month."""
    wh = _wh(spark, root)
    return cube.drill_across_monthly(wh.monthly_summary, wh.snowflake_monthly_utilization, wh.dim_aircraft)


def run_rollup_by_model_year_snowflake(spark: SparkSession, root: str) -> DataFrame:
    """Yearly utilization and reliability per model from the snowflake daily fact."""
    wh = _wh(spark, root)
    return cube.rollup_by_model_year_snowflake(wh.snowflake_monthly_utilization, wh.dim_aircraft)


# -- reports from stored monthly figures ---------------------------------------------
def run_quarters_year_on_year(spark: SparkSession, root: str) -> DataFrame:
    """Quarters per model and manufacturer beside those of the year before, from stored months."""
    out = job_dir(spark, "quarters_year_on_year", root)
    monthly_reports.store_monthly_figures(_wh(spark, root), out)
    months = monthly_reports.complete_months(spark, out)
    return trends.quarters_year_on_year(months, loads.StoredStar(spark, out).dim_aircraft)


def run_reliability_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rates per model against the alert level of the twelve months before, from stored months."""
    out = job_dir(spark, "reliability_alerts", root)
    monthly_reports.store_monthly_figures(_wh(spark, root), out)
    return trends.reliability_alerts(monthly_reports.complete_months(spark, out))


def run_distinct_reporters_and_airports(spark: SparkSession, root: str) -> DataFrame:
    """Different reporters and airports at every level, from stored sketches of each aircraft-month."""
    wh, path = _wh(spark, root), job_dir(spark, "distinct_reporters_and_airports", root) + "/monthly_sketches"
    sketches = distinct_counts.monthly_sketches(wh.src.logbook_orders, wh.src.flights, wh.dim_aircraft)
    write_table(sketches, path, partition_by=loads.PARTITION_COLUMNS)
    return distinct_counts.distinct_at_all_levels(loads.with_declared_partitions(read_table(spark, path)))


# -- planning and defects ------------------------------------------------------------
def run_slot_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance slots that overlap each other or a scheduled flight."""
    s = Sources(spark, root)
    return planning.slot_overlaps(s.maintenance_slots, s.flights)


def run_planned_ground_time_use(spark: SparkSession, root: str) -> DataFrame:
    """Planned maintenance time and how much of it was used, per aircraft-month."""
    wh = _wh(spark, root)
    return planning.planned_ground_time_use(wh.src.maintenance_slots, wh.events)


def run_recurring_orders_due(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Recurring orders with the part of their interval used at ``as_of``."""
    s = Sources(spark, root)
    return planning.recurring_orders_due(s.forecasted_orders, s.flights, as_of)


def run_deferred_defects_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Open and overdue deferred defects per aircraft and day."""
    return defects.deferred_defects_by_day(Sources(spark, root).logbook_orders)


def run_dispatch_losses_by_subsystem(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch reliability lost to technical interruptions per model and subsystem."""
    wh = _wh(spark, root)
    return defects.dispatch_losses_by_subsystem(wh.src.operation_interruptions, wh.src.flights, wh.dim_aircraft)


def run_event_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Each maintenance event's record, the flights it hit and its files."""
    s = Sources(spark, root)
    return event_history.event_case_files(s.maintenance_events, s.operation_interruptions, s.attachments)


def run_hours_between_failures(spark: SparkSession, root: str) -> DataFrame:
    """Hours and cycles flown between failures of the same subsystem."""
    wh = _wh(spark, root)
    return event_history.hours_between_failures(wh.events, wh.src.flights)


def run_monthly_fleet_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs over validated, current rows; every step's tables are stored."""
    out = job_dir(spark, "monthly_fleet_report", root)
    return fleet_report.monthly_fleet_report(spark, Sources(spark, root), out)


# -- stored loads and refreshes -------------------------------------------------------
def run_star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the star dimensions and facts; return their row counts."""
    return loads.load_star_schema(_wh(spark, root), job_dir(spark, "star_schema_load", root))


def run_snowflake_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the snowflake dimensions and facts; return their row counts."""
    return loads.load_snowflake_schema(_wh(spark, root), job_dir(spark, "snowflake_schema_load", root))


def run_nightly_refresh_full(spark: SparkSession, root: str) -> DataFrame:
    """Load the star schema and rebuild the three stored summaries."""
    return loads.nightly_refresh_full(_wh(spark, root), job_dir(spark, "nightly_refresh_full", root))


def run_refresh_incremental(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Build the warehouse as of ``cutoff``, then apply every row loaded since."""
    out = new_run_dir(spark, "refresh_incremental")
    loads.nightly_refresh_full(Warehouse(LoadedBefore(spark, root, cutoff)), out)
    return refresh.refresh_incremental(spark, LoadedSince(spark, root, cutoff), out, f"since-{cutoff[:10]}")


def run_refresh_marep_incremental(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Store the maintenance-report rates as of ``cutoff``, then add every row loaded since to their totals."""
    out = new_run_dir(spark, "refresh_marep_incremental")
    loads.store_marep_rates(Warehouse(LoadedBefore(spark, root, cutoff)), out)
    return refresh.refresh_marep_rates(Warehouse(LoadedSince(spark, root, cutoff)), out, f"since-{cutoff[:10]}")


def run_refresh_utilization_incremental(
    spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Store the daily utilization fact as of ``cutoff``, then apply later loads."""
    path = new_run_dir(spark, "refresh_utilization_incremental") + "/fact_aircraft_utilization"
    loads.write_utilization(Warehouse(LoadedBefore(spark, root, cutoff)).fact_aircraft_utilization, path)
    return refresh.refresh_utilization_incremental(
        spark, Sources(spark, root), LoadedSince(spark, root, cutoff), path, f"since-{cutoff[:10]}"
    )


# -- current-state merges ------------------------------------------------------------
def run_flights_merge_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Current-state flights: load-year batches merged by flight id."""
    target = new_run_dir(spark, "flights_merge_by_id") + "/flights_current"
    return upserts.merge_flights_in_load_order(spark, Sources(spark, root).flights, target)


def run_maintenance_events_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current-state events: load-year batches merged by event id."""
    s = Sources(spark, root)
    target = new_run_dir(spark, "maintenance_events_merge") + "/events_current"
    return upserts.merge_events_in_load_order(spark, s.maintenance_events, s.operation_interruptions, target)


def run_impute_missing_durations(spark: SparkSession, root: str) -> DataFrame:
    """Estimate missing event durations with the median duration of the same kind."""
    events = _wh(spark, root).events
    filled = quality.impute_missing(events, "duration_seconds", ["kind"], "median")
    return filled.select(
        "maintenance_id",
        "aircraft_registration",
        "kind",
        "start_time",
        "loaded_at",
        "is_interruption",
        F.col("duration_seconds_filled").alias("duration_filled"),
        F.col("duration_seconds_imputed").alias("imputed"),
    )


def run_check_containment(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Logbook-reporting counts stored at ``cutoff`` against a rebuild; only months that changed are compared by row."""
    out = job_dir(spark, "check_containment", root)
    facts = {"stored": Warehouse(LoadedBefore(spark, root, cutoff)).fact_logbook_reporting, "rebuilt": _wh(spark, root).fact_logbook_reporting}
    at_once(*[partial(write_table, df, f"{out}/{name}", ["month_id"]) for name, df in facts.items()])
    stored, rebuilt = (read_table(spark, f"{out}/{name}").select(*df.columns) for name, df in facts.items())
    return quality.changed_rows(stored, rebuilt, "month_id")


def run_out_of_service_from_periods(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-service seconds per day from events stored with their duration as an interval."""
    path = job_dir(spark, "out_of_service_from_periods", root) + "/event_periods"
    period = F.make_dt_interval(secs=F.col("duration_seconds").cast("decimal(18,6)"))
    write_table(_wh(spark, root).events.withColumn("period", period).drop("duration_seconds"), path)
    events = read_table(spark, path).withColumn("duration_seconds", interval_seconds("period"))
    return snowflake.out_of_service_by_day(events)
