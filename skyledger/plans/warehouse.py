"""The warehouse model assembled from one set of sources.

``Warehouse`` wires the dimensions, facts and summaries together as lazy
DataFrames.  Nothing is computed until an output is written or collected, so
Catalyst sees each job whole: it prunes source columns, pushes filters into
the Parquet scans and reuses identical shuffles within one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from skyledger.operators import kpis, snowflake, star, summaries
from skyledger.sources.scans import all_maintenance_events
from skyledger.sources.tables import Sources


class Warehouse:
    """Star and snowflake schemas, summaries and KPIs over ``sources``."""

    def __init__(self, sources: Sources):
        self.src = sources

    # -- inputs -----------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        """Parent scan of maintenance events, interruptions included."""
        return all_maintenance_events(self.src.maintenance_events, self.src.operation_interruptions)

    # -- star schema ------------------------------------------------------
    @cached_property
    def dim_aircraft(self) -> DataFrame:
        return star.dim_aircraft(self.src.fleet)

    @cached_property
    def calendar(self) -> DataFrame:
        return star.calendar(self.src.flights, self.src.logbook_orders, self.events)

    @cached_property
    def activity_range(self) -> DataFrame:
        return star.activity_range(self.src.flights, self.src.logbook_orders, self.events)

    @cached_property
    def dim_time(self) -> DataFrame:
        return star.dim_time(self.calendar)

    @cached_property
    def fact_flight(self) -> DataFrame:
        return star.fact_flight(self.src.flights)

    @cached_property
    def fact_maintenance(self) -> DataFrame:
        return star.fact_maintenance(self.events)

    @cached_property
    def fact_logbook(self) -> DataFrame:
        return star.fact_logbook(self.src.logbook_orders)

    # -- summaries --------------------------------------------------------
    @cached_property
    def daily_summary(self) -> DataFrame:
        return summaries.daily_summary(self.fact_flight, self.dim_aircraft)

    def monthly_summary_from(self, daily: DataFrame) -> DataFrame:
        return summaries.monthly_summary(daily, self.fact_maintenance, self.fact_logbook, self.dim_aircraft)

    @cached_property
    def monthly_summary(self) -> DataFrame:
        return self.monthly_summary_from(self.daily_summary)

    @cached_property
    def marep_rate_summary(self) -> DataFrame:
        return summaries.marep_rate_summary(self.fact_logbook, self.daily_summary)

    @cached_property
    def marep_by_person(self) -> DataFrame:
        return summaries.marep_by_person(self.fact_logbook, self.daily_summary)

    # -- KPIs -------------------------------------------------------------
    @cached_property
    def kpi_utilization(self) -> DataFrame:
        return kpis.kpi_utilization(self.fact_flight, self.dim_aircraft)

    @cached_property
    def kpi_reliability(self) -> DataFrame:
        return kpis.kpi_reliability(self.monthly_summary)

    @cached_property
    def kpi_reliability_spec(self) -> DataFrame:
        return kpis.kpi_reliability_spec(self.monthly_summary, self.fact_flight, self.dim_aircraft)

    @cached_property
    def kpi_report_rates(self) -> DataFrame:
        return kpis.kpi_report_rates(self.monthly_summary)

    @cached_property
    def adis_from_slots(self) -> DataFrame:
        return kpis.adis_from_slots(self.src.maintenance_slots, self.dim_aircraft)

    # -- snowflake schema -------------------------------------------------
    @cached_property
    def dim_day(self) -> DataFrame:
        return snowflake.dim_day(self.calendar)

    @cached_property
    def dim_month(self) -> DataFrame:
        return snowflake.dim_month(self.dim_day)

    @cached_property
    def dim_people(self) -> DataFrame:
        return snowflake.dim_people(self.src.logbook_orders)

    @cached_property
    def dim_aircraft_from_masters(self) -> DataFrame:
        return snowflake.dim_aircraft_from_masters(self.src.fleet, self.src.airframe_masters)

    @cached_property
    def out_of_service_by_day(self) -> DataFrame:
        return snowflake.out_of_service_by_day(self.events)

    @cached_property
    def fact_aircraft_utilization(self) -> DataFrame:
        return snowflake.fact_aircraft_utilization(self.fact_flight, self.out_of_service_by_day, self.dim_aircraft)

    @cached_property
    def fact_logbook_reporting(self) -> DataFrame:
        return snowflake.fact_logbook_reporting(self.src.logbook_orders, self.dim_aircraft)

    def snowflake_monthly_from(self, utilization: DataFrame) -> DataFrame:
        return snowflake.snowflake_monthly_utilization(utilization, self.dim_day, self.dim_month)

    @cached_property
    def snowflake_monthly_utilization(self) -> DataFrame:
        return self.snowflake_monthly_from(self.fact_aircraft_utilization)
