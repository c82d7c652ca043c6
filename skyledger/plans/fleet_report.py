"""The monthly fleet report from raw extracts: validate, keep current versions, compute.

Every step stores its tables in the job's own folder and the next step reads
them back.  Rows that break a declared rule stay in the quarantine with their
reason; a rerun replaces everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import kpis, quality
from skyledger.operators.merge import latest_by_key
from skyledger.plans.quality_jobs import accepted_rows, store_checked
from skyledger.plans.storage import read_table, write_table
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.schemas import SOURCE_SCHEMAS
from skyledger.sources.tables import Sources

CHECKS = {
    "flights": quality.flight_checks,
    "maintenance_events": lambda: quality.event_checks(False),
    "operation_interruptions": lambda: quality.event_checks(True),
    "logbook_orders": quality.logbook_checks,
}


class CurrentRecords(Sources):
    """Sources with some tables replaced by stored ones; interruptions are among the events."""

    def __init__(self, sources: Sources, stored: dict[str, DataFrame]):
        super().__init__(sources.spark, sources.root)
        self.sources, self.stored = sources, stored

    def table(self, name: str) -> DataFrame:
        if name == "operation_interruptions":
            return self.spark.createDataFrame([], SOURCE_SCHEMAS[name])
        return self.stored[name] if name in self.stored else self.sources.table(name)


def current_events(maintenance_events: DataFrame, operation_interruptions: DataFrame) -> DataFrame:
    """The last loaded version of each event of both tables; events without an id once per distinct row."""
    columns = maintenance_events.columns
    both = maintenance_events.unionByName(operation_interruptions.select(*columns))
    ranked = ["maintenance_id", "loaded_at", "duration_seconds", "start_time", "aircraft_registration", "kind"]
    keyed = latest_by_key(both.where("maintenance_id is not null").select(*ranked, *[c for c in columns if c not in ranked]), "maintenance_id")
    unnamed = [t.where("maintenance_id is null").distinct().select(*columns) for t in (maintenance_events, operation_interruptions)]
    return quality.union_all([keyed.select(*columns), *unnamed])


def monthly_fleet_report(spark: SparkSession, sources: Sources, out_dir: str) -> DataFrame:
    """Every aircraft's monthly KPIs over valid, current rows, with nothing counted twice."""
    accepted = {}
    for name, checks in CHECKS.items():
        table = sources.table(name)
        store_checked(table, checks(), f"{out_dir}/{name}_checked")
        accepted[name] = accepted_rows(spark, f"{out_dir}/{name}_checked", table.columns)

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out_dir}/{name}")
        return read_table(spark, f"{out_dir}/{name}")

    current = {
        "flights": stored(latest_by_key(accepted["flights"], "flight_id"), "flights_current"),
        "maintenance_events": stored(current_events(accepted["maintenance_events"], accepted["operation_interruptions"]), "events_current"),
        "logbook_orders": accepted["logbook_orders"].distinct(),
    }
    monthly = stored(Warehouse(CurrentRecords(sources, current)).monthly_summary, "monthly_summary")
    key = ["aircraft_registration", "year", "month"]
    reliability = kpis.kpi_reliability(monthly)
    report = reliability.join(kpis.kpi_report_rates(monthly), key)
    rates = [c for c in report.columns if c not in reliability.columns]
    return stored(report.select(*[F.col(c) for c in [*reliability.columns, *rates]]), "fleet_report")
