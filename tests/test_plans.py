"""Plan checks: no Python row evaluation, no cartesian products, pruned scans."""

import pytest

from skyledger.plans import runs

# Queries that return a lazily planned DataFrame (jobs that store tables are
# covered by their own tests).
LAZY = [
    "marep_by_person", "kpi_utilization", "kpi_reliability", "kpi_reliability_spec", "kpi_report_rates",
    "adis_from_slots", "dim_aircraft", "dim_time", "dim_day", "dim_month", "dim_people", "dim_aircraft_from_masters",
    "out_of_service_by_day", "snowflake_monthly_utilization", "split_flight_id", "check_not_null",
    "check_primary_key", "check_foreign_key", "check_domain", "check_width", "completeness", "accuracy_fleet_models",
    "timeliness", "consistency_flights", "consistency_work_orders", "impute_missing_passengers", "stale_summary_rows",
    "rollup_by_model_month", "rollup_by_manufacturer_year", "rollup_all_levels", "densify_aircraft_months",
    "change_base_to_serial", "check_summarizability", "star_snowflake_comparison", "impute_missing_durations",
    "check_containment",
]

# Results that their queries store; their plans are checked before storing.
STORED = [
    "daily_summary", "monthly_summary", "marep_rate_summary", "fact_flight", "fact_maintenance", "fact_logbook",
    "fact_aircraft_utilization", "fact_logbook_reporting",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "LocalTableScan"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_row_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(runs, f"run_{name}")(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", STORED)
def test_stored_result_plan_has_no_row_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(_wh(spark, sf001), name))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def _wh(spark, root):
    from skyledger.plans.warehouse import Warehouse
    from skyledger.sources.tables import Sources

    return Warehouse(Sources(spark, root))


def test_daily_summary_prunes_flight_columns(spark, sf001):
    df = _wh(spark, sf001).daily_summary
    text = df._jdf.queryExecution().executedPlan().toString()
    flight_scan = [line for line in text.splitlines() if "flights.parquet" in line][0]
    for unused in ("passengers", "delay_code", "loaded_at", "flight_id", "arrival_airport"):
        assert unused not in flight_scan


def test_aggregations_combine_before_shuffle(spark, sf001):
    text = _plan(_wh(spark, sf001).daily_summary)
    assert "partial_sum" in text and "partial_count" in text
