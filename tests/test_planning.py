"""Planning, defect and drill-across jobs on a few rows, with results computed by hand.

All registrations, flights and reports are made up for the test.
"""

from datetime import date, datetime

import pytest

from skyledger.operators import cube, defects, planning
from skyledger.plans.fleet_report import monthly_fleet_report
from skyledger.plans.warehouse import Warehouse
from tests.frames import FrameSources
from tests.test_golden import ROWS

A, B = "QA-AAA", "QA-AAB"


def at(day, hour=0, minute=0, month=2):
    return datetime(2024, month, day, hour, minute)


def slot(reg, start, end):
    return {"aircraft_registration": reg, "scheduled_departure": start, "scheduled_arrival": end, "kind": "Maintenance", "programmed": True}


def flight(fid, reg, start, end, loaded=at(1), delay=0, cancelled=False):
    left = None if cancelled else datetime.fromtimestamp(start.timestamp() + 60 * delay)
    return {"flight_id": fid, "aircraft_registration": reg, "scheduled_departure": start, "scheduled_arrival": end,
            "actual_departure": left, "cancelled": cancelled, "loaded_at": loaded}


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_slot_overlaps(spark):
    first, second = slot(A, at(1, 10), at(3, 10)), slot(A, at(3, 9), at(4))
    s = FrameSources(spark, {
        "maintenance_slots": [first, first, second, slot(A, at(4), at(5)), slot(B, at(1), at(9)), slot(A, at(8), at(7))],
        "flights": [
            flight("F1", A, at(1, 12), at(1, 13)), flight("F1", A, at(2, 23), at(3, 1), loaded=at(2)),
            flight("F2", A, at(1, 8), at(1, 10)),
        ],
    })
    assert rows_of(planning.slot_overlaps(s.maintenance_slots, s.flights)) == rows_of(spark.createDataFrame([
        (A, at(1, 10), at(3, 10), "flight", "F1", at(2, 23), at(3, 1), 7200),
        (A, at(1, 10), at(3, 10), "maintenance", None, at(3, 9), at(4), 3600),
    ], "a string, b timestamp_ntz, c timestamp_ntz, d string, e string, f timestamp_ntz, g timestamp_ntz, h long"))


def test_planned_ground_time_use(spark):
    event = lambda start, days, kind: {"aircraft_registration": A, "start_time": start, "duration_seconds": days and int(days * 86400), "kind": kind}
    s = FrameSources(spark, {
        # Two overlapping slots cover 27 February to 3 March: three days of February, two of March.
        "maintenance_slots": [slot(A, at(27), at(1, month=3)), slot(A, at(28), at(3, month=3)), slot(A, at(28), at(3, month=3))],
        "maintenance_events": [event(at(26), 2, "Revision"), event(at(27), 1, "Maintenance"), event(at(1), 5, "Safety"), event(at(1), None, "Revision")],
    })
    found = rows_of(planning.planned_ground_time_use(s.maintenance_slots, s.maintenance_events))
    assert found == [(A, 2024, 2, 3.0, 2.0, 1.0, pytest.approx(1 / 3)), (A, 2024, 3, 2.0, 0.0, 0.0, 0.0)]


def test_recurring_orders_due(spark):
    order = lambda n, executed, unit, every, deadline=date(2024, 12, 1): {
        "work_order_id": n, "aircraft_registration": A, "execution_date": executed, "deadline": deadline, "frequency": every, "frequency_units": unit}
    day = date(2024, 2, 2)
    s = FrameSources(spark, {
        "forecasted_orders": [order(1, day, "Flights", 2), order(2, day, "Days", 40), order(3, day, "Miles", 9), order(4, None, "Days", 9), order(5, date(2024, 2, 9), "Flights", 1)],
        "flights": [flight(f"F{d}", A, at(d, 8), at(d, 9)) for d in (1, 2, 3, 4)] + [flight("F4", A, at(4, 8), at(4, 9)), flight("F5", A, at(5), at(6), cancelled=True)],
    })
    found = planning.recurring_orders_due(s.forecasted_orders, s.flights, "2024-03-01").select("work_order_id", "used", "remaining", "due")
    assert rows_of(found) == [(1, 2, 0, True), (2, 28, 12, False), (3, None, None, None), (4, None, None, False), (5, 0, 1, False)]


def test_deferred_defects_by_day(spark):
    report = lambda n, start, end, due, deferred=True: {
        "work_order_id": n, "aircraft_registration": A, "reporting_date": date(2024, 2, start), "execution_date": end and date(2024, 2, end),
        "due": due and date(2024, 2, due), "deferred": deferred}
    s = FrameSources(spark, {"logbook_orders": [
        report(1, 1, 3, 1), report(1, 1, 3, 1), report(2, 2, None, None), report(3, 2, 2, None), report(4, 3, None, None, None),
    ]})
    first, second = date(2024, 2, 1), date(2024, 2, 2)
    assert rows_of(defects.deferred_defects_by_day(s.logbook_orders)) == [
        (A, first, 1, 0, first), (A, second, 2, 1, first), (A, date(2024, 2, 3), 1, 0, second)]


def test_deferred_defects_of_an_empty_logbook(spark):
    assert rows_of(defects.deferred_defects_by_day(FrameSources(spark, {}).logbook_orders)) == []


def test_dispatch_losses_by_subsystem(spark):
    hit = lambda fid, subsystem, reg=A: {"aircraft_registration": reg, "flight_id": fid, "subsystem": subsystem}
    s = FrameSources(spark, {
        "fleet": ROWS["fleet"],
        "operation_interruptions": [hit("F1", "3200"), hit("F1", "3200 "), hit("F2", "3200"), hit("F9", "3200"), hit("F3", " "), hit("F1", "3200", "QZ-ZZZ")],
        "flights": [flight("F1", A, at(1), at(2), delay=30), flight("F2", A, at(1), at(2), cancelled=True), flight("F3", A, at(1), at(2), delay=5)],
    })
    found = defects.dispatch_losses_by_subsystem(s.operation_interruptions, s.flights, Warehouse(s).dim_aircraft)
    assert rows_of(found) == [("737", "3200", 3, 1, 1, 30.0, 2, 100.0), ("737", None, 1, 0, 0, 0.0, 2, 0.0)]


def test_drill_across_and_model_years(spark):
    wh = Warehouse(FrameSources(spark, ROWS))
    cells = {(r.aircraft_registration, r.month): r for r in
             cube.drill_across_monthly(wh.monthly_summary, wh.snowflake_monthly_utilization, wh.dim_aircraft).collect()}
    assert set(cells) == {(A, 2), (A, 3), (B, 2), ("QA-AAC", 2), ("QA-AAC", 3)}
    late = cells[("QA-AAC", 3)]
    assert (late.model, late.adis, late.snow_scheduled_out_of_service, late.snow_days_in_service) == ("777", None, 28, 3)
    assert (cells[(A, 2)].flight_hours, cells[(A, 2)].snow_flight_hours) == (8, 8)
    years = {r.model: r for r in cube.rollup_by_model_year_snowflake(wh.snowflake_monthly_utilization, wh.dim_aircraft).collect()}
    assert (years["737"].aircraft, years["737"].flight_cycles, years["737"].dyr) == (1, 5, 60)
    assert (years["777"].days_in_service, years["777"].tdr) == (29, None)


def test_fleet_report_ignores_repeated_rows(spark, tmp_path):
    once = monthly_fleet_report(spark, FrameSources(spark, ROWS), f"{tmp_path}/once")
    twice = monthly_fleet_report(spark, FrameSources(spark, {k: v if k == "fleet" else v * 2 for k, v in ROWS.items()}), f"{tmp_path}/twice")
    assert rows_of(once) == rows_of(twice)
    report = {(r.aircraft_registration, r.month): r for r in once.collect()}
    # The logbook of the worked example repeats one report, which counts once here.
    assert (report[(A, 2)].tdr, report[(A, 2)].rrc) == (0, 75)
