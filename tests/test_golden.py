"""A worked example, computed by hand, pins the summary and KPI rules.

The fleet is three aircraft: QA-AAA (model 737), QA-AAB (A340), QA-AAC (777).
February 2024 has 29 days.  The registrations and rows are made up for the test.
"""

from datetime import date, datetime, timedelta

import pytest

from skyledger.operators import kpis
from skyledger.plans.warehouse import Warehouse
from tests.frames import FrameSources


def flight(reg, day, hours, delay_min, code, cancelled, n, sched_hour=8):
    dep = datetime.fromisoformat(day) + timedelta(hours=sched_hour)
    actual_dep = None if delay_min is None else dep + timedelta(minutes=delay_min)
    actual_arr = None if hours is None else actual_dep + timedelta(hours=hours)
    fid = f"{day[2:4]}{day[5:7]}{day[8:10]}-BCN-MAD-{n:04d}-{reg}"
    return (fid, reg, dep, dep + timedelta(hours=2), "Flight", "BCN", "MAD", actual_dep, actual_arr, cancelled, code,
            100, 4, 2, dep - timedelta(days=1))


def event(mid, reg, start, days, kind):
    secs = None if days is None else int(days * 86400)
    return (mid, reg, "BCN", "3200", start, secs, kind, datetime(2024, 3, 5))


def report(n, reg, day, place, reporter, cls):
    d = date.fromisoformat(day)
    return (n, reg, d, place, 1, "TechnicalLogBook", cls, reporter, d, None, None, None, datetime(2024, 3, 5))


ROWS = {
    "fleet": [
        ("QA-AAA", "MSN 00001", "737", "Boeing"),
        ("QA-AAB", "MSN 00002", "A340", "Airbus"),
        ("QA-AAC", "MSN 00003", "777", "Boeing"),
    ],
    "flights": [
        flight("QA-AAA", "2024-02-01", 2, 15, None, False, 1),
        flight("QA-AAA", "2024-02-01", 3, 60, "41", False, 2),
        flight("QA-AAA", "2024-02-01", None, None, None, True, 3),
        flight("QA-AAA", "2024-02-02", 1.5, 360, "41", False, 4),
        flight("QA-AAA", "2024-02-02", 1.5, 361, "41", False, 5),
        flight("QA-AAA", "2024-03-01", 2, 14, None, False, 6),
        flight("QA-AAB", "2024-02-10", None, None, None, True, 7),
        # Odd rows that change nothing: NULL cancellation without actual
        # times, and a flight of a registration missing from the fleet.
        flight("QA-AAA", "2024-03-02", None, None, None, None, 8),
        flight("QZ-ZZZ", "2024-02-01", 5, 30, "41", False, 9),
    ],
    "maintenance_events": [
        event("M1", "QA-AAA", datetime(2024, 2, 10), 3, "Revision"),
        event("M2", "QA-AAA", datetime(2024, 2, 20), 1, "Safety"),
        event("M3", "QA-AAC", datetime(2024, 2, 27), 31, "Maintenance"),
        # Odd rows: no start (left out of the facts) and a zero duration.
        event("M4", "QA-AAA", None, 2, "Delay"),
        event("M5", "QA-AAA", datetime(2024, 2, 21), 0, "Delay"),
    ],
    "logbook_orders": [
        report(1, "QA-AAA", "2024-02-01", "BCN", 1, "PIREP"),
        report(2, "QA-AAA", "2024-02-02", "BCN", 2, "MAREP"),
        report(2, "QA-AAA", "2024-02-02", "BCN", 2, "MAREP"),
        report(3, "QA-AAA", "2024-02-03", "MAD", 1, "PIREP"),
        report(4, "QA-AAC", "2024-02-27", "BCN", 2, "MAREP"),
    ],
}


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(FrameSources(spark, ROWS))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_monthly_summary(wh):
    m = by_key(wh.monthly_summary, "aircraft_registration", "year", "month")
    assert set(m) == {("QA-AAA", 2024, 2), ("QA-AAA", 2024, 3), ("QA-AAB", 2024, 2), ("QA-AAC", 2024, 2)}
    a = m[("QA-AAA", 2024, 2)]
    assert (a["flight_hours"], a["total_operations"], a["cancellation_count"], a["delay_count"]) == (8, 4, 1, 3)
    assert a["total_delay_duration"] == 435
    assert (a["adoss"], a["adosu"], a["ados"], a["adis"]) == (3, 1, 4, 25)
    assert (a["total_logbook_count"], a["pilot_logbook_count"]) == (4, 2)
    b = m[("QA-AAA", 2024, 3)]
    assert (b["flight_hours"], b["total_operations"], b["cancellation_count"], b["delay_count"]) == (2, 1, 0, 0)
    assert b["adoss"] is None and b["adis"] is None and b["total_logbook_count"] is None
    c = m[("QA-AAB", 2024, 2)]
    assert c["flight_hours"] is None and (c["total_operations"], c["cancellation_count"]) == (0, 1)
    d = m[("QA-AAC", 2024, 2)]
    assert d["flight_hours"] is None and d["total_operations"] is None
    assert (d["adoss"], d["adosu"], d["ados"], d["adis"]) == (31, 0, 31, -2)
    assert (d["total_logbook_count"], d["pilot_logbook_count"]) == (1, 0)


def test_reliability_kpis(wh):
    k = by_key(wh.kpi_reliability, "aircraft_registration", "year", "month")
    a = k[("QA-AAA", 2024, 2)]
    assert a["du"] == pytest.approx(0.32) and a["dc"] == pytest.approx(0.16)
    assert (a["dyr"], a["cnr"], a["tdr"], a["add_minutes"], a["add_x10"]) == (75, 25, 0, 145, 1450)
    b = k[("QA-AAA", 2024, 3)]
    assert b["du"] == pytest.approx(2 / 31) and b["dc"] == pytest.approx(1 / 31)
    assert (b["dyr"], b["cnr"], b["tdr"], b["add_minutes"]) == (0, 0, 100, None)
    c = k[("QA-AAB", 2024, 2)]
    assert (c["du"], c["dc"], c["dyr"], c["cnr"], c["tdr"]) == (0, 0, None, None, None)
    d = k[("QA-AAC", 2024, 2)]
    assert (d["adis"], d["du"], d["dc"], d["dyr"]) == (-2, None, None, None)


def test_prose_rule_kpis(wh):
    k = by_key(wh.kpi_reliability_spec, "aircraft_registration", "year", "month")
    a = k[("QA-AAA", 2024, 2)]
    assert (a["dy"], a["tdd"], a["dyr"], a["tdr"], a["add_minutes"]) == (1, 60, 25, 50, 60)


def test_report_rates(wh):
    k = by_key(wh.kpi_report_rates, "aircraft_registration", "year", "month")
    a = k[("QA-AAA", 2024, 2)]
    assert (a["rrh"], a["rrc"], a["prrh"], a["prrc"]) == (500, 100, 250, 50)
    assert tuple(k[("QA-AAA", 2024, 3)][c] for c in ("rrh", "rrc", "prrh", "prrc")) == (0, 0, 0, 0)
    assert k[("QA-AAB", 2024, 2)]["rrh"] is None


def test_marep_by_airport(wh):
    m = by_key(wh.marep_rate_summary, "airport_id", "aircraft_registration")
    assert set(m) == {("BCN", "QA-AAA"), ("MAD", "QA-AAA")}
    bcn, mad = m[("BCN", "QA-AAA")], m[("MAD", "QA-AAA")]
    assert (bcn["total_flight_hours"], bcn["total_departures"]) == (10, 5)
    assert (bcn["maintenance_logbook_count"], bcn["mrrh"], bcn["mrrc"]) == (2, 200, 40)
    assert (mad["maintenance_logbook_count"], mad["mrrh"], mad["mrrc"]) == (0, 0, 0)


def test_out_of_service_split_by_day(wh):
    rows = wh.out_of_service_by_day.where("maintenance_id = 'M3'").collect()
    feb = sum(r.seconds for r in rows if r.date.month == 2)
    mar = sum(r.seconds for r in rows if r.date.month == 3)
    assert (feb, mar) == (3 * 86400, 28 * 86400)
    assert {r.maintenance_id for r in wh.out_of_service_by_day.collect()} == {"M1", "M2", "M3"}


def test_utilization_rule_variants(wh):
    u = by_key(wh.kpi_utilization, "aircraft_registration", "date")
    a = u[("QA-AAA", date(2024, 2, 1))]
    assert (a["fh"], a["cycles"], a["cycles_departed"]) == (5, 2, 2)
    odd = u[("QA-AAA", date(2024, 3, 2))]
    assert (odd["fh"], odd["cycles"], odd["cycles_departed"]) == (None, 0, 0)


def test_densify_adds_idle_months(wh, spark):
    from skyledger.operators.cube import densify_aircraft_months

    d = by_key(
        densify_aircraft_months(wh.monthly_summary, wh.dim_aircraft, "2024-02-01", "2024-03-01"),
        "aircraft_registration",
        "year",
        "month",
    )
    assert len(d) == 6
    idle = d[("QA-AAB", 2024, 3)]
    assert idle["phantom"] and idle["adis"] == 31 and idle["fh"] == 0
    assert not d[("QA-AAA", 2024, 2)]["phantom"]


def test_rollup_recomputes_ratios(wh):
    from skyledger.operators.cube import rollup_all_levels

    rows = rollup_all_levels(wh.kpi_reliability, wh.dim_aircraft).where(
        "level_aircraft = 'all' AND level_time = 'all'"
    ).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["to"], r["cn"], r["dy"]) == (5, 2, 3)
    assert r["dyr"] == pytest.approx(60) and r["tdr"] == pytest.approx(0)


def test_ratio_helpers_return_null_on_zero(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0, 0)], "dy long, to long")
    r = df.select(kpis.delay_rate(F.col("dy"), F.col("to")).alias("x")).first()
    assert r.x is None
