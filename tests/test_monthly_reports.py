"""Reports from stored months: same figures as from all flights, and no answer from a part."""

from datetime import datetime, timedelta

import pytest

from skyledger.operators import cube, kpis, trends
from skyledger.plans import loads, monthly_reports, refresh, runs, storage
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import LoadedBefore, LoadedSince
from tests.compare import assert_same_rows, rows_of_spark
from tests.frames import FrameSources


def flights(month_hours: dict[tuple[int, int], int]) -> list[tuple]:
    """One flight in each month, of the given hours, 20 minutes late."""
    rows = []
    for (year, month), hours in month_hours.items():
        planned = datetime(year, month, 3, 8)
        out = planned + timedelta(minutes=20)
        rows.append((f"{year}{month}", "QK-AAA", planned, planned, "Flight", "AAA", "BBB", out, out + timedelta(hours=hours), False, "41", 1, 1, 1, planned))
    return rows


FLEET = [("QK-AAA", "MSN 1", "M1", "Maker")]


def test_roll_ups_from_stored_months_equal_those_from_flights(spark, sf001, scratch):
    wh = Warehouse(LoadedBefore(spark, sf001, "2030-01-01 00:00:00"))
    monthly_reports.store_monthly_figures(wh, scratch)
    stored = kpis.kpi_reliability(monthly_reports.complete_months(spark, scratch))
    dim = loads.StoredStar(spark, scratch).dim_aircraft
    for answer, name in ((cube.rollup_by_model_month(stored), "rollup_by_model_month"), (cube.rollup_by_manufacturer_year(stored, dim), "rollup_by_manufacturer_year")):
        direct = getattr(runs, f"run_{name}")(spark, sf001)
        assert_same_rows(rows_of_spark(answer), rows_of_spark(direct), direct.columns)
        assert "flights.parquet" not in answer._jdf.queryExecution().toString()


def test_only_the_months_asked_for_are_read(spark, scratch):
    src = FrameSources(spark, {"fleet": FLEET, "flights": flights({(2023, 11): 1, (2023, 12): 2, (2024, 2): 3})})
    monthly_reports.store_monthly_figures(Warehouse(src), scratch)
    found = monthly_reports.complete_months(spark, scratch, "2023-12", "2024-02")
    assert sorted(r.flight_hours for r in found.collect()) == [2, 3]
    assert len(found.inputFiles()) == 3 and "PartitionFilters: [isnotnull(year" in found._jdf.queryExecution().toString()
    for first, last, what in (("2023-10", None, "2023-10"), (None, "2024-04", "2024-03, 2024-04")):
        with pytest.raises(monthly_reports.IncompleteMonths, match=what):
            monthly_reports.complete_months(spark, scratch, first, last)


def test_no_answer_from_incomplete_months(spark, scratch):
    with pytest.raises(monthly_reports.IncompleteMonths):
        monthly_reports.complete_months(spark, scratch)
    src = FrameSources(spark, {"fleet": FLEET, "flights": flights({(2024, 1): 1, (2024, 2): 3})})
    monthly_reports.store_monthly_figures(Warehouse(src), scratch)
    # A month written over by a table with fewer rows.
    path = storage.versions(spark, loads.summary_paths(scratch)["monthly_summary"])[-1]
    spark.read.parquet(path).where("month = 2").limit(0).write.mode("overwrite").parquet(f"{path}/year=2024/month=2")
    assert monthly_reports.complete_months(spark, scratch, last="2024-01").count() == 1
    with pytest.raises(monthly_reports.IncompleteMonths, match="2024-02"):
        monthly_reports.complete_months(spark, scratch)
    loads.withdraw_months(spark, scratch)
    with pytest.raises(monthly_reports.IncompleteMonths, match="refresh"):
        monthly_reports.complete_months(spark, scratch, last="2024-01")


def test_months_are_complete_again_after_an_increment(spark, odd, scratch):
    cutoff = "2024-07-01 00:00:00"
    loads.nightly_refresh_full(Warehouse(LoadedBefore(spark, odd, cutoff)), scratch)
    now = refresh.refresh_incremental(spark, LoadedSince(spark, odd, cutoff), scratch, "later")
    assert monthly_reports.complete_months(spark, scratch).count() == now.count()


def test_year_on_year_by_hand(spark):
    src = FrameSources(spark, {"fleet": FLEET, "flights": flights({(2023, 1): 2, (2023, 3): 4, (2024, 2): 9, (2024, 4): 1})})
    wh = Warehouse(src)
    rows = trends.quarters_year_on_year(wh.monthly_summary, wh.dim_aircraft).where("level = 'model'").orderBy("year", "quarter").collect()
    assert [(r.year, r.quarter, r.fh, r.to, r.before_fh, r.before_to, r.tdr_change) for r in rows] == [
        (2023, 1, 6, 2, None, None, None), (2024, 1, 9, 1, 6, 2, 0), (2024, 2, 1, 1, None, None, None)]
    assert rows[0].du == 6 / 62 and rows[0].dyr == 100


def test_alert_levels_by_hand(spark):
    monthly = spark.createDataFrame(
        [("A", "M", 2022 + n // 12, n % 12 + 1, 10, d) for n, d in ((0, 9), (1, 1), (2, 3), (12, 2), (13, 9), (40, 5))],
        "aircraft_registration string, model string, year smallint, month smallint, total_operations long, delay_count long",
    )
    others = ["flight_hours", "cancellation_count", "total_delay_duration", "adoss", "adosu", "total_logbook_count", "pilot_logbook_count"]
    filled = monthly.selectExpr("*", *[f"cast(null as {'double' if c in ('flight_hours', 'total_delay_duration', 'adoss', 'adosu') else 'long'}) as {c}" for c in others])
    rows = trends.reliability_alerts(filled).where("measure = 'delays'").orderBy("year", "month").collect()
    assert [(r.rate, r.baseline_months, r.alert) for r in rows] == [(90, 0, None), (10, 1, None), (30, 2, False), (20, 3, False), (90, 3, True), (50, 0, None)]
    assert abs(rows[4].alert_level - (20 + 2 * 10)) < 1e-9
