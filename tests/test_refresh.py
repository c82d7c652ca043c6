"""Incremental refresh equals a full rebuild, survives a stop, and repeats harmlessly."""

import pytest

from skyledger.operators.summaries import DAILY_COLUMNS, MONTHLY_COLUMNS
from skyledger.plans import loads, refresh
from skyledger.plans import storage
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import LoadedBefore, LoadedSince, Sources
from tests.compare import assert_same_rows, rows_of_spark

CUTOFF = "2024-07-01 00:00:00"


def _assert_frames(actual, expected):
    cols = expected.columns
    assert_same_rows(rows_of_spark(actual.select(*cols)), rows_of_spark(expected), cols)


def test_incremental_equals_full_and_repeats_harmlessly(spark, odd, scratch):
    loads.nightly_refresh_full(Warehouse(LoadedBefore(spark, odd, CUTOFF)), scratch)
    refresh.refresh_incremental(spark, LoadedSince(spark, odd, CUTOFF), scratch, "b1")
    full = Warehouse(Sources(spark, odd))
    _assert_frames(loads.stored_monthly(spark, scratch), full.monthly_summary.select(*MONTHLY_COLUMNS))
    _assert_frames(loads.stored_daily(spark, scratch), full.daily_summary.select(*DAILY_COLUMNS))
    stored_calendar = storage.read_table(spark, loads.star_paths(scratch)["dim_time"])
    _assert_frames(stored_calendar, full.dim_time)
    before = rows_of_spark(loads.stored_monthly(spark, scratch))
    refresh.refresh_incremental(spark, LoadedSince(spark, odd, CUTOFF), scratch, "b1")
    assert_same_rows(rows_of_spark(loads.stored_monthly(spark, scratch)), before, MONTHLY_COLUMNS)


def test_incremental_resumes_after_a_stop(spark, odd, scratch, monkeypatch):
    loads.nightly_refresh_full(Warehouse(LoadedBefore(spark, odd, CUTOFF)), scratch)
    original = storage.swap_in
    stopped = []

    def stop_before_swap(*args):
        if "daily_summary" in args[2] and not stopped:
            stopped.append(args[1])
            raise RuntimeError("stopped between staging and swap")
        original(*args)

    monkeypatch.setattr(storage, "swap_in", stop_before_swap)
    with pytest.raises(RuntimeError):
        refresh.refresh_incremental(spark, LoadedSince(spark, odd, CUTOFF), scratch, "b2")
    assert stopped
    monkeypatch.setattr(storage, "swap_in", original)
    refresh.refresh_incremental(spark, LoadedSince(spark, odd, CUTOFF), scratch, "b2")
    full = Warehouse(Sources(spark, odd))
    _assert_frames(loads.stored_monthly(spark, scratch), full.monthly_summary.select(*MONTHLY_COLUMNS))


def test_utilization_incremental_equals_full(spark, odd, scratch):
    path = f"{scratch}/fact_aircraft_utilization"
    loads.write_utilization(Warehouse(LoadedBefore(spark, odd, CUTOFF)).fact_aircraft_utilization, path)
    got = refresh.refresh_utilization_incremental(
        spark, Sources(spark, odd), LoadedSince(spark, odd, CUTOFF), path, "u1"
    )
    _assert_frames(got, Warehouse(Sources(spark, odd)).fact_aircraft_utilization.select(*loads.UTILIZATION_COLUMNS))
    again = refresh.refresh_utilization_incremental(
        spark, Sources(spark, odd), LoadedSince(spark, odd, CUTOFF), path, "u1"
    )
    _assert_frames(again, got)


def test_full_refresh_rerun_gives_same_tables(spark, sf001, scratch):
    wh = Warehouse(Sources(spark, sf001))
    first = {r.table_name: r.rows for r in loads.nightly_refresh_full(wh, scratch).collect()}
    monthly = rows_of_spark(loads.stored_monthly(spark, scratch))
    second = {r.table_name: r.rows for r in loads.nightly_refresh_full(wh, scratch).collect()}
    assert first == second
    assert_same_rows(rows_of_spark(loads.stored_monthly(spark, scratch)), monthly, MONTHLY_COLUMNS)
