"""Streaming jobs reach the batch result, also across a restart from their checkpoint."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans import upserts
from skyledger.plans.storage import read_table
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import Sources
from skyledger.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark


def _land(df, path, years):
    for y in years:
        df.where(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(path)


def _assert_frames(actual, expected):
    cols = expected.columns
    assert_same_rows(rows_of_spark(actual.select(*cols)), rows_of_spark(expected), cols)


def test_daily_summary_stream_restarts_without_loss(spark, sf001, scratch):
    s = Sources(spark, sf001)
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/ckpt"
    _land(s.flights, landing, [2022, 2023])
    jobs.stream_daily_summary(spark, landing, s.fleet, target, ckpt)
    _land(s.flights, landing, [2024, 2025])
    final = jobs.stream_daily_summary(spark, landing, s.fleet, target, ckpt)
    expected = Warehouse(s).daily_summary
    _assert_frames(final, expected)
    again = jobs.stream_daily_summary(spark, landing, s.fleet, target, ckpt)
    _assert_frames(again, expected)


def test_flight_upsert_stream_equals_batch_merge(spark, sf001, scratch):
    s = Sources(spark, sf001)
    landing = f"{scratch}/in"
    _land(s.flights, landing, [2024, 2025, 2022, 2023])
    got = jobs.stream_flight_upsert(spark, landing, f"{scratch}/cur", f"{scratch}/ckpt")
    batch = upserts.merge_flights_in_load_order(spark, s.flights, f"{scratch}/batch")
    _assert_frames(got, batch)


def test_logbook_reporting_stream_equals_batch(spark, sf001, scratch):
    s = Sources(spark, sf001)
    landing = f"{scratch}/in"
    _land(s.logbook_orders, landing, [2022, 2023, 2024, 2025])
    got = jobs.stream_logbook_reporting(spark, landing, s.fleet, f"{scratch}/out", f"{scratch}/ckpt")
    _assert_frames(got, Warehouse(s).fact_logbook_reporting)


def test_event_merge_stream_equals_batch(spark, sf001, scratch):
    s = Sources(spark, sf001)
    _land(s.maintenance_events, f"{scratch}/ev", [2022, 2023, 2024, 2025])
    _land(s.operation_interruptions, f"{scratch}/oi", [2022, 2023, 2024, 2025])
    got = jobs.stream_maintenance_events_merge(spark, f"{scratch}/ev", f"{scratch}/oi", f"{scratch}/cur", f"{scratch}/ck")
    batch = upserts.merge_events_in_load_order(spark, s.maintenance_events, s.operation_interruptions, f"{scratch}/b")
    _assert_frames(got, batch)


def _assert_stored_beside_earlier_ones(spark, monkeypatch, rows, landing, target, stream, expected):
    """Later micro-batches leave stored totals alone, and one stopped after it was stored counts once."""
    _land(rows, landing, [2022, 2023])
    stream()
    before = set(read_table(spark, target).inputFiles())
    _land(rows, landing, [2024, 2025])
    store = jobs.add_batch

    def store_and_stop(*args):
        store(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(jobs, "add_batch", store_and_stop)
        with pytest.raises(Exception, match="stopped"):
            stream()
    _assert_frames(stream(), expected)
    assert before < set(read_table(spark, target).inputFiles())


def test_daily_totals_are_stored_beside_earlier_ones(spark, sf001, scratch, monkeypatch):
    s = Sources(spark, sf001)
    landing, target = f"{scratch}/in", f"{scratch}/daily"
    stream = lambda: jobs.stream_daily_summary(spark, landing, s.fleet, target, f"{scratch}/ckpt")
    _assert_stored_beside_earlier_ones(spark, monkeypatch, s.flights, landing, target, stream, Warehouse(s).daily_summary)


def test_report_counts_are_stored_beside_earlier_ones(spark, sf001, scratch, monkeypatch):
    s = Sources(spark, sf001)
    landing, target = f"{scratch}/in", f"{scratch}/reports"
    stream = lambda: jobs.stream_logbook_reporting(spark, landing, s.fleet, target, f"{scratch}/ckpt")
    expected = Warehouse(s).fact_logbook_reporting
    _assert_stored_beside_earlier_ones(spark, monkeypatch, s.logbook_orders, landing, target, stream, expected)
