"""Current-state merges agree with a brute-force pick and ignore order and replays."""

from pyspark.sql import functions as F

from skyledger.plans import upserts
from skyledger.sources.scans import all_maintenance_events
from skyledger.sources.tables import Sources
from tests.compare import assert_same_rows, rows_of_spark


def _latest_by_pandas(pdf, key):
    pdf = pdf.sort_values("loaded_at", kind="stable")
    return pdf.groupby(key, dropna=True).tail(1)


def test_flight_merge_matches_brute_force_in_any_order(spark, odd, scratch):
    flights = Sources(spark, odd).flights
    got = upserts.merge_flights_in_load_order(spark, flights, f"{scratch}/a")
    expected = _latest_by_pandas(flights.toPandas(), "flight_id")
    assert got.count() == len(expected) == flights.select("flight_id").distinct().count()
    exp_rows = {r.flight_id: r.loaded_at for r in spark.createDataFrame(expected).collect()}
    assert {r.flight_id: r.loaded_at for r in got.collect()} == exp_rows

    # Newest load year first, then a replay of a batch: same state.
    years = upserts.load_periods(flights)
    target = f"{scratch}/b"
    for y in reversed(years):
        upserts.upsert_flights(spark, target, flights.where(F.date_format("loaded_at", "yyyy") == y), f"y{y}")
    upserts.upsert_flights(spark, target, flights.where(F.date_format("loaded_at", "yyyy") == years[0]), f"y{years[0]}")
    cols = got.columns
    assert_same_rows(rows_of_spark(upserts.current_flights(spark, target)), rows_of_spark(got), cols)


def test_event_merge_keeps_unkeyed_rows_and_closes_open_events(spark, odd, scratch):
    s = Sources(spark, odd)
    got = upserts.merge_events_in_load_order(spark, s.maintenance_events, s.operation_interruptions, f"{scratch}/e")
    events = all_maintenance_events(s.maintenance_events, s.operation_interruptions)
    unkeyed = events.where(F.col("maintenance_id").isNull()).count()
    keys = events.where(F.col("maintenance_id").isNotNull()).select("maintenance_id").distinct().count()
    assert got.count() == unkeyed + keys
    latest = events.groupBy("maintenance_id").agg(F.max("loaded_at").alias("m"))
    joined = got.where(F.col("maintenance_id").isNotNull()).join(latest, "maintenance_id")
    assert joined.where(F.col("loaded_at") != F.col("m")).count() == 0
    assert got.where(F.col("open") != F.col("duration_seconds").isNull()).count() == 0
