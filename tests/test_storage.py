"""Stored tables survive a stop at any point, keep their types and are replaced by reruns."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.operators import cube, quality
from skyledger.plans import storage, upserts
from skyledger.sources.schemas import FLIGHTS


def _add(spark, path, batch, value):
    """Add ``value`` to the stored total of one partition."""
    new = spark.createDataFrame([("0901", value)], "part string, total long")

    def build(existing):
        rows = new if existing is None else existing.select("part", "total").union(new)
        return rows.groupBy("part").agg(F.sum("total").alias("total"))

    storage.replace_partitions(spark, path, batch, build, ["part"])


@pytest.mark.parametrize("stop", ["write", "staged", "swap", "committed"])
def test_a_stopped_batch_is_applied_once(spark, scratch, monkeypatch, stop):
    path = f"{scratch}/{stop}"
    for number, batch in enumerate(["first", "second"], 1):
        with monkeypatch.context() as m:

            def fail(*args, **kwargs):
                raise RuntimeError("stopped")

            if stop == "write":
                m.setattr(storage, "write_table", fail)
            elif stop == "swap":
                m.setattr(storage, "swap_in", fail)
            else:
                record = storage.CommitLog.record
                m.setattr(storage.CommitLog, "record", lambda self, b, state: fail() if state == stop else record(self, b, state))
            with pytest.raises(RuntimeError):
                _add(spark, path, batch, 5)
        _add(spark, path, batch, 5)
        _add(spark, path, batch, 5)
        assert [tuple(r) for r in storage.read_table(spark, path).select("part", "total").collect()] == [("0901", 5 * number)]


def test_full_writes_replace_everything_and_may_be_empty(spark, scratch):
    df = spark.createDataFrame([("07", 1), ("08", 2)], "part string, n int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        storage.write_table(df, f"{scratch}/t", ["part"])
        storage.write_table(df.where("n = 2"), f"{scratch}/t", ["part"])
        assert [tuple(r) for r in storage.read_table(spark, f"{scratch}/t").select("part", "n").collect()] == [("08", 2)]
        storage.write_table(df.limit(0), f"{scratch}/t", ["part"])
        assert storage.read_table(spark, f"{scratch}/t").collect() == []
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_stopped_full_write_leaves_the_table_in_use(spark, scratch):
    path, rows = f"{scratch}/t", spark.createDataFrame([("a", 1), ("b", 2)], "part string, n int")
    storage.write_table(rows, path, ["part"])
    reader = storage.read_table(spark, path)
    failing = rows.withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("stopped")).cast("int")).otherwise(9))
    with pytest.raises(Exception, match="stopped"):
        storage.write_table(failing.coalesce(1), path, ["part"])
    assert sorted(r.n for r in storage.read_table(spark, path).collect()) == [1, 2]
    # A table may be rebuilt from its own rows, and earlier readers go on.
    storage.write_table(storage.read_table(spark, path).withColumn("n", F.col("n") + 1), path, ["part"])
    assert sorted(r.n for r in storage.read_table(spark, path).collect()) == [2, 3]
    assert sorted(r.n for r in reader.collect()) == [1, 2]
    assert len(storage.versions(spark, path)) == 2


def test_flight_months_with_a_leading_zero_stay_text(spark, scratch, sf001):
    from skyledger.sources.tables import Sources

    flights = Sources(spark, sf001).flights.limit(20).withColumn("flight_id", F.concat(F.lit("0901"), F.substring("flight_id", 5, 30)))
    flights = spark.createDataFrame(flights.collect(), flights.schema)
    for batch in ("a", "b"):
        upserts.upsert_flights(spark, f"{scratch}/f", flights, batch)
    assert upserts.current_flights(spark, f"{scratch}/f").count() == flights.select("flight_id").distinct().count()


def test_events_without_id_stay_and_replays_add_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(upserts, "EVENT_BATCHES", 2)
    columns = "maintenance_id string, duration_seconds long, loaded_at timestamp_ntz, aircraft_registration string, airport string, subsystem string, start_time timestamp_ntz, kind string, is_interruption boolean"
    rest = ("QK-AAA", "AAA", "2100", None, "Delay", False)
    batch = lambda *rows: spark.createDataFrame([(*r, *rest) for r in rows], columns)
    on = lambda day: datetime(2024, 1, day)
    unnamed = (None, 5, on(1))
    batches = [batch(unnamed, unnamed, ("x", None, on(1))), batch(unnamed, ("x", 7, on(3))), batch(("y", 1, on(2)), ("x", 6, on(2))), batch(unnamed)]
    swap = storage.swap_in

    def stopped(*args, **kwargs):
        monkeypatch.setattr(storage, "swap_in", swap)
        raise RuntimeError("stopped")

    # The third batch makes the stored ones merge, and that is stopped half-way.
    monkeypatch.setattr(storage, "swap_in", stopped)
    for number in (0, 1, 2, 2, 0, 3, 3):
        try:
            upserts.upsert_events(spark, f"{scratch}/e", batches[number], f"b{number}")
        except RuntimeError:
            assert number == 2
    found = sorted((str(r.maintenance_id), r.duration_seconds, r.open) for r in upserts.current_events(spark, f"{scratch}/e").collect())
    assert found == [("None", 5, False)] * 4 + [("x", 7, False), ("y", 1, False)]


def _flight(spark, number, day, passengers):
    """One invented flight, loaded on ``day``."""
    at = datetime(2024, 1, day)
    row = (f"240105-AAA-BBB-{number:04}-QK-AAA", "QK-AAA", at, at, "Flight", "AAA", "BBB", None, None, None, None, passengers, 5, 2, at)
    return spark.createDataFrame([row], FLIGHTS)


def test_a_batch_of_flights_leaves_stored_ones_of_its_month_alone(spark, scratch):
    path, files = f"{scratch}/f", []
    for number in range(3):
        upserts.upsert_flights(spark, path, _flight(spark, number, 5, 100), f"b{number}")
        files.append(set(storage.read_table(spark, path).inputFiles()))
    assert files[0] < files[1] < files[2]


def test_merging_batches_writes_little_more_than_was_added(spark, scratch):
    path, size, batches = f"{scratch}/t", 2000, 13
    for number in range(batches):
        rows = spark.range(number * size, (number + 1) * size, 1, 1).selectExpr("id", "sha2(string(id), 256) as filler")
        # Every batch is replayed, also those before which the stored ones are merged.
        for _ in range(2):
            storage.merge_batches(spark, path, lambda stored: stored.coalesce(1), f"b{number}", apart=2)
            storage.add_batch(rows, path, f"b{number}")
    merged = [spark.read.parquet(v).where("load_batch = 'merged'").count() for v in storage.versions(spark, path)]
    assert max(merged) >= batches * size // 2 and sum(merged) <= 2 * batches * size
    assert sorted(r.id for r in storage.read_table(spark, path).select("id").collect()) == list(range(batches * size))


def test_a_stopped_merge_leaves_the_batches_in_use(spark, scratch, monkeypatch):
    monkeypatch.setattr(upserts, "EVENT_BATCHES", 2)
    path, batches = f"{scratch}/f", [_flight(spark, n, 5, n) for n in range(3)]
    for number in range(2):
        upserts.upsert_flights(spark, path, batches[number], f"b{number}")
    with monkeypatch.context() as m:
        m.setattr(upserts, "latest_by_key", lambda rows, key: rows.withColumn("kind", F.raise_error(F.lit("stopped")).cast("string")))
        with pytest.raises(Exception, match="stopped"):
            upserts.upsert_flights(spark, path, batches[2], "b2")
    assert upserts.current_flights(spark, path).count() == 2
    upserts.upsert_flights(spark, path, batches[2], "b2")
    assert upserts.current_flights(spark, path).count() == 3


def test_months_of_a_range_that_starts_late_in_its_month(spark):
    aircraft = spark.createDataFrame([("QK-AAA",)], "aircraft_registration string")
    kinds = {"flight_hours": "double", "total_operations": "long", "cancellation_count": "long", "delay_count": "long"}
    kinds |= {"total_delay_duration": "double", "ados": "double", "total_logbook_count": "long", "pilot_logbook_count": "long"}
    schema = "aircraft_registration string, model string, year smallint, month smallint, " + ", ".join(f"{n} {k}" for n, k in kinds.items())
    dense = cube.densify_aircraft_months(spark.createDataFrame([], schema), aircraft, "2023-01-20", "2023-03-05")
    assert sorted(r.month for r in dense.collect()) == [1, 2, 3]


def test_ambiguous_serials_are_reported(spark):
    fleet = spark.createDataFrame([("A", "MSN 1"), ("B", "msn  1"), ("C", "MSN 2")], "aircraft_reg_code string, manufacturer_serial_number string")
    assert sorted(r.aircraft_registration for r in cube.ambiguous_serial_pairs(fleet).collect()) == ["A", "B"]


def test_a_line_break_is_not_part_of_a_two_digit_code(spark):
    codes = spark.createDataFrame([("12",), ("12\n",), ("1",)], "c string")
    assert [r.c for r in codes.where(F.col("c").rlike(quality.TWO_DIGITS)).collect()] == ["12"]
