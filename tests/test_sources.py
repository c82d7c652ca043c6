"""Readers, parent scans and column helpers."""

import datetime

from pyspark.sql import functions as F

from skyledger.functions import interval_seconds, normalize_serial
from skyledger.operators.cube import drill_across
from skyledger.sources.lookups import read_fleet_lookup, read_fleet_serials, read_manufacturer_masters
from skyledger.sources.scans import all_maintenance_events, all_slots, all_work_orders
from skyledger.sources.tables import Sources


def _write(path, lines):
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")


def test_csv_lookups_keep_text_models(spark, tmp_path):
    # Made-up lookup rows: an all-digit model and a model with blanks.
    _write(tmp_path / "fleet.csv", ["AIRCRAFTREGISTRATION,MODEL,MANUFACTURER", "QA-AAA,737,Norrfalk", "QA-AAB,AV 210,Aerovane"])
    _write(
        tmp_path / "serials.csv",
        ["aircraft_reg_code,manufacturer_serial_number,aircraft_model,manufacturer", "QA-AAA,MSN 00001,737,Norrfalk"],
    )
    _write(tmp_path / "norr.csv", ["manufacturer_serial_number,aircraft_model", "MSN 00001,737"])
    _write(tmp_path / "aero.csv", ["manufacturer_serial_number,aircraft_model", "msn  00002,AV 210 "])
    fleet = read_fleet_lookup(spark, str(tmp_path / "fleet.csv"))
    assert [tuple(r) for r in fleet.collect()] == [("QA-AAA", None, "737", "Norrfalk"), ("QA-AAB", None, "AV 210", "Aerovane")]
    assert dict(fleet.dtypes)["aircraft_model"] == "string"
    serials = read_fleet_serials(spark, str(tmp_path / "serials.csv"))
    assert serials.first().manufacturer_serial_number == "MSN 00001"
    masters = read_manufacturer_masters(
        spark, {"norrfalk_master.csv": str(tmp_path / "norr.csv"), "aerovane_master.csv": str(tmp_path / "aero.csv")}
    )
    got = sorted(tuple(r) for r in masters.select(normalize_serial("manufacturer_serial_number"), "source_file").collect())
    assert got == [("MSN 00001", "norrfalk_master.csv"), ("MSN 00002", "aerovane_master.csv")]


def test_parent_scans_keep_every_row(spark, odd):
    s = Sources(spark, odd)
    assert all_maintenance_events(s.maintenance_events, s.operation_interruptions).count() == (
        s.maintenance_events.count() + s.operation_interruptions.count()
    )
    slots = all_slots(s.slots, s.flights, s.maintenance_slots)
    assert {r.source: r["count"] for r in slots.groupBy("source").count().collect()} == {
        "slots": s.slots.count(),
        "flights": s.flights.count(),
        "maintenance_slots": s.maintenance_slots.count(),
    }
    assert all_work_orders(s.logbook_orders, s.forecasted_orders).count() == (
        s.logbook_orders.count() + s.forecasted_orders.count()
    )


def test_interval_seconds(spark):
    df = spark.createDataFrame([(datetime.timedelta(hours=36),), (None,)], "i interval day to second")
    assert [r[0] for r in df.select(interval_seconds("i")).collect()] == [129600, None]


def test_drill_across_equals_outer_joins(spark):
    a = spark.createDataFrame([("x", 1, 1.0), ("y", 1, None)], "k string, m int, fh double")
    b = spark.createDataFrame([("x", 1, 5), ("z", 2, 7)], "k string, m int, n long")
    got = sorted(tuple(r) for r in drill_across([a, b], ["k", "m"]).select("k", "m", "fh", "n").collect())
    joined = a.join(b, ["k", "m"], "full").select("k", "m", "fh", "n")
    assert got == sorted(tuple(r) for r in joined.collect())
    assert ("y", 1, None, None) in got


def test_declared_schema_is_applied(spark, odd):
    s = Sources(spark, odd)
    assert dict(s.flights.dtypes)["scheduled_departure"] == "timestamp_ntz"
    assert dict(s.logbook_orders.dtypes)["reporter_id"] == "smallint"
    assert s.flights.where(F.col("flight_id").isNull()).count() == 0
