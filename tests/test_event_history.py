"""Case files, failure intervals and error measures on small hand-made tables."""

from datetime import datetime

from skyledger.operators import accuracy, event_history
from skyledger.plans.warehouse import Warehouse
from tests.frames import FrameSources

DAY = lambda d, h=0: datetime(2024, 1 + d // 28, 1 + d % 28, h)


def event(name, start, kind="Delay", subsystem="2100", loaded=0, aircraft="QK-AAA", seconds=60):
    return (name, aircraft, "AAA", subsystem, start, seconds, kind, DAY(loaded))


def flight(name, departs, hours, loaded=0, cancelled=False, crew=(100, 4, 2), late=0):
    end = None if hours is None else DAY(0, hours)
    out = None if hours is None else DAY(0, 0)
    return (name, "QK-AAA", departs, DAY(0, 1), "Flight", "AAA", "BBB", out, end, cancelled, None, *crew, DAY(loaded))


def test_hours_since_the_failure_before(spark):
    events = [event("a", DAY(1)), event("a", DAY(2), loaded=1), event("b", DAY(40, 8)), event("b", DAY(40, 8)), event(None, DAY(41)),
              event("c", DAY(3), "Revision"), event("d", DAY(3), subsystem=" "), event("e", None), event("f", DAY(9), subsystem="3200 ")]
    legs = [flight("1", DAY(1), 5), flight("2", DAY(2), 2), flight("2", DAY(2), 2), flight("3", DAY(30), 9, 0), flight("3", DAY(30), 3, 1),
            flight("4", DAY(35), None, cancelled=True), flight("5", DAY(40, 8), 4, cancelled=None)]
    wh = Warehouse(FrameSources(spark, {"maintenance_events": events, "flights": legs}))
    rows = event_history.hours_between_failures(wh.events, wh.src.flights).orderBy("subsystem", "start_time").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("2100", DAY(2), None, None, None), ("2100", DAY(40, 8), DAY(2), 5.0, 2), ("2100", DAY(41), DAY(40, 8), 4.0, 0), ("3200", DAY(9), None, None, None)]


def test_case_files(spark):
    hit = lambda name, flight_id, loaded: (*event(name, DAY(1), loaded=loaded), flight_id, None, None)
    src = FrameSources(spark, {
        "maintenance_events": [event("a ", DAY(1), loaded=3, seconds=None), event("a", DAY(2), loaded=3), event(None, DAY(1))],
        "operation_interruptions": [hit("a", "F2", 1), hit("a  ", "F1", 1), hit("a", "F1", 1), hit("b", None, 1)],
    })
    files = spark.createDataFrame([("X1", "a"), ("x1", "a   "), ("w", "a"), (None, "b"), ("x1", "gone"), (None, "bare")], "file string, event string")
    rows = event_history.event_case_files(src.maintenance_events, src.operation_interruptions, files).orderBy("maintenance_id").collect()
    assert [(r.maintenance_id, r.known, r.start_time, r.flight_ids, r.files) for r in rows] == [
        ("a", True, DAY(2), ["F1", "F2"], ["w", "x1"]), ("b", True, DAY(1), [], []), ("bare", False, None, [], []), ("gone", False, None, [], ["x1"])]


def test_errors_of_plans(spark):
    legs = [flight("1", DAY(0, 0), 1, 2, crew=(90, 4, None)), flight("1", DAY(0, 2), None, 0, crew=(100, 4, 2)), flight("1", DAY(0, 2), None, 0, crew=(100, 4, 2)),
            flight("1", DAY(0, 2), None, 1, crew=(90, None, 2)), flight("2", datetime(2023, 12, 31, 23, 44), 3, 0)]
    src = FrameSources(spark, {"flights": legs})
    found = {r.attribute: tuple(r)[1:] for r in accuracy.accuracy_of_plans(src.flights, src.forecasted_orders).collect()}
    assert found == {"departure": (2, 8.0, 1, 0.5), "arrival": (2, 60.0, 1, 0.5), "passengers": (2, 5.0, 1, 0.5), "cabin_crew": (1, 0.0, 1, 1.0),
                     "flight_crew": (0, None, 0, None), "work_date": (0, None, 0, None)}
