"""Data-quality checks on small tables, made up for the tests, with known faults."""

from datetime import date, datetime

import pytest

from skyledger.operators import quality
from skyledger.plans.refresh import month_runs


@pytest.fixture(scope="module")
def tables(spark):
    parts = [(1, "A", "ok", "12"), (1, "A", "ok", "12"), (2, "B", "ok", "1"), (2, "C", "long  ", "12\n"), (None, "Z", None, None), (3, "Z", "longer", "ab")]
    return {
        "parts": spark.createDataFrame(parts, "id int, plane string, note string, code string"),
        "planes": spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "reg string"),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_missing_values(tables):
    assert rows(quality.check_not_null(tables, {"parts": ["id", "note"], "planes": ["reg"]})) == [
        ("parts", "id", 1, 6), ("parts", "note", 1, 6), ("planes", "reg", 1, 4),
    ]


def test_repeated_and_missing_keys(tables):
    """Key 1 is an exact repeat, key 2 has two different rows, and one row has no key."""
    assert rows(quality.check_primary_key(tables, {"parts": "id"})) == [("parts", "1", 2, 1), ("parts", "2", 2, 2), ("parts", None, 1, 1)]


def test_orphans_are_counted_and_null_is_none(tables):
    assert rows(quality.check_foreign_key(tables, [("parts", "plane", "planes", "reg")])) == [("parts", "plane", "Z", 2)]
    assert rows(quality.check_foreign_key(tables, [("planes", "reg", "parts", "plane")])) == []


def test_values_outside_their_domain(tables):
    found = quality.check_domain(tables, [("parts", "code", quality.TWO_DIGITS), ("parts", "plane", ["A", "B", "C"])])
    assert rows(found) == [("parts", "code", "1", 1), ("parts", "code", "12\n", 1), ("parts", "code", "ab", 1), ("parts", "plane", "Z", 2)]


def test_completeness_by_column_and_whole_row(tables):
    found = {r.column_name: (r.non_null, r.total) for r in quality.completeness({"parts": tables["parts"]}).collect()}
    assert found == {"*": (5, 6), "id": (5, 6), "plane": (6, 6), "note": (5, 6), "code": (5, 6)}


def test_width_ignores_trailing_blanks(tables):
    df = tables["parts"]
    assert [r.note for r in df.where(quality.too_wide("note", 4)).collect()] == ["longer"]


def test_flight_rules(spark):
    at = lambda hour: datetime(2023, 5, 4, hour)
    flight = lambda **k: {
        "flight_id": "230504-BCN-MAD-1234-XY-ABC", "aircraft_registration": "XY-ABC", "departure_airport": "BCN", "arrival_airport": "MAD",
        "scheduled_departure": at(8), "scheduled_arrival": at(10), "actual_departure": at(8), "actual_arrival": at(10), "cancelled": False,
    } | k
    made = [flight(), flight(actual_arrival=at(7)), flight(cancelled=True), flight(arrival_airport="LIS"), flight(cancelled=True, actual_departure=None)]
    schema = (
        "flight_id string, aircraft_registration string, departure_airport string, arrival_airport string, scheduled_departure timestamp_ntz, "
        "scheduled_arrival timestamp_ntz, actual_departure timestamp_ntz, actual_arrival timestamp_ntz, cancelled boolean"
    )
    found = {r.rule: r.passing for r in quality.consistency_flights(spark.createDataFrame(made, schema)).collect()}
    assert found == {"r1": 4, "r2": 4, "r3": 5, "r4": 5, "r5": 5, "r6": 4, "all": 2}


def test_neighbouring_months_form_one_range():
    assert month_runs(["2023-12", "2024-02", "2024-01", "2022-04"]) == [
        (date(2022, 4, 1), date(2022, 5, 1)), (date(2023, 12, 1), date(2024, 3, 1)),
    ]


def test_only_changed_months_are_compared(spark):
    schema = "month string, n int"
    old = [("01", 1), ("01", 2), ("02", 1), ("02", 1), ("03", 5), (None, 1), ("05", 7)]
    new = [("01", 2), ("01", 1), ("02", 1), ("03", 5), (None, 2), ("04", 9), ("05", 7)]
    first, second = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    assert sorted(quality.changed_groups(first, second, "month"), key=str) == ["02", "04", None]
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(quality.changed_rows(first, second, "month")) == rows(quality.check_containment(first, second))
    assert rows(quality.changed_rows(first, first, "month")) == []
