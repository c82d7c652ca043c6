"""Flight identifiers: split into their parts and check them against the row.

A flight id reads ``yyMMdd-ORG-DST-NNNN-REGREG``.  Registrations contain a
hyphen, so the parts are taken by position, not by splitting on separators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_LENGTH = 26


def flight_id_parts(flight_id: str = "flight_id") -> list:
    """Scheduled date, origin, destination, number and registration of an id.

    Ids not exactly 26 characters long give NULL parts; an impossible date
    gives a NULL ``id_date`` (two-digit years read as 2000-2099).
    """
    fid = F.col(flight_id)
    ok = F.char_length(fid) == ID_LENGTH

    def part(pos: int, n: int):
        return F.when(ok, F.substring(fid, pos, n))

    return [
        F.when(ok, F.try_to_date(F.substring(fid, 1, 6), "yyMMdd")).alias("id_date"),
        part(8, 3).alias("origin"),
        part(12, 3).alias("destination"),
        part(16, 4).alias("flight_number"),
        part(21, 6).alias("registration"),
    ]


def split_flight_id(flights: DataFrame) -> DataFrame:
    """One row per distinct flight id with its parts and whether all rows agree.

    ``matches`` holds when every row with the id has the id's origin,
    destination, registration and scheduled date; a NULL part never matches.
    The per-row test is reduced with ``min`` in a grouped aggregation.
    """
    rows = flights.select(
        "flight_id", "departure_airport", "arrival_airport", "aircraft_registration", "scheduled_departure",
        *flight_id_parts(),
    )
    agree = F.coalesce(
        (F.col("origin") == F.col("departure_airport"))
        & (F.col("destination") == F.col("arrival_airport"))
        & (F.col("registration") == F.col("aircraft_registration"))
        & (F.col("id_date") == F.to_date("scheduled_departure")),
        F.lit(False),
    )
    return rows.groupBy("flight_id", "id_date", "origin", "destination", "flight_number", "registration").agg(
        F.min(agree).alias("matches")
    )
