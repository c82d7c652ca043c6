"""Declared schemas of the operational source tables and their domains.

The flight-operations system holds slots and the two slot subtypes (flights
and maintenance slots); the maintenance system holds work packages, the two
work-order subtypes, maintenance events and their subtype, operation
interruptions.  Two lookups describe the fleet.  Subtype tables repeat their
parent's columns first, so a parent scan is a union on the parent's columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, TS, D, L, SH, B = StringType(), TimestampNTZType(), DateType(), LongType(), ShortType(), BooleanType()

FLEET = _s(
    ("aircraft_reg_code", S),
    ("manufacturer_serial_number", S),
    ("aircraft_model", S),
    ("manufacturer", S),
)

AIRFRAME_MASTERS = _s(
    ("manufacturer_serial_number", S),
    ("aircraft_model", S),
    ("source_file", S),
)

SLOT_COLUMNS = ["aircraft_registration", "scheduled_departure", "scheduled_arrival", "kind"]

SLOTS = _s(
    ("aircraft_registration", S),
    ("scheduled_departure", TS),
    ("scheduled_arrival", TS),
    ("kind", S),
)

MAINTENANCE_SLOTS = StructType(SLOTS.fields + [StructField("programmed", B, True)])

FLIGHTS = _s(
    ("flight_id", S),
    ("aircraft_registration", S),
    ("scheduled_departure", TS),
    ("scheduled_arrival", TS),
    ("kind", S),
    ("departure_airport", S),
    ("arrival_airport", S),
    ("actual_departure", TS),
    ("actual_arrival", TS),
    ("cancelled", B),
    ("delay_code", S),
    ("passengers", SH),
    ("cabin_crew", SH),
    ("flight_crew", SH),
    ("loaded_at", TS),
)

MAINTENANCE_EVENTS = _s(
    ("maintenance_id", S),
    ("aircraft_registration", S),
    ("airport", S),
    ("subsystem", S),
    ("start_time", TS),
    ("duration_seconds", L),
    ("kind", S),
    ("loaded_at", TS),
)

EVENT_COLUMNS = MAINTENANCE_EVENTS.fieldNames()

OPERATION_INTERRUPTIONS = StructType(
    MAINTENANCE_EVENTS.fields
    + [StructField("flight_id", S, True), StructField("departure", D, True), StructField("delay_code", S, True)]
)

WORK_ORDER_COLUMNS = [
    "work_order_id",
    "aircraft_registration",
    "execution_date",
    "execution_place",
    "work_package",
    "kind",
]

_WORK_ORDER_FIELDS = [
    StructField("work_order_id", L, True),
    StructField("aircraft_registration", S, True),
    StructField("execution_date", D, True),
    StructField("execution_place", S, True),
    StructField("work_package", L, True),
    StructField("kind", S, True),
]

LOGBOOK_ORDERS = StructType(
    _WORK_ORDER_FIELDS
    + [
        StructField("reporter_class", S, True),
        StructField("reporter_id", SH, True),
        StructField("reporting_date", D, True),
        StructField("due", D, True),
        StructField("deferred", B, True),
        StructField("mel", S, True),
        StructField("loaded_at", TS, True),
    ]
)

FORECASTED_ORDERS = StructType(
    _WORK_ORDER_FIELDS
    + [
        StructField("deadline", D, True),
        StructField("planned", D, True),
        StructField("frequency", SH, True),
        StructField("frequency_units", S, True),
        StructField("forecasted_man_hours", SH, True),
    ]
)

WORK_PACKAGES = _s(
    ("work_package_id", L),
    ("execution_date", D),
    ("execution_place", S),
)

# Files attached to a maintenance event.  Only the events' case files read them,
# so the table is not among those that the quality checks go through.
ATTACHMENTS = _s(("file", S), ("event", S))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "fleet": FLEET,
    "airframe_masters": AIRFRAME_MASTERS,
    "slots": SLOTS,
    "maintenance_slots": MAINTENANCE_SLOTS,
    "flights": FLIGHTS,
    "maintenance_events": MAINTENANCE_EVENTS,
    "operation_interruptions": OPERATION_INTERRUPTIONS,
    "logbook_orders": LOGBOOK_ORDERS,
    "forecasted_orders": FORECASTED_ORDERS,
    "work_packages": WORK_PACKAGES,
}

# Declared enumerations of the source systems.
SLOT_KINDS = ["Flight", "Maintenance", "Buffer", "Spare"]
EVENT_KINDS = ["Delay", "Safety", "AircraftOnGround", "Maintenance", "Revision"]
SCHEDULED_EVENT_KINDS = ["Maintenance", "Revision"]
UNSCHEDULED_EVENT_KINDS = ["Delay", "Safety", "AircraftOnGround"]
WORK_ORDER_KINDS = ["Forecast", "TechnicalLogBook"]
REPORTER_CLASSES = ["PIREP", "MAREP"]
MEL_CATEGORIES = ["A", "B", "C", "D"]
FREQUENCY_UNITS = ["Flights", "Days", "Miles"]

# Declared character widths (CHAR/VARCHAR lengths) of the source columns.
WIDTH_REGISTRATION = 6
WIDTH_FLIGHT_ID = 26
WIDTH_AIRPORT = 3
WIDTH_DELAY_CODE = 2
WIDTH_SUBSYSTEM = 4
WIDTH_MAINTENANCE_ID = 30
WIDTH_MODEL = 15
WIDTH_MANUFACTURER = 10
