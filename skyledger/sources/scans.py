"""Parent scans over subtype tables.

In the source systems a subtype table inherits its parent's columns, and a
scan of the parent includes the subtypes' rows.  Spark has no table
inheritance, so a parent scan is a ``unionByName`` of the parent and its
children restricted to the parent's columns.  Duplicates are kept: tables are
bags, and identical rows are legitimate facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.schemas import EVENT_COLUMNS, SLOT_COLUMNS, WORK_ORDER_COLUMNS


def scan_with_subtypes(parent: DataFrame | None, *children: DataFrame, columns: list[str]) -> DataFrame:
    """Union of parent and children on ``columns``, every row kept."""
    parts = ([parent] if parent is not None else []) + list(children)
    out = parts[0].select(*columns)
    for p in parts[1:]:
        out = out.unionByName(p.select(*columns))
    return out


def all_maintenance_events(maintenance_events: DataFrame, operation_interruptions: DataFrame) -> DataFrame:
    """Maintenance events including interruptions, flagged by ``is_interruption``."""
    return maintenance_events.select(*EVENT_COLUMNS, F.lit(False).alias("is_interruption")).unionByName(
        operation_interruptions.select(*EVENT_COLUMNS, F.lit(True).alias("is_interruption"))
    )


def all_slots(slots: DataFrame, flights: DataFrame, maintenance_slots: DataFrame) -> DataFrame:
    """Every aircraft time slot on the slot columns, with the table it came from."""
    return (
        slots.select(*SLOT_COLUMNS, F.lit("slots").alias("source"))
        .unionByName(flights.select(*SLOT_COLUMNS, F.lit("flights").alias("source")))
        .unionByName(maintenance_slots.select(*SLOT_COLUMNS, F.lit("maintenance_slots").alias("source")))
    )


def all_work_orders(logbook_orders: DataFrame, forecasted_orders: DataFrame) -> DataFrame:
    """Every work order (logbook and forecasted) on the work-order columns."""
    return scan_with_subtypes(None, logbook_orders, forecasted_orders, columns=WORK_ORDER_COLUMNS)
