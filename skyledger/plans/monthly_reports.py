"""Reports answered from stored monthly figures, without reading flights again.

Beside the stored monthly summary lies a list of its months and how many
aircraft each has.  It is written last and emptied before anything is changed,
so a month counts as complete only when it is listed and all its rows are
there.  A report names the months it needs, reads only those, and fails when one
is not complete instead of answering from a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import loads
from skyledger.plans.storage import read_table, table_exists, write_table
from skyledger.plans.warehouse import Warehouse


class IncompleteMonths(RuntimeError):
    """Stored months that a report needs are missing or being changed."""


def _number(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:7]) - 1


def _names(numbers: list[int]) -> str:
    return ", ".join(f"{n // 12}-{n % 12 + 1:02d}" for n in sorted(numbers))


def complete_months(spark: SparkSession, out_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The stored monthly summary from month ``first`` to ``last`` (yyyy-MM, both included).

    Without limits, all stored months.  Raises ``IncompleteMonths`` when a month
    lies outside the stored range, when a refresh has not ended, or when rows
    are missing.  A month in the range without any activity is complete.
    """
    listed = {r.month_number: r.aircraft for r in read_table(spark, loads.month_list_path(out_dir)).collect()} if table_exists(spark, loads.month_list_path(out_dir)) else {}
    if None not in listed:
        raise IncompleteMonths("no monthly figures are stored, or a refresh of them has not ended")
    known = [n for n in listed if n is not None]
    monthly = loads.stored_monthly(spark, out_dir)
    if not known and not (first or last):
        return monthly
    start, end = _number(first) if first else min(known, default=0), _number(last) if last else max(known, default=0)
    outside = [n for n in range(start, end + 1) if not known or not min(known) <= n <= max(known)]
    if outside:
        raise IncompleteMonths(f"not stored: {_names(outside)}")
    needed = monthly.where(loads.month_number().between(start, end))
    found = {r[0]: r[1] for r in needed.groupBy(loads.month_number()).count().collect()}
    damaged = [n for n in range(start, end + 1) if found.get(n, 0) != listed.get(n, 0)]
    if damaged:
        raise IncompleteMonths(f"rows are missing: {_names(damaged)}")
    return needed


def store_monthly_figures(wh: Warehouse, out_dir: str) -> None:
    """Store the aircraft dimension and the monthly summary, and list its months."""
    loads.withdraw_months(wh.src.spark, out_dir)
    write_table(wh.dim_aircraft, loads.star_paths(out_dir)["dim_aircraft"])
    loads.store_monthly_summary(wh.src.spark, wh.monthly_summary, out_dir)
    loads.record_months(wh.src.spark, out_dir)
