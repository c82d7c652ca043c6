"""Reusable column expressions (keys, time arithmetic, safe ratios)."""

from skyledger.functions.columns import (
    blank_to_null,
    date_key,
    day_start,
    days_in_month,
    differs,
    interval_seconds,
    key_day,
    key_month,
    key_year,
    month_id,
    normalize_serial,
    person_id,
    plus_seconds,
    positive_ratio,
    ratio,
    seconds_between,
)

__all__ = [
    "blank_to_null",
    "date_key",
    "day_start",
    "days_in_month",
    "differs",
    "interval_seconds",
    "key_day",
    "key_month",
    "key_year",
    "month_id",
    "normalize_serial",
    "person_id",
    "plus_seconds",
    "positive_ratio",
    "ratio",
    "seconds_between",
]
