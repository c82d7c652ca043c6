"""Column expressions shared by the warehouse loads, summaries and checks.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
the work stays inside Spark's generated code; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Strip leading and trailing blanks; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def normalize_serial(c: ColumnOrName) -> Column:
    """Canonical manufacturer serial: upper case, trimmed, blank runs collapsed.

    ``'msn  12345 '`` and ``'MSN 12345'`` both become ``'MSN 12345'``.
    """
    return F.regexp_replace(F.upper(F.trim(_col(c))), " +", " ")


def person_id(c: ColumnOrName) -> Column:
    """Reporter id as six-character, zero-padded decimal text (42 -> '000042')."""
    return F.lpad(_col(c).cast("string"), 6, "0")


def month_id(d: ColumnOrName) -> Column:
    """Month key 'yyyy-MM' of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def date_key(d: ColumnOrName) -> Column:
    """Integer day key yyyyMMdd of a date (29 Feb 2024 -> 20240229)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(time_id: ColumnOrName) -> Column:
    return F.floor(_col(time_id) / 10000).cast("smallint")


def key_month(time_id: ColumnOrName) -> Column:
    return (F.floor(_col(time_id) / 100) % 100).cast("smallint")


def key_day(time_id: ColumnOrName) -> Column:
    return (_col(time_id) % 100).cast("smallint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier).

    Works on wall-clock ``timestamp_ntz`` values, so no time-zone shift applies.
    """
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def plus_seconds(ts: ColumnOrName, seconds: ColumnOrName) -> Column:
    return F.timestamp_add("SECOND", _col(seconds), _col(ts))


def interval_seconds(c: ColumnOrName) -> Column:
    """Whole seconds of a day-time interval (36 hours -> 129600).

    Casting an interval to a number yields its last unit, so it is first
    widened to ``interval day to second``.
    """
    return _col(c).cast("interval day to second").cast("bigint")


def day_start(d: ColumnOrName) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return _col(d).cast("timestamp_ntz")


def days_in_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Number of calendar days of a (year, month)."""
    return F.dayofmonth(F.last_day(F.make_date(_col(year), _col(month), F.lit(1))))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def positive_ratio(numerator: Column, denominator: Column) -> Column:
    """Ratio that is NULL unless the denominator is strictly positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def differs(a: Column, b: Column, tol: float = 1e-9) -> Column:
    """True when two doubles differ by more than ``tol`` relative.

    The comparison is absolute when either side is zero.
    """
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.when((a == 0) | (b == 0), F.abs(a - b) > tol).otherwise(F.abs(a - b) > tol * scale)
