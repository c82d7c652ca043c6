"""Data-quality checks over the source tables.

Declared constraints (NOT NULL, keys, references, enumerations, widths) are
checked as jobs that return violation counts with the offending values,
instead of being enforced at write time.  Quality dimensions (completeness,
accuracy, timeliness, consistency) are measured as shares of rows.

Every check aggregates per table in one pass and pre-aggregates before any
shuffle or join: a value repeated in a third of a table costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import normalize_serial, person_id, seconds_between
from skyledger.sources import schemas as S

# -- declared constraints of the source systems --------------------------------

# Columns the warehouse load depends on, checked for NULL.
NOT_NULL_COLUMNS: dict[str, list[str]] = {
    "fleet": ["manufacturer_serial_number", "aircraft_model", "manufacturer"],
    "flights": ["cancelled", "actual_departure", "actual_arrival"],
    "maintenance_events": ["maintenance_id", "airport", "start_time", "duration_seconds"],
    "operation_interruptions": ["maintenance_id", "airport", "start_time", "duration_seconds"],
    "logbook_orders": ["work_order_id", "execution_place"],
}

# Columns that should identify a row of their table.
IDENTIFIERS: dict[str, str] = {
    "fleet": "aircraft_reg_code",
    "airframe_masters": "manufacturer_serial_number",
    "flights": "flight_id",
    "maintenance_events": "maintenance_id",
    "operation_interruptions": "maintenance_id",
    "logbook_orders": "work_order_id",
    "forecasted_orders": "work_order_id",
    "work_packages": "work_package_id",
}

# (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("flights", "aircraft_registration", "fleet", "aircraft_reg_code"),
    ("slots", "aircraft_registration", "fleet", "aircraft_reg_code"),
    ("maintenance_slots", "aircraft_registration", "fleet", "aircraft_reg_code"),
    ("maintenance_events", "aircraft_registration", "fleet", "aircraft_reg_code"),
    ("operation_interruptions", "aircraft_registration", "fleet", "aircraft_reg_code"),
    ("logbook_orders", "aircraft_registration", "fleet", "aircraft_reg_code"),
    ("forecasted_orders", "aircraft_registration", "fleet", "aircraft_reg_code"),
    ("operation_interruptions", "flight_id", "flights", "flight_id"),
    ("logbook_orders", "work_package", "work_packages", "work_package_id"),
    ("forecasted_orders", "work_package", "work_packages", "work_package_id"),
]

TWO_DIGITS = r"^[0-9][0-9]\z"

# (table, column, allowed values or a regular expression the value must match).
DOMAINS: list[tuple[str, str, list[str] | str]] = [
    ("slots", "kind", S.SLOT_KINDS),
    ("flights", "kind", S.SLOT_KINDS),
    ("maintenance_slots", "kind", S.SLOT_KINDS),
    ("maintenance_events", "kind", S.EVENT_KINDS),
    ("operation_interruptions", "kind", S.EVENT_KINDS),
    ("logbook_orders", "kind", S.WORK_ORDER_KINDS),
    ("forecasted_orders", "kind", S.WORK_ORDER_KINDS),
    ("logbook_orders", "reporter_class", S.REPORTER_CLASSES),
    ("logbook_orders", "mel", S.MEL_CATEGORIES),
    ("forecasted_orders", "frequency_units", S.FREQUENCY_UNITS),
    ("flights", "delay_code", TWO_DIGITS),
    ("operation_interruptions", "delay_code", TWO_DIGITS),
]

# (table, column, declared character width).
WIDTHS: list[tuple[str, str, int]] = [
    ("fleet", "aircraft_reg_code", S.WIDTH_REGISTRATION),
    ("fleet", "aircraft_model", S.WIDTH_MODEL),
    ("fleet", "manufacturer", S.WIDTH_MANUFACTURER),
    ("flights", "aircraft_registration", S.WIDTH_REGISTRATION),
    ("flights", "flight_id", S.WIDTH_FLIGHT_ID),
    ("flights", "departure_airport", S.WIDTH_AIRPORT),
    ("flights", "arrival_airport", S.WIDTH_AIRPORT),
    ("flights", "delay_code", S.WIDTH_DELAY_CODE),
    ("maintenance_events", "aircraft_registration", S.WIDTH_REGISTRATION),
    ("maintenance_events", "airport", S.WIDTH_AIRPORT),
    ("maintenance_events", "subsystem", S.WIDTH_SUBSYSTEM),
    ("maintenance_events", "maintenance_id", S.WIDTH_MAINTENANCE_ID),
    ("operation_interruptions", "aircraft_registration", S.WIDTH_REGISTRATION),
    ("operation_interruptions", "airport", S.WIDTH_AIRPORT),
    ("operation_interruptions", "subsystem", S.WIDTH_SUBSYSTEM),
    ("operation_interruptions", "maintenance_id", S.WIDTH_MAINTENANCE_ID),
    ("operation_interruptions", "flight_id", S.WIDTH_FLIGHT_ID),
    ("operation_interruptions", "delay_code", S.WIDTH_DELAY_CODE),
    ("logbook_orders", "aircraft_registration", S.WIDTH_REGISTRATION),
    ("logbook_orders", "execution_place", S.WIDTH_AIRPORT),
]

# Largest delay, in minutes, that the declared NUMBER(5,2) delay column holds.
MAX_DELAY_MINUTES = 999.99


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: str) -> Column:
    return F.col(c).cast("string")


# -- constraint checks ----------------------------------------------------------


def check_not_null(tables: dict[str, DataFrame], columns: dict[str, list[str]] = NOT_NULL_COLUMNS) -> DataFrame:
    """NULL counts per (table, column), one aggregation pass per table."""
    frames = []
    for name, cols in columns.items():
        counts = tables[name].agg(
            F.count("*").alias("total_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        frames.append(
            counts.unpivot("total_rows", cols, "column_name", "null_rows").select(
                F.lit(name).alias("table_name"), "column_name", "null_rows", "total_rows"
            )
        )
    return union_all(frames)


def check_primary_key(tables: dict[str, DataFrame], identifiers: dict[str, str] = IDENTIFIERS) -> DataFrame:
    """Identifier values held by two or more rows, and NULL identifiers.

    ``rows`` counts the rows holding the value; ``distinct_rows`` the distinct
    whole rows among them (NULLs equal), so 1 means exact repeats only.
    Repeated keys are found first with a key-only aggregation; only the rows
    holding them, found by a semi-join, and those without a key go through the
    whole-row count.
    """
    frames = []
    for name, key in identifiers.items():
        df = tables[name]
        repeated = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") >= 2).select(key)
        suspects = df.join(repeated, key, "left_semi").select(*df.columns).unionByName(df.where(F.col(key).isNull()))
        per_row = suspects.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        per_key = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"))
        frames.append(
            per_key.select(
                F.lit(name).alias("table_name"), _as_text(key).alias("key_value"), "rows", "distinct_rows"
            )
        )
    return union_all(frames)


def check_foreign_key(
    tables: dict[str, DataFrame], references: list[tuple[str, str, str, str]] = REFERENCES
) -> DataFrame:
    """Referencing values missing from the referenced column; NULL is never an orphan."""
    frames = []
    for child, ccol, parent, pcol in references:
        counts = tables[child].where(F.col(ccol).isNotNull()).groupBy(ccol).agg(F.count("*").alias("rows"))
        keys = tables[parent].select(F.col(pcol).alias(ccol))
        frames.append(
            counts.join(keys, ccol, "left_anti").select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                _as_text(ccol).alias("value"),
                "rows",
            )
        )
    return union_all(frames)


def _outside(c: str, domain: list[str] | str) -> Column:
    col = F.col(c)
    inside = col.rlike(domain) if isinstance(domain, str) else col.isin(*domain)
    return col.isNotNull() & ~inside


def violations_by_value(
    tables: dict[str, DataFrame], checks: list[tuple[str, str, Column, Column]]
) -> DataFrame:
    """Count offending values with one scan and one shuffle per table.

    ``checks`` lists (table, column name, failing condition, value shown).
    Each row yields the array of its failures, which is exploded and counted
    by (table, column, value); rows without failures are filtered out first.
    """
    frames = []
    for table in dict.fromkeys(t for t, _, _, _ in checks):
        mine = [(c, cond, val) for t, c, cond, val in checks if t == table]
        failures = F.filter(
            F.array(
                *[
                    F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(c).alias("column_name"), val.alias("value")))
                    for c, cond, val in mine
                ]
            ),
            lambda x: x.isNotNull(),
        )
        any_failure = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, cond, _ in mine])
        frames.append(
            tables[table]
            .where(any_failure)
            .select(F.explode(failures).alias("f"))
            .groupBy("f.column_name", "f.value")
            .agg(F.count("*").alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        )
    return union_all(frames)


def check_domain(tables: dict[str, DataFrame], domains=DOMAINS) -> DataFrame:
    """Values outside declared enumerations and code formats, compared exactly."""
    return violations_by_value(tables, [(t, c, _outside(c, d), _as_text(c)) for t, c, d in domains])


def too_wide(c: str, width: int) -> Column:
    """Longer than ``width`` characters once trailing blanks are removed."""
    return F.char_length(F.rtrim(F.col(c))) > width


def delay_too_large() -> Column:
    """Flight delay, in minutes, beyond what the declared NUMBER(5,2) holds."""
    return F.abs(seconds_between("scheduled_departure", "actual_departure") / 60) > MAX_DELAY_MINUTES


def check_width(tables: dict[str, DataFrame], widths=WIDTHS) -> DataFrame:
    """Values too long for declared widths, and delays too large for NUMBER(5,2).

    An oversized delay is reported under column 'delay_minutes' with the
    flight id as its value.
    """
    checks = [(t, c, too_wide(c, w), F.col(c)) for t, c, w in widths]
    checks.append(("flights", "delay_minutes", delay_too_large(), F.col("flight_id")))
    return violations_by_value(tables, checks)


# -- quality dimensions -------------------------------------------------------------


def completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Share of present values per column, and of rows without any NULL ('*')."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        all_present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counts = df.agg(
            F.count("*").alias("total"),
            F.count_if(all_present).alias("_whole_row"),
            *[F.count(c).alias(c) for c in cols],
        )
        frames.append(
            counts.unpivot("total", ["_whole_row"] + cols, "column_name", "non_null").select(
                F.lit(name).alias("table_name"),
                F.when(F.col("column_name") == "_whole_row", F.lit("*"))
                .otherwise(F.col("column_name"))
                .alias("column_name"),
                "non_null",
                "total",
                F.try_divide(F.col("non_null").cast("double"), F.col("total")).alias("completeness"),
            )
        )
    return union_all(frames)


def accuracy_fleet_models(fleet: DataFrame, airframe_masters: DataFrame) -> DataFrame:
    """Share of fleet rows whose model equals the manufacturers' master model.

    A serial is compared only when its master rows all name one model; that
    model is the truth and their file the source.  Per source file, plus '*'.
    """
    from skyledger.operators.snowflake import serial_truth

    truth = serial_truth(airframe_masters).where(F.col("model").isNotNull())
    rows = fleet.select(
        normalize_serial("manufacturer_serial_number").alias("serial_number"),
        F.trim("aircraft_model").alias("fleet_model"),
    ).join(truth, "serial_number")
    scored = rows.select(
        "source_file", F.coalesce(F.col("fleet_model") == F.col("model"), F.lit(False)).alias("accurate")
    )
    per_file = scored.groupBy("source_file").agg(
        F.count("*").alias("compared"), F.count_if("accurate").alias("accurate")
    )
    overall = per_file.agg(
        F.lit("*").alias("source_file"),
        F.sum("compared").alias("compared"),
        F.sum("accurate").alias("accurate"),
    ).where(F.col("compared").isNotNull())
    return per_file.unionByName(overall).select(
        "source_file",
        F.col("compared").cast("bigint").alias("compared"),
        F.col("accurate").cast("bigint").alias("accurate"),
        (F.col("accurate") / F.col("compared")).alias("accuracy"),
    )


def event_times() -> dict[str, Column]:
    """Event time of each time-stamped table: when the row's fact happened."""
    return {
        "flights": F.col("scheduled_arrival"),
        "maintenance_events": F.col("start_time"),
        "operation_interruptions": F.col("start_time"),
        "logbook_orders": F.col("reporting_date").cast("timestamp_ntz"),
    }

LATE_AFTER_SECONDS = 172800


def timeliness(tables: dict[str, DataFrame], as_of: str, updates_per_day: float = 1.0) -> DataFrame:
    """Freshness per table at ``as_of``: mean age in days, mean score, late rows.

    Age is ``as_of`` minus the load time; the score 1 / (1 + rate x age) falls
    from 1 (fresh) towards 0.  A row is late when loaded more than two days
    after its event time.  ``as_of`` is a parameter, never the clock, so a
    rerun gives the same figures.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    frames = []
    for name, event in event_times().items():
        df = tables[name].where(F.col("loaded_at") <= at)
        age = seconds_between("loaded_at", at) / 86400
        late = seconds_between(event, "loaded_at") > LATE_AFTER_SECONDS
        frames.append(
            df.agg(
                F.count("*").alias("rows"),
                F.avg(age).alias("mean_age_days"),
                F.avg(1 / (1 + F.lit(updates_per_day) * age)).alias("mean_score"),
                F.count_if(late).alias("late_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "mean_age_days", "mean_score", "late_rows")
        )
    return union_all(frames)


def _rule_shares(df: DataFrame, rules: dict[str, Column], table: str | None) -> DataFrame:
    """checked / passing / share per rule and for all rules; unknown passes."""
    passes = {r: F.coalesce(c, F.lit(True)) for r, c in rules.items()}
    every = reduce(lambda a, b: a & b, passes.values())
    names = list(rules) + ["all"]
    counts = df.agg(
        F.count("*").alias("checked"),
        *[F.count_if(c).alias(r) for r, c in passes.items()],
        F.count_if(every).alias("all"),
    )
    out = counts.unpivot("checked", names, "rule", "passing").select(
        "rule",
        "checked",
        "passing",
        F.try_divide(F.col("passing").cast("double"), F.col("checked")).alias("share"),
    )
    if table is not None:
        out = out.select(F.lit(table).alias("table_name"), *out.columns)
    return out


def flight_rules() -> dict[str, Column]:
    """Business rules of a flight record."""
    fid = F.col("flight_id")
    return {
        "r1": F.col("actual_arrival") >= F.col("actual_departure"),
        "r2": F.when(F.col("cancelled"), F.col("actual_departure").isNull()).otherwise(F.lit(True)),
        "r3": F.substring(fid, 21, 6) == F.col("aircraft_registration"),
        "r4": F.substring(fid, 1, 6) == F.date_format("scheduled_departure", "yyMMdd"),
        "r5": F.col("scheduled_arrival") > F.col("scheduled_departure"),
        "r6": (F.substring(fid, 8, 3) == F.col("departure_airport"))
        & (F.substring(fid, 12, 3) == F.col("arrival_airport")),
    }


def consistency_flights(flights: DataFrame) -> DataFrame:
    """Share of flight rows meeting each business rule, and all of them."""
    return _rule_shares(flights, flight_rules(), None)


def logbook_rules() -> dict[str, Column]:
    cls, role = F.col("reporter_class"), F.col("role")
    return {
        "l1": F.col("execution_date") >= F.col("reporting_date"),
        "l2": F.col("due") >= F.col("reporting_date"),
        "l3": F.when(F.col("mel").isNotNull(), F.col("deferred")).otherwise(F.lit(True)),
        "l4": F.when(cls == "PIREP", role == "P").when(cls == "MAREP", role == "M").otherwise(F.lit(True)),
    }


def forecast_rules() -> dict[str, Column]:
    return {
        "f1": F.col("planned") <= F.col("deadline"),
        "f2": F.col("frequency") > 0,
        "f3": F.col("forecasted_man_hours") > 0,
    }


def consistency_work_orders(
    logbook_orders: DataFrame, forecasted_orders: DataFrame, dim_people: DataFrame
) -> DataFrame:
    """Share of work-order rows meeting the maintenance system's rules.

    The reporter's role comes from the people dimension (one row per
    reporter), joined after the per-reporter key is derived.
    """
    roles = dim_people.select("person_id", "role")
    lb = logbook_orders.withColumn("person_id", person_id("reporter_id")).join(roles, "person_id", "left")
    return _rule_shares(lb, logbook_rules(), "logbook_orders").unionByName(
        _rule_shares(forecasted_orders, forecast_rules(), "forecasted_orders")
    )


# -- repair and comparison ----------------------------------------------------------------


def impute_missing_passengers(flights: DataFrame) -> DataFrame:
    """Fill missing passenger counts with the route mean and flag filled rows.

    Route means are a partial-aggregated ``groupBy`` (a hub route cannot
    overload one task), joined back to the rows on the route.
    """
    route = ["departure_airport", "arrival_airport"]
    means = flights.groupBy(*route).agg(F.avg("passengers").alias("_mean"))
    j = flights.select("flight_id", "loaded_at", "passengers", *route).join(means, route, "left")
    return j.select(
        "flight_id",
        "loaded_at",
        F.coalesce(F.col("passengers").cast("double"), F.col("_mean")).alias("passengers_filled"),
        (F.col("passengers").isNull() & F.col("_mean").isNotNull()).alias("imputed"),
    )


def impute_missing(
    df: DataFrame, col: str, by: list[str], strategy: str = "mean", accuracy: int = 100000
) -> DataFrame:
    """Fill NULLs of ``col`` with a per-group statistic and flag the filled rows.

    ``strategy`` is ``mean``, ``median`` or ``mode``.  The median is
    ``percentile_approx`` (a bounded-memory sketch, rank error at most
    1/``accuracy``), so no group is ever held whole in one task; the mode is a
    two-level count (per group and value, then per group), ties to the lowest
    value.  Adds ``{col}_filled`` and ``{col}_imputed``.
    """
    present = df.where(F.col(col).isNotNull())
    if strategy == "mean":
        stats = present.groupBy(*by).agg(F.avg(col).alias("_fill"))
    elif strategy == "median":
        stats = present.groupBy(*by).agg(F.percentile_approx(col, 0.5, accuracy).alias("_fill"))
    elif strategy == "mode":
        counts = present.groupBy(*by, col).agg(F.count("*").alias("_n"))
        stats = _mode_by(counts, by, col)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    j = df.join(stats, by, "left")
    filled = F.coalesce(F.col(col).cast(j.schema["_fill"].dataType), F.col("_fill"))
    return j.withColumn(f"{col}_filled", filled).withColumn(
        f"{col}_imputed", F.col(col).isNull() & F.col("_fill").isNotNull()
    ).drop("_fill")


def _mode_by(counts: DataFrame, by: list[str], col: str) -> DataFrame:
    """Most frequent value per group (ties to the lowest) from (group, value, count) rows."""
    from pyspark.sql import Window

    rank = Window.partitionBy(*by).orderBy(F.desc("_n"), F.asc(col))
    return (
        counts.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") == 1).select(*by, F.col(col).alias("_fill"))
    )


def check_containment(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of each result missing from the other, as bags (repeats count).

    ``side`` is 'only_in_first' or 'only_in_second'.  Both results must have
    the same columns; comparison is exact, so use it on keys and counts.
    """
    cols = first.columns
    a, b = first.select(*cols), second.select(*cols)
    return a.exceptAll(b).select(F.lit("only_in_first").alias("side"), *cols).unionByName(
        b.exceptAll(a).select(F.lit("only_in_second").alias("side"), *cols)
    )


def changed_groups(first: DataFrame, second: DataFrame, by: str) -> list:
    """Values of ``by`` whose rows differ between two results, as bags, from one fingerprint per value.

    A fingerprint is the number of rows and two combinations of their hashes that
    do not depend on the rows' order.  Only fingerprints are compared.
    """
    row = F.xxhash64(*first.columns)
    prints = [F.count("*").alias("rows"), F.bit_xor(row).alias("mixed"), F.sum(F.shiftright(row, 32)).alias("total")]
    sides = [df.select(*first.columns).groupBy(by).agg(*prints) for df in (first, second)]
    same = (F.count("*") == 2) & (F.count_distinct("rows", "mixed", "total") == 1)
    return [r[0] for r in sides[0].unionByName(sides[1]).groupBy(by).agg(same.alias("same")).where("not same").collect()]


def changed_rows(first: DataFrame, second: DataFrame, by: str) -> DataFrame:
    """As ``check_containment``, comparing row by row only where fingerprints per ``by`` differ."""
    values = changed_groups(first, second, by)
    there = F.col(by).isin([v for v in values if v is not None])
    if None in values:
        there = there | F.col(by).isNull()
    return check_containment(first.where(there), second.where(there))


def validation_reason(checks: list[tuple[str, Column]]) -> Column:
    """The first failed rule's name, or NULL when a row passes every rule."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def flight_checks() -> list[tuple[str, Column]]:
    required = [
        "flight_id",
        "aircraft_registration",
        "scheduled_departure",
        "scheduled_arrival",
        "kind",
        "departure_airport",
        "arrival_airport",
    ]
    return [
        ("not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])),
        ("kind", ~F.col("kind").isin(*S.SLOT_KINDS)),
        (
            "width",
            too_wide("flight_id", S.WIDTH_FLIGHT_ID)
            | too_wide("aircraft_registration", S.WIDTH_REGISTRATION)
            | too_wide("departure_airport", S.WIDTH_AIRPORT)
            | too_wide("arrival_airport", S.WIDTH_AIRPORT)
            | too_wide("delay_code", S.WIDTH_DELAY_CODE),
        ),
    ]


def _any(*conds: Column) -> Column:
    """True when any condition is true; NULL conditions count as false."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def event_checks(with_flight_id: bool) -> list[tuple[str, Column]]:
    wide = [
        too_wide("maintenance_id", S.WIDTH_MAINTENANCE_ID),
        too_wide("subsystem", S.WIDTH_SUBSYSTEM),
        too_wide("airport", S.WIDTH_AIRPORT),
        too_wide("aircraft_registration", S.WIDTH_REGISTRATION),
    ]
    if with_flight_id:
        wide.append(too_wide("flight_id", S.WIDTH_FLIGHT_ID))
    return [("kind", ~F.col("kind").isin(*S.EVENT_KINDS)), ("width", _any(*wide))]


def logbook_checks() -> list[tuple[str, Column]]:
    return [
        ("kind", _any(~F.col("kind").isin(*S.WORK_ORDER_KINDS), ~F.col("reporter_class").isin(*S.REPORTER_CLASSES))),
        ("mel", F.col("mel").isNotNull() & ~F.col("mel").isin(*S.MEL_CATEGORIES)),
        (
            "width",
            _any(too_wide("execution_place", S.WIDTH_AIRPORT), too_wide("aircraft_registration", S.WIDTH_REGISTRATION)),
        ),
    ]


def with_reason(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("reason", validation_reason(checks))


def maintenance_ops_rejects(
    maintenance_events: DataFrame, operation_interruptions: DataFrame, logbook_orders: DataFrame
) -> DataFrame:
    """Rows of the maintenance tables breaking declared enumerations or widths."""
    parts = [
        ("maintenance_events", with_reason(maintenance_events, event_checks(False)), "maintenance_id"),
        ("operation_interruptions", with_reason(operation_interruptions, event_checks(True)), "maintenance_id"),
        ("logbook_orders", with_reason(logbook_orders, logbook_checks()), "work_order_id"),
    ]
    return union_all(
        [
            df.where(F.col("reason").isNotNull()).select(
                F.lit(t).alias("table_name"), _as_text(idc).alias("id"), "reason"
            )
            for t, df, idc in parts
        ]
    )


# -- scorecard ---------------------------------------------------------------------------------

CHECKED_TABLES: dict[str, list[str]] = {
    "not_null": list(NOT_NULL_COLUMNS),
    "primary_key": list(IDENTIFIERS),
    "foreign_key": sorted({c for c, _, _, _ in REFERENCES}),
    "domain": sorted({t for t, _, _ in DOMAINS}),
    "width": sorted({t for t, _, _ in WIDTHS}),
    "consistency": ["flights", "logbook_orders", "forecasted_orders"],
}


def _table_counts(name: str, df: DataFrame, rule_sets: dict[str, dict[str, Column]]) -> DataFrame:
    """Rows, NULL, domain, width and rule violations of one table in one scan."""
    null_terms = [F.count_if(F.col(c).isNull()) for c in NOT_NULL_COLUMNS.get(name, [])]
    domain_terms = [F.count_if(F.coalesce(_outside(c, d), F.lit(False))) for t, c, d in DOMAINS if t == name]
    width_terms = [F.count_if(F.coalesce(too_wide(c, w), F.lit(False))) for t, c, w in WIDTHS if t == name]
    if name == "flights":
        width_terms.append(F.count_if(F.coalesce(delay_too_large(), F.lit(False))))
    rules = rule_sets.get(name)
    rule_terms = []
    if rules:
        every = reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(True)) for c in rules.values()])
        rule_terms = [F.count_if(~every)]

    def total(terms):
        return reduce(lambda a, b: a + b, terms) if terms else F.lit(None).cast("bigint")

    return df.agg(
        F.count("*").alias("total_rows"),
        total(null_terms).alias("not_null"),
        total(domain_terms).alias("domain"),
        total(width_terms).alias("width"),
        total(rule_terms).alias("consistency"),
    ).select(F.lit(name).alias("table_name"), "*")


def quality_scorecard(tables: dict[str, DataFrame], dim_people: DataFrame) -> DataFrame:
    """Violations per (table, check) with the table's row count.

    A check that inspects a table and finds nothing reports 0.  NULL, domain,
    width and business-rule violations and the row count come from a single
    aggregation per table; only identifier and reference checks need passes
    of their own.  The counts equal the sums of the individual checks' rows.
    """
    roles = dim_people.select("person_id", "role")
    scanned = dict(tables)
    scanned["logbook_orders"] = (
        tables["logbook_orders"].withColumn("person_id", person_id("reporter_id")).join(roles, "person_id", "left")
    )
    rule_sets = {"flights": flight_rules(), "logbook_orders": logbook_rules(), "forecasted_orders": forecast_rules()}
    counts = union_all([_table_counts(n, df, rule_sets) for n, df in scanned.items()])
    scalar = counts.unpivot(
        ["table_name", "total_rows"], ["not_null", "domain", "width", "consistency"], "check", "v"
    )
    keyed = union_all(
        [
            check_primary_key(tables).groupBy("table_name").agg(F.sum("rows").alias("v")).withColumn(
                "check", F.lit("primary_key")
            ),
            check_foreign_key(tables)
            .groupBy(F.col("child_table").alias("table_name"))
            .agg(F.sum("rows").alias("v"))
            .withColumn("check", F.lit("foreign_key")),
        ]
    )
    spark = counts.sparkSession
    pairs = spark.createDataFrame(
        [(t, c) for c, ts in CHECKED_TABLES.items() for t in ts], "table_name string, check string"
    )
    totals = counts.select("table_name", "total_rows")
    return (
        pairs.join(scalar.select("table_name", "check", "v").unionByName(keyed), ["table_name", "check"], "left")
        .join(totals, "table_name", "left")
        .select(
            "table_name",
            "check",
            F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"),
            "total_rows",
        )
    )
