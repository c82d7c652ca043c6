"""Cube operations over the stored summaries.

Roll-ups answer coarser questions from the monthly summary along the
aircraft -> model -> manufacturer and month -> year hierarchies.  Only
additive measures are summed; every ratio is recomputed from the sums, never
averaged.  Densify adds the idle aircraft-months a sparse cube leaves out,
change of base re-keys a cube one-to-one, and the summarizability check
reports where a hierarchy is not disjoint or not complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import blank_to_null, days_in_month, normalize_serial, positive_ratio, ratio
from skyledger.operators.kpis import cancellation_rate, delay_rate, dispatch_reliability
from skyledger.operators.snowflake import SNOWFLAKE_MEASURES

ROLLUP_MEASURES = ["fh", "to", "cn", "dy", "tdd", "ados", "adis"]


def _sums() -> list:
    return [F.sum(m).alias(m) for m in ROLLUP_MEASURES]


def _rollup_ratios() -> list:
    fh, to, cn, dy, tdd, adis = (F.col(c) for c in ("fh", "to", "cn", "dy", "tdd", "adis"))
    return [
        positive_ratio(fh, adis).alias("du"),
        positive_ratio(to, adis).alias("dc"),
        delay_rate(dy, to).alias("dyr"),
        cancellation_rate(cn, to).alias("cnr"),
        dispatch_reliability(dy, cn, to).alias("tdr"),
        ratio(tdd, dy).alias("add_minutes"),
    ]


def with_manufacturer(kpi_rows: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Attach the dimension's manufacturer to per-aircraft rows."""
    return kpi_rows.join(dim_aircraft.select("aircraft_registration", "manufacturer"), "aircraft_registration", "left")


def roll_up(rows: DataFrame, by: list[str], count_distinct: str | None = "aircraft_registration") -> DataFrame:
    """Answer a coarser question from per-aircraft monthly rows.

    Sums the additive measures per group of ``by`` (NULL is a group of its
    own) and recomputes every ratio from the sums.  ``aircraft`` counts the
    distinct members contributing to a group.
    """
    extra = [] if count_distinct is None else [F.count_distinct(count_distinct).alias("aircraft")]
    head = by + ([] if count_distinct is None else ["aircraft"])
    return rows.groupBy(*by).agg(*extra, *_sums()).select(*head, *ROLLUP_MEASURES, *_rollup_ratios())


def rollup_by_model_month(kpi_rows: DataFrame) -> DataFrame:
    """Reliability per (model, year, month) from per-aircraft monthly rows."""
    return roll_up(kpi_rows, ["model", "year", "month"])


def rollup_by_manufacturer_year(kpi_rows: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Reliability per (manufacturer, year) from per-aircraft monthly rows."""
    return roll_up(with_manufacturer(kpi_rows, dim_aircraft), ["manufacturer", "year"])


def drill_across(cubes: list[DataFrame], keys: list[str]) -> DataFrame:
    """Put cubes of the same grain side by side, keeping cells present in any.

    Each cube has one row per key and its own measure columns.  The cubes are
    stacked (missing columns NULL) and reduced with one ``groupBy``: one
    shuffle, where chained full outer joins would need one per cube.  A
    measure is NULL where its cube has no cell.
    """
    stacked = cubes[0]
    for c in cubes[1:]:
        stacked = stacked.unionByName(c, allowMissingColumns=True)
    measures = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def drill_across_monthly(monthly: DataFrame, snowflake_monthly: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Star and snowflake measures of each aircraft-month side by side.

    Cells of either cube are kept; a cube without the cell has only NULLs.
    Snowflake measures carry the prefix ``snow_``.
    """
    key = ["aircraft_registration", "year", "month"]
    measures = [c for c in snowflake_monthly.columns if c not in ("aircraft_registration", "month_id", "year")]
    snow = snowflake_monthly.select(
        "aircraft_registration",
        F.substring("month_id", 1, 4).cast("smallint").alias("year"),
        F.substring("month_id", 6, 2).cast("smallint").alias("month"),
        *[F.col(c).alias(f"snow_{c}") for c in measures],
    )
    cells = drill_across([monthly.drop("model"), snow], key)
    models = dim_aircraft.select("aircraft_registration", "model")
    return cells.join(models, "aircraft_registration", "left").select(
        "aircraft_registration", "model", "year", "month", *[c for c in cells.columns if c not in key]
    )


def rollup_by_model_year_snowflake(snowflake_monthly: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Yearly utilization and reliability per model from the snowflake's aircraft-months."""
    sums = [*SNOWFLAKE_MEASURES, "days_in_service"]
    rows = snowflake_monthly.join(dim_aircraft.select("aircraft_registration", "model"), "aircraft_registration", "left")
    totals = rows.groupBy("model", "year").agg(
        F.count_distinct("aircraft_registration").alias("aircraft"), *[F.sum(m).alias(m) for m in sums]
    )
    cycles, delays, cancelled, days = (F.col(c) for c in ("flight_cycles", "delays", "cancellations", "days_in_service"))
    return totals.select(
        "*",
        positive_ratio(F.col("flight_hours"), days).alias("du"),
        positive_ratio(cycles, days).alias("dc"),
        delay_rate(delays, cycles).alias("dyr"),
        cancellation_rate(cancelled, cycles).alias("cnr"),
        dispatch_reliability(delays, cancelled, cycles).alias("tdr"),
    )


AIRCRAFT_LEVELS = {
    "aircraft": ["manufacturer", "model", "aircraft_registration"],
    "model": ["manufacturer", "model"],
    "manufacturer": ["manufacturer"],
    "all": [],
}
TIME_LEVELS = {"month": ["year", "month"], "year": ["year"], "all": []}


ALL_LEVELS = [a + t for a in AIRCRAFT_LEVELS.values() for t in TIME_LEVELS.values()]
LEVEL_COLUMNS = ["manufacturer", "model", "aircraft_registration", "year", "month"]


def level_names() -> list:
    """``level_aircraft`` and ``level_time`` of the rows of an aggregation over ``ALL_LEVELS``."""
    finest = lambda levels: F.coalesce(*[F.when(F.grouping(cols[-1]) == 0, F.lit(name)) for name, cols in levels.items() if cols], F.lit("all"))
    return [finest(AIRCRAFT_LEVELS).alias("level_aircraft"), finest(TIME_LEVELS).alias("level_time")]


def rollup_all_levels(kpi_rows: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Summed measures at all twelve (aircraft level x time level) combinations.

    One ``groupingSets`` aggregation computes every level from a single scan
    and shuffle; ``grouping()`` tags each row with its level, so a NULL data
    value (a NULL model, say) stays distinct from a rolled-up column.
    """
    rows = with_manufacturer(kpi_rows, dim_aircraft)
    g = rows.groupingSets(ALL_LEVELS, *LEVEL_COLUMNS).agg(*_sums(), *level_names())
    dy, cn, to = F.col("dy"), F.col("cn"), F.col("to")
    return g.select(
        "level_aircraft",
        "level_time",
        *LEVEL_COLUMNS,
        *ROLLUP_MEASURES,
        delay_rate(dy, to).alias("dyr"),
        dispatch_reliability(dy, cn, to).alias("tdr"),
    )


def densify_aircraft_months(
    monthly: DataFrame, dim_aircraft: DataFrame, first_month: str | None, last_month: str | None
) -> DataFrame:
    """Every aircraft in every month from ``first_month`` to ``last_month``.

    Each aircraft row expands in place to its months with ``sequence`` (a
    narrow generator, no cartesian join); the monthly summary is then left
    joined on the key.  Missing measures become 0 and ADIS the whole month
    minus ADOS; ``phantom`` marks pairs the summary did not have.  Both ends
    may be any day of their month.  Without a range there are no rows.
    """
    month_of = lambda day: F.trunc(F.lit(day).cast("date"), "month")
    months = dim_aircraft.select(
        "aircraft_registration",
        F.explode(
            F.sequence(month_of(first_month), month_of(last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
    ).select(
        "aircraft_registration",
        F.year("_m").cast("smallint").alias("year"),
        F.month("_m").cast("smallint").alias("month"),
    )
    m = monthly.withColumn("_present", F.lit(True))
    j = months.join(m.drop("model"), ["aircraft_registration", "year", "month"], "left")
    z = F.lit(0)
    ados = F.coalesce(F.col("ados"), z.cast("double"))
    return j.select(
        "aircraft_registration",
        "year",
        "month",
        F.coalesce("flight_hours", z.cast("double")).alias("fh"),
        F.coalesce("total_operations", z.cast("bigint")).alias("to"),
        F.coalesce("cancellation_count", z.cast("bigint")).alias("cn"),
        F.coalesce("delay_count", z.cast("bigint")).alias("dy"),
        F.coalesce("total_delay_duration", z.cast("double")).alias("tdd"),
        ados.alias("ados"),
        (days_in_month("year", "month") - ados).alias("adis"),
        F.coalesce("total_logbook_count", z.cast("bigint")).alias("total_logbook_count"),
        F.coalesce("pilot_logbook_count", z.cast("bigint")).alias("pilot_logbook_count"),
        F.col("_present").isNull().alias("phantom"),
    )


def serial_mapping(fleet: DataFrame) -> DataFrame:
    """Registration-serial pairs with how many partners each side has.

    A pair is usable for a change of base only when both counts are 1.
    """
    pairs = (
        fleet.where(F.col("manufacturer_serial_number").isNotNull())
        .select(
            F.trim("aircraft_reg_code").alias("aircraft_registration"),
            normalize_serial("manufacturer_serial_number").alias("serial_number"),
        )
        .distinct()
    )
    per_reg = pairs.groupBy("aircraft_registration").agg(F.count("*").alias("serials"))
    per_serial = pairs.groupBy("serial_number").agg(F.count("*").alias("registrations"))
    return pairs.join(per_reg, "aircraft_registration").join(per_serial, "serial_number")


def ambiguous_serial_pairs(fleet: DataFrame) -> DataFrame:
    """Registrations and serials that map to more than one partner."""
    return serial_mapping(fleet).where((F.col("serials") > 1) | (F.col("registrations") > 1))


def change_base_to_serial(monthly: DataFrame, fleet: DataFrame) -> DataFrame:
    """Re-key the monthly summary from registration to serial number, one-to-one."""
    usable = (
        serial_mapping(fleet)
        .where((F.col("serials") == 1) & (F.col("registrations") == 1))
        .select("aircraft_registration", "serial_number")
    )
    rest = [c for c in monthly.columns if c not in ("aircraft_registration", "model")]
    return monthly.join(usable, "aircraft_registration").select("serial_number", *rest)


def check_summarizability(fleet: DataFrame) -> DataFrame:
    """Children with several parents (not disjoint) or only NULL parents (not complete).

    Levels: registration -> model and model -> manufacturer.  Distinct
    (child, parent) pairs are formed first, so a child's group holds at most
    one row per distinct parent.
    """
    f = fleet.select(
        blank_to_null("aircraft_reg_code").alias("reg"),
        blank_to_null("aircraft_model").alias("model"),
        blank_to_null("manufacturer").alias("manufacturer"),
    )
    frames = []
    for level, child, parent in (("registration_model", "reg", "model"), ("model_manufacturer", "model", "manufacturer")):
        pairs = f.where(F.col(child).isNotNull()).select(F.col(child).alias("child"), F.col(parent).alias("parent")).distinct()
        per_child = pairs.groupBy("child").agg(
            F.count("parent").alias("parent_count"), F.array_sort(F.collect_list("parent")).alias("_parents")
        )
        frames.append(
            per_child.where(F.col("parent_count") != 1).select(
                F.lit(level).alias("level"),
                "child",
                F.when(F.col("parent_count") >= 2, F.lit("not_disjoint")).otherwise(F.lit("not_complete")).alias("issue"),
                "parent_count",
                F.when(F.col("parent_count") >= 2, F.array_join("_parents", "|")).alias("parents"),
            )
        )
    return frames[0].unionByName(frames[1])
