"""Trends over time from monthly figures: quarters against last year's, and alert levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import positive_ratio, ratio
from skyledger.operators.cube import with_manufacturer
from skyledger.operators.kpis import cancellation_rate, delay_rate, dispatch_reliability, filled_monthly, kpi_reliability

QUARTER_FIGURES = ["fh", "to", "du", "dyr", "cnr", "tdr"]

#: Months before a month that set its alert level, and standard deviations above their mean.
BASELINE_MONTHS, DEVIATIONS = 12, 2


def quarters_year_on_year(monthly: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Every quarter of each model and each manufacturer beside the same quarter a year before.

    Measures are summed over the aircraft-months present, and ratios come from
    the sums.  A quarter without a predecessor has NULLs beside it.  Models and
    manufacturers come out of one aggregation; NULL is a group of its own.
    """
    rows = with_manufacturer(kpi_reliability(monthly), dim_aircraft)
    groups = F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).alias("name")) for c in ("model", "manufacturer")])
    measures = ["fh", "to", "cn", "dy", "adis"]
    quarter = F.ceil(F.col("month") / 3).cast("smallint")
    sums = (
        rows.select("year", quarter.alias("quarter"), *measures, F.inline(groups))
        .groupBy("level", "name", "year", "quarter")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    fh, to, cn, dy, adis = (F.col(m) for m in measures)
    figures = sums.select(
        "level",
        "name",
        "year",
        "quarter",
        "fh",
        "to",
        positive_ratio(fh, adis).alias("du"),
        delay_rate(dy, to).alias("dyr"),
        cancellation_rate(cn, to).alias("cnr"),
        dispatch_reliability(dy, cn, to).alias("tdr"),
    )
    year_before = Window.partitionBy("level", "name", "quarter").orderBy(F.col("year").cast("int")).rangeBetween(-1, -1)
    before = [F.max(c).over(year_before).alias(f"before_{c}") for c in QUARTER_FIGURES]
    return figures.select("*", *before).withColumn("tdr_change", F.col("tdr") - F.col("before_tdr"))


def reliability_alerts(monthly: DataFrame) -> DataFrame:
    """Pilot-report, delay and cancellation rates of each model and month against its own alert level.

    The level is the mean of the model's rates in the twelve calendar months
    before, plus twice their sample standard deviation.  A month without rows or
    flights adds nothing to it, and fewer than two rates give no level.
    """
    counts = {"pilot_reports": "pilot_logbook_count", "delays": "dy", "cancellations": "cn"}
    sums = filled_monthly(monthly).groupBy("model", "year", "month").agg(*[F.sum(c).alias(c) for c in ("to", *counts.values())])
    rates = [F.struct(F.lit(name).alias("measure"), ratio(100 * F.col(c), F.col("to")).alias("rate")) for name, c in counts.items()]
    rows = sums.select("model", "year", "month", F.inline(F.array(*rates)))
    number = F.col("year").cast("int") * 12 + F.col("month")
    baseline = Window.partitionBy("model", "measure").orderBy(number).rangeBetween(-BASELINE_MONTHS, -1)
    deviation = F.when(F.count("rate").over(baseline) > 1, F.stddev_samp("rate").over(baseline))
    return rows.select(
        "*",
        F.count("rate").over(baseline).alias("baseline_months"),
        (F.mean("rate").over(baseline) + DEVIATIONS * deviation).alias("alert_level"),
    ).withColumn("alert", F.col("rate") > F.col("alert_level") * (1 + 1e-9))
