"""Technical defects: the backlog of deferred ones, and what they cost in dispatch reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import ratio, seconds_between
from skyledger.operators.merge import latest_by_key
from skyledger.operators.star import DELAY_MAX_SECONDS, DELAY_MIN_SECONDS


def deferred_defects_by_day(logbook_orders: DataFrame) -> DataFrame:
    """Deferred reports still open per aircraft and day, how many are overdue, and the oldest.

    A report is open from its reporting day until the day before it is carried
    out, at most until the last reporting day of the table.  Exactly repeated
    rows are one report.  Running totals of the days on which something changes
    give the counts, so a report costs the same however long it stays open.
    """
    # The last day is one aggregated value, not data.
    last_day = F.lit(logbook_orders.agg(F.max("reporting_date")).first()[0]).cast("date")
    aircraft = "aircraft_registration"
    until = F.least(F.date_sub("execution_date", 1), last_day)
    reports = (
        logbook_orders.where("deferred")
        .distinct()
        .select(aircraft, F.col("reporting_date").alias("since"), until.alias("until"), F.date_add("due", 1).alias("overdue"))
        .where("until >= since")
        .groupBy(aircraft, "since", "until", "overdue")
        .agg(F.count("*").alias("n"))
    )
    step = lambda day, opened, overdue: F.struct(day.alias("date"), opened.alias("opened"), overdue.alias("overdue"))
    n, none, after = F.col("n"), F.lit(0).cast("bigint"), F.date_add("until", 1)
    late = F.when(F.col("overdue") <= F.col("until"), n).otherwise(none)
    steps = F.array(step(F.col("since"), n, none), step(F.greatest("since", "overdue"), none, late), step(after, -n, -late))
    changes = reports.select(aircraft, F.explode(steps).alias("s")).select(aircraft, "s.*", F.lit(None).cast("date").alias("oldest"))

    # A report is the oldest from the day on which all earlier ones are closed.
    earlier = Window.partitionBy(aircraft).orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    closed = reports.groupBy(aircraft, "since").agg(F.max("until").alias("until")).withColumn("before", F.max("until").over(earlier))
    leads = closed.where(F.col("before").isNull() | (F.col("until") > F.col("before")))
    oldest = leads.select(
        aircraft, F.greatest("since", F.date_add("before", 1)).alias("date"), none.alias("opened"), none.alias("overdue"), F.col("since").alias("oldest")
    )

    per_day = changes.unionByName(oldest).groupBy(aircraft, "date").agg(
        F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"), F.max("oldest").alias("oldest")
    )
    in_order = Window.partitionBy(aircraft).orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per_day.select(
        aircraft,
        "date",
        F.date_sub(F.lead("date").over(in_order), 1).alias("last"),
        F.sum("opened").over(so_far).alias("open_reports"),
        F.sum("overdue").over(so_far).alias("overdue_reports"),
        F.last("oldest", ignorenulls=True).over(so_far).alias("oldest_reporting_date"),
    )
    days = F.explode(F.sequence("date", "last")).alias("date")
    return spans.where("open_reports > 0").select(aircraft, days, "open_reports", "overdue_reports", "oldest_reporting_date")


def dispatch_losses_by_subsystem(operation_interruptions: DataFrame, flights: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Flights delayed or cancelled by technical interruptions per model and subsystem.

    Set against the flights the model operated, this is the subsystem's share
    of lost dispatch reliability.  A flight counts as last loaded, and once per
    group however often it was interrupted.
    """
    models = dim_aircraft.select("aircraft_registration", "model")
    subsystem = F.rtrim("subsystem")
    hit = (
        operation_interruptions.join(models, "aircraft_registration")
        .select("model", F.when(subsystem != "", subsystem).alias("subsystem"), "flight_id")
        .distinct()
    )
    columns = ["flight_id", "loaded_at", "aircraft_registration", "scheduled_departure", "actual_departure", "cancelled"]
    current = latest_by_key(flights.select(*columns), "flight_id")
    delay = seconds_between("scheduled_departure", "actual_departure")
    outcome = current.select("flight_id", "cancelled", F.when(delay.between(DELAY_MIN_SECONDS, DELAY_MAX_SECONDS), delay).alias("delay"))
    losses = hit.join(outcome, "flight_id", "left").groupBy("model", "subsystem").agg(
        F.count("flight_id").alias("interrupted_flights"),
        F.count("delay").alias("delayed_flights"),
        F.count_if("cancelled").alias("cancelled_flights"),
        (F.coalesce(F.sum("delay"), F.lit(0)) / 60).alias("delay_minutes"),
    )
    per_aircraft = current.where(~F.col("cancelled")).groupBy("aircraft_registration").agg(F.count("*").alias("n"))
    operated = per_aircraft.join(models, "aircraft_registration").groupBy(F.col("model").alias("_model")).agg(F.sum("n").alias("_n"))
    operations = F.coalesce("_n", F.lit(0))
    return losses.join(operated, F.col("model").eqNullSafe(F.col("_model")), "left").select(
        *losses.columns,
        operations.alias("total_operations"),
        ratio(100 * (F.col("delayed_flights") + F.col("cancelled_flights")), operations).alias("tdr_loss"),
    )
