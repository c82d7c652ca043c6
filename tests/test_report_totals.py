"""Lifetime totals by load batch, and sketches of distinct values."""

from collections import defaultdict

from skyledger.plans import loads, refresh, report_totals, runs
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import LoadedBefore, LoadedSince, Sources
from tests.compare import assert_same_rows, rows_of_spark


class Between(LoadedSince):
    """Rows loaded from one moment up to another."""

    def __init__(self, spark, root, since, until):
        super().__init__(spark, root, since)
        self.until = until

    def table(self, name):
        df = super().table(name)
        return df.where(f"loaded_at < timestamp_ntz'{self.until}'") if "loaded_at" in df.columns else df


def test_increments_replays_and_stops_end_at_the_full_summary(spark, odd, scratch):
    first, second = "2023-06-01 00:00:00", "2024-03-01 00:00:00"
    loads.store_marep_rates(Warehouse(LoadedBefore(spark, odd, first)), scratch)
    middle, last = Warehouse(Between(spark, odd, first, second)), Warehouse(LoadedSince(spark, odd, second))
    # Stopped after the totals were written, then called again, and once more.
    report_totals.add_totals(scratch, middle.fact_logbook, middle.fact_flight, "b1")
    refresh.refresh_marep_rates(middle, scratch, "b1")
    refresh.refresh_marep_rates(last, scratch, "b2")
    stored = refresh.refresh_marep_rates(middle, scratch, "b1")
    full = Warehouse(Sources(spark, odd)).marep_rate_summary
    assert_same_rows(rows_of_spark(stored), rows_of_spark(full), full.columns)


def test_an_increment_reads_only_its_own_rows(spark, odd, scratch):
    loads.store_marep_rates(Warehouse(LoadedBefore(spark, odd, "2024-03-01 00:00:00")), scratch)
    rates = report_totals.marep_rates(spark, scratch, spark.createDataFrame([], "aircraft_registration string, model string"))
    plan = rates._jdf.queryExecution().toString()
    assert "flights.parquet" not in plan and "logbook_orders.parquet" not in plan


def test_distinct_counts_are_close_to_exact_ones_at_every_level(spark, sf001):
    src = Sources(spark, sf001)
    dim = {r[0]: (r.manufacturer, r.model, r[0]) for r in Warehouse(src).dim_aircraft.collect()}
    exact = defaultdict(lambda: (set(), set()))
    reports = src.logbook_orders.selectExpr("aircraft_registration", "year(reporting_date)", "month(reporting_date)", "reporter_id").distinct()
    served = src.flights.selectExpr("aircraft_registration", "year(scheduled_departure)", "month(scheduled_departure)", "departure_airport").distinct()
    for which, rows in enumerate((reports.collect(), served.collect())):
        for aircraft, year, month, value in rows:
            if aircraft in dim:
                maker, model, _ = dim[aircraft]
                for a, names in (("aircraft", dim[aircraft]), ("model", (maker, model, None)), ("manufacturer", (maker, None, None)), ("all", (None,) * 3)):
                    for t, time in (("month", (year, month)), ("year", (year, None)), ("all", (None, None))):
                        exact[(a, t, *names, *time)][which].add(value)
    found = {tuple(r)[:7]: tuple(r)[7:] for r in runs.run_distinct_reporters_and_airports(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    off = [(k, n, len(s)) for k in found for n, s in zip(found[k], exact[k]) if abs(n - len(s)) > max(1, 0.08 * len(s))]
    assert off == []
