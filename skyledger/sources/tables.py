"""Typed reads of the operational source tables.

Every table is read with its declared schema, never an inferred one, so a
column's type cannot drift with the data (a model like ``7100`` stays text).
Reads are lazy: Catalyst prunes the columns and pushes filters into the
Parquet scan of whatever the caller finally selects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.schemas import ATTACHMENTS, SOURCE_SCHEMAS


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as Parquet at ``{root}/{name}.parquet``."""
    schema = ATTACHMENTS if name == "attachments" else SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """The source tables of one extract folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def fleet(self) -> DataFrame:
        return self.table("fleet")

    @cached_property
    def airframe_masters(self) -> DataFrame:
        return self.table("airframe_masters")

    @cached_property
    def slots(self) -> DataFrame:
        return self.table("slots")

    @cached_property
    def maintenance_slots(self) -> DataFrame:
        return self.table("maintenance_slots")

    @cached_property
    def flights(self) -> DataFrame:
        return self.table("flights")

    @cached_property
    def maintenance_events(self) -> DataFrame:
        return self.table("maintenance_events")

    @cached_property
    def operation_interruptions(self) -> DataFrame:
        return self.table("operation_interruptions")

    @cached_property
    def logbook_orders(self) -> DataFrame:
        return self.table("logbook_orders")

    @cached_property
    def forecasted_orders(self) -> DataFrame:
        return self.table("forecasted_orders")

    @cached_property
    def work_packages(self) -> DataFrame:
        return self.table("work_packages")

    @cached_property
    def attachments(self) -> DataFrame:
        return self.table("attachments")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SOURCE_SCHEMAS}


class LoadedBefore(Sources):
    """The same sources as they stood before a load time.

    Rows whose ``loaded_at`` is at or after ``cutoff`` are hidden; tables
    without a load time (lookups, slots, work packages) are unchanged.  This is
    the state a warehouse built at ``cutoff`` saw.
    """

    def __init__(self, spark: SparkSession, root: str, cutoff: str):
        super().__init__(spark, root)
        self.cutoff = cutoff

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if "loaded_at" in df.columns:
            from pyspark.sql import functions as F

            df = df.where(F.col("loaded_at") < F.lit(self.cutoff).cast("timestamp_ntz"))
        return df


class LoadedSince(Sources):
    """Only the rows loaded at or after ``since``: an increment of new loads."""

    def __init__(self, spark: SparkSession, root: str, since: str):
        super().__init__(spark, root)
        self.since = since

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if "loaded_at" in df.columns:
            from pyspark.sql import functions as F

            df = df.where(F.col("loaded_at") >= F.lit(self.since).cast("timestamp_ntz"))
        return df
