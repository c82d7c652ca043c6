"""Readers for the fleet lookup files delivered as CSV.

Lookup exports come as CSV with a header line.  A CSV schema is applied by
position, so each file layout has its own schema, and every column is read as
text: inferring types would turn an all-digit model such as ``737`` into a
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.sources.schemas import AIRFRAME_MASTERS, FLEET


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_fleet_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Fleet list with header ``AIRCRAFTREGISTRATION,MODEL,MANUFACTURER``.

    Returned on the fleet table's columns; the serial number is NULL.
    """
    raw = spark.read.csv(path, header=True, schema=_text_schema("registration", "model", "manufacturer"))
    return raw.select(
        F.col("registration").alias("aircraft_reg_code"),
        F.lit(None).cast("string").alias("manufacturer_serial_number"),
        F.col("model").alias("aircraft_model"),
        F.col("manufacturer"),
    )


def read_fleet_serials(spark: SparkSession, path: str) -> DataFrame:
    """Fleet list with serial numbers, already on the fleet table's columns."""
    return spark.read.csv(path, header=True, schema=FLEET)


def read_manufacturer_masters(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Stack per-manufacturer serial masters; the file a row came from is kept.

    ``paths`` maps the name recorded in ``source_file`` to the file's location.
    """
    schema = _text_schema("manufacturer_serial_number", "aircraft_model")
    frames = [
        spark.read.csv(path, header=True, schema=schema).withColumn("source_file", F.lit(name))
        for name, path in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*AIRFRAME_MASTERS.fieldNames())
