"""Load of the fleet lookups and manufacturers' master files, delivered as CSV.

Files are quoted by doubling quotes, end their lines with CR LF and may hold line
breaks inside values.  A line with too few or too many fields is never bent into
shape: it goes to a quarantine with its text and the reason, and the others
become typed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.quality import union_all
from skyledger.plans.storage import read_table, write_table

FLEET_COLUMNS = ["aircraft_registration", "manufacturer_serial_number", "aircraft_model", "manufacturer"]
LOOKUP_COLUMNS = ["aircraft_registration", "aircraft_model", "manufacturer"]
MASTER_COLUMNS = ["manufacturer_serial_number", "aircraft_model"]

#: Typed tables and the columns that each has.
TABLES = {"fleet_lookup": LOOKUP_COLUMNS, "fleet_serials": FLEET_COLUMNS, "manufacturer_masters": MASTER_COLUMNS}


def _fields(line: Column) -> Column:
    """Number of fields of a CSV line: commas outside quotes, and one."""
    bare = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def read_checked_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every record of a CSV file with a header, on ``columns`` as text, with ``status`` and ``line``.

    Spark hands over the text of records whose number of fields is wrong.  They
    are 'short', 'long' or, if quotes don't close, 'malformed', and have no
    values; the others are 'accepted'.  An empty field is NULL, quoted or not.
    """
    schema = ", ".join(f"{c} string" for c in [*columns, "line"])
    rows = spark.read.schema(schema).csv(
        path,
        header=True,
        multiLine=True,
        lineSep="\r\n",
        escape='"',
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="line",
        enforceSchema=True,
    )
    fields = _fields(F.col("line"))
    status = (
        F.when(F.col("line").isNull(), F.lit("accepted"))
        .when(fields < len(columns), F.lit("short"))
        .when(fields > len(columns), F.lit("long"))
        .otherwise(F.lit("malformed"))
    )
    values = [F.when(F.col("line").isNull() & (F.col(c) != ""), F.col(c)).alias(c) for c in columns]
    return rows.select(*values, status.alias("status"), "line")


def load_fleet_files(spark: SparkSession, lookup: str, serials: str, masters: dict[str, str], out_dir: str) -> DataFrame:
    """Store the files' accepted rows as typed tables and the other lines in a quarantine.

    ``masters`` maps the name recorded as ``source`` to the file's location.
    Files are parsed once.  Returns one row per record, repeats included.
    """
    files = [("lookup", lookup, "fleet_lookup"), ("serials", serials, "fleet_serials")]
    files += [(name, path, "manufacturer_masters") for name, path in masters.items()]
    parsed = []
    for source, path, table in files:
        rows = read_checked_csv(spark, path, TABLES[table])
        missing = [F.lit(None).cast("string").alias(c) for c in FLEET_COLUMNS if c not in TABLES[table]]
        parsed.append(rows.select("*", *missing, F.lit(source).alias("source"), F.lit(table).alias("target")))
    write_table(union_all([p.select("source", "status", *FLEET_COLUMNS, "line", "target") for p in parsed]), f"{out_dir}/parsed", ["target"])
    records = read_table(spark, f"{out_dir}/parsed")

    quarantine = records.where("status <> 'accepted'").select("source", F.col("status").alias("reason"), "line")
    write_table(quarantine, f"{out_dir}/quarantine")
    accepted = []
    for table, columns in TABLES.items():
        write_table(records.where((F.col("target") == table) & (F.col("status") == "accepted")).select("source", *columns), f"{out_dir}/{table}")
        accepted.append(read_table(spark, f"{out_dir}/{table}"))
    out = read_table(spark, f"{out_dir}/quarantine").select("source", F.col("reason").alias("status"))
    for rows in accepted:
        out = out.unionByName(rows.withColumn("status", F.lit("accepted")), allowMissingColumns=True)
    return out.select("source", "status", *FLEET_COLUMNS)
