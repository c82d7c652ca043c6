"""Intermediate tables of one run, kept in the shared folder.

Writing a table and reading it back cuts the lineage: a lost executor costs
the tasks it ran, not the whole run.  Tables that are no longer needed are
removed as soon as the next step is stored; only files written by the same
``Scratch`` are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.storage import new_run_dir


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, f"llm/{job}")
        self.written = 0

    def path(self, name: str) -> str:
        self.written += 1
        return f"{self.folder}/{self.written:03d}-{name}"

    def store(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet and return the stored rows."""
        path = self.path(name)
        df.write.parquet(path, compression=compression)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``store`` of this run returned."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = table.scratch_path
            if not path.startswith(f"{self.folder}/"):
                raise ValueError(f"{path} was not written by this run")
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(conf).delete(where, True)
