"""Source tables built in memory for tests."""

from pyspark.sql import SparkSession

from skyledger.sources.schemas import SOURCE_SCHEMAS
from skyledger.sources.tables import Sources


class FrameSources(Sources):
    """Sources whose tables are given as rows; missing tables are empty."""

    def __init__(self, spark: SparkSession, rows: dict[str, list[tuple]]):
        super().__init__(spark, "")
        self.rows = rows

    def table(self, name: str):
        return self.spark.createDataFrame(self.rows.get(name, []), SOURCE_SCHEMAS[name])
