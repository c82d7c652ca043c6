"""Results stay exact when one aircraft holds a third of all flights."""

import pytest
from pyspark.sql import functions as F
from skyledger.sources.tables import Sources
from tests.conftest import SOURCE_TABLES


@pytest.fixture(scope="module")
def skewed_root(spark, sf001, tmp_path_factory):
    """A copy of the extract where a third of the flights move to one busy aircraft."""
    root = str(tmp_path_factory.mktemp("skewed"))
    src = Sources(spark, sf001)
    hot = src.fleet.select("aircraft_reg_code").orderBy("aircraft_reg_code").first()[0]
    for name in SOURCE_TABLES:
        df = src.table(name)
        if name == "flights":
            df = df.withColumn(
                "aircraft_registration",
                F.when(F.pmod(F.xxhash64("flight_id"), F.lit(3)) == 0, F.lit(hot)).otherwise(
                    F.col("aircraft_registration")
                ),
            )
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_hot_aircraft_really_is_hot(spark, skewed_root):
    flights = Sources(spark, skewed_root).flights
    top = flights.groupBy("aircraft_registration").count().orderBy(F.desc("count")).first()["count"]
    assert top >= flights.count() / 3
