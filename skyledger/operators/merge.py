"""Current-state merges: the most recently loaded version of each key wins.

The winner per key is a grouped ``max`` over a struct led by the load time.
It is an ordinary aggregation with a map-side combine, so a key with many
versions never needs all of them in one place, and the result does not
depend on the order in which versions arrive: merging a batch twice, or in
a different order, gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order``.

    Ties on ``order`` are broken by the remaining columns, so the pick is
    deterministic; rows equal in key and load time are usually identical.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    best = df.groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)
