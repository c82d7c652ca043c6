"""Imputation strategies agree with exact pandas statistics."""

import pandas as pd
import pytest

from skyledger.operators import quality


@pytest.fixture(scope="module")
def frame(spark):
    # Made-up durations: groups with values, a group with only NULLs, ties for the mode.
    rows = [("a", 10), ("a", 20), ("a", 20), ("a", None), ("b", 5), ("b", 7), ("b", None), ("c", None), ("d", 3), ("d", 1)]
    return spark.createDataFrame(rows, "kind string, v long")


@pytest.mark.parametrize("strategy", ["mean", "median", "mode"])
def test_strategies(frame, strategy):
    got = {(r.kind, r.v): (r.v_filled, r.v_imputed) for r in quality.impute_missing(frame, "v", ["kind"], strategy).collect()}
    pdf = frame.toPandas()
    present = pdf.dropna()
    if strategy == "mean":
        stat = present.groupby("kind")["v"].mean()
    elif strategy == "median":
        # percentile_approx returns an actual value: the lower middle one.
        stat = present.groupby("kind")["v"].apply(lambda s: sorted(s)[(len(s) - 1) // 2])
    else:
        stat = present.groupby("kind")["v"].apply(lambda s: sorted(s.mode())[0])
    for (kind, v), (filled, imputed) in got.items():
        if v is not None and not pd.isna(v):
            assert filled == v and not imputed
        elif kind in stat.index:
            assert filled == pytest.approx(stat[kind]) and imputed
        else:
            assert filled is None and not imputed


def test_containment_counts_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    got = sorted(tuple(r) for r in quality.check_containment(a, b).collect())
    assert got == [("only_in_first", 1), ("only_in_first", 2), ("only_in_second", 3)]
