"""Helpers that compare a Spark result with rows from DuckDB or plain Python."""

import math

import duckdb
import pandas as pd

from tests.conftest import SOURCE_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    quoted = ", ".join(f'"{c}"' for c in columns)
    res = con.execute(f"SELECT {quoted} FROM ({sql})").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def _close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        for c, x, y in zip(columns, a, e):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n spark={a}\n oracle={e}"


def assert_matches_sql(df, root: str, sql: str) -> None:
    columns = df.columns
    con = duck(root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, columns), columns)
