"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}/**/*.parquet')"
                        if os.path.isdir(os.path.join(data_dir, f))
                        else f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    sel = ", ".join(
        f'epoch_us("{c}") AS "{c}"' if t.startswith("TIMESTAMP") else f'"{c}"'
        for c, t in zip(cols, types)
    )
    return cols, con.sql(f"SELECT {sel} FROM ({sql})").fetchall()


def spark_rows(df: DataFrame):
    sel = [F.unix_micros(F.col(f.name)).alias(f.name)
           if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name)
           for f in df.schema.fields]
    return [tuple(r) for r in df.select(*sel).collect()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("v", v)


def _key(row):
    # doubles sort by 9 significant digits, so sums added in another order sort alike
    return tuple((x is None, f"{x[1]:.9g}" if isinstance(x, tuple) and x[0] == "f" and x[1] is not None
                  else str(x)) for x in row)


def _close(g, w) -> bool:
    if isinstance(g, tuple) and isinstance(w, tuple) and len(g) == len(w):
        if g and g[0] == "f" and w[0] == "f" and len(g) == 2:
            if g[1] is None or w[1] is None:
                return g[1] is w[1]
            return math.isclose(g[1], w[1], rel_tol=1e-9, abs_tol=1e-12)
        return all(_close(a, b) for a, b in zip(g, w))
    return g == w


def assert_same(df: DataFrame, data_dir: str, sql: str) -> int:
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows(df)), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
    return len(got)
