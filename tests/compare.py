"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math
import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(pdf):
    out = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y):
    if x == y:
        return True
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and x is not None and y is not None:
        return abs(x - y) <= 1e-6 * max(1.0, abs(y))
    return False


def assert_same(spark_df, duck_pdf):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns)
    assert len(got) == len(duck_pdf)
    for a, b in zip(_rows(got), _rows(duck_pdf)):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)


def duck_over(folder: str):
    """A DuckDB connection with every Parquet table of the folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con
