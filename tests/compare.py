"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "bills", "bill_lines", "guests", "outlets", "menu_items", "outlet_days",
    "event_days", "restrictions", "weather_daily",
)


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-6, abs_tol: float = 1e-6):
    """Rows equal as multisets; doubles within tolerance."""
    left = spark_df.toPandas()
    right = duck_frame(root, sql)
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    assert not missing, f"columns missing from SQL result: {missing}"
    a = sorted(_rows(left, cols), key=_key)
    b = sorted(_rows(right, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {c}: {x!r} vs {y!r}\n{ra}\n{rb}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                    f"row {i} col {c}: {x!r} vs {y!r}\n{ra}\n{rb}"
                )
            else:
                assert x == y, f"row {i} col {c}: {x!r} vs {y!r}\n{ra}\n{rb}"
    return len(a)
