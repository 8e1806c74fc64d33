"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["invoice_lines", "invoice_feed", "churn_requests", "churn_predictions"]


def duck(data_dir: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables or TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent >= -2 else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, digits: int = 6, name: str = ""):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (name, spark_cols, duck_cols)
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"{name}: {len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for i, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, (float, int)):
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-6), f"{name} col {spark_cols[i]}: {x} vs {y}"
            elif isinstance(u, int) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-6), f"{name} col {spark_cols[i]}: {x} vs {y}"
            elif isinstance(u, tuple) and isinstance(w, tuple):
                assert decimal.Decimal(u[1]) == decimal.Decimal(w[1]), f"{name} col {spark_cols[i]}: {x} vs {y}"
            else:
                assert u == w, f"{name} col {spark_cols[i]}: {x} vs {y}"
