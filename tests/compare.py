"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("accounts", "account_id_marks", "shops", "invoices", "invoices_legacy", "report_sheet", "invoice_requests",
          "shop_requests", "account_requests", "rep_transfers", "invoice_deletes", "login_attempts")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("s", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("s", v.isoformat())
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("s", str(v))
    if isinstance(v, int):
        return ("s", str(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", float(v))
    return ("s", str(v))


def _key(row):
    # Order rows by their non-float values, then by rounded floats.
    return tuple((k, v) if k != "f" else ("f", "%.6e" % v) for k, v in row)


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel_tol: float = 1e-9,
              abs_tol: float = 1e-6) -> str | None:
    """None when the bags of rows match (floats within tolerance), else a message."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in sql_rows], key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (p, q) in enumerate(zip(x, y)):
            if p[0] == "f" and q[0] == "f":
                if not (math.isclose(p[1], q[1], rel_tol=rel_tol, abs_tol=abs_tol)
                        or (math.isnan(p[1]) and math.isnan(q[1]))):
                    return f"row {i} col {j}: {p} vs {q}\n  spark {x}\n  sql   {y}"
            elif p != q and not (p[0] == "f" or q[0] == "f"):
                return f"row {i} col {j}: {p} vs {q}\n  spark {x}\n  sql   {y}"
            elif (p[0] == "f") != (q[0] == "f"):
                try:
                    if math.isclose(float(p[1]), float(q[1]), rel_tol=rel_tol, abs_tol=abs_tol):
                        continue
                except ValueError:
                    pass
                return f"row {i} col {j}: {p} vs {q}"
    return None


def compare(df, root: str, sql: str) -> str | None:
    cols, rows = duckdb_rows(root, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    return same_rows([tuple(r) for r in df.collect()], rows)
