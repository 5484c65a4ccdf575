"""Run reference SQL in DuckDB over a folder of tables and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "repopulse" / "operators" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(base_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "item"):
        return canon(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def canon_rows(rows) -> list[tuple]:
    out = [tuple(canon(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def compare(spark_df, name: str, base_dir: str, sql: str | None = None) -> None:
    cols, ref = run_duckdb(sql or reference_sql(name), base_dir)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = canon_rows(got), canon_rows(ref)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from reference SQL"
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(v)), f"{name}.{c}: {x} != {y}"
            else:
                assert u == v, f"{name}.{c}: {x} != {y}"
