"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

from fiscalspark.schemas import TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        return str(decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01")))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff_rows(spark_df, sql: str, root: str, max_show: int = 5) -> str | None:
    """None when equal as multisets of rows (by column name); otherwise a short report."""
    cols, drows = duckdb_rows(sql, root)
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return f"columns differ: spark={scols} sql={cols}"
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:max_show]
    only_d = list((b - a).elements())[:max_show]
    return (f"spark {len(srows)} rows, sql {len(drows)} rows; spark-only {sum((a - b).values())}: {only_s}; "
            f"sql-only {sum((b - a).values())}: {only_d}")
