"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

TABLES = ("posts", "raw_files", "import_log", "requests", "stat_shards", "interim_scores")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of the folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("n", None)
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v))
    return ("s", v)


def _key(row):
    return tuple(("", 0) if x[1] is None else (x[0], round(x[1], 6) if x[0] == "f" else x[1])
                 for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0] and not (a[1] is None and b[1] is None):
        return False
    if a[0] == "f" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a[1] == b[1]


def same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two row lists, doubles compared with a relative tolerance."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"first difference at sorted row {i}: spark {x} duckdb {y}"
    return True, "ok"
