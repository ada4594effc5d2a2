import math

import duckdb


def rows(df, cols=None):
    """Rows of a Spark DataFrame as a sorted list of tuples (floats rounded)."""
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_norm(v) for v in r))
    return sorted(out, key=repr)


def duck_rows(sql, data_dir, tables, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(_q(c) for c in cols)} FROM ({sql})").fetchall()
    return sorted([tuple(_norm(v) for v in r) for r in rel], key=repr)


def _q(c):
    return f'"{c}"'


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v
