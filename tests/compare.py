"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("store_sales", "online_sales", "memberships", "cards", "card_map", "item_master", "club_stock",
          "subcat_similarity", "item_similarity", "subcat_seasonality", "item_seasonality", "weekday_factors")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _split(row, float_idx):
    key = tuple(x for i, x in enumerate(row) if i not in float_idx)
    return key, tuple(row[i] for i in float_idx)


def _close(a, b, rel=1e-9, abs_tol=1e-12):
    if a is None or b is None or isinstance(a, str) or isinstance(b, str):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def diff(spark_df, con, sql, limit=5):
    """An empty list when equal, else descriptions of the differences.

    Rows are matched on their non-float columns; float columns must agree
    within a relative 1e-9 (summation order may differ between engines).
    """
    cols, a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql, cols)
    float_idx = {i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() in ("double", "float")}
    if len(a) != len(b):
        return [f"rows spark={len(a)} duckdb={len(b)}"] + _examples(a, b, limit)
    sa = sorted((_split(r, float_idx) for r in a), key=lambda kv: (_key(kv[0]), _key(kv[1])))
    sb = sorted((_split(r, float_idx) for r in b), key=lambda kv: (_key(kv[0]), _key(kv[1])))
    bad = [(x, y) for x, y in zip(sa, sb)
           if x[0] != y[0] or not all(_close(p, q) for p, q in zip(x[1], y[1]))]
    if not bad:
        return []
    return [f"{len(bad)} of {len(a)} rows differ"] + [f"spark {x} duckdb {y}" for x, y in bad[:limit]]


def _examples(a, b, limit):
    sa, sb = set(a), set(b)
    return [f"only spark: {r}" for r in list(sa - sb)[:limit]] + [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
