"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("ratings", "movies", "rating_lines", "catalog_updates", "score_requests")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con


def _is_float(series: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(series)


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def frame_differences(got: pd.DataFrame, exp: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Empty when the frames hold the same rows (floats within tolerance)."""
    problems = []
    if list(got.columns) != list(exp.columns):
        return [f"columns differ: {list(got.columns)} vs {list(exp.columns)}"]
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    floats = [c for c in exp.columns if _is_float(exp[c]) or _is_float(got[c])]
    keys = [c for c in exp.columns if c not in floats]

    def rows(df):
        out = []
        for rec in df.itertuples(index=False):
            r = [_canon(v) for v in rec]
            out.append(r)
        idx = [list(df.columns).index(c) for c in keys] + [list(df.columns).index(c) for c in floats]

        def sort_key(r):
            return tuple((r[i] is None, str(type(r[i])), r[i] if r[i] is not None else 0) if i < len(r) else () for i in idx[: len(keys)]) + tuple(
                (r[i] is None, round(r[i], 6) if r[i] is not None else 0) for i in idx[len(keys):]
            )

        return sorted(out, key=sort_key)

    a, b = rows(got), rows(exp)
    fi = [list(exp.columns).index(c) for c in floats]
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if i in fi:
                if (u is None) != (v is None) or (u is not None and not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol)):
                    problems.append(f"value differs in {exp.columns[i]}: {x} vs {y}")
                    break
            elif u != v:
                problems.append(f"value differs in {exp.columns[i]}: {x} vs {y}")
                break
        if len(problems) > 5:
            break
    return problems
