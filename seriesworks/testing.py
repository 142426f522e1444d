"""Compare a DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLE_NAMES = ("indicator_catalog", "series_info", "raw_observations", "series_metadata", "observations",
               "calculated_metrics", "recessions")


def duckdb_connection(root: str):
    """An in-memory DuckDB connection with each table of ``root`` as a view of its own name."""
    import duckdb
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _is_number(v) -> bool:
    return isinstance(v, float) or (isinstance(v, int) and not isinstance(v, bool))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is b
    if _is_number(a) and _is_number(b):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _split(row: tuple):
    """Exact part (text, dates, flags) and numeric part of a normalised row."""
    exact = tuple(None if _is_number(v) else v for v in row)
    numbers = tuple(v if _is_number(v) else None for v in row)
    return exact, numbers


def compare(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9,
            ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Multiset comparison over shared columns; numbers equal within a relative or absolute tolerance.

    Rows are grouped by their non-numeric cells and matched in sorted order
    within each group.
    """
    got = [r.asDict() for r in df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    columns = [c for c in df.columns if c not in ignore]
    missing = [c for c in columns if c not in names]
    if missing:
        return False, f"expected result lacks columns {missing}"
    if len(got) != len(want):
        return False, f"{len(got)} rows from Spark, {len(want)} in the expected result"

    def groups(records):
        out = {}
        for r in records:
            exact, numbers = _split(tuple(_norm(r[c]) for c in columns))
            out.setdefault(exact, []).append(numbers)
        return out

    a, b = groups(got), groups(want)
    if a.keys() != b.keys():
        only_a = [k for k in a if k not in b][:3]
        only_b = [k for k in b if k not in a][:3]
        return False, f"only in Spark: {only_a}; only in expected: {only_b}"
    key = lambda t: tuple((x is None, 0.0 if x is None else x) for x in t)
    for exact in a:
        xs, ys = sorted(a[exact], key=key), sorted(b[exact], key=key)
        if len(xs) != len(ys):
            return False, f"group {exact}: {len(xs)} vs {len(ys)} rows"
        for x, y in zip(xs, ys):
            if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
                return False, f"group {exact}: Spark {x} vs expected {y}"
    return True, f"{len(got)} rows match"
