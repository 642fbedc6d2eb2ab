"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _cent(x) -> bool:
    return isinstance(x, float) and abs(x * 100 - round(x * 100)) < 1e-6


def _rounding_tie(x, y) -> bool:
    """Two values rounded to cents that differ by one cent: a mean within
    floating noise of a .xx5 tie may round either way."""
    return _cent(x) and _cent(y) and abs(abs(x - y) - 0.01) < 1e-6


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tol: float = 1e-9, ordered: bool = False, max_tie_share: float = 0.02
):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    ties = 0
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if not _close(x, y, tol) and _rounding_tie(x, y):
                ties += 1
                continue
            assert _close(x, y, tol), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
    assert ties <= max(1, max_tie_share * len(actual)), f"{ties} one-cent differences in {len(actual)} rows"


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
