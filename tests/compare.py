"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    key = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def assert_same_rows(spark_df, expected, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; doubles equal within ``rel`` relative error.

    ``expected`` is a DuckDB relation (or anything with ``columns`` and ``fetchall``).
    """
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    b = [tuple(_norm(v) for v in r) for r in expected.fetchall()]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    groups: dict[tuple, list] = {}
    for row in a:
        k, f = _split(row)
        groups.setdefault(k, []).append(f)
    missing = []
    for row in b:
        k, f = _split(row)
        cands = groups.get(k, [])
        hit = next((i for i, g in enumerate(cands)
                    if all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(g, f))), None)
        if hit is None:
            missing.append(row)
        else:
            cands.pop(hit)
    if missing:
        extra = [k for k, v in groups.items() for _ in v][:5]
        raise AssertionError(f"{len(missing)} rows differ; missing {missing[:5]}; unexpected (keys) {extra}")
