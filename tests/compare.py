"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, str):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * (1 + abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else repr(v))
                 for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)}"
    a = sorted(_rows(actual), key=_key)
    b = sorted(_rows(expected), key=_key)
    for x, y in zip(a, b):
        assert all(_close(u, v, tol) for u, v in zip(x, y)), f"{x} != {y}"
