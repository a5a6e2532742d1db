"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from typing import Any, Iterable, Sequence

# Relative tolerance for doubles; summation order differs between engines.
REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalize(value: Any) -> Any:
    """Brings a value from either engine to one plain Python form."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalize(value.item())
    try:
        import pandas as pd

        if value is pd.NaT or value is pd.NA:
            return None
    except ImportError:
        pass
    if hasattr(value, "as_py"):
        return value.as_py()
    return value


def _rounded(row: Sequence[Any]) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", float(f"{v:.6g}")))
        elif v is None:
            out.append(("n", ""))
        else:
            out.append((type(v).__name__, v))
    return tuple(out)


def _close(a: Any, b: Any) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a is not None and b is not None:
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def rows_match(left: Iterable[Sequence[Any]], right: Iterable[Sequence[Any]]) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows, doubles within tolerance."""
    a = [tuple(normalize(v) for v in r) for r in left]
    b = [tuple(normalize(v) for v in r) for r in right]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if not a:
        return True, ""
    # Exact match first (cheap), then a sorted pairwise comparison with tolerance.
    if Counter(a) == Counter(b):
        return True, ""
    a_sorted = sorted(a, key=_rounded)
    b_sorted = sorted(b, key=_rounded)
    for ra, rb in zip(a_sorted, b_sorted):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first differing row: {ra} vs {rb}"
    return True, ""
