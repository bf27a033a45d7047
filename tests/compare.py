"""Comparing result rows as multisets, with a tolerance for doubles."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(got, want, rel: float = 1e-9) -> None:
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: width {len(x)} vs {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            if p is None or q is None:
                assert p is None and q is None, f"row {i} col {j}: {p!r} vs {q!r}\n{x}\n{y}"
            elif isinstance(p, float) or isinstance(q, float):
                assert math.isclose(float(p), float(q), rel_tol=rel, abs_tol=1e-9), \
                    f"row {i} col {j}: {p!r} vs {q!r}\n{x}\n{y}"
            else:
                assert p == q, f"row {i} col {j}: {p!r} vs {q!r}\n{x}\n{y}"
