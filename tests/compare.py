"""Row-set comparison with a float tolerance."""

from __future__ import annotations

import math


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def as_dicts(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], columns, key=None):
    cols = list(columns)
    sort_key = (lambda r: tuple((v is None, str(v)) for v in (r[c] for c in (key or cols))))
    a = sorted(({c: r[c] for c in cols} for r in actual), key=sort_key)
    e = sorted(({c: r[c] for c in cols} for r in expected), key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        for c in cols:
            assert _close(x[c], y[c]), f"column {c}: {x} != {y}"
