"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool) or v is None:
        return ("b", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    return ("s", v)


def _key(row):
    return tuple((x[0], round(x[1], 3)) if x[0] == "f" and x[1] is not None and not math.isnan(x[1])
                 else (x[0], repr(x[1])) for x in row)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return a[1] == b[1] or abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def same_rows(left, right):
    """True when two lists of row tuples hold the same rows in any order."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"{x} != {y}"
    return True, ""
