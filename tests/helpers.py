"""Comparison helpers for tests."""

from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(items):
    out = [tuple(_norm(x) for x in r) for r in items]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql_rows, con=None):
    got = rows(df.collect())
    exp = rows(sql_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
