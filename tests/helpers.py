import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def rows_of(df):
    return bag(df.collect())
