"""Row comparison helpers for the tests."""

import math


def normalise(rows):
    """Rows as sorted tuples; floats rounded to 6 places, lists as tuples."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, 6)
            if isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())
