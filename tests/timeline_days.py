"""Dates and rows for the tests of timelines."""

from __future__ import annotations

import datetime as dt

D = dt.date(2020, 1, 1)


def day(offset: int | None) -> dt.date | None:
    """The base date plus ``offset`` days (None stays None)."""
    return None if offset is None else D + dt.timedelta(days=offset)


def rows_of(df, *cols):
    """Rows of ``df`` as tuples of ``cols``, sorted with None first."""
    values = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(values, key=lambda t: tuple((v is not None, v) for v in t))
