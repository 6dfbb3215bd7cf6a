"""Whole-day date ranges.

A range keeps rows from ``start`` 00:00:00 up to the end of ``end``; each bound applies
on its own and either may be absent.  A row whose date column is NULL drops when any
bound is given and stays when none is.  The predicates compare the bare column with a
constant, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date | None


def as_date(value: DateLike) -> dt.date | None:
    """Parse ``yyyy-MM-dd`` text (or pass a date through)."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_column(day: DateLike | Column) -> Column:
    """``day`` as a date Column; a Column (such as a scalar subquery) passes through."""
    return day if isinstance(day, Column) else F.lit(as_date(day).isoformat()).cast("date")


def range_condition(col: Column | str, start: DateLike = None, end: DateLike = None) -> Column | None:
    """Predicate for the whole-day range, or ``None`` when both bounds are absent."""
    c = F.col(col) if isinstance(col, str) else col
    cond = None
    s, e = as_date(start), as_date(end)
    if s is not None:
        cond = c >= day_start(s)
    if e is not None:
        upper = c < day_start(e + dt.timedelta(days=1))
        cond = upper if cond is None else cond & upper
    return cond


def month_column(col: str) -> str:
    """The column that holds the first day of ``col``'s month in tables partitioned by it."""
    return f"{col.removesuffix('_at')}_month"


def filter_range(df: DataFrame, col: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in the whole-day range.  Where ``df`` is partitioned by the
    month of ``col``, other months aren't read."""
    cond = range_condition(col, start, end)
    if cond is None:
        return df
    month = month_column(col)
    if month in df.columns:
        first, last = as_date(start), as_date(end)
        if first is not None:
            cond &= F.col(month) >= day_column(first.replace(day=1))
        if last is not None:
            cond &= F.col(month) <= day_column(last)
    return df.where(cond)
