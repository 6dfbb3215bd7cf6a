"""Calendar keys: the period label of a time at a report grain, and its position
inside that period.

Labels sort chronologically as text.  Weeks start on Monday and are numbered 00 to 53
within the calendar year; days before the year's first Monday are week 00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Report grains, finest first.
GRAINS = ("daily", "week", "month", "bimester", "trimester", "semester", "year")

#: Other accepted names of a grain.
ALIASES = {"quarter": "trimester"}


def canonical_grain(grain: str | None) -> str:
    """The grain's canonical name; ``None`` means month.  Unknown grains raise."""
    if grain is None:
        return "month"
    name = ALIASES.get(grain, grain)
    if name not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS} or 'quarter'")
    return name


def period_key(ts: Column | str, grain: str | None = "month") -> Column:
    """Period label of ``ts`` at ``grain`` (NULL in, NULL out)."""
    grain = canonical_grain(grain)
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    year = F.date_format(d, "yyyy")
    month = F.month(d)
    if grain == "daily":
        return F.date_format(d, "yyyy-MM-dd")
    if grain == "week":
        week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
        return F.concat(year, F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))
    if grain == "month":
        return F.date_format(d, "yyyy-MM")
    if grain == "bimester":
        return F.concat(year, F.lit("-B"), (F.floor((month - 1) / 2) + 1).cast("string"))
    if grain == "trimester":
        return F.concat(year, F.lit("-Q"), (F.floor((month - 1) / 3) + 1).cast("string"))
    if grain == "semester":
        return F.concat(year, F.lit("-S"), (F.floor((month - 1) / 6) + 1).cast("string"))
    return year


def period_position(ts: Column | str, grain: str | None = "month") -> Column:
    """Position of ``ts`` inside its period: Sunday 0 to Saturday 6 for weeks, day of
    month for months, month within the bimester/trimester/semester, month for years.
    Days have no position (NULL)."""
    grain = canonical_grain(grain)
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    month = F.month(d)
    if grain == "daily":
        return F.lit(None).cast("int")
    if grain == "week":
        return (F.dayofweek(d) - 1).cast("int")
    if grain == "month":
        return F.dayofmonth(d).cast("int")
    if grain == "bimester":
        return ((month - 1) % 2 + 1).cast("int")
    if grain == "trimester":
        return ((month - 1) % 3 + 1).cast("int")
    if grain == "semester":
        return ((month - 1) % 6 + 1).cast("int")
    return month.cast("int")
