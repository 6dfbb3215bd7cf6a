"""Display formats of the printed reports: Brazilian money and day-first dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def brl(cents: Column | str) -> Column:
    """``R$ 1.234,56`` from integer cents, exact (integer arithmetic, no floating point);
    negative amounts read ``R$ -5,00``."""
    c = F.col(cents) if isinstance(cents, str) else cents
    whole = F.translate(F.format_number(F.call_function("div", F.abs(c), F.lit(100)), 0), ",", ".")
    frac = F.lpad((F.abs(c) % 100).cast("string"), 2, "0")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit("R$ "), sign, whole, F.lit(","), frac)


def day_first(ts: Column | str, missing: str = "N/A") -> Column:
    """``dd/MM/yyyy`` of a time, ``missing`` when it is NULL."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_format(t, "dd/MM/yyyy"), F.lit(missing))
