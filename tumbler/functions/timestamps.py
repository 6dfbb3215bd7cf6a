"""Ledger time: parse the ledger's textual timestamps into wall-clock times.

Accepted text, after reading every space as ``T`` and dropping everything from the
first ``.`` on, is exactly ``yyyy-MM-dd``, ``yyyy-MM-ddTHH:mm`` or
``yyyy-MM-ddTHH:mm:ss``, optionally followed by a ``+HH:MM``/``-HH:MM`` offset.
A bare date is midnight, missing seconds are 0, a fraction is cut (never rounded) and
an offset is ignored: the wall-clock time is kept as written.  Anything else --
NULL, empty, day-first or slashed dates, words, surrounding white space, impossible
dates such as 2023-02-30 or hour 24 -- gives NULL.  Everything runs as built-in
expressions, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shape of an accepted ledger time after normalisation (\z: the very end of the text).
ACCEPTED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?([+-][0-9]{2}:[0-9]{2})?\z"
#: A trailing UTC offset.
OFFSET = r"[+-][0-9]{2}:[0-9]{2}\z"


def ledger_time(raw: Column | str) -> Column:
    """Parsed ``timestamp_ntz`` of a ledger time text, NULL when not a valid ISO time."""
    text = F.col(raw) if isinstance(raw, str) else raw
    normal = F.regexp_replace(F.regexp_replace(text, " ", "T"), r"(?s)\..*", "")
    wall_clock = F.regexp_replace(normal, OFFSET, "")
    return F.when(normal.rlike(ACCEPTED_SHAPE), wall_clock.try_cast("timestamp_ntz"))
