"""Wall-clock helpers for timestamps without a zone.

``date_trunc`` returns a zoned timestamp even for a zone-less input, so the
result is cast back; the session zone is used both ways, which keeps the wall
clock unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column | str) -> Column:
    """Start of the wall-clock hour of a zone-less timestamp, still zone-less."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.minute(c) * 60 + F.second(c)
    return c - F.make_dt_interval(secs=seconds + F.date_format(c, "SSSSSS").cast("decimal(12,6)") / 1_000_000)
