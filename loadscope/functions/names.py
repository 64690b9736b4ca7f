"""Name handling.

The monitored servers compare names case-insensitively and ignore trailing
blanks; Spark does neither, so every name comparison goes through ``norm``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(col: Column | str) -> Column:
    """Lower-cased name without trailing blanks, the servers' notion of equal names."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def obj_type(col: Column | str = "type") -> Column:
    """Catalog object type without its char(2) padding (``'P '`` -> ``'P'``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def last_dot_part(col: Column | str) -> Column:
    """The part of a qualified name after its last dot, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_extract(c, r"([^.]*)$", 1))
