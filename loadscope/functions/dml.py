"""The read-only screen for procedure sources.

A line counts as data-changing when it holds UPDATE, INSERT INTO, DELETE or
MERGE (any case) followed by one or more blanks that are not line breaks and
then a letter or ``[``.  Because the blanks may not be line breaks, testing the
whole text with one pattern is the same as testing it line by line.  Comments
and strings count as text; ``UPDATE #t``, ``UPDATE @t``, ``INSERT t`` and a
keyword that ends its line do not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression: keyword, then blanks other than CR/LF, then a letter or '['.
DML_PATTERN = r"(?i)(UPDATE|INSERT INTO|DELETE|MERGE)[\s&&[^\r\n]]+[A-Za-z\[]"

# File names of report procedures, which the screen always drops (any case).
REPORT_NAME_PATTERN = r"(?i)usp_rpt"


def has_dml(text: Column) -> Column:
    return F.coalesce(text.rlike(DML_PATTERN), F.lit(False))


def file_name(path: Column) -> Column:
    """Path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def base_name(fname: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_replace(fname, r"\.[^.]*$", "")


def extension(fname: Column) -> Column:
    """Last extension, lower-cased, without the dot; empty when there is none."""
    return F.lower(F.regexp_extract(fname, r"\.([^.]*)$", 1))


def line_count(text: Column) -> Column:
    """Lines split on CR, LF or CRLF; a final line ending adds none; empty text has 0."""
    breaks = F.size(F.split(text, r"\r\n|\r|\n")) - 1
    ends_with_break = text.rlike(r"[\r\n]$")
    return (F.when(F.length(text) == 0, F.lit(0))
            .when(ends_with_break, breaks)
            .otherwise(breaks + 1)).cast("int")
