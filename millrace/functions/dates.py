"""Date parsing for spreadsheet-style month/day/year text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One- or two-digit month and day, four-digit year, slashes.
_MDY = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy(col: Column | str) -> Column:
    """Parse ``M/d/yyyy`` text (padded or not) into a date; NULL when the text has another shape
    or names no real calendar day (``02/30/2025``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_MDY), F.try_to_date(c, "M/d/yyyy"))


def is_bad_mdy(col: Column | str) -> Column:
    """True when the text is present but is not a valid month/day/year date (empty text is bad)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_mdy(c).isNull()
