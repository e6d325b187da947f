"""Date parsing for the five carrier layouts and match-key date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Carrier date layouts, as Spark datetime patterns.
LAYOUTS = {
    "yyyyMMdd": "yyyyMMdd",
    "Mddyyyy": "MMddyyyy",
    "M/d/yyyy": "M/d/yyyy",
    "MMddyyyy": "MMddyyyy",
    "yyyy-MM-dd": "yyyy-MM-dd",
}

_SHAPES = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "Mddyyyy": r"^[0-9]{8}$",
    "MMddyyyy": r"^[0-9]{8}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
}


def parse_date(c: Column, layout: str) -> Column:
    """Parse text in one layout; null for null, letters or impossible dates.

    ``Mddyyyy`` accepts seven digits by restoring the leading zero of the
    month.  The shape check keeps lenient parsing from accepting stray text.
    """
    if layout == "Mddyyyy":
        c = F.when(F.length(c) == 7, F.lpad(c, 8, "0")).otherwise(c)
    text = F.when(c.rlike(_SHAPES[layout]), c)
    return F.try_to_date(text, LAYOUTS[layout])


def key_date(d: Column, sep: str = "_") -> Column:
    """Year, month and day without zero padding, joined by ``sep``."""
    return F.date_format(d, f"yyyy{sep}M{sep}d")


def short_date(d: Column) -> Column:
    """``M/d/yyyy`` without zero padding."""
    return F.date_format(d, "M/d/yyyy")
