"""Text normalization used when building identity keys and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "Unknown"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs; an empty result is null.

    ``trim`` only removes spaces, and fixed-width fields may carry tabs.
    """
    return F.nullif(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""), F.lit(""))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def capitalize(c: Column) -> Column:
    """First character upper-cased, every other character lower-cased.

    Unlike ``initcap`` this does not capitalize later words, so ``VAN DOE``
    becomes ``Van doe``.
    """
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def normalize_placeholder(c: Column) -> Column:
    """Any casing of ``unknown`` (no blanks) becomes ``Unknown``."""
    return F.when(capitalize(c) == F.lit(PLACEHOLDER), F.lit(PLACEHOLDER)).otherwise(c)


def comma_last_name(c: Column) -> Column:
    """``LAST, FIRST`` to a capitalized last name with spaces removed."""
    return capitalize(F.substring_index(F.regexp_replace(c, " ", ""), ",", 1))


def last_name(c: Column, mode: str) -> Column:
    """Last name as a profile puts it into its match key."""
    if mode == "verbatim":
        return c
    if mode == "capitalized":
        return capitalize(c)
    if mode == "comma":
        return comma_last_name(c)
    raise ValueError(f"unknown last-name mode {mode!r}")


def member_number(c: Column) -> Column:
    """Ten digits as nine, a hyphen and one; nine digits regain a leading zero."""
    ten = F.when(c.rlike(r"^[0-9]{10}$"), c).when(c.rlike(r"^[0-9]{9}$"), F.concat(F.lit("0"), c))
    return F.concat(F.substring(ten, 1, 9), F.lit("-"), F.substring(ten, 10, 1))


def zip_digits(c: Column) -> Column:
    """ZIP as the integer it reads as: leading zeros removed."""
    return F.regexp_replace(c, r"^0+(?=.)", "")


def strip_prefix(c: Column, n: int = 3) -> Column:
    """The text without its first ``n`` characters; null when not longer than ``n``."""
    return F.when(F.length(c) > n, c.substr(F.lit(n + 1), F.length(c)))


def file_base_name(path: Column) -> Column:
    """The last path segment of a file name."""
    return F.substring_index(path, "/", -1)
