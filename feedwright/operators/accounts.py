"""Account list operators: active filter and counter numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import number_rows

ACTIVE_FLAG = "yes"


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts flagged ``Yes`` in any case; blanks are not trimmed."""
    return accounts.filter(F.lower(F.col("active")) == F.lit(ACTIVE_FLAG)).select("id", "name", "active")


def number_new_accounts(accounts: DataFrame) -> DataFrame:
    """Unnumbered accounts get consecutive ids after the highest existing one.

    The maximum is one global aggregate; the new rows are numbered by
    (created_at, id) with a range-partitioned sort, not a global window.
    """
    top = accounts.agg(F.max("seq_no").alias("m")).collect()[0]["m"]
    start = (top or 0) + 1
    numbered = accounts.filter(F.col("seq_no").isNotNull()).select(
        "id", "seq_no", F.lit(False).alias("is_new")
    )
    fresh = number_rows(
        accounts.filter(F.col("seq_no").isNull()).select("id", "created_at"),
        [],
        [(F.col("created_at"), False), (F.col("id"), False)],
        out="seq_no",
        start=start,
    ).select("id", F.col("seq_no").cast("bigint"), F.lit(True).alias("is_new"))
    return numbered.unionByName(fresh)
