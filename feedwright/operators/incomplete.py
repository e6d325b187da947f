"""XML policies that lack the insured's name or dates.

Such policies cannot build a composite key, so they match by number only:
exactly, or without a leading ``MOO``.  The policy with the smallest id
wins, and a row is emitted only when it would change the master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import parse_date
from ..functions.text import PLACEHOLDER


def incomplete_rows(flagged: DataFrame) -> DataFrame:
    """Canonical view of flagged XML policies marked incomplete."""
    return flagged.filter(F.col("incomplete")).select(
        "source_file",
        F.col("element_no").alias("row_no"),
        F.col("pol_number").alias("number"),
        F.col("policy_status").alias("raw_status"),
        parse_date(F.col("issue_date"), "yyyy-MM-dd").alias("issued_date"),
    )


def _smallest_id(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    joined = rows.join(side, rows[key] == side["master_number"], "inner")
    packed = F.struct("id", "days_in_force", "master_status", "master_number")
    return joined.groupBy("source_file", "row_no").agg(F.min_by(packed, F.col("id")).alias("m"))


def match_incomplete(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Match incomplete policies by number, else by number without ``MOO``.

    Returns every incomplete row with ``matched`` and, when matched, the
    chosen policy, its mapped status and whether the row is emitted.
    """
    side = scope.filter(
        ~F.col("status").eqNullSafe(F.lit(rules.REPLACED))
        & F.col("number").isNotNull()
        & (F.col("number") != F.lit(PLACEHOLDER))
    ).select(
        "id", F.col("number").alias("master_number"), "days_in_force", F.col("status").alias("master_status")
    )
    real = rows.filter(F.col("number").isNotNull() & (F.col("number") != F.lit(PLACEHOLDER)))
    direct = _smallest_id(real, side, "number")
    rest = (
        real.join(direct.select("source_file", "row_no"), ["source_file", "row_no"], "left_anti")
        .filter(F.col("number").startswith(rules.XML_RX_PREFIX))
        .withColumn("stripped", F.expr("substring(number, 4)"))
    )
    fallback = _smallest_id(rest, side, "stripped")
    found = direct.unionByName(fallback)
    out = rows.join(found, ["source_file", "row_no"], "left").select(
        "source_file", "row_no", "number", "raw_status", "issued_date",
        F.col("m.id").alias("id"),
        F.col("m.days_in_force").alias("days_in_force"),
        F.col("m.master_status").alias("master_status"),
        F.col("m.master_number").alias("master_number"),
    )
    status = rules.status_from_word(F.col("raw_status"), F.col("days_in_force"))
    out = out.withColumn("matched", F.col("id").isNotNull()).withColumn(
        "status", F.when(F.col("matched"), status)
    )
    emit = ~F.col("matched") | (
        (F.col("status").isNull() | ~F.col("status").eqNullSafe(F.col("master_status")))
        & ~F.col("status").eqNullSafe(F.lit(rules.PENDING))
    )
    return out.withColumn("emitted", emit)
