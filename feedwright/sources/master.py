"""Master policy table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import PLACEHOLDER, normalize_placeholder

MASTER_COLUMNS = [
    "id", "carrier_id", "number", "match_key", "days_in_force", "status",
    "synced", "approval_date", "withdrawn_date", "termination_date",
]


def companies_of(carriers: DataFrame, *parent_names: str) -> DataFrame:
    """Ids of the writing companies whose parent carrier has one of ``parent_names``.

    Two hops through the small carrier dimension; a company whose own name
    resembles the parent's does not count.
    """
    parents = carriers.filter(F.col("name").isin(*parent_names)).select(F.col("id").alias("parent_id"))
    return carriers.join(parents, "parent_id", "left_semi").select(F.col("id").alias("carrier_id"))


def scan_carrier_policies(policies: DataFrame, carriers: DataFrame, parent_name: str) -> DataFrame:
    """Master policies written by the parent's companies, placeholder numbers normalized.

    The company list is a semi join, so each policy appears once.
    """
    scope = policies.join(companies_of(carriers, parent_name), "carrier_id", "left_semi")
    return scope.select(*[normalize_placeholder(F.col(c)).alias(c) if c == "number" else F.col(c)
                          for c in policies.columns])


def count_master_numbers(policies: DataFrame) -> DataFrame:
    """Policies per exact number across all carriers and statuses.

    The placeholder is by far the hottest number; the partial aggregation
    before the shuffle reduces it to one row per map task.
    """
    return policies.groupBy("number").agg(F.count(F.lit(1)).alias("n"))


def placeholder_policies(policies: DataFrame) -> DataFrame:
    """Policies whose number is any casing of the placeholder."""
    return policies.filter(normalize_placeholder(F.col("number")) == F.lit(PLACEHOLDER))


def fold_master_status(policies: DataFrame) -> DataFrame:
    return policies.select("id", "status", rules.fold_status(F.col("status"), rules.STATUS_ALIASES).alias("folded"))
