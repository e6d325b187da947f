"""Jobs over the CRM tables: accounts, activities, opportunities, rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import read_table, run_dir
from ..operators import accounts as A
from ..operators import activities as T
from ..operators import opportunities as O
from ..operators.rates import daily_rates, flatten_rates
from ..sources.sinks import Ledger, write_snapshot

# Request parameters of the stored exchange-rate responses.
RATE_START = dt.date(2016, 1, 1)
RATE_END = dt.date(2026, 12, 31)
RATE_SYMBOLS = ["USD", "CAD", "EUR", "GBP", "JPY"]


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.active_accounts(read_table(spark, data_dir, "accounts"))


def number_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.number_new_accounts(read_table(spark, data_dir, "accounts"))


def classify_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = read_table(spark, data_dir, "tasks")
    return T.classify_activities(tasks).select("id", "parent_id", "timeline_type", "activity_date")


def enrich_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = read_table(spark, data_dir, "tasks")
    entities = read_table(spark, data_dir, "crm_entities")
    return T.enrich_activities(T.classify_activities(tasks), entities).select("id", "assigned", "recipients")


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.activity_timeline(read_table(spark, data_dir, "tasks"), read_table(spark, data_dir, "crm_entities"))


def expand_child_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.expand_children(read_table(spark, data_dir, "opportunities"))


def cascade_delete_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of the cascading delete, written as a new snapshot."""
    rows = read_table(spark, data_dir, "opportunities")
    root = run_dir(spark, "opportunities")
    survivors = O.cascade_delete(rows, spark, f"{root}/work")
    snapshot = write_snapshot(survivors, root, Ledger(spark, f"{root}/_ledger"))
    return snapshot.select("id", "parent_id", "lines", "line")


def flatten_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_rates(read_table(spark, data_dir, "rate_responses"), RATE_START, RATE_END, RATE_SYMBOLS)


def daily_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rate for every day and currency pair, without gaps, from responses that overlap and skip days."""
    requested = read_table(spark, data_dir, "rate_responses").select("response_id", "requested_at")
    return daily_rates(flatten_rate_history(spark, data_dir).join(requested, "response_id"))
