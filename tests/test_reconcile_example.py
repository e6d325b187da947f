"""The reconciliation rules of every profile on one hand-built example.

All four profiles use the one-letter status codes here, so only their
matching rules differ.  Rows are invented for the test.
"""

import dataclasses

import pytest
from pyspark.sql import functions as F

from feedwright.functions import rules
from feedwright.functions.text import normalize_placeholder
from feedwright.operators.reconcile import reconcile
from feedwright.profiles import PROFILES
from feedwright.sources.master import count_master_numbers

PENDING = "Pending Carrier Approval"

# id, number, match key, days in force, status
MASTER = [
    ("1", "N1", "k1", 200.0, PENDING),
    ("2", "N2", "k2", 200.0, "Active"),
    ("3", "N3", "k3", 89.0, "Active"),
    ("4", "N4", "k4", 90.0, "Active"),
    ("5", "N5", "k5", None, "Active"),
    ("6", "unknown", "k6", 10.0, "Active"),
    ("7", "N7", "k7", 200.0, "Replaced"),
    ("8", "N8", "k8", 200.0, "Active"),
    ("9", "N8", "k9", 200.0, "Active"),
    ("10", "N10", "k10", 200.0, "Terminated - Deceased"),
    ("11", "N11", "k11", 200.0, PENDING),
    ("12", "N12", "k12", 200.0, "Active"),
    ("13", "13", "k13", 200.0, PENDING),
    ("14", "Unknown", "k14", 200.0, PENDING),
    ("15", "N15", "k15", 200.0, "Active"),
    ("16", "N15", "k16", 200.0, "Active"),
]

# number, match key, code
FEED = [
    ("N1", "k1", "A"), ("N2", "k2", "A"), ("N3", "k3", "T"), ("N4", "k4", "T"), ("N5", "k5", "T"),
    ("N6", "k6", "A"), ("N7", "k7", "A"), ("N8", "k8", "T"), ("N10", "k10", "T"), ("N11", "k11", "A"),
    ("N11", "k11", "D"), ("N12", "k12", "P"), ("MOO13", "k13", "A"), ("N14", "k14", "A"), ("N14", "k14", "A"),
    ("N15", "k15", "A"), ("N99", "k99", "A"),
]

EXPECTED = {
    "headerless": {"1": "Active", "3": "Withdrawn", "4": "Terminated", "5": "Terminated", "6": "Active",
                   "8": "Terminated", "9": "Terminated", "10": "Terminated", "12": PENDING},
    "delimited": {"1": "Active", "3": "Withdrawn", "4": "Terminated", "5": "Terminated", "6": "Active",
                  "8": "Terminated", "12": PENDING, "15": "Active"},
    "xml": {"1": "Active", "3": "Withdrawn", "4": "Terminated", "5": "Terminated", "6": "Active",
            "8": "Terminated", "9": "Terminated", "10": "Terminated", "12": PENDING, "13": "Active"},
    "fixed_width": {"1": "Active", "3": "Withdrawn", "4": "Terminated", "5": "Terminated", "6": "Active",
                    "8": "Terminated", "12": PENDING, "14": "Active"},
}


def frames(spark):
    master = spark.createDataFrame(
        MASTER, "id string, number string, match_key string, days_in_force double, status string"
    )
    feed = spark.createDataFrame(
        [("f1", i + 1, n, code, k, None, None, None, None, None) for i, (n, k, code) in enumerate(FEED)],
        "source_file string, row_no long, number string, raw_status string, match_key string, "
        "last_name string, coverage string, issued_date date, term_date date, line string",
    )
    scope = master.withColumn("number", normalize_placeholder(F.col("number")))
    return feed, scope, count_master_numbers(master)


@pytest.mark.parametrize("profile", ["headerless", "delimited", "xml", "fixed_width"])
def test_worked_example(spark, profile):
    prof = dataclasses.replace(PROFILES[profile], status_rule=rules.status_from_code)
    feed, scope, counts = frames(spark)
    rec = reconcile(prof, feed, scope, counts)
    got = {r["id"]: r["status"] for r in rec.result.collect()}
    assert got == EXPECTED[profile]


def test_backfilled_number_and_tier(spark):
    prof = dataclasses.replace(PROFILES["fixed_width"], status_rule=rules.status_from_code)
    rec = reconcile(prof, *frames(spark))
    rows = {r["id"]: (r["number"], r["tier"]) for r in rec.result.collect()}
    assert rows["6"] == ("N6", "key")
    assert rows["14"] == ("N14", "key")
    assert rows["1"] == ("N1", "number")


def test_conflicts_reported(spark):
    prof = dataclasses.replace(PROFILES["headerless"], status_rule=rules.status_from_code)
    rec = reconcile(prof, *frames(spark))
    conflicts = {r["id"]: (r["n_rows"], list(r["raw_statuses"])) for r in rec.conflicts.collect()}
    assert conflicts == {"11": (2, ["A", "D"])}


def test_settled_shared_number(spark):
    prof = dataclasses.replace(PROFILES["fixed_width"], status_rule=rules.status_from_code)
    rec = reconcile(prof, *frames(spark))
    assert [r["id"] for r in rec.settled.collect()] == ["15"]
