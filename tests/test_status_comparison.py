"""A carrier's status against the master's, with expectations written by hand."""

import pytest

from feedwright.operators.reconcile import detect_status_changes
from feedwright.profiles import PROFILES

OUTCOME = "id string, number string, status string, master_status string"


@pytest.mark.parametrize("profile, deceased_is_terminated", [
    ("headerless", False), ("delimited", True), ("xml", False), ("fixed_width", True)])
def test_only_the_carriers_status_reads_withdrawn_by_choosing_as_withdrawn(spark, profile, deceased_is_terminated):
    rows = [
        ("master-by-choosing", "1", "Withdrawn", "Withdrawn_By_Choosing"),
        ("feed-by-choosing", "2", "Withdrawn_By_Choosing", "Withdrawn"),
        ("same", "3", "Active", "Active"),
        ("unknown", "4", None, "Active"),
        ("deceased", "5", "Terminated", "Terminated - Deceased"),
    ]
    found = {r.id for r in detect_status_changes(PROFILES[profile], spark.createDataFrame(rows, OUTCOME)).collect()}
    assert found == {"master-by-choosing", "unknown"} | (set() if deceased_is_terminated else {"deceased"})
