"""Late files change only what no newer file speaks of."""

import os

from pyspark.sql import functions as F
from feedwright.plans import files, late
from feedwright.plans.context import FeedTables


def test_late_files_are_reconciled_in_one_plan(spark, small_dir, monkeypatch):
    ft, calls = FeedTables(spark, small_dir), []
    names = [r[0] for r in ft.ranked_names.filter(F.col("profile") == "delimited").select("file_name").limit(4).collect()]
    reconcile = ft.reconcile
    monkeypatch.setattr(ft, "reconcile", lambda *a, **k: calls.append(1) or reconcile(*a, **k))
    assert late.unrivalled_changes(ft, "delimited", names, ft.policies).count() and len(names) == 4 and len(calls) == 1
