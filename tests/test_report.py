"""The run summary agrees with the outputs it summarizes."""

from pyspark.sql import functions as F

from feedwright.plans import cases, reconciliation, report


def test_summary_counts_match_outputs(spark, small_dir):
    summary = {r["profile"]: r for r in report.reconciliation_run_summary(spark, small_dir).collect()}
    assert set(summary) == {"headerless", "delimited", "xml", "fixed_width"}
    changes = {
        "headerless": reconciliation.reconcile_headerless_feed,
        "delimited": reconciliation.reconcile_delimited_feed,
        "xml": reconciliation.reconcile_xml_feed,
        "fixed_width": reconciliation.reconcile_fixed_width_feed,
    }
    for profile, job in changes.items():
        assert summary[profile]["changes"] == job(spark, small_dir).count()
    unmatched = cases.unmatched_feed_rows(spark, small_dir).groupBy("profile").count().collect()
    for row in unmatched:
        assert summary[row["profile"]]["unmatched"] == row["count"]
    conflicts = reconciliation.conflicting_feed_statuses(spark, small_dir).groupBy("profile").count()
    for row in conflicts.collect():
        assert summary[row["profile"]]["conflicts"] == row["count"]
    assert all(summary[p]["batch_rows"] >= summary[p]["rejected"] for p in summary)
    assert report.reconciliation_run_summary(spark, small_dir).filter(F.col("changes") < 0).count() == 0
