"""The whole update run and the replay of a backlog: stopped, repeated and continued."""

import pytest
from pyspark.sql import functions as F
from feedwright.config import STATE_CONF
from feedwright.plans import update
from feedwright.plans.context import FeedTables
from feedwright.sources.master import MASTER_COLUMNS
from feedwright.streaming.replay import BacklogReplay

from .compare import norm

POLICIES = ("id string, carrier_id string, number string, match_key string, days_in_force double, status string, synced boolean, "
            "approval_date date, withdrawn_date date, termination_date date")


@pytest.fixture
def state(spark, tmp_path):
    spark.conf.set(STATE_CONF, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(STATE_CONF)


def _fixed(number, code):
    """A made-up fixed-width line: last name, status code, dates, ZIP and member number at their places."""
    line = [" "] * 877
    for start, text in ((33, "MS"), (36, "DOE"), (121, code), (146, "01012026"), (172, "02031950"), (332, "10001"), (862, number)):
        line[start:start + len(text)] = text
    return "".join(line)


def test_a_file_that_lands_late_in_a_second_batch_is_listed_but_not_applied(spark, tmp_path):
    # All rows are made up for the test.
    data, root = str(tmp_path / "tables"), str(tmp_path / "replay")
    spark.createDataFrame([("p", "Dunmore Assurance", None), ("c", "Dunmore One", "p")], "id string, name string, parent_id string").write.parquet(f"{data}/carriers.parquet")
    spark.createDataFrame([("x", "c", "012345678-1", None, 200.0, "Pending Carrier Approval", False, None, None, None)],
                          POLICIES).write.parquet(f"{data}/policies.parquet")
    spark.createDataFrame([], "agency string, profile string, file_name string, recorded_at timestamp").write.parquet(f"{data}/checkpoints.parquet")
    spark.createDataFrame([], "file_name string, element_no long, fragment string, received_at timestamp").write.parquet(f"{data}/policy_xml.parquet")

    def land(day, code, hour):
        row = spark.createDataFrame([(f"landing/dunmore/Status_AA_{day}.dat", 1, _fixed("0123456781", code))], "file_name string, line_no long, line string")
        row.withColumn("received_at", F.lit(f"2026-03-01 {hour}:00:00").cast("timestamp")).write.mode("append").parquet(f"{data}/feed_lines.parquet")

    def replay():
        job = BacklogReplay(FeedTables(spark, data, materialize=False), root)
        return job, job.run(data).first()["status"]

    land("20260110", "A", "08")
    _, first = replay()
    land("20260105", "T", "09")
    job, second = replay()
    assert first == second == "Active"
    assert {r[0] for r in job.ledger.names("late").collect()} == {"landing/dunmore/Status_AA_20260105.dat"}
    land("20260112", "T", "10")
    job, third = replay()
    entries = job.entries().orderBy("position").collect()
    assert third == "Terminated" and [(r["position"], r["file_name"][-12:-4], r["patches"], r["snapshot_version"]) for r in entries] == [
        (1, "20260110", 1, 1), (2, "20260112", 1, 2)]
