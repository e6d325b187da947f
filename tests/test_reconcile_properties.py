"""Property test: on random small feeds and masters the Spark plan equals the row-by-row model.

All rows are generated for the test.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.functions.text import normalize_placeholder
from feedwright.operators.reconcile import reconcile
from feedwright.profiles import PROFILES
from feedwright.sources.master import count_master_numbers

from .test_reconcile_model import model

NUMBERS = ["N1", "N2", "N3", "MOON1", "MOON2", "Unknown", "unknown", None]
KEYS = ["k1", "k2", "k3", None]
RAW = ["A", "T", "P", "D", "X", None, "Active", "Requested Termination", "Terminated Due to Death",
       "12/31/9999", "1/1/2020", "issued", "Closed", "pending"]
DAYS = [None, 10.0, 89.0, 90.0, 200.0]
STATUSES = ["Active", "Pending Carrier Approval", "Replaced", "Terminated - Deceased", "Withdrawn_By_Choosing",
            "Terminated", "Withdrawn", None]

policy = st.tuples(st.sampled_from(NUMBERS[:-1]), st.sampled_from(KEYS), st.sampled_from(DAYS),
                   st.sampled_from(STATUSES))
feed_row = st.tuples(st.sampled_from(["f1", "f2"]), st.sampled_from(NUMBERS), st.sampled_from(KEYS),
                     st.sampled_from(RAW))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    profile=st.sampled_from(["headerless", "delimited", "xml", "fixed_width"]),
    master=st.lists(policy, min_size=1, max_size=8),
    feed=st.lists(feed_row, min_size=1, max_size=10),
)
def test_plan_equals_model(spark, profile, master, feed):
    prof = PROFILES[profile]
    master_rows = [(f"id{i:02d}", n, k, d, s) for i, (n, k, d, s) in enumerate(master)]
    feed_rows = [(f, i + 1, n, raw, k, None, None, None, None, None) for i, (f, n, k, raw) in enumerate(feed)]
    mdf = spark.createDataFrame(master_rows, "id string, number string, match_key string, days_in_force double, "
                                             "status string")
    fdf = spark.createDataFrame(feed_rows, "source_file string, row_no long, number string, raw_status string, "
                                           "match_key string, last_name string, coverage string, issued_date date, "
                                           "term_date date, line string")
    scope = mdf.withColumn("number", normalize_placeholder(F.col("number")))
    counts = count_master_numbers(mdf)
    rec = reconcile(prof, fdf, scope, counts)
    got = {r["id"]: (r["number"], r["status"]) for r in rec.result.collect()}
    want = model(profile, [r.asDict() for r in fdf.collect()], [r.asDict() for r in scope.collect()],
                 {r["number"]: r["n"] for r in counts.collect()}, [])
    assert got == want
    replaced = {i for i, _n, _k, _d, s in master_rows if s == "Replaced"}
    assert not replaced & set(got)
