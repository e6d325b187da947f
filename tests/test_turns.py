"""Files applied together give the same master as one after the other.  All rows are made up for the tests."""
from feedwright.operators.turns import with_turns
from feedwright.plans import files
from feedwright.profiles import PROFILES
from feedwright.sources.master import MASTER_COLUMNS


def turns_of(spark, profile, rows, policies, counts):
    names = sorted({r[0] for r in rows})
    order = spark.createDataFrame([(f, n) for n, f in enumerate(names)], "source_file string, position long")
    found = with_turns(PROFILES[profile], spark.createDataFrame(rows, "source_file string, row_no long, number string, match_key string"),
                       spark.createDataFrame(policies, "number string, match_key string"), spark.createDataFrame(counts, "number string, n long"), order)
    return {(r["source_file"], r["row_no"]): r["turn"] for r in found.collect()}


def test_only_files_that_share_policies_wait_for_each_other(spark):
    rows = [("f1", 1, "7", "k7"), ("f2", 1, "8", "k8"), ("f3", 1, "9", "k7"), ("f3", 2, "5", None), ("f4", 1, None, "k9"), ("f4", 2, "Unknown", None),
            ("f5", 1, "Unknown", "k5"), ("f6", 1, "Unknown", "k6")]
    policies = [("9", "k9"), ("Unknown", "k5"), ("Unknown", "k6")]
    free = {("f1", 1): 1, ("f2", 1): 1, ("f3", 1): 2, ("f3", 2): 1, ("f4", 1): 3, ("f5", 1): 1, ("f6", 1): 1}
    assert turns_of(spark, "headerless", rows, policies, [("9", 1), ("Unknown", 9)]) == free
    assert turns_of(spark, "fixed_width", rows, policies, [("9", 1), ("Unknown", 9)]) == free
    # Where the last placeholders may go, a guarded number could cease to be shared: their files keep their order.
    few = turns_of(spark, "fixed_width", rows, policies, [("9", 1), ("Unknown", 2)])
    assert (few["f4", 2], few["f5", 1], few["f6", 1]) == (1, 2, 3)
