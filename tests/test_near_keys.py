"""Near match keys and policy histories against plain Python.  All rows are made up for the tests."""

import datetime as dt
import random
from feedwright.operators.near_keys import near_keys, suggest_matches
from feedwright.plans import reconciliation


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(chance, key, times):
    for _ in range(times):
        at = chance.randrange(len(key) + 1)
        key = key[:at] + chance.choice(["", "x", "1", "_"]) + key[at + chance.randrange(2):]
    return key


def made_up_keys():
    chance = random.Random(4)
    whole = [f"{chance.choice(['Vanhal', 'Ivevan', 'Lom'])}_19{chance.randrange(40, 60)}_{chance.randrange(1, 9)}_8_{chance.randrange(10**4)}_Carrier_2021_8_1_Rx"
             for _ in range(40)]
    short = ["", "a", "ab", "abcdef", "abcdefg", "abcdefabcdef", "aaaaaaaaaaaaaaaaaaaaaaaaa", "a" * 24, "ab" * 12]
    policies = [*whole, *short, "Vanhal", None]
    return [changed(chance, k, n) for k in [*whole, *short] for n in (0, 1, 2, 2, 2, 3)] + ["VANHAL", None], policies


def test_all_keys_within_two_edits_are_found(spark):
    reported, policies = made_up_keys()
    left, right = (spark.createDataFrame([(k,) for k in keys], "match_key string") for keys in (reported, policies))
    want = {(a, b, edits(a, b)) for a in {k.lower() for k in reported if k is not None}
            for b in {k.lower() for k in policies if k is not None} if edits(a, b) <= 2}
    found = near_keys(left, right).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 200


def test_signatures_are_not_gathered_on_the_driver(spark):
    keys = spark.createDataFrame([(k,) for k in made_up_keys()[1]], "match_key string")
    found = near_keys(keys, keys)
    assert found.count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_signature" in plan and "BroadcastHashJoin [_signature" not in plan


def test_a_number_gets_its_smallest_distance_to_each_policy(spark):
    feed = spark.createDataFrame([("n1", "abcd"), ("n1", "abcx"), ("n2", "ABCD"), ("n3", None), ("n4", "other key")], "number string, match_key string")
    scope = spark.createDataFrame([("p1", "7", "abcx"), ("p2", "Unknown", "abcx"), ("p3", "8", None)], "id string, number string, match_key string")
    assert sorted(map(tuple, suggest_matches(feed, scope).collect())) == [
        ("n1", "p1", "7", 0), ("n1", "p2", "Unknown", 0), ("n2", "p1", "7", 1), ("n2", "p2", "Unknown", 1)]


def test_suggested_numbers_have_no_match(spark, small_dir):
    found = reconciliation.suggest_policy_matches(spark, small_dir).collect()
    assert len({(r["profile"], r["number"], r["id"]) for r in found}) == len(found)
    matched = reconciliation.match_exact_number(spark, small_dir).unionByName(reconciliation.match_composite_key(spark, small_dir))
    assert not {(r["profile"], r["number"]) for r in found} & {tuple(r) for r in matched.select("profile", "number").collect()}
