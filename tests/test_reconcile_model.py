"""Reconciliation checked against a row-by-row Python model of its rules.

The model takes the normalized batch, the in-scope master and the number
counts (all computed by Spark), and applies the matching and change rules
with plain dictionaries; the Spark plan must produce the same change set.
"""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedwright.functions import rules
from feedwright.plans.context import FeedTables
from feedwright.profiles import PROFILES

PENDING = "Pending Carrier Approval"


def tenure(days):
    return "Withdrawn" if days is not None and days < 90 else "Terminated"


def map_status(profile, raw, days):
    if profile == "delimited":
        return "Active" if raw == "12/31/9999" else tenure(days)
    if profile == "headerless":
        rule = rules.STATUS_REASONS.get(raw)
    elif profile == "xml":
        rule = rules.STATUS_WORDS.get(raw.lower()) if raw is not None else None
    else:
        rule = rules.STATUS_CODES.get(raw)
    if rule == rules.TENURE:
        return tenure(days)
    if rule == rules.DEATH:
        return "Withdrawn" if days is not None and days < 90 else "Terminated - Deceased"
    return rule


def model(profile, feed, scope, counts, incomplete):
    prof = PROFILES[profile]
    if prof.replaced_before_matching:
        scope = [m for m in scope if m["status"] != "Replaced"]
    by_number = defaultdict(list)
    for m in scope:
        if m["number"] is not None and m["number"] != "Unknown":
            by_number[m["number"]].append(m)
    feed_count = defaultdict(int)
    for r in feed:
        feed_count[r["number"]] += 1
    pairs = []
    matched_rows = set()
    for r in feed:
        if r["number"] is None or r["number"] == "Unknown":
            continue
        for m in by_number.get(r["number"], []):
            if prof.guard_shared_numbers and counts.get(m["number"], 0) != 1:
                continue
            pairs.append((r, m, "number"))
            matched_rows.add((r["source_file"], r["row_no"]))
    if prof.prefix_tier:
        for r in feed:
            key = (r["source_file"], r["row_no"])
            if key in matched_rows or feed_count[r["number"]] != 1 or r["number"] is None or len(r["number"]) <= 3:
                continue
            for m in by_number.get(r["number"][3:], []):
                pairs.append((r, m, "prefix"))
    shared = {n for n, c in counts.items() if c > 1}
    unmatched = [r for r in feed if (r["source_file"], r["row_no"]) not in matched_rows]
    if prof.residual == "distinct":
        first = {}
        for r in sorted(unmatched, key=lambda r: (r["source_file"], r["row_no"])):
            first.setdefault((r["number"], r["raw_status"], r["match_key"]), r)
        residual = list(first.values())
    else:
        residual = [r for r in unmatched if feed_count[r["number"]] == 1]
        if prof.guard_shared_numbers:
            seen = {(r["source_file"], r["row_no"]) for r in residual}
            residual += [r for r in feed if r["number"] in shared and (r["source_file"], r["row_no"]) not in seen]
    candidates = defaultdict(list)
    for m in scope:
        if m["match_key"] is not None and (m["number"] == "Unknown" or (prof.guard_shared_numbers and m["number"] in shared)):
            candidates[m["match_key"]].append(m)
    key_pairs = []
    for r in residual:
        for m in candidates.get(r["match_key"], []) if r["match_key"] is not None else []:
            key_pairs.append((r, m, "key"))
    pairs += key_pairs

    outcomes = defaultdict(set)
    for r, m, _ in pairs:
        outcomes[m["id"]].add((r["raw_status"], m["days_in_force"], r["number"]))
    master = {m["id"]: m for m in scope}
    result = {}
    for mid, rows in outcomes.items():
        if len(rows) != 1:
            continue
        raw, days, number = next(iter(rows))
        status = map_status(profile, raw, days)
        folded = prof.aliases.get(master[mid]["status"], master[mid]["status"])
        if status is None or status != folded:
            result[mid] = (number, status)
    for r, m, _ in sorted(key_pairs, key=lambda p: (p[0]["source_file"], p[0]["row_no"])):
        if m["id"] not in result:
            result[m["id"]] = (r["number"], map_status(profile, r["raw_status"], m["days_in_force"]))
    result = {k: v for k, v in result.items() if master[k]["status"] != "Replaced"}
    if prof.remove_settled:
        for r, m, _ in key_pairs:
            status = map_status(profile, r["raw_status"], m["days_in_force"])
            if m["number"] != "Unknown" and status is not None and status == prof.aliases.get(m["status"], m["status"]):
                result.pop(m["id"], None)
    for row in incomplete:
        if row["id"] not in result:
            result[row["id"]] = (row["number"], row["status"])
    return result


@pytest.mark.parametrize("profile", ["headerless", "delimited", "xml", "fixed_width"])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reconcile_matches_model(spark, data_root, folder, profile):
    ft = FeedTables(spark, f"{data_root}/{folder}")
    prof = PROFILES[profile]
    feed = [r.asDict() for r in ft.batch(profile).collect()]
    scope = [r.asDict() for r in ft.scope(prof).collect()]
    counts = {r["number"]: r["n"] for r in ft.counts().collect()}
    incomplete = []
    if profile == "xml":
        inc = ft.incomplete_matches().filter(F.col("matched") & F.col("emitted"))
        firsts = {}
        for r in sorted(inc.collect(), key=lambda r: (r["source_file"], r["row_no"])):
            firsts.setdefault(r["id"], r)
        incomplete = list(firsts.values())
    want = model(profile, feed, scope, counts, incomplete)
    got = {r["id"]: (r["number"], r["status"]) for r in ft.reconcile(profile).result.collect()}
    assert got == want
