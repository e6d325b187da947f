"""Reconcile a carrier feed against the master policy table.

One lazy plan serves every profile:

1. **number tier** — feed rows pair with in-scope policies holding the same
   number.  The placeholder ``Unknown`` never matches here (it is the
   hottest key of the master and would pair with every placeholder row).
   Guarded profiles let only numbers held by exactly one master policy
   match.
2. **prefix tier** (XML) — unmatched, non-repeated numbers retry without
   their first three characters.
3. **key tier** — the profile's residual rows pair with placeholder
   policies (and, when guarded, policies of shared numbers) on the
   precomputed composite match key.
4. The pairs collapse to distinct (id, raw status, days in force, number)
   outcomes and are mapped by the profile's rule table.  An id with exactly
   one outcome whose status differs from the master's is a change; every
   key-tier id keeps its first pair so its number is backfilled.
5. ``Replaced`` policies, and for some profiles settled shared-number
   policies, leave the result.

Every per-key step is a ``groupBy`` with partial aggregation or an equi
join, never a window over a possibly hot key, so a number or id that holds
a large share of the rows is pre-aggregated map-side or split by the
adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import PLACEHOLDER, strip_prefix
from ..profiles import FeedProfile

TIER_ORDER = {"number": 1, "prefix": 2, "key": 3, "incomplete": 4}


def tier_rank(tier: Column) -> Column:
    return rules.lookup(TIER_ORDER, tier)


def tier_name(rank: Column) -> Column:
    return rules.lookup({v: k for k, v in TIER_ORDER.items()}, rank)

PAIR_COLUMNS = [
    "source_file", "row_no", "id", "number", "raw_status", "days_in_force",
    "master_status", "master_number", "issued_date", "term_date", "tier",
]


def is_real_number(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(PLACEHOLDER))


def number_counts(feed: DataFrame) -> DataFrame:
    """Rows per feed number (null counted as one value), pre-aggregated map-side."""
    return feed.groupBy(F.col("number").alias("_n")).agg(F.count(F.lit(1)).alias("_feed_count"))


def keep_singletons(feed: DataFrame) -> DataFrame:
    """Rows whose number no other row has; every copy of a repeated number goes.

    A feed of several files, or of parts of them, brings the answer of each row's own file as ``alone``.
    """
    if "alone" in feed.columns:
        return feed.filter("alone")
    counts = number_counts(feed)
    return (
        feed.join(counts, feed["number"].eqNullSafe(counts["_n"]), "inner")
        .filter(F.col("_feed_count") == 1)
        .drop("_n", "_feed_count")
    )


def shared_numbers(counts: DataFrame) -> DataFrame:
    """Numbers held by more than one master policy (the guard's ambiguous numbers)."""
    return counts.filter(F.col("n") > 1).select("number")


def reachable_policies(master: DataFrame, numbers: DataFrame, keys: DataFrame) -> DataFrame:
    """The policies that some tier could pair with a feed of these ``number`` and ``match_key`` values.

    Matching against them gives the same pairs as against the whole master.  Placeholder numbers are left
    out of ``numbers``, as they only match by key.
    """
    by_number = numbers.filter(is_real_number(F.col("number"))).select("number", F.lit(True).alias("_by_number")).distinct()
    by_key = keys.filter(F.col("match_key").isNotNull()).select("match_key", F.lit(True).alias("_by_key")).distinct()
    found = master.join(by_number, "number", "left").join(by_key, "match_key", "left")
    return found.filter(F.col("_by_number") | F.col("_by_key")).select(master.columns)


def _scope_side(scope: DataFrame) -> DataFrame:
    return scope.select(
        "id",
        F.col("number").alias("master_number"),
        "match_key",
        "days_in_force",
        F.col("status").alias("master_status"),
    )


def _pairs(feed: DataFrame, scope_side: DataFrame, cond: Column, tier: str) -> DataFrame:
    joined = feed.alias("f").join(scope_side.alias("m"), cond, "inner")
    return joined.select(
        F.col("f.source_file").alias("source_file"),
        F.col("f.row_no").alias("row_no"),
        F.col("m.id").alias("id"),
        F.col("f.number").alias("number"),
        F.col("f.raw_status").alias("raw_status"),
        F.col("m.days_in_force").alias("days_in_force"),
        F.col("m.master_status").alias("master_status"),
        F.col("m.master_number").alias("master_number"),
        F.col("f.issued_date").alias("issued_date"),
        F.col("f.term_date").alias("term_date"),
        F.lit(tier).alias("tier"),
    )


def match_exact_number(profile: FeedProfile, feed: DataFrame, scope: DataFrame, counts: DataFrame) -> DataFrame:
    """Number tier: feed rows and in-scope policies with the same real number."""
    side = _scope_side(scope).filter(is_real_number(F.col("master_number")))
    if profile.guard_shared_numbers:
        side = side.join(shared_numbers(counts).withColumnRenamed("number", "master_number"), "master_number",
                         "left_anti")
    rows = feed.filter(is_real_number(F.col("number")))
    return _pairs(rows, side, F.col("f.number") == F.col("m.master_number"), "number")


def unmatched_rows(feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Feed rows without a pair in ``pairs``."""
    return feed.join(pairs.select("source_file", "row_no").distinct(), ["source_file", "row_no"], "left_anti")


def match_prefix_stripped(feed: DataFrame, scope: DataFrame, number_pairs: DataFrame) -> DataFrame:
    """Prefix tier: unmatched, non-repeated numbers retried without three characters."""
    rows = keep_singletons(feed)
    rows = unmatched_rows(rows, number_pairs).withColumn("stripped", strip_prefix(F.col("number")))
    rows = rows.filter(F.col("stripped").isNotNull())
    side = _scope_side(scope).filter(is_real_number(F.col("master_number")))
    return _pairs(rows, side, F.col("f.stripped") == F.col("m.master_number"), "prefix")


def first_by_row(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest (source_file, row_no)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col("source_file"), F.col("row_no"))
    return df.groupBy(*keys).agg(F.min_by(packed, order).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in others]
    )


def residual_feed_rows(profile: FeedProfile, feed: DataFrame, number_pairs: DataFrame,
                       counts: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Rows that go on to composite-key matching, by the profile's residual rule."""
    if profile.residual == "distinct":
        rows = unmatched_rows(feed, number_pairs)
        return first_by_row(rows, ["number", "raw_status", "match_key", *apart]).select(*feed.columns)
    rows = unmatched_rows(keep_singletons(feed), number_pairs)
    if profile.guard_shared_numbers:
        shared = feed.join(shared_numbers(counts), "number", "left_semi")
        rows = rows.unionByName(shared).dropDuplicates(["source_file", "row_no"])
    return rows


def key_candidates(profile: FeedProfile, scope: DataFrame, counts: DataFrame) -> DataFrame:
    """Policies that only the composite key can match: placeholders and, when guarded, shared numbers."""
    placeholders = scope.filter(F.col("number") == F.lit(PLACEHOLDER))
    if not profile.guard_shared_numbers:
        return placeholders
    # The placeholder is itself a shared number; its policies are already in.
    shared = scope.filter(F.col("number") != F.lit(PLACEHOLDER)).join(shared_numbers(counts), "number", "left_semi")
    return placeholders.unionByName(shared)


def match_composite_key(profile: FeedProfile, residual: DataFrame, scope: DataFrame,
                        counts: DataFrame) -> DataFrame:
    side = _scope_side(key_candidates(profile, scope, counts))
    return _pairs(residual, side, F.col("f.match_key") == F.col("m.match_key"), "key")


@dataclass
class Reconciliation:
    """Lazy outputs of one reconciliation run."""

    profile: FeedProfile
    pairs: DataFrame
    outcomes: DataFrame
    changes: DataFrame
    first: DataFrame
    conflicts: DataFrame
    settled: DataFrame
    result: DataFrame
    matched_numbers: DataFrame


def _mapped(profile: FeedProfile, raw: Column, days: Column) -> Column:
    return profile.status_rule(raw, days)


def _differs(mapped: Column, master: Column, aliases: dict) -> Column:
    """Whether the carrier's status is not what the master holds; ``aliases`` are of master statuses only."""
    read = rules.fold_status(mapped, rules.WITHDRAWN_ALIASES)
    folded = rules.fold_status(master, aliases) if aliases else master
    return mapped.isNull() | ~read.eqNullSafe(folded)


def collapse_outcomes(profile: FeedProfile, pairs: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (id, raw status, days, number) over all tiers, mapped to a status.

    Each outcome keeps the tier it was first found in and its first feed
    row, whose dates a patch may carry.
    """
    first = F.struct("source_file", "row_no", "issued_date", "term_date")
    grouped = pairs.groupBy("id", "raw_status", "days_in_force", "number", *apart).agg(
        F.min(tier_rank(F.col("tier"))).alias("_tier"),
        F.min(first).alias("_first"),
        F.first("master_status").alias("master_status"),
        F.first("master_number").alias("master_number"),
    )
    return grouped.select(
        "id",
        "raw_status",
        "days_in_force",
        "number",
        "master_status",
        "master_number",
        tier_name(F.col("_tier")).alias("tier"),
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.row_no").alias("row_no"),
        F.col("_first.issued_date").alias("issued_date"),
        F.col("_first.term_date").alias("term_date"),
        _mapped(profile, F.col("raw_status"), F.col("days_in_force")).alias("status"),
    )


def detect_status_changes(profile: FeedProfile, outcomes: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Ids with exactly one outcome whose mapped status differs from the master's."""
    packed = F.struct(*[F.col(c) for c in outcomes.columns if c != "id"])
    per_id = outcomes.groupBy("id", *apart).agg(F.count(F.lit(1)).alias("n_rows"), F.first(packed).alias("_o"))
    one = per_id.filter(F.col("n_rows") == 1).select("id", "_o.*")
    return one.filter(_differs(F.col("status"), F.col("master_status"), profile.aliases))


def conflicting_statuses(outcomes: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Ids whose feed rows disagree: two or more distinct outcomes."""
    return (
        outcomes.groupBy("id", *apart)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("raw_status")).alias("raw_statuses"))
        .filter(F.col("n_rows") >= 2)
    )


def first_change_per_policy(profile: FeedProfile, changes: DataFrame, key_pairs: DataFrame,
                            apart: tuple[str, ...] = ()) -> DataFrame:
    """One outcome per id: its detected change, else its first composite-key pair."""
    cols = ["id", "number", "status", "tier", "master_status", "master_number",
            "source_file", "row_no", "issued_date", "term_date"]
    p1 = changes.select(*cols, F.lit(1).alias("priority"))
    p2 = key_pairs.select(
        "id", "number", _mapped(profile, F.col("raw_status"), F.col("days_in_force")).alias("status"),
        "tier", "master_status", "master_number", "source_file", "row_no", "issued_date", "term_date",
        F.lit(2).alias("priority"),
    )
    both = p1.unionByName(p2)
    packed = F.struct(*[F.col(c) for c in cols if c != "id"], F.col("priority"))
    order = F.struct("priority", "source_file", "row_no")
    return both.groupBy("id", *apart).agg(F.min_by(packed, order).alias("_r")).select("id", "_r.*")


def settled_shared_policies(profile: FeedProfile, key_pairs: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Shared-number policies matched by key whose master status is already right."""
    mapped = _mapped(profile, F.col("raw_status"), F.col("days_in_force"))
    rows = key_pairs.withColumn("status", mapped).filter(
        (F.col("master_number") != F.lit(PLACEHOLDER))
        & F.col("status").eqNullSafe(rules.fold_status(F.col("master_status"), profile.aliases))
    )
    return first_by_row(rows.select("id", "number", "status", "source_file", "row_no"), ["id", *apart]).select(
        "id", "number", "status", *apart
    )


def reconcile(profile: FeedProfile, feed: DataFrame, scope: DataFrame, counts: DataFrame,
              incomplete: DataFrame | None = None,
              keep: Callable[[DataFrame], DataFrame] | None = None, by_file: bool = False) -> Reconciliation:
    """Reconcile canonical feed rows against an in-scope master.

    ``feed`` holds canonical rows (see ``operators.normalize.canonical``),
    ``scope`` the profile's master policies with placeholder numbers
    normalized, ``counts`` the policies per number over the whole master
    (numbers of a single policy may be missing).
    ``incomplete`` (XML) holds emitted matches of incomplete policies.
    ``keep``, when given, stores the pairs of all tiers once (for example
    by writing them), so that every later step reads them instead of
    joining again.
    ``by_file`` reconciles every file of ``feed`` alone: a policy has one
    result for each ``source_file`` that changes it.  The feed's rows then
    carry ``alone`` (see ``keep_singletons``).
    """
    apart = ("source_file",) if by_file else ()
    if profile.replaced_before_matching:
        scope = scope.filter(~F.col("status").eqNullSafe(F.lit(rules.REPLACED)))
    number_pairs = match_exact_number(profile, feed, scope, counts)
    pairs = number_pairs
    if profile.prefix_tier:
        pairs = pairs.unionByName(match_prefix_stripped(feed, scope, number_pairs))
    residual = residual_feed_rows(profile, feed, number_pairs, counts, apart)
    pairs = pairs.unionByName(match_composite_key(profile, residual, scope, counts))
    if keep is not None:
        pairs = keep(pairs)
    key_pairs = pairs.filter(F.col("tier") == F.lit("key"))

    outcomes = collapse_outcomes(profile, pairs, apart)
    changes = detect_status_changes(profile, outcomes, apart)
    first = first_change_per_policy(profile, changes, key_pairs, apart)
    result = first.filter(~F.col("master_status").eqNullSafe(F.lit(rules.REPLACED)))
    settled = settled_shared_policies(profile, key_pairs, apart)
    if profile.remove_settled:
        result = result.join(settled.select("id", *apart), ["id", *apart], "left_anti")
    matched = pairs.select("number")
    if incomplete is not None:
        extra = incomplete.join(result.select("id", *apart), ["id", *apart], "left_anti").select(
            "id", "number", "status", F.lit("incomplete").alias("tier"), "master_status", "master_number",
            "source_file", "row_no", "issued_date", F.lit(None).cast("date").alias("term_date"),
            F.lit(4).alias("priority"),
        )
        result = result.unionByName(extra)
    result = result.withColumn("profile", F.lit(profile.name))
    return Reconciliation(
        profile=profile,
        pairs=pairs,
        outcomes=outcomes,
        changes=changes,
        first=first,
        conflicts=conflicting_statuses(outcomes, apart),
        settled=settled,
        result=result,
        matched_numbers=matched,
    )
