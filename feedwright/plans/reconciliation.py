"""Jobs over the master table and the matching tiers.

Operator-level jobs (``match_exact_number`` … ``first_change_per_policy``)
run over every landed row of a profile; the ``reconcile_*_feed`` jobs and
their side outputs run over the batch of each agency's newest file.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..config import reuse, state_dir
from ..functions import rules
from ..functions.text import PLACEHOLDER, normalize_placeholder
from ..operators import reconcile as R
from ..operators.incomplete import incomplete_rows
from ..operators.near_keys import suggest_matches
from ..operators.patches import overlay
from ..profiles import PROFILE_ORDER, PROFILES
from ..sources import master as MS
from ..sources.sinks import Ledger
from .context import FeedTables
from .working import WorkingPart


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _whole(ft: FeedTables, profile: str) -> R.Reconciliation:
    """The tiers over every landed row of the profile (all files) and its whole scope.

    Unlike a run, these operator views keep ``Replaced`` policies in the
    scope of every profile; ``exclude_replaced_policies`` removes them.
    """
    prof = dataclasses.replace(PROFILES[profile], replaced_before_matching=False)
    return R.reconcile(prof, reuse(ft.canonical(profile)), ft.scope(prof), ft.counts(), keep=reuse)


# -- master -------------------------------------------------------------------

def scan_carrier_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies per parent carrier, for each of the four profile parents."""
    ft = FeedTables(spark, data_dir, materialize=False)
    cols = ["id", "carrier_id", "number", "match_key", "days_in_force", "status"]
    return _union([
        ft.scope(PROFILES[p]).select(F.lit(PROFILES[p].parent_name).alias("parent_name"), *cols)
        for p in PROFILE_ORDER
    ])


def count_master_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.count_master_numbers(FeedTables(spark, data_dir, materialize=False).policies)


def placeholder_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    pol = FeedTables(spark, data_dir, materialize=False).policies
    return MS.placeholder_policies(pol).select("id", "carrier_id", "match_key", "status")


def normalize_placeholder_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    pol = FeedTables(spark, data_dir, materialize=False).policies
    return pol.select("id", "number", normalize_placeholder(F.col("number")).alias("number_out"))


def fold_master_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.fold_master_status(FeedTables(spark, data_dir, materialize=False).policies)


def _status_pairs(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    """Every normalized feed row paired with the in-scope policies of its number."""
    ft = FeedTables(spark, data_dir, materialize=False)
    prof = PROFILES[profile]
    feed = ft.normalized(profile).filter(R.is_real_number(F.col("number")))
    scope = ft.scope(prof).filter(R.is_real_number(F.col("number")))
    pairs = feed.alias("f").join(scope.alias("m"), F.col("f.number") == F.col("m.number"))
    return pairs.select(
        F.col("f.source_file").alias("source_file"),
        F.col(f"f.{prof.row_col}").alias(prof.row_col),
        F.col("m.id").alias("id"),
        F.col("f.raw_status").alias("raw_status"),
        F.col("m.days_in_force").alias("days_in_force"),
        prof.status_rule(F.col("f.raw_status"), F.col("m.days_in_force")).alias("status"),
    )


def map_status_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _status_pairs(spark, data_dir, "headerless")


def map_status_term_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _status_pairs(spark, data_dir, "delimited")


def map_status_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _status_pairs(spark, data_dir, "xml")


def map_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _status_pairs(spark, data_dir, "fixed_width")


# -- matching tiers over all landed rows -----------------------------------

PAIR_OUT = ["source_file", "row_no", "id", "number", "raw_status", "days_in_force"]


def match_exact_number(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    frames = []
    for p in PROFILE_ORDER:
        prof = PROFILES[p]
        pairs = R.match_exact_number(prof, ft.canonical(p), ft.scope(prof), ft.counts())
        frames.append(pairs.select(F.lit(p).alias("profile"), *PAIR_OUT))
    return _union(frames)


def match_prefix_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    prof = PROFILES["xml"]
    feed = reuse(ft.canonical("xml"))
    scope = ft.scope(prof)
    number_pairs = R.match_exact_number(prof, feed, scope, ft.counts())
    pairs = R.match_prefix_stripped(feed, scope, number_pairs)
    return pairs.select(
        "source_file", F.col("row_no").alias("element_no"), "id", "number",
        R.strip_prefix(F.col("number")).alias("stripped"), "raw_status", "days_in_force",
    )


def keep_singleton_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir, materialize=False)
    return _union([
        R.keep_singletons(ft.canonical(p)).select(F.lit(p).alias("profile"), "source_file", "row_no", "number")
        for p in PROFILE_ORDER
    ])


def _residual(ft: FeedTables, p: str) -> DataFrame:
    prof = PROFILES[p]
    feed = reuse(ft.canonical(p))
    counts = ft.counts()
    number_pairs = R.match_exact_number(prof, feed, ft.scope(prof), counts)
    return R.residual_feed_rows(prof, feed, number_pairs, counts)


def residual_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return _union([
        _residual(ft, p).select(F.lit(p).alias("profile"), "source_file", "row_no", "number", "raw_status",
                                "match_key")
        for p in PROFILE_ORDER
    ])


def ambiguous_number_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows and in-scope policies sharing a number that several policies hold."""
    ft = FeedTables(spark, data_dir, materialize=False)
    shared = R.shared_numbers(ft.counts())
    frames = []
    for p in ("delimited", "fixed_width"):
        prof = PROFILES[p]
        feed = ft.canonical(p).join(shared, "number", "left_semi")
        frames.append(feed.select(
            F.lit(p).alias("profile"), F.lit("feed").alias("side"),
            F.concat_ws(":", F.col("source_file"), F.col("row_no").cast("string")).alias("ref"),
            "number", "match_key",
        ))
        master = (
            ft.scope(prof).join(shared, "number", "left_semi")
            .join(feed.select("number").distinct(), "number", "left_semi")
        )
        frames.append(master.select(
            F.lit(p).alias("profile"), F.lit("master").alias("side"), F.col("id").alias("ref"),
            "number", "match_key",
        ))
    return _union(frames)


def match_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    frames = []
    for p in PROFILE_ORDER:
        prof = PROFILES[p]
        pairs = R.match_composite_key(prof, _residual(ft, p), ft.scope(prof), ft.counts())
        frames.append(pairs.select(F.lit(p).alias("profile"), *PAIR_OUT))
    return _union(frames)


def suggest_policy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For feed numbers that no tier paired, the policies whose match key differs by a typo or two.

    Each profile's policies and suggestions are stored, so that no plan holds the joins of all profiles at once.
    """
    ft = FeedTables(spark, data_dir)
    counts = reuse(ft.counts().filter("n > 1"))
    frames = []
    for p in PROFILE_ORDER:
        prof, feed = PROFILES[p], reuse(ft.canonical(p).drop("line"))
        # A stored table takes many times its file's size in memory, so a small file is no reason to broadcast it.
        scope = reuse(ft.scope(prof).select("id", "number", "match_key", "days_in_force", "status")).hint("merge")
        by_number = reuse(R.match_exact_number(prof, feed, scope, counts))
        pairs = [by_number, R.match_composite_key(prof, R.residual_feed_rows(prof, feed, by_number, counts), scope, counts)]
        if prof.prefix_tier:
            pairs.append(R.match_prefix_stripped(feed, scope, by_number))
        matched = _union(pairs).select("number").filter(F.col("number").isNotNull()).distinct()
        open_rows = feed.filter(F.lower("number") != PLACEHOLDER.lower()).select("number", "match_key").distinct()
        found = suggest_matches(reuse(open_rows.join(matched, "number", "left_anti")), scope)
        frames.append(reuse(found.select(F.lit(p).alias("profile"), "number", "id", "policy_number", "distance")))
    return _union(frames)


def detect_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return _union([
        _whole(ft, p).changes.select(F.lit(p).alias("profile"), "id", "number", "status")
        for p in PROFILE_ORDER
    ])


def exclude_replaced_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return _union([
        _whole(ft, p).changes.filter(~F.col("master_status").eqNullSafe(F.lit(rules.REPLACED)))
        .select(F.lit(p).alias("profile"), "id", "number", "status")
        for p in PROFILE_ORDER
    ])


def first_change_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return _union([
        _whole(ft, p).first.select(F.lit(p).alias("profile"), "id", "number", "status",
                                   F.col("priority").cast("int").alias("priority"))
        for p in PROFILE_ORDER
    ])


# -- reconciliation of the newest files -----------------------------------

RESULT_COLUMNS = ["id", "number", "status", "tier"]


def current_master(ft: FeedTables, ledger: Ledger) -> DataFrame:
    """The newest snapshot of the master in ``ledger``, or the policies table before the first one."""
    path = ledger.latest("snapshot")
    return (ft.spark.read.parquet(path) if path else ft.policies).select(*MS.MASTER_COLUMNS)


def report_rows(ft: FeedTables, result: DataFrame, batch: DataFrame, profile: str) -> DataFrame:
    """The changes other than pending ones in ``result``, a reconciliation after the update, with their feed row."""
    rows = result.filter(~F.col("status").eqNullSafe(F.lit(rules.PENDING))).select(
        "profile", "id", "number", "status"
    )
    if profile == "fixed_width":
        return rows.select("*", F.lit(None).cast("string").alias("source_file"),
                           F.lit(None).cast("bigint").alias("row_no"))
    feed = batch.select("source_file", "row_no", F.col("number").alias("feed_number"))
    if profile == "xml":
        inc = incomplete_rows(ft.xml_flagged_of(ft.newest_files("xml"))).select("source_file", "row_no", F.col("number").alias("feed_number"))
        feed = feed.unionByName(inc)
        direct = feed.withColumn("number", F.col("feed_number"))
        prefixed = feed.filter(F.col("feed_number").startswith(rules.XML_RX_PREFIX)).withColumn(
            "number", F.expr("substring(feed_number, 4)")
        )
        feed = direct.unionByName(prefixed)
    else:
        feed = feed.withColumn("number", F.col("feed_number"))
    first = R.first_by_row(feed.select("number", "source_file", "row_no"), ["number"])
    return rows.join(first, "number", "left").select("profile", "id", "number", "status", "source_file",
                                                     "row_no")


def write_report(report: DataFrame, path: str) -> None:
    """Append a report's rows by carrier and run date; an empty report writes nothing."""
    if not report.isEmpty():
        carriers = rules.literal_map({p: PROFILES[p].carrier for p in PROFILE_ORDER})
        (
            report.withColumn("carrier", carriers[F.col("profile")]).withColumn("as_of", F.lit(AS_OF.isoformat()))
            .write.mode("append").partitionBy("carrier", "as_of").parquet(path)
        )


def run_reconciliation(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    """Reconcile a profile's newest files with the master and record the outcome; returns the changes.

    Written to the run's own folder: the next master snapshot, the report of what still differs from it, and
    the conflicting and rejected feed rows (XML files have no such outputs).  One entry in the ledger then
    makes them valid together, so a stopped run leaves nothing behind; files that an earlier run recorded are
    not recorded again, nor are their conflicts and rejected rows.
    """
    ft = FeedTables(spark, data_dir)
    root = state_dir(spark, f"reconcile-{profile}")
    ledger = Ledger(spark, f"{root}/_ledger")
    folder = f"{root}/run-{uuid.uuid4().hex[:12]}"
    master, batch = current_master(ft, ledger), reuse(ft.batch(profile))
    files = ft.newest_files(profile)
    part = WorkingPart(ft, profile, master, files, batch, folder)
    found = part.reconcile()
    result = reuse(found.result)
    part.apply(result)
    changes = part.changes()
    (master if changes is None else overlay(master, changes)).write.parquet(f"{folder}/master")
    write_report(reuse(report_rows(ft, part.reconcile().result, batch, profile)), f"{folder}/report")
    version = ledger.next_version("snapshot")
    entries = [("snapshot", f"v{version:05d}", f"{folder}/master", version)]
    new = ledger.missing("file", files)
    if new and profile != "xml":
        found.conflicts.write.parquet(f"{folder}/conflicts")
        rejected_rows(profile, batch).write.parquet(f"{folder}/rejected")
        entries += [(kind, f"v{version:05d}", f"{folder}/{kind}", version) for kind in ("conflicts", "rejected")]
    ledger.record_many(entries + [("file", name, profile, version) for name in new])
    return result.select(*RESULT_COLUMNS)


def reconcile_all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes of all four profiles, each found against the policies as given."""
    ft = FeedTables(spark, data_dir)
    return _union([ft.reconcile(p).result for p in PROFILE_ORDER]).select("profile", *RESULT_COLUMNS)


def reconcile_headerless_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reconciliation(spark, data_dir, "headerless")


def reconcile_delimited_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reconciliation(spark, data_dir, "delimited")


def reconcile_xml_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reconciliation(spark, data_dir, "xml")


def reconcile_fixed_width_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reconciliation(spark, data_dir, "fixed_width")


def settled_ambiguous_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedTables(spark, data_dir).reconcile("fixed_width").settled


def conflicting_feed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return _union([
        ft.reconcile(p).conflicts.select(F.lit(p).alias("profile"), "id", F.col("n_rows").cast("bigint"),
                                         "raw_statuses")
        for p in PROFILE_ORDER
    ])


def rejected_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rows whose status, coverage or name cannot be reconciled, with the first reason."""
    ft = FeedTables(spark, data_dir, materialize=False)
    return _union([rejected_rows(p, ft.canonical(p)) for p in PROFILE_ORDER])


def rejected_rows(profile: str, canonical: DataFrame) -> DataFrame:
    """Canonical rows that cannot be reconciled, with the first applicable reason."""
    reason = F.when(~rules.has_status_rule(profile, F.col("raw_status")), F.lit("unmapped_status"))
    if profile != "xml":
        reason = reason.when(F.col("coverage").isNull(), F.lit("unmapped_coverage"))
    reason = reason.when(F.col("last_name").isNull(), F.lit("missing_name"))
    return canonical.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        F.lit(profile).alias("profile"), "source_file", "row_no", "number", "reason"
    )
