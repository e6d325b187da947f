"""Shared wiring for the jobs: tables, readers, batches and reconciliations.

A :class:`FeedTables` binds the landing and master tables of one data
folder and builds, lazily and once per object, the DataFrames that several
jobs share (reader output, canonical feeds, the newest-file batch, the
in-scope master).  Nothing here collects data; every accessor returns a
lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, reuse
from ..operators import normalize as N
from ..operators.incomplete import incomplete_rows, match_incomplete
from ..operators.reconcile import Reconciliation, first_by_row, reconcile
from ..operators.turns import mark_singletons
from ..profiles import PROFILES, FeedProfile
from ..sources import landing as L
from ..sources import manifest as M
from ..sources.master import count_master_numbers, scan_carrier_policies


class FeedTables:
    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        # Write each batch, parsed XML and incomplete-policy matches once, so the
        # several branches of a plan read them instead of parsing landed text again.
        self.materialize = materialize
        self._memo: dict = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- landing ---------------------------------------------------------
    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @cached_property
    def policy_xml(self) -> DataFrame:
        return self.table("policy_xml")

    @cached_property
    def policies(self) -> DataFrame:
        return self.table("policies")

    @cached_property
    def carriers(self) -> DataFrame:
        return self.table("carriers")

    def _lines(self, files: list[str] | None) -> DataFrame:
        if files is None:
            return self.feed_lines
        return self.feed_lines.filter(F.col("file_name").isin(files))

    def _elements(self, files: list[str] | None) -> DataFrame:
        if files is None:
            return self.policy_xml
        return self.policy_xml.filter(F.col("file_name").isin(files))

    def raw(self, profile: str, files: list[str] | None = None) -> DataFrame:
        """The profile's reader output, one row per landed line or element.

        With ``files`` (a list of file names), only those files are read: the
        filter reaches the Parquet scan, before any parsing.
        """
        if profile == "headerless":
            return L.read_headerless(self._lines(files))
        if profile == "delimited":
            return L.read_delimited(self._lines(files))
        if profile == "fixed_width":
            return L.read_fixed_width(self._lines(files))
        if profile == "xml":
            return L.read_xml_policies(self._elements(files))
        raise ValueError(profile)

    @cached_property
    def xml_parties(self) -> DataFrame:
        return L.read_xml_parties(self.policy_xml)

    def xml_resolved_of(self, files: list[str] | None = None) -> DataFrame:
        """Policy elements with their insured person, parsed once per set of files."""
        key = ("xml", None if files is None else tuple(files))
        if key not in self._memo:
            resolved = L.resolve_policy_party(self.raw("xml", files), L.read_xml_parties(self._elements(files)))
            if self.materialize:
                resolved = reuse(resolved)
            self._memo[key] = resolved
        return self._memo[key]

    @property
    def xml_resolved(self) -> DataFrame:
        return self.xml_resolved_of(None)

    def xml_flagged_of(self, files: list[str] | None = None) -> DataFrame:
        return N.incomplete_flags(self.xml_resolved_of(files))

    @property
    def xml_flagged(self) -> DataFrame:
        return self.xml_flagged_of(None)

    def normalized(self, profile: str, files: list[str] | None = None, all_rows: bool = False) -> DataFrame:
        """The profile's canonical feed; ``all_rows`` adds the reader rows it leaves out, without a match key."""
        if profile == "headerless":
            return N.normalize_headerless(self.raw(profile, files), all_rows)
        if profile == "delimited":
            return N.normalize_delimited(self.raw(profile, files), all_rows)
        if profile == "fixed_width":
            return N.normalize_fixed_width(self.raw(profile, files), all_rows)
        if profile == "xml":
            return N.normalize_xml(self.xml_resolved_of(files), all_rows)
        raise ValueError(profile)

    def canonical(self, profile: str, files: list[str] | None = None) -> DataFrame:
        return N.canonical(PROFILES[profile], self.normalized(profile, files))

    # -- files -----------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return M.list_feed_files(self.feed_lines, self.policy_xml)

    @cached_property
    def ranked(self) -> DataFrame:
        return M.rank_feed_files(self.manifest)

    @cached_property
    def ranked_names(self) -> DataFrame:
        """File ranks without line counts: all that batch selection needs."""
        return M.rank_feed_files(M.list_feed_names(self.feed_lines, self.policy_xml))

    def newest_files(self, profile: str) -> list[str]:
        """Names of each agency's newest file: one per agency, fetched once."""
        key = ("newest", profile)
        if key not in self._memo:
            rows = self.ranked_names.filter((F.col("profile") == profile) & (F.col("rank") == 0)).select(
                "file_name").collect()
            self._memo[key] = sorted(r[0] for r in rows)
        return self._memo[key]

    def batch(self, profile: str, files: list[str] | None = None) -> DataFrame:
        """Canonical rows of the given files, by default each agency's newest file, without their raw lines."""
        files = self.newest_files(profile) if files is None else files
        return self.canonical(profile, files).drop("line")

    # -- master ----------------------------------------------------------
    def scope(self, profile: FeedProfile, master: DataFrame | None = None) -> DataFrame:
        master = self.policies if master is None else master
        return scan_carrier_policies(master, self.carriers, profile.parent_name)

    def counts(self, master: DataFrame | None = None) -> DataFrame:
        return count_master_numbers(self.policies if master is None else master)

    def incomplete_matches(self, files: list[str] | None = None, master: DataFrame | None = None,
                           rows: DataFrame | None = None) -> DataFrame:
        """The incomplete policies of ``files``, or the given ``rows`` of them, with their match in ``master``."""
        default = files is None and master is None and rows is None
        if default and "incomplete" in self._memo:
            return self._memo["incomplete"]
        if rows is None:
            rows = incomplete_rows(self.xml_flagged_of(self.newest_files("xml") if files is None else files))
        out = match_incomplete(rows, self.scope(PROFILES["xml"], master))
        if self.materialize:
            out = reuse(out)
        if default:
            self._memo["incomplete"] = out
        return out

    def _shared_counts(self, master: DataFrame | None) -> DataFrame:
        """Policies per shared number of ``master``: a small table, counted once per master for all profiles."""
        key = ("counts", id(master))
        if key not in self._memo:
            shared = self.counts(master).filter("n > 1")
            self._memo[key] = (reuse(shared) if self.materialize else shared, master)
        return self._memo[key][0]

    def reconcile(self, profile: str, master: DataFrame | None = None, files: list[str] | None = None,
                  feed: DataFrame | None = None, counts: DataFrame | None = None, incomplete_feed: DataFrame | None = None,
                  by_file: bool = False, keep: Callable[[DataFrame], DataFrame] | None = None) -> Reconciliation:
        """Reconcile one profile's batch against ``master`` (default: the policies table).

        ``counts`` overrides the per-number policy counts, for callers that
        pass only the profile's part of the master.  ``by_file`` reconciles
        each file alone, all of them in one plan.  ``keep`` stores the pairs
        also where batches are not written.
        """
        key = ("reconcile", profile, id(master), None if files is None else tuple(files), id(feed), id(counts),
               id(incomplete_feed), by_file)
        if key in self._memo:
            return self._memo[key][0]
        prof = PROFILES[profile]
        batch = self.batch(profile, files) if feed is None else feed
        if by_file and "alone" not in batch.columns:
            batch = mark_singletons(batch)
        incomplete = None
        inc = None
        if profile == "xml":
            inc = self.incomplete_matches(files, master, incomplete_feed)
            keys = ["id", "source_file"] if by_file else ["id"]
            incomplete = first_by_row(inc.filter(F.col("matched") & F.col("emitted")), keys)
        scope = self.scope(prof, master)
        shared = self._shared_counts(master) if counts is None else counts
        if self.materialize and feed is None:
            batch = reuse(batch)
        rec = reconcile(prof, batch, scope, shared, incomplete, keep=reuse if self.materialize else keep, by_file=by_file)
        if inc is not None:
            rec.matched_numbers = rec.matched_numbers.unionByName(inc.filter("matched").select("number"))
        # The inputs are kept with the result so that the ids in the key stay valid.
        self._memo[key] = (rec, master, files, feed, counts, incomplete_feed)
        return rec
