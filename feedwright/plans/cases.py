"""Jobs that find unmatched carrier rows and open review cases for them."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import AS_OF
from ..config import folder_names, reuse, run_dir, state_dir
from ..operators import cases as C
from ..operators.reconcile import first_by_row
from ..profiles import PROFILE_ORDER
from .context import FeedTables
from .feeds import describe_policy, source_row_json_frame
from .reconciliation import _union

CASE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("id", "owner_id", "status", "origin", "reason", "subject",
                                                "record_type_id", "description")]
    + [T.StructField("created_at", T.TimestampType())]
)


def _batch_rows(ft: FeedTables, profile: str) -> DataFrame:
    rows = ft.canonical(profile, ft.newest_files(profile)).select("source_file", "row_no", "number", "line")
    if profile == "xml":
        inc = ft.incomplete_matches().select("source_file", "row_no", "number", F.lit(None).cast("string")
                                             .alias("line"))
        rows = rows.unionByName(inc)
    return rows


def _unmatched_rows(ft: FeedTables, profile: str, matched: DataFrame | None = None) -> DataFrame:
    """Batch rows whose number no tier paired with a policy.

    ``matched`` holds the paired numbers, by default those found in the policies as given.
    """
    matched = ft.reconcile(profile).matched_numbers if matched is None else matched
    return _batch_rows(ft, profile).join(matched.filter(F.col("number").isNotNull()).distinct(), "number", "left_anti")


def unmatched_frame(ft: FeedTables, matched: dict[str, DataFrame] | None = None) -> DataFrame:
    frames = []
    for p in PROFILE_ORDER:
        rows = _unmatched_rows(ft, p, matched and matched[p]).filter(F.col("number").isNotNull())
        first = first_by_row(rows.select("number", "source_file", "row_no"), ["number"])
        frames.append(first.select(F.lit(p).alias("profile"), "number", "source_file", "row_no"))
    return _union(frames)


def unmatched_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_frame(FeedTables(spark, data_dir))


def except_matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched batch lines whose text occurs exactly once in the batch."""
    ft = FeedTables(spark, data_dir)
    frames = []
    for p in ("headerless", "delimited", "fixed_width"):
        batch = _batch_rows(ft, p)
        once = batch.groupBy("line").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select("line")
        kept = _unmatched_rows(ft, p).join(once, "line", "left_semi")
        frames.append(kept.select(F.lit(p).alias("profile"), "source_file", F.col("row_no").alias("line_no"),
                                  "number"))
    return _union(frames)


def known_suppressed(ft: FeedTables) -> DataFrame:
    return C.suppress_known_numbers(unmatched_frame(ft), ft.policies)


def suppress_known_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_suppressed(FeedTables(spark, data_dir))


def suppress_existing_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return C.suppress_existing_cases(known_suppressed(ft), ft.table("cases"))


def case_queue_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.case_constants(FeedTables(spark, data_dir, materialize=False).table("crm_entities"))


def match_incomplete_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = FeedTables(spark, data_dir).incomplete_matches()
    return inc.filter("emitted").select(
        "source_file", F.col("row_no").alias("element_no"), "number", "matched", "id", "status"
    )


def _xml_descriptions(ft: FeedTables) -> DataFrame:
    return describe_policy(ft.xml_resolved_of(ft.newest_files("xml"))).select(
        "source_file", F.col("element_no").alias("row_no"), F.col("text").alias("detail")
    )


def unmatched_case_frame(ft: FeedTables, rows: DataFrame) -> DataFrame:
    """New cases for unmatched ``rows`` of the newest files, each with its source row in the description."""
    details = _union([
        source_row_json_frame(ft, p, ft.newest_files(p)).select("profile", "source_file", "row_no",
                                                                F.col("json").alias("detail"))
        for p in ("headerless", "delimited", "fixed_width")
    ] + [_xml_descriptions(ft).withColumn("profile", F.lit("xml"))])
    with_detail = rows.join(details, ["profile", "source_file", "row_no"], "left")
    queue_id, record_type_id = C.constant_ids(ft.table("crm_entities"))
    sentence = F.concat(
        F.lit(C.UNMATCHED_SENTENCE.split("{number}")[0]), F.col("number"),
        F.lit(C.UNMATCHED_SENTENCE.split("{number}")[1]), F.coalesce(F.col("detail"), F.lit("")),
    )
    return C.new_cases(with_detail, queue_id, record_type_id, sentence)


def given_cases(ft: FeedTables) -> DataFrame:
    """The given cases; none if there is no such table yet."""
    if not folder_names(ft.spark, f"{ft.data_dir.rstrip('/')}/cases.parquet"):
        return ft.spark.createDataFrame([], CASE_SCHEMA)
    return ft.table("cases").select(*CASE_SCHEMA.names)


def _written_cases(ft: FeedTables) -> str:
    """The table that opened cases are appended to; it starts as a copy of the given cases.

    A copy that was stopped midway lacks the marker of a finished write and is passed over.
    """
    root = state_dir(ft.spark, "cases")
    for attempt in count():
        path = f"{root}/cases-{attempt}" if attempt else f"{root}/cases"
        names = folder_names(ft.spark, path)
        if not names:
            given_cases(ft).write.parquet(path)
        if not names or "_SUCCESS" in names:
            return path
    raise AssertionError


def _append(spark: SparkSession, cases: DataFrame, path: str) -> None:
    """Append the ``cases`` whose natural key the table at ``path`` does not hold yet."""
    fresh = reuse(C.append_cases(spark.read.parquet(path), one_per_natural_key(cases)))
    as_case_rows(fresh).write.mode("append").parquet(path)


def open_cases_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a case for each unmatched number that has none yet, and append them to the cases table."""
    ft = FeedTables(spark, data_dir)
    path = _written_cases(ft)
    rows = C.suppress_existing_cases(known_suppressed(ft), spark.read.parquet(path))
    cases = reuse(unmatched_case_frame(ft, rows))
    _append(spark, cases, path)
    return cases.select("profile", "number", "owner_id", "status", "origin", "reason", "subject",
                        "record_type_id", "description")


def open_cases_for_incomplete_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a case for each incomplete policy that matched none, whether or not one exists, and append them all.

    A case's id comes from its file and element, so running again on the same files appends none twice.
    """
    ft = FeedTables(spark, data_dir)
    rows = ft.incomplete_matches().filter(~F.col("matched")).select("source_file", "row_no", "number")
    rows = rows.join(_xml_descriptions(ft), ["source_file", "row_no"], "left")
    queue_id, record_type_id = C.constant_ids(ft.table("crm_entities"))
    description = F.concat(F.lit(C.INCOMPLETE_SENTENCE), F.coalesce(F.col("detail"), F.lit("")))
    cases = reuse(C.new_cases(rows, queue_id, record_type_id, description))
    path = _written_cases(ft)
    opened = as_case_rows(cases, ["source_file", "row_no"])
    reuse(opened.join(spark.read.parquet(path), "id", "left_anti")).write.mode("append").parquet(path)
    return cases.select("source_file", F.col("row_no").alias("element_no"), "number", "owner_id", "status",
                        "origin", "reason", "subject", "record_type_id", "description")


def as_case_rows(cases: DataFrame, key: list[str] | None = None) -> DataFrame:
    """New cases as rows of the cases table, created on the run date; ``key`` is what their ids are made from."""
    parts = [F.col(c).cast("string") for c in key or ["record_type_id", "number"]]
    return cases.select(
        F.concat(F.lit("NEWCASE-"), F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 16)).alias("id"),
        "owner_id", "status", "origin", "reason", "subject", "record_type_id", "description",
        F.lit(dt.datetime.combine(AS_OF, dt.time())).cast("timestamp").alias("created_at"),
    )


def one_per_natural_key(cases: DataFrame) -> DataFrame:
    """One candidate per (record type, number), the first profile in profile order winning."""
    rank = F.array_position(F.array(*[F.lit(p) for p in PROFILE_ORDER]), F.col("profile"))
    packed = F.struct(*[F.col(c) for c in cases.columns if c not in ("record_type_id", "number")])
    return cases.groupBy("record_type_id", "number").agg(F.min_by(packed, rank).alias("_c")).select(
        "record_type_id", "number", "_c.*"
    )


def append_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new cases to a copy of the cases table twice; return what the first append added."""
    ft = FeedTables(spark, data_dir)
    table = f"{run_dir(spark, 'cases')}/cases"
    given_cases(ft).write.parquet(table)
    rows = C.suppress_existing_cases(known_suppressed(ft), given_cases(ft))
    candidates = reuse(one_per_natural_key(unmatched_case_frame(ft, rows)))
    added_rounds = []
    for _ in range(2):
        existing = spark.read.parquet(table)
        fresh = reuse(C.append_cases(existing, candidates))
        as_case_rows(fresh).write.mode("append").parquet(table)
        added_rounds.append(fresh)
    return added_rounds[0].select("profile", "number", "owner_id", "subject")


def resolved_review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases about policies the master lacked that now hold a number of it, with the policies of that number."""
    ft = FeedTables(spark, data_dir, materialize=False)
    return C.resolved_cases(ft.table("cases"), ft.policies)
