"""Jobs over the landed feeds: parsing, normalization and scalar rules.

Each public function takes ``(spark, data_dir)`` — the folder holding the
Parquet tables — and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import key_date, parse_date
from ..functions.text import capitalize, comma_last_name, member_number
from ..operators import normalize as N
from ..profiles import PROFILE_ORDER
from ..sources.sinks import csv_round_trip
from .context import FeedTables

# Labelled lines of a policy description, with the element field each shows.
DESCRIPTION_LINES = [
    ("Policy Number: ", "pol_number"),
    ("Policy Status: ", "policy_status"),
    ("Effecive Date: ", "eff_date"),
    ("State: ", "jurisdiction"),
    ("Last Name: ", "last_name"),
    ("First Name: ", "first_name"),
    ("Birth Date: ", "birth_date"),
    ("Product Type: ", "product_type"),
]
NOT_SPECIFIED = "Not specified"


def _tables(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables(spark, data_dir, materialize=False)


def _drop_line(df: DataFrame) -> DataFrame:
    return df.drop("line")


def read_fixed_width_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drop_line(_tables(spark, data_dir).raw("fixed_width"))


def read_headerless_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drop_line(_tables(spark, data_dir).raw("headerless"))


def read_delimited_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drop_line(_tables(spark, data_dir).raw("delimited"))


def read_xml_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).raw("xml")


def read_xml_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).xml_parties


def resolve_policy_party(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).xml_resolved.select(
        "source_file", "element_no", "pol_number", "party_id", "first_name", "last_name", "birth_date", "gender"
    )


def normalized_feed(ft: FeedTables, profile: str) -> DataFrame:
    """All columns of a profile's normalized feed, without the raw line."""
    feed = _drop_line(ft.normalized(profile))
    return feed.drop("zip") if profile in ("headerless", "delimited") else feed


def normalize_fixed_width_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_feed(_tables(spark, data_dir), "fixed_width")


def normalize_headerless_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_feed(_tables(spark, data_dir), "headerless")


def normalize_delimited_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_feed(_tables(spark, data_dir), "delimited")


def normalize_xml_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_feed(_tables(spark, data_dir), "xml")


def drop_excluded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _tables(spark, data_dir).raw("delimited")
    return N.drop_excluded_products(raw).select("source_file", "line_no", "product")


def drop_rows_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _tables(spark, data_dir)
    delimited = ft.raw("delimited").select(
        F.lit("delimited").alias("profile"), "source_file", "line_no", F.col("dob").alias("required_value")
    )
    fixed = ft.raw("fixed_width").select(
        F.lit("fixed_width").alias("profile"), "source_file", "line_no", F.col("eff_date").alias("required_value")
    )
    return delimited.unionByName(fixed).filter(F.col("required_value").isNotNull())


def split_incomplete_xml_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).xml_flagged.select(
        "source_file", "element_no", "pol_number", "incomplete", "missing"
    )


def select_product_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode 1: all but accident-and-health; mode 2: accident-and-health or dental."""
    pol = _tables(spark, data_dir).raw("xml")
    ah = F.col("product_type").eqNullSafe(F.lit(rules.XML_SUPPLEMENT_TYPE))
    cols = ["source_file", "element_no", "pol_number", "product_type", "product_code"]
    mode1 = pol.filter(~ah).select(F.lit(1).alias("mode"), *cols)
    mode2 = pol.filter(ah | F.col("product_code").eqNullSafe(F.lit(rules.XML_DENTAL_CODE))).select(
        F.lit(2).alias("mode"), *cols
    )
    return mode1.unionByName(mode2)


def last_issue_date_per_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and policy number: the last element's status and last present issue date."""
    pol = _tables(spark, data_dir).raw("xml").filter(F.col("pol_number").isNotNull())
    dated = F.when(F.col("issue_date").isNotNull(), F.col("element_no"))
    return pol.groupBy("source_file", "pol_number").agg(
        F.max_by("issue_date", dated).alias("issue_date"),
        F.max_by("policy_status", "element_no").alias("last_status"),
    )


def normalize_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _tables(spark, data_dir)
    parts = [
        ft.raw("headerless").select(F.lit("verbatim").alias("mode"), "source_file",
                                    F.col("line_no").alias("row_no"), F.col("insured_last").alias("raw")),
        ft.raw("fixed_width").select(F.lit("capitalized").alias("mode"), "source_file",
                                     F.col("line_no").alias("row_no"), F.col("member").alias("raw")),
        ft.xml_parties.select(F.lit("capitalized").alias("mode"), "source_file",
                              F.col("element_no").alias("row_no"), F.col("last_name").alias("raw")),
        ft.raw("delimited").select(F.lit("comma").alias("mode"), "source_file",
                                   F.col("line_no").alias("row_no"), F.col("member").alias("raw")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    name = (
        F.when(F.col("mode") == "verbatim", F.col("raw"))
        .when(F.col("mode") == "capitalized", capitalize(F.col("raw")))
        .otherwise(comma_last_name(F.col("raw")))
    )
    return out.withColumn("last_name", name)


def format_member_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _tables(spark, data_dir).raw("fixed_width")
    return raw.select("source_file", "line_no", "umid", member_number(F.col("umid")).alias("number"))


# Date fields per profile: (field label, reader column, layout).
DATE_FIELDS = {
    "headerless": [
        ("eff_date", "eff_date", "yyyyMMdd"),
        ("issued_date", "issued_date", "yyyyMMdd"),
        ("term_date", "term_date", "yyyyMMdd"),
        ("insured_birth_date", "insured_birth_date", "Mddyyyy"),
    ],
    "delimited": [
        ("dob", "dob", "M/d/yyyy"),
        ("eff_date", "eff_date", "M/d/yyyy"),
        ("term_date", "term_date", "M/d/yyyy"),
    ],
    "fixed_width": [
        ("eff_date", "eff_date", "MMddyyyy"),
        ("dob", "dob", "MMddyyyy"),
    ],
    "xml": [
        ("eff_date", "eff_date", "yyyy-MM-dd"),
        ("issue_date", "issue_date", "yyyy-MM-dd"),
        ("birth_date", "birth_date", "yyyy-MM-dd"),
    ],
}


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed date value parsed in its layout, with its match-key rendering.

    XML birth dates come from the Party elements, the other XML dates from the
    Policy elements.
    """
    ft = _tables(spark, data_dir)
    sources = {
        "headerless": {None: (ft.raw("headerless"), "line_no")},
        "delimited": {None: (ft.raw("delimited"), "line_no")},
        "fixed_width": {None: (ft.raw("fixed_width"), "line_no")},
        "xml": {None: (ft.raw("xml"), "element_no"), "birth_date": (ft.xml_parties, "element_no")},
    }
    out = None
    for profile in PROFILE_ORDER:
        sep = "-" if profile == "xml" else "_"
        for label, col, layout in DATE_FIELDS[profile]:
            df, row_col = sources[profile].get(label, sources[profile][None])
            parsed = parse_date(F.col(col), layout)
            part = df.select(
                F.lit(label).alias("field"),
                "source_file",
                F.col(row_col).alias("row_no"),
                F.col(col).alias("raw"),
                parsed.alias("parsed"),
            ).withColumn("key_part", key_date(F.col("parsed"), sep))
            out = part if out is None else out.unionByName(part)
    return out


def map_coverage_class(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _tables(spark, data_dir)
    parts = [
        ft.raw("headerless").select(F.lit("headerless").alias("profile"), "source_file",
                                    F.col("line_no").alias("row_no"), F.col("plan_desc").alias("raw"),
                                    rules.coverage_headerless(F.col("plan_desc")).alias("coverage")),
        ft.raw("delimited").select(F.lit("delimited").alias("profile"), "source_file",
                                   F.col("line_no").alias("row_no"), F.col("product").alias("raw"),
                                   rules.coverage_delimited(F.col("product")).alias("coverage")),
        ft.raw("fixed_width").select(F.lit("fixed_width").alias("profile"), "source_file",
                                     F.col("line_no").alias("row_no"), F.col("product").alias("raw"),
                                     rules.coverage_fixed_width(F.col("product")).alias("coverage")),
        ft.raw("xml").select(F.lit("xml").alias("profile"), "source_file",
                             F.col("element_no").alias("row_no"), F.col("pol_number").alias("raw"),
                             rules.coverage_xml(F.col("pol_number"), F.col("product_type")).alias("coverage")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reader_rows(ft: FeedTables, profile: str, files: list[str] | None = None) -> tuple[DataFrame, str]:
    if profile == "xml":
        return ft.raw("xml", files), "element_no"
    return ft.raw(profile, files).drop("line"), "line_no"


def source_row_json_frame(ft: FeedTables, profile: str, files: list[str] | None = None) -> DataFrame:
    df, row_col = _reader_rows(ft, profile, files)
    fields = [c for c in df.columns if c not in ("source_file", row_col)]
    return df.select(
        F.lit(profile).alias("profile"),
        "source_file",
        F.col(row_col).alias("row_no"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"),
    )


def source_row_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader row as a JSON object of its columns, nulls written as null."""
    ft = _tables(spark, data_dir)
    out = None
    for profile in PROFILE_ORDER:
        part = source_row_json_frame(ft, profile)
        out = part if out is None else out.unionByName(part)
    return out


def describe_policy(df: DataFrame) -> DataFrame:
    """Eight labelled lines describing an XML policy, defaults for missing values."""
    lines = [F.concat(F.lit(label), F.coalesce(F.col(c), F.lit(NOT_SPECIFIED))) for label, c in DESCRIPTION_LINES]
    return df.withColumn("text", F.concat_ws("\n", *lines))


def describe_policy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_policy(_tables(spark, data_dir).xml_resolved).select("source_file", "element_no", "text")


def write_normalized_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every reader's rows as CSV with a header, one folder per profile, and verify a read-back."""
    ft = _tables(spark, data_dir)
    readers = {p: _reader_rows(ft, p)[0] for p in PROFILE_ORDER}
    return csv_round_trip(spark, readers)

