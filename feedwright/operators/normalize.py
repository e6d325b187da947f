"""Turn each carrier layout into the canonical feed shape.

Each ``normalize_*`` returns its profile's canonical rows.  The composite
match key is built with ``concat``, so a missing part makes the whole key
null and such rows can only match by number.  ``canonical`` projects any of
them onto the columns the reconciliation plan uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import key_date, parse_date
from ..functions.text import capitalize, comma_last_name, member_number, zip_digits
from ..profiles import DELIMITED, FIXED_WIDTH, HEADERLESS, XML, FeedProfile


def _key(*parts: Column) -> Column:
    out = []
    for p in parts:
        if out:
            out.append(F.lit("_"))
        out.append(p)
    return F.concat(*out)


def _kept(raw: DataFrame, condition: Column, all_rows: bool) -> DataFrame:
    """The rows a feed keeps; or all of them, marked, so that only kept ones get a match key."""
    return raw.withColumn("_kept", condition) if all_rows else raw.filter(condition).withColumn("_kept", F.lit(True))


def _with_key(df: DataFrame, key: Column) -> DataFrame:
    return df.withColumn("match_key", F.when(F.col("_kept"), key)).drop("_kept")


def normalize_fixed_width(raw: DataFrame, all_rows: bool = False) -> DataFrame:
    """Fixed-width rows with an effective date, in canonical shape."""
    carrier = F.lit(FIXED_WIDTH.carrier)
    df = _kept(raw, F.col("eff_date").isNotNull(), all_rows).select(
        "_kept",
        "source_file",
        "line_no",
        carrier.alias("carrier"),
        member_number(F.col("umid")).alias("number"),
        F.col("status_code").alias("raw_status"),
        capitalize(F.col("member")).alias("last_name"),
        parse_date(F.col("dob"), "MMddyyyy").alias("birth_date"),
        parse_date(F.col("eff_date"), "MMddyyyy").alias("eff_date"),
        F.col("term_date"),
        F.col("zip"),
        rules.coverage_fixed_width(F.col("product")).alias("coverage"),
        "line",
    )
    return _with_key(
        df,
        _key(
            F.col("last_name"), key_date(F.col("birth_date")), zip_digits(F.col("zip")),
            carrier, key_date(F.col("eff_date")), F.col("coverage"),
        ),
    )


def normalize_headerless(raw: DataFrame, all_rows: bool = False) -> DataFrame:
    carrier = F.lit(HEADERLESS.carrier)
    df = _kept(raw, F.lit(True), all_rows).select(
        "_kept",
        "source_file",
        "line_no",
        carrier.alias("carrier"),
        F.col("policy").alias("number"),
        F.col("status_reason").alias("raw_status"),
        F.col("insured_last").alias("last_name"),
        parse_date(F.col("insured_birth_date"), "Mddyyyy").alias("birth_date"),
        parse_date(F.col("eff_date"), "yyyyMMdd").alias("eff_date"),
        parse_date(F.col("issued_date"), "yyyyMMdd").alias("issued_date"),
        parse_date(F.col("term_date"), "yyyyMMdd").alias("term_date"),
        rules.coverage_headerless(F.col("plan_desc")).alias("coverage"),
        "zip",
        "line",
    )
    return _with_key(
        df,
        _key(
            F.col("last_name"), key_date(F.col("birth_date")), zip_digits(F.col("zip")),
            carrier, key_date(F.col("eff_date")), F.col("coverage"),
        ),
    )


def _is_reconciled_product() -> Column:
    return ~F.col("product").eqNullSafe(F.lit(rules.EXCLUDED_PRODUCT))


def drop_excluded_products(raw: DataFrame) -> DataFrame:
    """Delimited rows whose product is not the excluded one (null passes)."""
    return raw.filter(_is_reconciled_product())


def normalize_delimited(raw: DataFrame, all_rows: bool = False) -> DataFrame:
    carrier = F.lit(DELIMITED.carrier)
    df = _kept(raw, _is_reconciled_product() & F.col("dob").isNotNull(), all_rows).select(
        "_kept",
        "source_file",
        "line_no",
        carrier.alias("carrier"),
        F.col("umid").alias("number"),
        F.col("term_date").alias("raw_status"),
        comma_last_name(F.col("member")).alias("last_name"),
        parse_date(F.col("dob"), "M/d/yyyy").alias("birth_date"),
        parse_date(F.col("eff_date"), "M/d/yyyy").alias("eff_date"),
        parse_date(F.col("term_date"), "M/d/yyyy").alias("term_date"),
        rules.coverage_delimited(F.col("product")).alias("coverage"),
        "zip",
        "line",
    )
    return _with_key(
        df,
        _key(
            F.col("last_name"), key_date(F.col("birth_date")), zip_digits(F.col("zip")),
            carrier, key_date(F.col("eff_date")), F.col("coverage"),
        ),
    )


def incomplete_flags(resolved: DataFrame) -> DataFrame:
    """Mark XML policies lacking last name, birth date or effective date."""
    missing = F.filter(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("last_name", "birth_date", "eff_date")]
        ),
        lambda x: x.isNotNull(),
    )
    return resolved.withColumn("missing", missing).withColumn("incomplete", F.size("missing") > 0)


def normalize_xml(resolved: DataFrame, all_rows: bool = False) -> DataFrame:
    """Complete XML policies with their insured person, in canonical shape."""
    carrier = F.lit(XML.carrier)
    complete = F.col("last_name").isNotNull() & F.col("birth_date").isNotNull() & F.col("eff_date").isNotNull()
    df = _kept(resolved, complete, all_rows).select(
        "_kept",
        "source_file",
        "element_no",
        carrier.alias("carrier"),
        F.col("pol_number").alias("number"),
        F.col("policy_status").alias("raw_status"),
        capitalize(F.col("last_name")).alias("last_name"),
        parse_date(F.col("birth_date"), "yyyy-MM-dd").alias("birth_date"),
        parse_date(F.col("eff_date"), "yyyy-MM-dd").alias("eff_date"),
        parse_date(F.col("issue_date"), "yyyy-MM-dd").alias("issued_date"),
        rules.coverage_xml(F.col("pol_number"), F.col("product_type")).alias("coverage"),
        "jurisdiction",
    )
    base = _key(
        F.col("last_name"), key_date(F.col("birth_date"), "-"), F.col("jurisdiction"),
        carrier, key_date(F.col("eff_date"), "-"),
    )
    key = F.when(F.col("coverage").isNotNull(), F.concat(base, F.lit("_"), F.col("coverage"))).otherwise(base)
    return _with_key(df, key).drop("jurisdiction")


CANONICAL = [
    "source_file", "row_no", "number", "raw_status", "match_key",
    "last_name", "coverage", "issued_date", "term_date", "line",
]


def canonical(profile: FeedProfile, normalized: DataFrame) -> DataFrame:
    """Project a profile's normalized rows onto the shared reconciliation columns."""
    cols = set(normalized.columns)

    def pick(name: str, cast: str | None = None) -> Column:
        if name in cols:
            c = F.col(name)
            return c.cast(cast) if cast else c
        return F.lit(None).cast(cast or "string")

    term = pick("term_date", "date") if profile.name != "fixed_width" else F.lit(None).cast("date")
    return normalized.select(
        "source_file",
        F.col(profile.row_col).alias("row_no"),
        "number",
        "raw_status",
        "match_key",
        "last_name",
        "coverage",
        pick("issued_date", "date").alias("issued_date"),
        term.alias("term_date"),
        pick("line").alias("line"),
    )
