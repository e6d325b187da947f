"""Scalar rules: names, numbers, dates, match keys, coverage and statuses."""

import datetime as dt

from pyspark.sql import functions as F

from feedwright.functions import rules
from feedwright.functions.dates import key_date, parse_date
from feedwright.functions.text import (
    capitalize, comma_last_name, member_number, normalize_placeholder, strip_blanks, zip_digits,
)
from feedwright.operators.opportunities import expand_children
from feedwright.sources.manifest import sort_key


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0]["out"]


def test_last_names(spark):
    assert one(spark, capitalize(F.col("v")), "VAN DOE") == "Van doe"
    assert one(spark, capitalize(F.col("v")), "O'DOE") == "O'doe"
    assert one(spark, capitalize(F.col("v")), "ÉLAN") == "Élan"
    assert one(spark, comma_last_name(F.col("v")), "VAN DOE, PAT") == "Vandoe"
    assert one(spark, capitalize(F.col("v")), None) is None


def test_member_numbers(spark):
    assert one(spark, member_number(F.col("v")), "0123456781") == "012345678-1"
    assert one(spark, member_number(F.col("v")), "123456781") == "012345678-1"
    assert one(spark, member_number(F.col("v")), "12345678") is None
    assert one(spark, member_number(F.col("v")), "01234567a1") is None
    assert one(spark, member_number(F.col("v")), None) is None


def test_dates_and_key_parts(spark):
    for raw in ("03071955", "3071955"):
        d = one(spark, parse_date(F.col("v"), "Mddyyyy"), raw)
        assert d == dt.date(1955, 3, 7)
        assert one(spark, key_date(parse_date(F.col("v"), "Mddyyyy")), raw) == "1955_3_7"
    assert one(spark, parse_date(F.col("v"), "MMddyyyy"), "02301990") is None
    assert one(spark, parse_date(F.col("v"), "MMddyyyy"), "0A011990") is None
    assert one(spark, parse_date(F.col("v"), "M/d/yyyy"), "12/31/9999") == dt.date(9999, 12, 31)
    assert one(spark, parse_date(F.col("v"), "yyyy-MM-dd"), "2021-05-01") == dt.date(2021, 5, 1)
    assert one(spark, key_date(parse_date(F.col("v"), "yyyy-MM-dd"), "-"), "2021-05-01") == "2021-5-1"


def test_blanks_zip_and_placeholder(spark):
    assert one(spark, strip_blanks(F.col("v")), " \tMS\t ") == "MS"
    assert one(spark, strip_blanks(F.col("v")), " \t ") is None
    assert one(spark, zip_digits(F.col("v")), "01234") == "1234"
    assert one(spark, zip_digits(F.col("v")), "00000") == "0"
    assert one(spark, normalize_placeholder(F.col("v")), "UNKNOWN") == "Unknown"
    assert one(spark, normalize_placeholder(F.col("v")), " Unknown") == " Unknown"


def test_status_rules(spark):
    df = spark.createDataFrame(
        [("T", 89.0), ("T", 90.0), ("T", None), ("a", 10.0), ("X", 10.0), (None, 10.0)],
        "raw string, days double",
    )
    got = [r[0] for r in df.select(rules.status_from_code(F.col("raw"), F.col("days"))).collect()]
    assert got == ["Withdrawn", "Terminated", "Terminated", None, None, None]
    death = spark.createDataFrame([("Terminated Due to Death", 10.0), ("Terminated Due to Death", None)],
                                  "raw string, days double")
    got = [r[0] for r in death.select(rules.status_from_reason(F.col("raw"), F.col("days"))).collect()]
    assert got == ["Withdrawn", "Terminated - Deceased"]
    words = spark.createDataFrame([("ISSUED", 1.0), ("Not Taken", 1.0), (" issued", 1.0)], "raw string, days double")
    got = [r[0] for r in words.select(rules.status_from_word(F.col("raw"), F.col("days"))).collect()]
    assert got == ["Active", "Withdrawn", None]
    terms = spark.createDataFrame([("12/31/9999", 200.0), ("1/1/2030", 200.0), (None, 10.0)],
                                  "raw string, days double")
    got = [r[0] for r in terms.select(rules.status_from_term_date(F.col("raw"), F.col("days"))).collect()]
    assert got == ["Active", "Terminated", "Withdrawn"]


def test_coverage(spark):
    assert one(spark, rules.coverage_delimited(F.col("v")), "CP - HMO") == "Medicare Advantage"
    assert one(spark, rules.coverage_delimited(F.col("v")), "pdp") is None
    assert one(spark, rules.coverage_headerless(F.col("v")), "MN Bae & Riders no Rx") == "Medicare Supplement"
    assert len(rules.HEADERLESS_PLANS) == 34
    assert len(set(rules.HEADERLESS_PLANS.values())) == 5


def test_delimited_sort_key(spark):
    df = spark.createDataFrame(
        [("delimited", "landing/b/EP10_A1_12312020_000000_1.csv"),
         ("delimited", "landing/b/EP10_A1_01022021_000000_1.csv")],
        "profile string, file_name string",
    )
    keys = [r[0] for r in df.select(sort_key(F.col("profile"), F.col("file_name"))).collect()]
    assert keys == ["landing/b/EP10_A1_20201231_000000_1.csv", "landing/b/EP10_A1_20210102_000000_1.csv"]
    assert keys[1] > keys[0]


def test_expand_children(spark):
    df = spark.createDataFrame(
        [("p1", "Life;Dental", False), ("p2", "life", False), ("p3", None, False),
         ("p4", "Lifestyle Rider", False), ("p5", "Health;Health", False), ("p6", "Life", True)],
        "id string, lines string, is_deleted boolean",
    )
    got = sorted(tuple(r) for r in expand_children(df).collect())
    assert got == [("p1", "Dental"), ("p1", "Life"), ("p4", "Life"), ("p5", "Health")]
