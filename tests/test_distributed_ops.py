"""Distributed operators checked against brute force on small built inputs."""

import datetime as dt
import random
from collections import Counter

from feedwright.operators.opportunities import cascade_delete
from feedwright.plans.files import search_texts

T0 = dt.datetime(2026, 1, 2, 12, 0)


def test_search_texts_matches_brute_force(spark):
    # Lines and tokens are made up for the test.
    texts = [
        ("f1", 1, "AL000000001,DOE,Active"), ("f1", 2, "xxAL000000001yy"), ("f1", 2, "xxAL000000001yy"),
        ("f2", 1, "012345678-1 and 012345678-1"), ("f2", 2, "Unknown"), ("f3", 1, "nothing here"),
        ("f3", 2, None),
    ]
    frags = [("x1", 1, "<Policy><PolNumber>MOO13</PolNumber></Policy>")]
    tokens = ["AL000000001", "012345678-1", "13", "Unknown", "absent", "AL000000001"]
    lines = spark.createDataFrame([(f, n, t, T0) for f, n, t in texts],
                                  "file_name string, line_no long, line string, received_at timestamp")
    xml = spark.createDataFrame([(f, n, t, T0) for f, n, t in frags],
                                "file_name string, element_no long, fragment string, received_at timestamp")
    tok = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {(r["token"], r["file_name"]): r["hits"] for r in search_texts(lines, xml, tok).collect()}
    units = {(f, n): t for f, n, t in texts if t is not None}
    units.update({(f, n): t for f, n, t in frags})
    want = Counter()
    for token in set(tokens):
        for (f, n), text in units.items():
            if token in text:
                want[(token, f)] += 1
    assert got == dict(want)


def test_cascade_delete_law_and_cycles(spark, tmp_path):
    rows = [
        ("a", None, False), ("b", "a", False), ("c", "b", False), ("d", "c", True), ("e", "d", False),
        ("f", "e", False), ("x", "y", False), ("y", "x", False), ("z", "missing", False), ("s", "s", True),
        ("t", "s", False),
    ]
    df = spark.createDataFrame(
        [(i, p, None, None, dlt) for i, p, dlt in rows],
        "id string, parent_id string, lines string, line string, is_deleted boolean",
    )
    survivors = {r["id"] for r in cascade_delete(df, spark, str(tmp_path)).collect()}
    assert survivors == {"a", "b", "c", "x", "y", "z"}


def test_search_texts_tokens_with_other_characters(spark):
    # Lines and tokens are made up for the test.
    texts = [("f1", 1, "pol  Unknown x"), ("f1", 2, "Unknown"), ("f2", 1, "a/b c/d"), ("f2", 2, "MOO-13 / x"),
             ("f3", 1, "A B")]
    tokens = [" Unknown", "Unknown", "/", "b c", "MOO-13 /", " ", "A B"]
    lines = spark.createDataFrame([(f, n, t, T0) for f, n, t in texts],
                                  "file_name string, line_no long, line string, received_at timestamp")
    xml = spark.createDataFrame([], "file_name string, element_no long, fragment string, received_at timestamp")
    tok = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {(r["token"], r["file_name"]): r["hits"] for r in search_texts(lines, xml, tok).collect()}
    want = Counter()
    for token in set(tokens):
        for f, n, text in texts:
            if token in text:
                want[(token, f)] += 1
    assert got == dict(want)
