"""Tokens in landed files against plain Python.  All texts are made up for the tests."""

from collections import Counter

from feedwright.plans.files import search_texts

LINES = [("f1", 1, "AL000000001,Doe 1xAL0000000012"), ("f1", 1, "AL000000001,Doe 1xAL0000000012"), ("f1", 2, "al000000001 Unknown"),
         ("f2", 1, "x; Zoë-ßA7, é"), ("f2", 2, "=== 7 ==="), ("f2", 3, "")]
ELEMENTS = [("f3", 1, "<PolNumber>MOO000000001</PolNumber>"), ("f3", 2, "<a>000000001-2</a>")]
TOKENS = ["AL000000001", "000000001", "000000001-2", " Unknown", "Unknown", "7", "é", "ë-ß", "==", "; Z", "absent", "ßA7,"]


def test_every_token_is_found_without_moving_whole_texts(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    elements = spark.createDataFrame(ELEMENTS, "file_name string, element_no long, fragment string")
    found = search_texts(lines, elements, spark.createDataFrame([(t,) for t in TOKENS], "token string"))
    want = Counter((t, name) for name, _, text in {*LINES, *ELEMENTS} for t in TOKENS if t in text)
    assert {(r["token"], r["file_name"]): r["hits"] for r in found.collect()} == want
    assert "first(text" not in found._jdf.queryExecution().executedPlan().toString()
