"""The filter audit, centroid clusters and quality rules against brute force.  All rows are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from feedwright.llm import centroid_clusters, filter_audit, quality_rules

DOCS = "doc_id long, text string, source string, part string, kept int"
BLANKS = r"[\x20\x09-\x0D]+"
ODD = [None, "", " \n\t", "one", "a b　c \x0b d", "A|b\nA|b\n\nA|b", "É 😀 x " * 90, "the same eight words are here again now " * 3000]


def made_up_texts():
    chance = random.Random(6)
    texts = [chance.choice([" ", "\n", "\t"]).join(chance.choice(["a", "Bc", "d|", "\n", "é😀 "]) for _ in range(chance.randrange(70))) for _ in range(150)]
    texts += [" ".join(f"w{chance.randrange(chance.choice([40, 900]))}" for _ in range(chance.randrange(150, 260))) for _ in range(80)]
    return [*ODD, *texts, *chance.choices(texts, k=60), *[texts[-1]] * 90]


def words_of(text):
    return [w for w in re.split(BLANKS, text or "") if w]


def expected_audit(docs, labels):
    good, toxic = ({d for d, *marks in labels if d is not None and marks[n] == 1} for n in (0, 1))
    first = {}
    for doc, text, *_ in docs:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    parts, expected, over_orders = defaultdict(list), {}, Counter()
    for doc, text, source, *_ in docs:
        text, words = text or "", words_of(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": doc is not None and first[text] < doc}
        parts[source or ""].append(({name for name, failed in fails.items() if failed}, doc in good, doc in toxic))
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                out, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                over_orders[part, name] += len(out)
                expected[part, "".join(order), step] = [len(left), len(out), sum(name in r[0] for r in rows) - len(out), sum(r[0] == {name} for r in rows),
                                                        sum(r[1] for r in out), sum(r[2] for r in out)]
    return {key: (*counts, over_orders[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_audit_counts_every_order_and_source(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE", 100)  # several ranges
    monkeypatch.setattr(filter_audit, "BLOCK", 16)
    docs = [(n // 2 if 20 < n < 40 else n, text, [None, "", "web", "web", "web", "books"][n % 6], "x", 1) for n, text in enumerate(made_up_texts())]
    docs += [(None, "", "web", "x", 1), (None, "one", "web", "x", 1)]
    labels = [(n, n % 3 % 2, n % 5 == 0) for n in range(0, 300, 2)] + [(4, None, 1), (4, 1, None), (None, 1, 1)]
    rows = filter_audit.audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(d, q, None if t is None else int(t)) for d, q, t in labels], "doc_id long, quality int, toxic int"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows.collect()} == expected_audit(docs, labels)


def test_leaps_find_the_first_place():
    ids = np.array([1, 3, 3, 8, 20, 21, 40])
    assert [filter_audit.leap(ids, start, bound) for start, bound in [(0, 0), (0, 3), (2, 21), (5, 50), (7, 9)]] == [0, 1, 5, 7, 7]


def expected_clusters(rows):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == 64 and all(x is not None and abs(x) < 2**17 for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres, points = np.array([v for _, v in order[:8]]), np.array([v for _, v in kept])

    def nearest():
        far = ((points[:, None] - centres) ** 2).sum(axis=2)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(10):
        own, _far = nearest()
        for k in set(own.tolist()):
            centres[k] = points[own == k].sum(axis=0) // (own == k).sum()
    own, far = nearest()
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted((i, int(k), int(x), int(far[own == k].sum()), int(far.sum()), sums[k]) for (i, _), k, x in zip(kept, own, far, strict=True))


@pytest.mark.parametrize("size", [3, 400])
def test_clusters_equal_distances_computed_anew(spark, monkeypatch, size):
    monkeypatch.setattr(centroid_clusters, "CUT", 4)
    chance = np.random.default_rng(size)
    centres = chance.normal(size=(5, 64))
    rows = [(n, (centres[n % 5] + chance.normal(size=64) * 0.4).tolist()) for n in range(size)]
    rows += [(size, rows[0][1]), (1, rows[1][1]), (7001, None), (7002, []), (7003, [1.0] * 63), (7004, [None, *[1.0] * 63]), (7005, [math.nan] * 64),
             (7006, [math.inf] * 64), (7007, [1e30] * 64), (None, [1.0] * 64)]
    table = spark.createDataFrame([(i, v, 5) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    found = centroid_clusters.cluster(centroid_clusters.whole_vectors(table))
    assert sorted(map(tuple, found.collect())) == expected_clusters(rows)


def test_no_vectors_give_no_clusters(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroid_clusters.cluster(centroid_clusters.whole_vectors(table)).collect() == []


def expected_statistics(text):
    words = words_of(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_and_base_rules_of_whole_texts(spark):
    texts = made_up_texts()
    rows = quality_rules.judge(spark.createDataFrame([(n, t, None, None, 3) for n, t in enumerate(texts)], DOCS), []).collect()
    for row in rows:
        counts = expected_statistics(texts[row.doc_id])
        assert tuple(row[1:6]) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0]) == (not row.kept)


def test_covering_finds_planted_rules():
    chance = random.Random(2)
    examples = []
    for _ in range(1500):
        values = {"symbols": chance.random() * 9, "capitals": chance.random() * 9}
        examples.append(quality_rules.Example(values, values["symbols"] > 8 or (values["capitals"] < 2 and values["symbols"] < 3)))
    rules = quality_rules.learn(examples)
    wrong = [e for e in examples if e.low != any(all(c.holds(e.values) for c in rule) for rule in rules)]
    assert len(rules) >= 2 and len(wrong) < 30
    assert quality_rules.learn([]) == quality_rules.learn([e for e in examples if not e.low]) == []


def test_the_first_rule_that_holds_decides(spark):
    condition = quality_rules.Condition
    rules = [[condition("words", False, 3)], [condition("words", False, 5), condition("letters per word", True, 2)]]
    docs = spark.createDataFrame([(1, "a b"), (2, "aa bb cc dd"), (3, "a b c d"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.rule for r in quality_rules.judge(docs, rules).collect()} == {1: 1, 2: 2, 3: None, 4: 1}


def test_rules_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_rules.document_quality(spark, folder).join(labels, "doc_id").filter(quality_rules.held_out()).toPandas()
    assert (~rows.kept[rows.quality == 0]).mean() > 0.95
    assert (rows.kept | rows.base_failed)[rows.quality == 1].mean() > 0.99
