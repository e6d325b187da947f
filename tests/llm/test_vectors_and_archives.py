"""Vector searches against brute force, and web archives read back.  All rows are made up for the tests."""

import base64
import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa

from feedwright.llm import ball_tree, neighbour_graph, web_archives
from feedwright.llm.storage import new_folder

VECTORS = "vec_id long, embedding array<double>"


def vectors(spark, count=600, size=8):
    points = np.random.default_rng(3).normal(size=(count, size)).round(3)
    points[100:140] = points[7]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [None] * size), (9002, [float("nan")] * size), (9003, [float("inf")] * size), (9004, [])]
    return points, spark.createDataFrame(rows + odd, VECTORS)


def test_largest_products_are_exact(spark):
    points, table = vectors(spark)
    whole = np.floor(points * 1024).astype(np.int64)
    found = ball_tree.largest_products(table, table.filter("vec_id % 100 = 0"), 10).toPandas()
    assert found.query_id.nunique() == 6
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:10]
        assert own.vec_id.tolist() == order and own.score.tolist() == scores[order].tolist()


def test_nearest_by_cosine_finds_nearly_all(spark):
    points, table = vectors(spark)
    found = neighbour_graph.nearest_by_cosine(table, table.filter("vec_id % 50 = 0"), 5).toPandas()
    unit, hits = points / np.linalg.norm(points, axis=1, keepdims=True), 0
    for query, own in found.groupby("query_id"):
        scores = unit @ unit[query]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores.round(12))) if i != query][:5]
        hits += len(set(order) & set(own.vec_id))
    assert found["rank"].max() == 5 and hits / len(found) >= 0.9


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert ball_tree.largest_products(none, none, 3).count() == neighbour_graph.nearest_by_cosine(none, none, 3).count() == 0


def test_pages_return_from_their_archives(spark):
    html = {1: "same", 2: "same", 3: None, 4: "", 5: "é" * 50_000, 6: "same"}
    pages = spark.createDataFrame([(i, f"http://a.example/\r\n{i}" if i > 1 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    packages = web_archives.write_packages(web_archives.plan_records(pages), new_folder(spark, "archives"))
    rows = {r.page_id: r for r in web_archives.read_packages(packages).collect()}
    assert {i: int(r.refers_to) for i, r in rows.items() if r.refers_to is not None} == {1: 6, 2: 6, 3: 4}
    for i, text in html.items():
        payload = (text or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].record_type == ("revisit" if i in (1, 2, 3) else "response")


def test_members_of_a_zip64_archive():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i in range(70_000):  # more members than the plain directory can count
            archive.writestr(f"m{i}", str(i))
    source = pa.PythonFile(io.BytesIO(buffer.getvalue()), mode="r")
    members = web_archives.zip_members(source)
    assert len(members) == 70_000
    assert source.read_at(members["m69999"].size, members["m69999"].start) == b"69999"
