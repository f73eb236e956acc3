"""Archives read back as written; neighbours against brute force."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.neighbours import Forest, search
from starloom.llm.warc import read_archives, write_archives
from starloom.session import scratch_path


def test_archives_round_trip(spark):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60, "<b>x</b>" * 200
    rows = [(1, "http://a/ b\nc", long), (2, None, long), (9, "", long), (9, "", long), (3, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), (7, "u", other), (None, "u", other), (8, "u", "\r\n\r\n" * 500)]
    folder = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder, records_per_file=2)
    got = sorted((tuple(r) for r in read_archives(spark, folder).collect()), key=lambda r: r[0] or 0)
    assert len(got) == len(rows)
    originals = {1: 9, 2: 9, None: 7}
    for (page, url, html), r in zip(sorted(rows, key=lambda r: r[0] or 0), got):
        data = (html or "").encode()
        assert (r[0], r[3], r[4], r[5]) == (page, len(data), hashlib.sha1(data).hexdigest(), originals.get(page))
        assert (r[2], None if r[6] is None else bytes(r[6])) == (("revisit", None) if page in originals else ("response", data))
        assert r[1] == (url or "about:blank").replace(" ", "%20").replace("\n", "%20")
    folder = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def nearest(rows, query, k):
    v = dict(rows)[query]
    score = {i: float((w * v).sum() / (np.sqrt((w * w).sum()) * np.sqrt((v * v).sum()))) for i, w in rows if i != query}
    return sorted(score, key=lambda i: (-score[i], i))[:k]


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    points = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    points[100:400] = points[100]  # many copies
    rows = [(i, p.astype(float)) for i, p in enumerate(points)]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [float("nan")] * 16), (5200, [None] + [1.0] * 15), (5250, [1.0])]
    table = spark.createDataFrame([(i, p.tolist(), 1) for i, p in rows] + [(i, p, 1) for i, p in odd],
                                  "vec_id long, embedding array<float>, rank int")
    asks = F.col("vec_id") % 50 == 0
    got = {}
    for r in search(table, asks, like=Forest(trees=8, sample=1000, leaf=40, share=0.1, block=50)).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 3000, 50))
    hits = sum(len(set(found) & set(nearest(rows, q, 5))) for q, found in got.items())
    assert hits >= 0.9 * 5 * len(got)
    assert got[150] == [100, 101, 102, 103, 104] and got[100] == [101, 102, 103, 104, 105]
    few = table.where("vec_id < 3 or vec_id >= 5000")
    assert [r["vec_id"] for r in search(few, asks).orderBy("rank").collect()] == nearest(rows[:3], 0, 5)
    assert search(table.limit(0), asks).count() == 0
