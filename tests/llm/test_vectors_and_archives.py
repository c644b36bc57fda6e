"""Vector search against brute force, archives by round trip."""

import gzip
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from runlens.llm import vector_search, warc


def test_top_k_equals_brute_force(spark, monkeypatch):
    """Clusters, many equal vectors and ties, searched in small groups."""
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 60)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 8))
    x = np.concatenate([centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) / 20, np.tile(centres[0], (300, 1))])
    rows = [(i, [float(v) for v in row], "x") for i, row in enumerate(x)]
    odd = [(900, None, "x"), (950, [1.0] * 7 + [None], "x"), (1000, [float("nan")] * 8, "x"), (1050, [float("inf")] * 8, "x"), (None, [1.0] * 8, "x"), (1100, [1.0], "x")]
    vectors = spark.createDataFrame([*rows, rows[50], *odd], "vec_id long, embedding array<double>, score string").repartition(4)
    got = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(x * 256)
    want = []
    for q in range(0, len(x), 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, start=1)]
    assert sorted(map(tuple, got)) == sorted(want)
    few = vector_search.top_k(vectors.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_levels_halve_and_bounds_hold():
    """Every node covers its rows, and no pair of nodes has a product above its bound."""
    rng = np.random.default_rng(4)
    for x in (rng.normal(size=(150, 6)), rng.normal(size=(5, 3))[rng.integers(0, 5, 150)], np.zeros((7, 2)), np.ones((1, 2))):
        order, gaps = vector_search.spread(x)
        assert sorted(order) == list(range(len(x))) and (np.diff(gaps[1:]) <= 1e-9).all()
        tree = vector_search.CoverTree(x[order], gaps)
        assert tree.widths[-1] == len(x)
        scores = tree.vectors @ tree.vectors.T
        for level, (width, at) in enumerate(zip(tree.widths, tree.nodes)):
            centres, m = tree.vectors[:width], tree.measures[level]
            limits = vector_search.bound(centres @ centres.T, m[:, :, None], m[:, None, :])
            assert (scores <= limits[np.ix_(at, at)] + 1e-9).all()


def test_clusters_are_passed_over(spark, monkeypatch):
    """Queries of one cluster meet the data groups of few others."""
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 50)
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    seen = []
    pairs = vector_search.group_pairs
    monkeypatch.setattr(vector_search, "group_pairs", lambda q, d, cells: seen.append((pairs(q, d, cells).count(), q.count() * d.count())) or pairs(q, d, cells))
    rng = np.random.default_rng(2)
    x = np.repeat(np.eye(16) * 3, 50, axis=0) + rng.normal(size=(800, 16)) / 100
    vectors = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    assert vector_search.top_k(vectors, F.col("vec_id") % 10 == 0).count() == 400
    kept, whole = seen[0]
    assert kept < whole / 4


def test_archives_return_what_was_written(spark, tmp_path):
    """Payloads larger than a chunk, repeated, short, empty and null ones."""
    long, page = "<p>é\r\n\r\n</p>" * 400, "<html>" + "same " * 40
    rows = [(5, "u5", page), (3, "u3\r\nX: y", page), (9, None, page), (1, "u", "tiny"), (2, "u", "tiny"), (4, "u", None), (6, "u", ""), (7, "u", long), (None, "u", page)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, record_type string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(warc.archive_records(pages, chunk_bytes=1000), path)
    chunks = warc.read_archives(spark, path)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.payloads_read(chunks).collect()}

    def of(text, kind="response", first=None):
        data = (text or "").encode()
        return len(data), hashlib.sha256(data).hexdigest(), kind, first

    assert got == {
        3: of(page), 5: of(page, "revisit", 3), 9: of(page, "revisit", 3), None: of(page),
        1: of("tiny"), 2: of("tiny"), 4: of(None), 6: of(""), 7: of(long),
    }
    small = spark.read.format("warc").option("chunkBytes", 700).load(path).filter("record_id = 'urn:page:7'").orderBy("chunk_no").collect()
    assert len(small) > 5 and b"".join(bytes(c.data) for c in small) == long.encode()
    assert hashlib.sha256(long.encode()[:700]).hexdigest() == small[0].sha256_so_far
    files = [f for f in os.listdir(path) if f.endswith(".warc.gz")]
    assert files and all(gzip.open(os.path.join(path, f)).read(8) == b"WARC/1.1" for f in files)


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(none), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
