"""Distributed ranking and exact percentiles across many partitions."""

import random

from pyspark.sql import functions as F

from runlens.operators.ranking import exact_percentiles, global_rank, rank_within


def _percentile(values, p):
    values = sorted(values)
    pos = 1 + p * (len(values) - 1)
    lo, hi = int(pos), min(int(pos) + (pos > int(pos)), len(values))
    return values[lo - 1] + (values[hi - 1] - values[lo - 1]) * (pos - int(pos))


def test_ranks_span_partitions(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(9)
    ranked = global_rank(df, [F.asc("v"), F.asc("id")]).collect()
    want = {r[0]: k for k, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])), start=1)}
    assert {r.id: r["rank"] for r in ranked} == want
    within = rank_within(df, ["g"], [F.desc("v"), F.asc("id")], "pos").collect()
    for g in ("a", "b", "c", None):
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        got = {r.id: r.pos for r in within if r.g == g}
        assert got == {r[0]: k for k, r in enumerate(members, start=1)}


def test_exact_percentiles_match_interpolation(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y"]), rng.uniform(-5, 100)) for _ in range(1500)] + [("z", 4.0)]
    df = spark.createDataFrame(rows, "g string, d double").repartition(5)
    got = {r.g: r for r in exact_percentiles(df, "d", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, by=["g"]).collect()}
    for g in ("x", "y", "z"):
        vals = [d for k, d in rows if k == g]
        assert got[g].n == len(vals)
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert abs(got[g][name] - _percentile(vals, p)) < 1e-9
    whole = exact_percentiles(df, "d", {"p50": 0.5}).collect()[0]
    assert abs(whole.p50 - _percentile([d for _, d in rows], 0.5)) < 1e-9
    empty = exact_percentiles(df.filter("d > 1000"), "d", {"p50": 0.5}).collect()[0]
    assert empty.n == 0 and empty.p50 is None


def test_pages_and_group_limits(spark):
    from runlens.operators.ranking import top_k, top_k_per_group

    rows = [(i, f"g{i % 3}", (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(6)
    order = [F.desc("v"), F.asc("id")]
    page2 = top_k(df, order, 5, offset=5).collect()
    want = sorted(rows, key=lambda r: (-r[2], r[0]))[5:10]
    assert [(r["rank"], r.id) for r in page2] == [(k, r[0]) for k, r in enumerate(want, start=6)]
    top = top_k_per_group(df, ["g"], order, 4).collect()
    for g in ("g0", "g1", "g2"):
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))[:4]
        assert sorted((r["rank"], r.id) for r in top if r.g == g) == [(k, r[0]) for k, r in enumerate(members, start=1)]


def test_broadcast_only_below_the_row_bound(spark):
    from runlens.sources.tables import sized_broadcast

    small = spark.createDataFrame([(i, f"n{i}") for i in range(3)], "k int, name string")
    big = spark.range(100).select((F.col("id") % 3).cast("int").alias("k"))
    hinted = sized_broadcast(small, max_rows=3)
    refused = sized_broadcast(small, max_rows=2)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in refused._jdf.queryExecution().analyzed().toString().lower()
    assert big.join(hinted, "k").count() == big.join(refused, "k").count() == 100


def test_percentiles_with_one_value_in_most_rows(spark):
    values = [1.0] * 5000 + [float(i) for i in range(2, 300)]
    df = spark.createDataFrame([(v,) for v in values], "d double").repartition(7)
    got = exact_percentiles(df, "d", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).first()
    assert got.n == len(values)
    assert [got.p50, got.p95, got.p99] == [_percentile(values, p) for p in (0.5, 0.95, 0.99)]
