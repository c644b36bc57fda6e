"""Jobs that follow runs through time: outages, runs in progress, stored summaries."""

import datetime as dt
from collections import defaultdict

import pytest
from runlens.operators import runs as R
from runlens.operators.ranking import running
from runlens.plans import failure_reports, run_reports
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("how", ["sum", "max"])
@pytest.mark.parametrize("before", [False, True])
def test_running_values_continue_across_partitions(spark, how, before):
    rows = [("a" if i % 5 else None, i, (i * 7) % 11 if i % 3 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, i int, v long").repartition(7)
    got = {r.i: r.t for r in running(df, ["g"], ["i"], "v", "t", how, before).collect()}
    seen = defaultdict(list)
    for g, i, v in rows:
        values = [x for x in seen[g] + ([] if before else [v]) if x is not None]
        assert got[i] == ((sum(values) if how == "sum" else max(values)) if values else None)
        seen[g].append(v)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_concurrency_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same(run_reports.run_concurrency(spark, source), source, run_reports.RUN_CONCURRENCY_SQL)


def test_concurrency_of_long_tied_and_repeated_runs(spark):
    def at(hours):
        return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)

    spans = [
        ("a", 0, 24), ("a", 24, 25), ("a", 23.5, 80), ("a", 24, 24.5), ("a", 30, 30.25), ("a", 30.25, 31), ("b", 5, 2000),
        ("b", 71.9, 72), ("b", 72, 72.1), ("b", 72, 72), ("b", 73, 70), ("b", None, 73), ("b", 73, None), ("c", 24.2, 24.3),
    ]
    rows = [(i // 2, t, None if a is None else at(a), None if b is None else at(b)) for i, (t, a, b) in enumerate(spans) for _ in range(1 + i % 2)]
    runs = spark.createDataFrame(rows, "id long, tenant_id string, started_at timestamp, stopped_at timestamp").repartition(5)
    expected = {}
    for tenant in ("a", "b", "c", None):
        mine = [(a, b) for t, a, b in spans if tenant in (t, None) and a is not None and b is not None and a < b]
        for day in {a // 24 for a, _ in mine}:
            started = [(a, b) for a, b in mine if a // 24 == day]
            below, first = min((-sum(c <= a < d for c, d in mine), a) for a, _ in started)
            ms = sum((at(b) - at(a)).total_seconds() for a, b in started) * 1000
            expected[tenant, at(day * 24).date()] = (len(started), -below, at(first).replace(tzinfo=None), ms)
    found = R.run_concurrency(runs).selectExpr("*", "date_format(peak_at, 'yyyy-MM-dd HH:mm:ss') AS peak").collect()
    got = {(r.tenant_id, r.day): (r.runs, r.peak_runs, dt.datetime.fromisoformat(r.peak), pytest.approx(r.run_ms)) for r in found}
    assert len(found) == len(got) and got == expected
    assert R.run_concurrency(runs.limit(0)).count() == 0


def test_concurrency_adds_up_slices_of_time_not_runs(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(R, "running", lambda df, *args, **kwargs: (sizes.append(df.count()), running(df, *args, **kwargs))[1])
    runs = spark.range(5_000).selectExpr("id", "'t' AS tenant_id", "timestamp_seconds(1769904000 + id) AS started_at", "timestamp_seconds(1769904009 + id) AS stopped_at")
    assert sorted((r.tenant_id or "", r.runs, r.peak_runs) for r in R.run_concurrency(runs).collect()) == [("", 5_000, 9), ("t", 5_000, 9)]
    assert sizes == [3]  # a day of the tenant and two hours of the platform


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outages_match_sql_and_diagnosis(spark, request, folder):
    source = request.getfixturevalue(folder)
    outages = failure_reports.workflow_outages(spark, source)
    assert assert_same(outages.drop("failed_node", "error_type"), source, failure_reports.OUTAGE_TIMES_SQL)
    details = {(r.tenant_id, r.id): (r.failed_node, r.error_type) for r in failure_reports.failure_details(spark, source).collect()}
    _, runs = duckdb_rows(source, "SELECT DISTINCT tenant_id, workflow_id, started_at, id FROM executions WHERE lower(status) IN ('error', 'failed')")
    at_start = defaultdict(set)
    for tenant, workflow, started, run in runs:
        if started is not None:
            at_start[tenant, workflow, started.replace(tzinfo=None)].add(details[tenant, run])
    for o in outages.collect():
        assert (o.failed_node, o.error_type) in at_start[o.tenant_id, o.workflow_id, o.began_at.replace(tzinfo=None)]


PERIODS_SQL = """
WITH f AS (SELECT DISTINCT tenant_id, id, workflow_id, started_at, (epoch_us(stopped_at) - epoch_us(started_at)) / 1000.0::DOUBLE AS d
           FROM executions WHERE workflow_id IS NOT NULL AND started_at IS NOT NULL AND stopped_at IS NOT NULL)
SELECT workflow_id, p, date_trunc(p, started_at)::DATE, list(d) FROM f, (VALUES ('week'), ('month')) v(p) GROUP BY ALL
"""


def assert_within_one_percent(row, values):
    n = len(values)
    assert row.runs == n and row.p50_ms <= row.p95_ms <= row.p99_ms
    for p, found in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
        assert found in values
        assert sum(v < found for v in values) <= (p + 0.01) * n and sum(v <= found for v in values) >= (p - 0.01) * n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_period_percentiles_stay_within_one_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {(r.workflow_id, r.period, r.period_start): r for r in run_reports.period_duration_percentiles(spark, source).collect()}
    _, expected = duckdb_rows(source, PERIODS_SQL)
    assert len(got) == len(expected)
    for workflow, period, start, values in expected:
        assert_within_one_percent(got[workflow, period, start], values)


def test_period_percentiles_of_many_runs(spark):
    runs = spark.range(60_000).selectExpr(
        "id", "'t' AS tenant_id", "'w' AS workflow_id", "timestamp_seconds(1769904000 + id * 37) AS started_at", "(id * 7919) % 60013 AS ms"
    ).selectExpr("*", "timestamp_micros(unix_micros(started_at) + ms * 1000) AS stopped_at")
    [month] = R.period_duration_percentiles(R.daily_duration_summaries(runs)).filter("period = 'month'").collect()
    assert_within_one_percent(month, [float((i * 7919) % 60013) for i in range(60_000)])
