import pytest
from runlens.plans import failure_reports as P
from runlens.session import table_path
from tests.oracle import assert_same, duckdb_rows


def _failed_runs(folder):
    _, rows = duckdb_rows(
        folder,
        "SELECT DISTINCT tenant_id, id, workflow_id, status, data, started_at FROM executions "
        "WHERE lower(status) IN ('error','failed')",
    )
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failure_insights(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(P.failure_insights(spark, source), source, P.FAILURE_INSIGHTS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_list_failures_page(spark, request, folder):
    source = request.getfixturevalue(folder)
    page = P.list_failures(spark, source).collect()
    detailed = P.list_failures_detailed(spark, source).collect()
    assert [r["rank"] for r in page] == list(range(1, len(page) + 1))
    assert len(page) <= 50 and len(detailed) <= 50
    _, known = duckdb_rows(source, "SELECT count(*) FROM (SELECT DISTINCT e.tenant_id, e.id FROM executions e "
                           "JOIN workflows w ON w.id = e.workflow_id WHERE lower(e.status) IN ('error','failed'))")
    assert len(page) == min(50, known[0][0])
    assert all(r.workflow_name is not None for r in page)
    starts = [r.started_at for r in detailed]
    nn = [s for s in starts if s is not None]
    assert nn == sorted(nn, reverse=True)
    assert all(len(r.error_message) <= 180 for r in page)


def test_error_signatures_cover_all_failures(spark, sf001):
    sig = P.error_signatures(spark, sf001).collect()
    total = sum(r.failures for r in sig)
    assert total == len(_failed_runs(sf001))
    assert len({(r.failed_node, r.error_type, r.short_message) for r in sig}) == len(sig)


def test_failure_events_idempotent(spark, sf001):
    first = P.failure_events(spark, sf001)
    n = first.count()
    assert n > 0
    assert first.select("customer_id", "execution_id").distinct().count() == n
    stored = spark.read.parquet(table_path(spark, "activity_logs")).count()
    P.failure_events(spark, sf001).count()
    assert spark.read.parquet(table_path(spark, "activity_logs")).count() == stored
