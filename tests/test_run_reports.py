import pytest

from runlens.plans import run_reports as P
from tests.oracle import assert_same

CASES = {
    "workflow_performance": (P.workflow_performance, P.WORKFLOW_PERFORMANCE_SQL),
    "workflow_health": (P.workflow_health, P.WORKFLOW_HEALTH_SQL),
    "average_health": (P.average_health, P.AVERAGE_HEALTH_SQL),
    "tenant_health_rollup": (P.tenant_health_rollup, P.TENANT_HEALTH_ROLLUP_SQL),
    "workflow_counts": (P.workflow_counts, P.WORKFLOW_COUNTS_SQL),
    "execution_kpis": (P.execution_kpis, P.EXECUTION_KPIS_SQL),
    "tenant_kpis": (P.tenant_kpis, P.TENANT_KPIS_SQL),
    "panel_kpis": (P.panel_kpis, P.PANEL_KPIS_SQL),
    "recent_failure_rate": (P.recent_failure_rate, P.RECENT_FAILURE_RATE_SQL),
    "status_breakdown": (P.status_breakdown, P.STATUS_BREAKDOWN_SQL),
    "top_workflows": (P.top_workflows, P.TOP_WORKFLOWS_SQL),
    "top_workflows_panel": (P.top_workflows_panel, P.TOP_WORKFLOWS_PANEL_SQL),
    "top_failed_workflows": (P.top_failed_workflows, P.TOP_FAILED_WORKFLOWS_SQL),
    "top_failed_workflows_panel": (P.top_failed_workflows_panel, P.TOP_FAILED_WORKFLOWS_PANEL_SQL),
    "top_failed_workflows_per_tenant": (P.top_failed_workflows_per_tenant, P.TOP_FAILED_WORKFLOWS_PER_TENANT_SQL),
    "hourly_trend": (P.hourly_trend, P.HOURLY_TREND_SQL),
    "hourly_volume_panel": (P.hourly_volume_panel, P.HOURLY_VOLUME_PANEL_SQL),
    "search_executions": (P.search_executions, P.SEARCH_EXECUTIONS_SQL),
    "list_workflows": (P.list_workflows, P.LIST_WORKFLOWS_SQL),
    "silent_workflows": (P.silent_workflows, P.SILENT_WORKFLOWS_SQL),
    "run_mode_breakdown": (P.run_mode_breakdown, P.RUN_MODE_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, source), source, sql)


SPREAD = {
    "duration_percentiles": (P.duration_percentiles, P.DURATION_PERCENTILES_SQL),
    "approx_daily_active_workflows": (P.approx_daily_active_workflows, P.APPROX_DAILY_ACTIVE_WORKFLOWS_SQL),
    "period_comparison": (P.period_comparison, P.PERIOD_COMPARISON_SQL),
    "daily_series": (P.daily_series, P.DAILY_SERIES_SQL),
}


@pytest.mark.parametrize("name", sorted(SPREAD))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spread_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    job, sql = SPREAD[name]
    assert_same(job(spark, source), source, sql)


def test_approx_percentiles_within_rank_error(spark, sf001):
    from tests.oracle import duckdb_rows

    got = {r.workflow_id: r for r in P.approx_duration_percentiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT workflow_id, list((epoch_us(stopped_at) - epoch_us(started_at)) / 1000.0::DOUBLE) "
                          "FROM (SELECT DISTINCT tenant_id, id, workflow_id, started_at, stopped_at FROM executions "
                          "WHERE workflow_id IS NOT NULL AND started_at IS NOT NULL AND stopped_at IS NOT NULL) GROUP BY 1")
    assert len(got) == len(rows)
    for wid, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[wid]
        assert r.runs == n
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)
        assert r.p50_ms <= r.p95_ms <= r.p99_ms


def test_dashboard_overview(spark, sf001):
    row = P.dashboard_overview(spark, sf001).collect()[0]
    top = {r.rank: r for r in P.top_workflows(spark, sf001).collect()}
    assert [e["rank"] for e in row.top_workflows] == sorted(top)
    for e in row.top_workflows:
        assert (e["workflow_id"], e["count"]) == (top[e["rank"]].workflow_id, top[e["rank"]].execution_count)
    kpi = P.execution_kpis(spark, sf001).collect()[0]
    assert row.total_executions == kpi.total_executions and row.failure_rate == kpi.failure_rate
