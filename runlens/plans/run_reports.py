"""Run-analytics jobs: each reads a table folder, runs one operator with the
standard parameters and returns the report.

Each ``*_SQL`` constant states the same report in plain SQL over tables
registered under their own names; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import runs as R
from runlens.plans.common import AS_OF, AS_OF_SQL, open_tables
from runlens.sources.tables import write_snapshot

_RUNS_SQL = (
    "runs AS (SELECT DISTINCT tenant_id, id, workflow_id, status, started_at, stopped_at FROM executions)"
)
_DUR_US = (
    "CASE WHEN started_at IS NOT NULL AND stopped_at IS NOT NULL "
    "THEN epoch_us(stopped_at) - epoch_us(started_at) ELSE 0 END"
)
_FAILED = "lower(status) IN ('error', 'failed')"


def _rate(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN ((20000 * {n} + {d}) // (2 * {d})) / 100.0 ELSE 0.0 END"


# ----------------------------------------------------------- performance


def workflow_performance(spark: SparkSession, source: str) -> DataFrame:
    """Per workflow: run counts by outcome, mean duration and latest run."""
    t = open_tables(spark, source)
    return R.workflow_performance(t.workflows, t.executions)


WORKFLOW_PERFORMANCE_SQL = f"""
WITH {_RUNS_SQL},
per AS (
  SELECT workflow_id, count(*) AS total,
         count(*) FILTER (WHERE status = 'success') AS ok,
         count(*) FILTER (WHERE {_FAILED}) AS bad,
         count(*) FILTER (WHERE status = 'running') AS running,
         sum({_DUR_US}) AS sum_us,
         max(started_at) AS last_execution
  FROM runs WHERE workflow_id IS NOT NULL GROUP BY workflow_id)
SELECT w.id AS workflow_id, w.name AS workflow_name, w.active,
       coalesce(total, 0) AS total_executions, coalesce(ok, 0) AS successful_executions,
       coalesce(bad, 0) AS failed_executions, coalesce(running, 0) AS running_executions,
       CASE WHEN total > 0 THEN sum_us::DOUBLE / (total * 1000.0::DOUBLE) ELSE 0.0 END AS avg_duration_ms,
       last_execution,
       (SELECT max(r.status) FROM runs r
         WHERE r.workflow_id = w.id AND r.started_at = per.last_execution) AS last_status
FROM workflows w LEFT JOIN per ON per.workflow_id = w.id
"""


def _health_sql(perf: str) -> str:
    return f"""
WITH perf AS ({perf}),
r AS (
  SELECT *, CASE WHEN total_executions > 0 THEN successful_executions::DOUBLE / total_executions * 100.0 ELSE 0.0 END AS sr,
            CASE WHEN total_executions > 0 THEN failed_executions::DOUBLE / total_executions * 100.0 ELSE 0.0 END AS fr
  FROM perf),
s AS (
  SELECT *, least(greatest(sr / 2
     + CASE WHEN avg_duration_ms > 0 AND avg_duration_ms < 30000 THEN 20 WHEN avg_duration_ms < 60000 THEN 10 ELSE 0 END
     + CASE WHEN fr < 5 THEN 30 WHEN fr < 15 THEN 15 ELSE 0 END, 0.0), 100.0) AS raw
  FROM r)
SELECT workflow_id, workflow_name, total_executions, successful_executions, failed_executions,
       avg_duration_ms, sr AS success_rate, fr AS failure_rate,
       CASE WHEN total_executions > 0 THEN floor(raw + 0.5)::INTEGER END AS health_score,
       CASE WHEN total_executions = 0 THEN 'No Data' WHEN raw >= 90 THEN 'Excellent'
            WHEN raw >= 70 THEN 'Healthy' WHEN raw >= 50 THEN 'Warning' ELSE 'Critical' END AS health_category
FROM s
"""


def workflow_health(spark: SparkSession, source: str) -> DataFrame:
    """Flagship: 0-100 health score and category of every workflow.

    The scores are written as the health snapshot table and the stored snapshot
    is returned.
    """
    t = open_tables(spark, source)
    health = R.workflow_health(t.workflows, t.executions)
    return write_snapshot(health, spark, "workflow_health")


WORKFLOW_HEALTH_SQL = _health_sql(WORKFLOW_PERFORMANCE_SQL)


def average_health(spark: SparkSession, source: str) -> DataFrame:
    """Platform-wide average health score, idle workflows included."""
    t = open_tables(spark, source)
    return R.average_health(R.workflow_health(t.workflows, t.executions))


AVERAGE_HEALTH_SQL = f"""
WITH h AS ({WORKFLOW_HEALTH_SQL})
SELECT count(*) AS workflows, count(health_score) AS scored,
       CASE WHEN count(*) > 0 THEN floor(coalesce(sum(health_score), 0)::DOUBLE / count(*) + 0.5)::INTEGER ELSE 0 END AS average_health
FROM h
"""


def tenant_health_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Per tenant: workflows by health category and the average score."""
    t = open_tables(spark, source)
    return R.tenant_health_rollup(t.workflows, R.workflow_health(t.workflows, t.executions))


TENANT_HEALTH_ROLLUP_SQL = f"""
WITH h AS ({WORKFLOW_HEALTH_SQL})
SELECT w.tenant_id, count(*) AS workflows,
  count(*) FILTER (WHERE health_category = 'Excellent') AS excellent,
  count(*) FILTER (WHERE health_category = 'Healthy') AS healthy,
  count(*) FILTER (WHERE health_category = 'Warning') AS warning,
  count(*) FILTER (WHERE health_category = 'Critical') AS critical,
  count(*) FILTER (WHERE health_category = 'No Data') AS no_data,
  floor(coalesce(sum(health_score), 0)::DOUBLE / count(*) + 0.5)::INTEGER AS average_health
FROM h JOIN workflows w ON w.id = h.workflow_id GROUP BY w.tenant_id
"""


# ------------------------------------------------------------------ KPIs


def workflow_counts(spark: SparkSession, source: str) -> DataFrame:
    """All, active and inactive workflows per tenant and overall."""
    return R.workflow_counts(open_tables(spark, source).workflows)


WORKFLOW_COUNTS_SQL = """
SELECT tenant_id, count(*) AS total_workflows,
       count(*) FILTER (WHERE active) AS active_workflows,
       count(*) FILTER (WHERE active IS NOT TRUE) AS inactive_workflows
FROM workflows GROUP BY ROLLUP (tenant_id)
"""


def execution_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Headline run KPIs as of the reporting time."""
    return R.execution_kpis(open_tables(spark, source).executions, AS_OF)


def _kpi_sql(by: str = "") -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    return f"""
WITH {_RUNS_SQL},
k AS (
  SELECT {sel}count(*) AS total_executions,
    count(*) FILTER (WHERE status = 'success') AS successful_executions,
    count(*) FILTER (WHERE {_FAILED}) AS failed_executions,
    count(*) FILTER (WHERE status = 'running') AS running_executions,
    count(*) FILTER (WHERE started_at >= {AS_OF_SQL} - INTERVAL 24 HOUR) AS last_24h,
    count(*) FILTER (WHERE started_at >= {AS_OF_SQL} - INTERVAL 7 DAY) AS last_7d,
    coalesce(sum({_DUR_US}), 0) AS sum_us
  FROM runs {grp})
SELECT {sel}total_executions, successful_executions, failed_executions, running_executions, last_24h, last_7d,
  CASE WHEN total_executions > 0 THEN sum_us::DOUBLE / (total_executions * 1000.0::DOUBLE) ELSE 0.0 END AS avg_duration_ms,
  {_rate('successful_executions', 'total_executions')} AS success_rate,
  {_rate('failed_executions', 'total_executions')} AS failure_rate
FROM k
"""


EXECUTION_KPIS_SQL = _kpi_sql()


def tenant_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Headline run KPIs for every tenant in one job."""
    return R.execution_kpis(open_tables(spark, source).executions, AS_OF, by=("tenant_id",))


TENANT_KPIS_SQL = _kpi_sql("tenant_id")


def panel_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Dashboard variant of the run KPIs."""
    return R.panel_kpis(open_tables(spark, source).executions)


PANEL_KPIS_SQL = f"""
WITH {_RUNS_SQL}
SELECT count(*) AS total_executions,
  count(*) FILTER (WHERE status = 'success') AS successful_executions,
  count(*) FILTER (WHERE status = 'error') AS failed_executions,
  count(*) FILTER (WHERE status = 'running') AS running_executions,
  sum({_DUR_US}) FILTER (WHERE stopped_at IS NOT NULL)::DOUBLE
     / (count(*) FILTER (WHERE stopped_at IS NOT NULL) * 1000.0::DOUBLE) AS avg_duration_ms,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status = 'error') * 100.0::DOUBLE / count(*) ELSE 0.0 END AS failure_rate
FROM runs
"""


def recent_failure_rate(spark: SparkSession, source: str) -> DataFrame:
    """Failed share of runs started in the trailing seven days."""
    return R.recent_failure_rate(open_tables(spark, source).executions, AS_OF, days=7)


RECENT_FAILURE_RATE_SQL = f"""
WITH {_RUNS_SQL},
k AS (SELECT count(*) AS total_runs, count(*) FILTER (WHERE {_FAILED}) AS failed_runs
      FROM runs WHERE started_at >= {AS_OF_SQL} - INTERVAL 7 DAY)
SELECT total_runs, failed_runs, {_rate('failed_runs', 'total_runs')} AS failure_rate FROM k
"""


def status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Successful, failed and running run counts as three rows."""
    return R.status_breakdown(open_tables(spark, source).executions)


STATUS_BREAKDOWN_SQL = f"""
WITH {_RUNS_SQL}
SELECT 'Successful' AS status_label, count(*) FILTER (WHERE status = 'success') AS run_count FROM runs
UNION ALL SELECT 'Failed', count(*) FILTER (WHERE status = 'error') FROM runs
UNION ALL SELECT 'Running', count(*) FILTER (WHERE status = 'running') FROM runs
"""


# ----------------------------------------------------------------- top-k


def top_workflows(spark: SparkSession, source: str) -> DataFrame:
    """The ten busiest active workflows."""
    t = open_tables(spark, source)
    return R.top_workflows(t.workflows, t.executions, k=10)


def _top_sql(count_filter: str, name: str, where: str, order: str, keep_zero: bool, k: int = 10) -> str:
    join = "LEFT JOIN" if keep_zero else "JOIN"
    having = "" if keep_zero else f"WHERE coalesce(c.n, 0) > 0"
    return f"""
WITH {_RUNS_SQL},
c AS (SELECT workflow_id, count(*) FILTER (WHERE {count_filter}) AS n FROM runs GROUP BY workflow_id),
j AS (SELECT w.id AS workflow_id, w.name AS workflow_name, coalesce(c.n, 0) AS {name}
      FROM workflows w {join} c ON c.workflow_id = w.id {having} {('AND ' if having else 'WHERE ') + where if where else ''})
SELECT (row_number() OVER (ORDER BY {order}))::INTEGER AS rank, workflow_id, workflow_name, {name}
FROM j ORDER BY rank LIMIT {k}
"""


TOP_WORKFLOWS_SQL = _top_sql("TRUE", "execution_count", "w.active", "execution_count DESC, workflow_id", False)


def top_workflows_panel(spark: SparkSession, source: str) -> DataFrame:
    """Busiest workflows, panel form: every workflow is a candidate, zeros kept."""
    t = open_tables(spark, source)
    return R.top_workflows(t.workflows, t.executions, k=10, active_only=False, keep_zero=True)


TOP_WORKFLOWS_PANEL_SQL = _top_sql("TRUE", "execution_count", "", "execution_count DESC, workflow_id", True)


def top_failed_workflows(spark: SparkSession, source: str) -> DataFrame:
    """The ten workflows with most failed runs, active or not."""
    t = open_tables(spark, source)
    return R.top_failed_workflows(t.workflows, t.executions, k=10)


TOP_FAILED_WORKFLOWS_SQL = _top_sql(_FAILED, "failure_count", "", "failure_count DESC, workflow_name, workflow_id", False)


def top_failed_workflows_panel(spark: SparkSession, source: str) -> DataFrame:
    """Most failing workflows, panel form: exactly 'error', zeros kept."""
    t = open_tables(spark, source)
    return R.top_failed_workflows(t.workflows, t.executions, k=10, strict=True, keep_zero=True)


TOP_FAILED_WORKFLOWS_PANEL_SQL = _top_sql("status = 'error'", "failure_count", "", "failure_count DESC, workflow_id", True)


def top_failed_workflows_per_tenant(spark: SparkSession, source: str) -> DataFrame:
    """Every tenant's three most failing workflows."""
    t = open_tables(spark, source)
    return R.top_failed_workflows_per_tenant(t.workflows, t.executions, k=3)


TOP_FAILED_WORKFLOWS_PER_TENANT_SQL = f"""
WITH {_RUNS_SQL},
c AS (SELECT workflow_id, count(*) AS n FROM runs WHERE {_FAILED} GROUP BY workflow_id),
j AS (SELECT w.tenant_id, w.id AS workflow_id, w.name AS workflow_name, c.n AS failure_count,
             row_number() OVER (PARTITION BY w.tenant_id ORDER BY c.n DESC, w.name, w.id) AS rn
      FROM workflows w JOIN c ON c.workflow_id = w.id)
SELECT tenant_id, rn::INTEGER AS rank, workflow_id, workflow_name, failure_count FROM j WHERE rn <= 3
"""


# ---------------------------------------------------------------- trends


def hourly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Runs per start hour over the trailing 24 hours."""
    from datetime import timedelta

    return R.hourly_trend(open_tables(spark, source).executions, AS_OF - timedelta(hours=24))


HOURLY_TREND_SQL = f"""
WITH {_RUNS_SQL}
SELECT date_trunc('hour', started_at) AS hour, count(*) AS total,
       count(*) FILTER (WHERE status = 'success') AS successful,
       count(*) FILTER (WHERE {_FAILED}) AS failed
FROM runs WHERE started_at >= {AS_OF_SQL} - INTERVAL 24 HOUR GROUP BY 1
"""


def hourly_volume_panel(spark: SparkSession, source: str) -> DataFrame:
    """Total runs per start hour over February 2026."""
    trend = R.hourly_trend(open_tables(spark, source).executions, "2026-02-01T00:00:00Z", AS_OF)
    return trend.select("hour", F.col("total").alias("value"))


HOURLY_VOLUME_PANEL_SQL = f"""
WITH {_RUNS_SQL}
SELECT date_trunc('hour', started_at) AS hour, count(*) AS value FROM runs
WHERE started_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND started_at < {AS_OF_SQL} GROUP BY 1
"""


def search_executions(spark: SparkSession, source: str) -> DataFrame:
    """First page of 'error' runs started in the first half of February 2026."""
    t = open_tables(spark, source)
    return R.search_executions(
        t.executions,
        t.workflows,
        status="error",
        start="2026-02-01T00:00:00Z",
        end="2026-02-14T23:59:59.999999Z",
        limit=50,
    )


SEARCH_EXECUTIONS_SQL = f"""
WITH {_RUNS_SQL},
j AS (SELECT r.tenant_id, r.id, r.workflow_id, w.name AS workflow_name, r.status, r.started_at, r.stopped_at,
             ({_DUR_US}) / 1000.0::DOUBLE AS duration_ms
      FROM runs r JOIN workflows w ON w.id = r.workflow_id
      WHERE r.status = 'error' AND r.started_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
        AND r.started_at <= TIMESTAMPTZ '2026-02-14 23:59:59.999999+00')
SELECT (row_number() OVER (ORDER BY started_at DESC NULLS FIRST, tenant_id, id DESC))::INTEGER AS rank, *
FROM j ORDER BY rank LIMIT 50
"""


# ------------------------------------------------------ overview and spread


def dashboard_overview(spark: SparkSession, source: str) -> DataFrame:
    """One overview record (workflow counts, KPIs, top-10 lists); the record is
    stored and also exported as a JSON document."""
    from runlens.session import table_path

    t = open_tables(spark, source)
    stored = write_snapshot(R.overview(t.workflows, t.executions, AS_OF), spark, "dashboard_overview")
    stored.coalesce(1).write.mode("overwrite").json(table_path(spark, "dashboard_overview_json"))
    return stored


def duration_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Exact p50, p95, p99 and mean duration of finished runs."""
    return R.duration_percentiles(open_tables(spark, source).executions)


_FINISHED_SQL = (
    "fin AS (SELECT (epoch_us(stopped_at) - epoch_us(started_at)) / 1000.0::DOUBLE AS d, * FROM "
    "(SELECT DISTINCT tenant_id, id, workflow_id, status, started_at, stopped_at FROM executions) "
    "WHERE started_at IS NOT NULL AND stopped_at IS NOT NULL)"
)

DURATION_PERCENTILES_SQL = f"""
WITH {_FINISHED_SQL}
SELECT count(*) AS runs, quantile_cont(d, 0.5) AS p50_ms, quantile_cont(d, 0.95) AS p95_ms,
       quantile_cont(d, 0.99) AS p99_ms, avg(d) AS avg_ms
FROM fin
"""


def approx_duration_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate per-workflow p50, p95 and p99 of finished-run durations."""
    return R.approx_duration_percentiles(open_tables(spark, source).executions)


def period_duration_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Run durations of every workflow per week and month.  One summary per workflow
    and day is stored; the percentiles come from the stored summaries."""
    t = open_tables(spark, source)
    return R.period_duration_percentiles(write_snapshot(R.daily_duration_summaries(t.executions), spark, "daily_durations"))


def run_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Most runs in progress at once per tenant and day, and for all tenants."""
    return R.run_concurrency(open_tables(spark, source).executions)


RUN_CONCURRENCY_SQL = """
WITH r AS (SELECT DISTINCT tenant_id, id, started_at, stopped_at FROM executions WHERE stopped_at > started_at),
a AS (SELECT tenant_id, started_at, stopped_at FROM r UNION ALL SELECT NULL, started_at, stopped_at FROM r),
c AS (SELECT tenant_id, started_at AS moment, 1 AS change, epoch_us(stopped_at) - epoch_us(started_at) AS us FROM a
      UNION ALL SELECT tenant_id, stopped_at, -1, NULL FROM a),
l AS (SELECT *, sum(change) OVER (PARTITION BY tenant_id ORDER BY moment) AS level FROM c)
SELECT tenant_id, moment::DATE AS day, count(*) AS runs, max(level)::BIGINT AS peak_runs,
  arg_max(moment, (level, -epoch_us(moment))) AS peak_at, sum(us)::DOUBLE / 1000.0::DOUBLE AS run_ms
FROM l WHERE change = 1 GROUP BY 1, 2
"""


def approx_daily_active_workflows(spark: SparkSession, source: str) -> DataFrame:
    """Runs and distinct workflows per UTC day."""
    return R.daily_active_workflows(open_tables(spark, source).executions)


APPROX_DAILY_ACTIVE_WORKFLOWS_SQL = """
SELECT started_at::DATE AS day, count(*) AS runs, count(DISTINCT workflow_id) AS active_workflows
FROM (SELECT DISTINCT tenant_id, id, workflow_id, started_at FROM executions WHERE started_at IS NOT NULL)
GROUP BY 1
"""


def period_comparison(spark: SparkSession, source: str) -> DataFrame:
    """The last seven days against the seven before."""
    return R.period_comparison(open_tables(spark, source).executions, AS_OF, days=7)


PERIOD_COMPARISON_SQL = f"""
WITH r AS (SELECT DISTINCT tenant_id, id, status, started_at, stopped_at FROM executions
           WHERE started_at >= {AS_OF_SQL} - INTERVAL 14 DAY AND started_at < {AS_OF_SQL}),
p AS (SELECT CASE WHEN started_at >= {AS_OF_SQL} - INTERVAL 7 DAY THEN 'current' ELSE 'previous' END AS period, * FROM r),
s AS (SELECT period, count(*)::DOUBLE AS runs,
        CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status = 'success') * 100.0::DOUBLE / count(*) END AS success_rate,
        quantile_cont((epoch_us(stopped_at) - epoch_us(started_at)) / 1000.0::DOUBLE, 0.5) FILTER (WHERE stopped_at IS NOT NULL) AS median_duration_ms,
        count(*) FILTER (WHERE lower(status) IN ('error', 'failed'))::DOUBLE AS failures
      FROM p GROUP BY period),
c AS (SELECT * FROM (SELECT 'current' AS period UNION ALL SELECT 'previous') LEFT JOIN s USING (period)),
m AS (SELECT 'runs' AS metric,
        (SELECT coalesce(runs, 0) FROM c WHERE period = 'current') AS current,
        (SELECT coalesce(runs, 0) FROM c WHERE period = 'previous') AS previous
      UNION ALL SELECT 'success_rate', (SELECT success_rate FROM c WHERE period = 'current'), (SELECT success_rate FROM c WHERE period = 'previous')
      UNION ALL SELECT 'median_duration_ms', (SELECT median_duration_ms FROM c WHERE period = 'current'), (SELECT median_duration_ms FROM c WHERE period = 'previous')
      UNION ALL SELECT 'failures', (SELECT coalesce(failures, 0) FROM c WHERE period = 'current'), (SELECT coalesce(failures, 0) FROM c WHERE period = 'previous'))
SELECT metric, current, previous,
  CASE WHEN metric = 'runs' THEN CASE WHEN previous <> 0 THEN (current - previous) * 100.0::DOUBLE / previous END
       ELSE current - previous END AS change
FROM m
"""


def daily_series(spark: SparkSession, source: str) -> DataFrame:
    """Daily runs over the last seven days, filled, scaled, with the peak marked."""
    return R.daily_series(open_tables(spark, source).executions, AS_OF, days=7)


DAILY_SERIES_SQL = f"""
WITH cal AS (SELECT unnest(generate_series(DATE '2026-02-22', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS day),
r AS (SELECT started_at::DATE AS day, count(*) AS n FROM (SELECT DISTINCT tenant_id, id, started_at FROM executions)
      WHERE started_at >= {AS_OF_SQL} - INTERVAL 7 DAY AND started_at < {AS_OF_SQL} GROUP BY 1),
f AS (SELECT cal.day, coalesce(r.n, 0) AS runs FROM cal LEFT JOIN r USING (day))
SELECT day, runs,
  CASE WHEN max(runs) OVER () > min(runs) OVER () THEN (runs - min(runs) OVER ())::DOUBLE / (max(runs) OVER () - min(runs) OVER ()) ELSE 0.0 END AS scaled,
  row_number() OVER (ORDER BY runs DESC, day) = 1 AS is_peak
FROM f
"""


def list_workflows(spark: SparkSession, source: str) -> DataFrame:
    """All workflows ranked by most recent update (NULL updates first)."""
    from runlens.operators.ranking import global_rank

    wf = open_tables(spark, source).workflows.select("id", "tenant_id", "name", "active", "created_at", "updated_at")
    ranked = global_rank(wf, [F.desc_nulls_first("updated_at"), F.asc("id")])
    return ranked.select("rank", "id", "tenant_id", "name", "active", "created_at", "updated_at")


LIST_WORKFLOWS_SQL = """
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id) AS rank, id, tenant_id, name, active, created_at, updated_at
FROM workflows
"""


def silent_workflows(spark: SparkSession, source: str) -> DataFrame:
    """Active workflows with no run started in the seven days before the
    reporting time: automations that are switched on but stopped firing."""
    t = open_tables(spark, source)
    return R.silent_workflows(t.workflows, t.executions, AS_OF, days=7)


SILENT_WORKFLOWS_SQL = f"""
WITH last AS (SELECT workflow_id, max(started_at) AS last_execution FROM executions
              WHERE workflow_id IS NOT NULL AND started_at IS NOT NULL GROUP BY workflow_id)
SELECT w.tenant_id, w.id AS workflow_id, w.name AS workflow_name, l.last_execution
FROM workflows w LEFT JOIN last l ON l.workflow_id = w.id
WHERE w.active AND NOT EXISTS (
  SELECT 1 FROM executions e WHERE e.workflow_id = w.id
    AND e.started_at >= {AS_OF_SQL} - INTERVAL 7 DAY AND e.started_at < {AS_OF_SQL})
"""


def run_mode_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Runs, failures and failure rate per trigger mode."""
    return R.run_mode_breakdown(open_tables(spark, source).executions)


RUN_MODE_BREAKDOWN_SQL = f"""
WITH r AS (SELECT DISTINCT tenant_id, id, mode, status FROM executions),
k AS (SELECT mode, count(*) AS runs, count(*) FILTER (WHERE {_FAILED}) AS failed_runs FROM r GROUP BY mode)
SELECT mode, runs, failed_runs, {_rate('failed_runs', 'runs')} AS failure_rate FROM k
"""
