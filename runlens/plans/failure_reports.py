"""Failure-analysis jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import failures as FL
from runlens.plans.common import AS_OF, AS_OF_SQL, open_tables
from runlens.sources.tables import append_new, write_snapshot

LIST_COLUMNS = [
    "rank", "tenant_id", "id", "workflow_id", "workflow_name", "status", "started_at", "stopped_at",
    "duration_ms", "failed_node", "error_type", "error_message",
]


def failure_details(spark: SparkSession, source: str) -> DataFrame:
    """Diagnosis of every failed run from its payload."""
    return FL.failure_details(open_tables(spark, source).executions)


def list_failures(spark: SparkSession, source: str) -> DataFrame:
    """First page (50) of failed runs of known workflows, newest first."""
    t = open_tables(spark, source)
    return FL.list_failures(t.executions, t.workflows, limit=50).select(*LIST_COLUMNS)


def list_failures_detailed(spark: SparkSession, source: str) -> DataFrame:
    """The newest 50 failed runs, including runs of removed workflows."""
    t = open_tables(spark, source)
    page = FL.list_failures(t.executions, t.workflows, limit=50, keep_orphans=True)
    return page.select(*[c for c in LIST_COLUMNS if c != "stopped_at"])


def failure_insights(spark: SparkSession, source: str) -> DataFrame:
    """Ordered failure alerts as of the reporting time."""
    t = open_tables(spark, source)
    return FL.insights(t.workflows, t.executions, AS_OF)


FAILURE_INSIGHTS_SQL = f"""
WITH runs AS (SELECT DISTINCT tenant_id, id, workflow_id, status, started_at FROM executions
              WHERE lower(status) IN ('error', 'failed')),
k AS (SELECT count(*) FILTER (WHERE started_at >= {AS_OF_SQL} - INTERVAL 1 HOUR) AS h, count(*) AS t FROM runs),
c AS (SELECT r.workflow_id, w.name, count(*) AS n FROM runs r JOIN workflows w ON w.id = r.workflow_id
      GROUP BY r.workflow_id, w.name ORDER BY n DESC, r.workflow_id LIMIT 3),
a AS (
  SELECT 1 AS sec, 0 AS pos, 'warning' AS type, 'High failure rate detected: ' || h || ' failures in last hour' AS message FROM k WHERE h > 10
  UNION ALL SELECT 2, 0, 'error', 'Total failures: ' || t || ', consider reviewing your workflows' FROM k WHERE t > 50
  UNION ALL SELECT 3, row_number() OVER (ORDER BY n DESC, workflow_id), 'warning',
                   'Workflow "' || name || '" has ' || n || ' failures' FROM c)
SELECT (row_number() OVER (ORDER BY sec, pos))::INTEGER AS ordinal, type, message FROM a
"""


def workflow_outages(spark: SparkSession, source: str) -> DataFrame:
    """Every outage of every workflow, from its first failure to its recovery."""
    t = open_tables(spark, source)
    return FL.workflow_outages(t.executions, t.workflows)


# The same outages without failed_node and error_type, which come from payloads.
OUTAGE_TIMES_SQL = """
WITH r AS (SELECT DISTINCT tenant_id, id, workflow_id, started_at, status = 'success' AS ok FROM executions
           WHERE workflow_id IS NOT NULL AND started_at IS NOT NULL AND (status = 'success' OR lower(status) IN ('error', 'failed'))),
s AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY tenant_id, workflow_id ORDER BY started_at, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - ok::INTEGER AS stretch FROM r),
o AS (SELECT tenant_id, workflow_id, stretch, min(started_at) FILTER (WHERE NOT ok) AS began_at,
        max(started_at) FILTER (WHERE NOT ok) AS last_failure_at, count(*) FILTER (WHERE NOT ok) AS failures,
        max(started_at) FILTER (WHERE ok) AS recovered_at
      FROM s GROUP BY ALL HAVING failures > 0)
SELECT o.tenant_id, workflow_id, (row_number() OVER (PARTITION BY o.tenant_id, workflow_id ORDER BY stretch))::INTEGER AS outage_no,
  w.name AS workflow_name, began_at, last_failure_at, failures, recovered_at,
  (epoch_us(recovered_at) - epoch_us(began_at)) / 1000.0::DOUBLE AS downtime_ms
FROM o LEFT JOIN workflows w ON w.id = workflow_id
"""


def error_signatures(spark: SparkSession, source: str) -> DataFrame:
    """Failed runs grouped by failed node, error type and short message."""
    return FL.error_signatures(open_tables(spark, source).executions)


def failure_events(spark: SparkSession, source: str) -> DataFrame:
    """Backfill: one failure activity row per failed run not yet in the audit
    events; the rows are appended to the activity log table, and a rerun
    appends nothing because entry ids are derived from the run key."""
    t = open_tables(spark, source)
    rows = write_snapshot(
        FL.failure_events(t.executions, t.workflows, t.activity_events), spark, "failure_events_batch"
    )
    append_new(rows.drop("execution_id"), spark, "activity_logs", ["id"])
    return rows.drop("created_at")


def node_failure_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Which types of workflow nodes fail, and how often for their use."""
    t = open_tables(spark, source)
    return FL.node_failure_hotspots(t.executions, t.workflows)
