"""Table-maintenance jobs over a table folder.

Every job returns its report and writes its tables as new versions under the
job output folder; inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.plans.common import AS_OF, AS_OF_SQL, open_tables, source_table
from runlens.sources import maintenance as M
from runlens.sources.tables import append_new, read_written, write_snapshot, write_version

INTEGRITY_TABLES = [
    "executions", "workflows", "tenants", "plans", "users", "billing_subscriptions",
    "subscription_history", "user_invites", "integration_credentials",
]


def conform_tenants(spark: SparkSession, source: str) -> DataFrame:
    """Tenant rows backfilled to the current schema, written as a new version."""
    t = open_tables(spark, source)
    return write_version(M.conform_tenants(t.tenants, AS_OF), spark, "tenants_conformed")


CONFORM_TENANTS_SQL = f"""
SELECT id, name, seat_limit, primary_domain, CASE WHEN status IS NULL OR status = '' THEN 'active' ELSE status END AS status,
  plan_id, current_period_start, current_period_end, created_at, coalesce(updated_at, {AS_OF_SQL}) AS updated_at
FROM tenants
"""


def conform_users(spark: SparkSession, source: str) -> DataFrame:
    """User rows backfilled to the current schema, written as a new version."""
    t = open_tables(spark, source)
    return write_version(M.conform_users(t.users), spark, "users_conformed")


CONFORM_USERS_SQL = """
SELECT id, subscription_id, coalesce(customer_id, subscription_id) AS customer_id, email, name,
  CASE WHEN role IS NULL OR role = '' OR lower(role) IN ('user', 'developer') THEN 'member' ELSE role END AS role,
  coalesce(is_active, true) AS is_active, coalesce(is_owner, false) AS is_owner,
  coalesce(is_super_admin, false) AS is_super_admin, last_login_at, created_at, updated_at
FROM users
"""


def check_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Duplicate keys, missing required values and dangling references."""
    t = open_tables(spark, source)
    return M.check_integrity({name: getattr(t, name) for name in INTEGRITY_TABLES})


def _dup(table: str, keys: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'duplicate_key' AS check, '{keys}' AS column_name, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table}))) AS violations FROM {table}")


def _null(table: str, col: str) -> str:
    return (f"SELECT '{table}', 'null_required', '{col}', count(*) FILTER (WHERE {col} IS NULL) FROM {table}")


def _orphan(child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}', 'orphan', '{ccol}', count(*) FROM {child} c WHERE c.{ccol} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})")


CHECK_INTEGRITY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [_dup(t, ",".join(k)) for t, k in M.DUPLICATE_KEYS.items()]
    + [_null(t, c) for t, cols in M.REQUIRED.items() for c in cols]
    + [_orphan(*ref) for ref in M.REFERENCES]
) + ") WHERE violations > 0"


def repair_tenant_ids(spark: SparkSession, source: str) -> DataFrame:
    """Legacy tenant keys rewritten in tenants and users with one mapping."""
    t = open_tables(spark, source)
    report, tenants, users = M.repair_tenant_ids(t.tenants, t.users)
    write_version(tenants, spark, "tenants_repaired")
    write_version(users, spark, "users_repaired")
    return report


def tail_logs(spark: SparkSession, source: str) -> DataFrame:
    """The last 500 non-empty lines of every service log file."""
    return M.tail_logs(open_tables(spark, source).api_log_lines, n=500)


TAIL_LOGS_SQL = """
WITH k AS (SELECT DISTINCT file, line_no, text FROM api_log_lines
           WHERE regexp_replace(text, '^[\\t\\n\\v\\f\\r \\x{00a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{feff}]+', '') <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no DESC) AS from_end, count(*) OVER (PARTITION BY file) AS total FROM k)
SELECT file, line_no, (least(total, 500) - from_end + 1)::INTEGER AS pos, text FROM r WHERE from_end <= 500
"""

USER_PATCH_FIELDS = {"name": "string", "is_active": "boolean", "last_login_at": "timestamp"}
PLAN_PATCH_FIELDS = {"max_users": "int", "is_active": "boolean", "description": "string"}


def apply_user_patches(spark: SparkSession, source: str) -> DataFrame:
    """Partial user edits from the request log; the patched users table is
    written as a new version."""
    t = open_tables(spark, source)
    users = t.users
    patches = M.requests_of(t.admin_requests, "user_patch").join(
        users.select(F.col("id").alias("target_id")), "target_id", "left_semi"
    )
    patched = write_version(M.apply_patches(users, patches, USER_PATCH_FIELDS), spark, "users_patched")
    return patched.select("id", "name", "is_active", "last_login_at", "updated_at")


def apply_plan_patches(spark: SparkSession, source: str) -> DataFrame:
    """Partial plan edits from the request log; a JSON null on a required
    column leaves it unchanged.  The patched catalog is a new version."""
    t = open_tables(spark, source)
    plans = t.plans
    patches = t.admin_requests.filter(F.col("kind") == "plan_patch").join(
        plans.select(F.col("id").alias("target_id")), "target_id", "left_semi"
    )
    patched = write_version(M.apply_patches(plans, patches, PLAN_PATCH_FIELDS, null_keeps=True), spark, "plans_patched")
    return patched.select("id", "code", "max_users", "is_active", "description", "updated_at")


def purge_invites(spark: SparkSession, source: str) -> DataFrame:
    """Invites still pending at the reporting time; used and expired ones are
    removed from the written table and their number is recorded."""
    t = open_tables(spark, source)
    kept, removed = M.purge_invites(t.user_invites, AS_OF)
    write_snapshot(removed, spark, "user_invites_purged_count")
    stored = write_version(kept, spark, "user_invites_purged")
    return stored.select("id", "customer_id", "email", "role", "token", "expires_at", "invited_by", "created_at")


PURGE_INVITES_SQL = f"""
SELECT id, customer_id, email, role, token, expires_at, invited_by, created_at FROM user_invites
WHERE accepted_at IS NULL AND expires_at > {AS_OF_SQL}
"""


def delete_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Delete requests applied in order to billing rows and their history."""
    t = open_tables(spark, source)
    reqs = t.admin_requests.filter(F.col("kind") == "subscription_delete")
    decisions, billing, history = M.delete_subscriptions(reqs, t.billing_subscriptions, t.subscription_history)
    decisions = write_snapshot(decisions, spark, "subscription_delete_decisions")
    write_version(billing, spark, "billing_after_delete")
    write_version(history, spark, "history_after_delete")
    return decisions


DELETE_SUBSCRIPTIONS_SQL = """
WITH r AS (SELECT seq, target_id, row_number() OVER (PARTITION BY target_id ORDER BY seq) AS k
           FROM admin_requests WHERE kind = 'subscription_delete'),
d AS (SELECT seq, target_id, k = 1 AND EXISTS (SELECT 1 FROM billing_subscriptions b WHERE b.id = r.target_id) AS deleted FROM r)
SELECT seq, target_id, deleted,
  CASE WHEN deleted THEN (SELECT count(*) FROM subscription_history h WHERE h.subscription_id = d.target_id) ELSE 0 END AS history_deleted
FROM d
"""


def backfill_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """FREE subscriptions for tenants without a live one.

    The written table is the current billing rows and these; a tenant that has
    subscribed since an earlier run loses its backfilled row again."""
    t = open_tables(spark, source)
    billing = t.billing_subscriptions
    rows = write_snapshot(M.backfill_subscriptions(t.tenants, billing, t.plans, AS_OF), spark, "billing_backfill_batch")
    write_version(billing.unionByName(rows, allowMissingColumns=True), spark, "billing_subscriptions")
    return rows


BACKFILL_SUBSCRIPTIONS_SQL = f"""
SELECT t.id AS customer_id, p.plan_id, 'monthly' AS billing_cycle, 'active' AS status,
  NULL::TIMESTAMPTZ AS trial_ends_at, {AS_OF_SQL} AS current_period_start,
  TIMESTAMPTZ '2026-04-01 00:00:00+00' AS current_period_end, false AS cancel_at_period_end, {AS_OF_SQL} AS created_at
FROM tenants t, (SELECT min(id) AS plan_id FROM plans WHERE code = 'FREE' HAVING count(*) > 0) p
WHERE NOT EXISTS (SELECT 1 FROM billing_subscriptions b WHERE b.customer_id = t.id
                  AND b.status IN ('trialing', 'active', 'past_due'))
"""


def tenant_cancel_resume(spark: SparkSession, source: str) -> DataFrame:
    """Tenant-level cancel and resume commands applied to live billing rows."""
    t = open_tables(spark, source)
    commands = t.admin_requests.filter(F.col("kind").isin("tenant_cancel", "tenant_resume"))
    touched = write_snapshot(M.tenant_cancel_resume(commands, t.billing_subscriptions), spark, "tenant_cancel_resume")
    flags = touched.select(F.col("billing_id").alias("id"), F.col("cancel_at_period_end").alias("_flag"))
    billing = t.billing_subscriptions.join(flags, "id", "left").withColumn(
        "cancel_at_period_end", F.coalesce(F.col("_flag"), F.col("cancel_at_period_end"))
    ).drop("_flag")
    write_version(billing, spark, "billing_after_tenant_commands")
    return touched


TENANT_CANCEL_RESUME_SQL = """
WITH c AS (SELECT tenant_id, arg_max(kind, seq) AS kind, max(seq) AS last_seq FROM admin_requests
           WHERE kind IN ('tenant_cancel', 'tenant_resume') GROUP BY tenant_id)
SELECT b.id AS billing_id, b.customer_id, c.kind = 'tenant_cancel' AS cancel_at_period_end, c.last_seq
FROM billing_subscriptions b JOIN c ON c.tenant_id = b.customer_id
WHERE b.status IN ('trialing', 'active', 'past_due')
"""


def ingest_executions(spark: SparkSession, source: str) -> DataFrame:
    """Load run exports under the declared schema into the clean runs table.

    Re-deliveries collapse; runs without a workflow go to the quarantine table
    once; clean runs are appended, partitioned by start date, only when their
    key is new, so reruns and overlapping exports leave the table unchanged.
    Returns the stored table, which holds all exports of this source so far.
    """
    t = open_tables(spark, source)
    runs, quarantine = M.clean_runs(t.executions)
    name = source_table("runs", source)
    append_new(quarantine, spark, f"{name}_quarantine", ["tenant_id", "id"])
    # A re-delivered run keeps its start, so older dates need no look.
    dates = t.executions.select(F.to_date("started_at").alias("run_date"))
    append_new(runs, spark, name, ["tenant_id", "id"], partition_by="run_date", batch=dates)
    return read_written(spark, name, runs.schema)


INGEST_EXECUTIONS_SQL = """
SELECT tenant_id, id, workflow_id, status, mode, started_at, stopped_at, data,
  CASE WHEN started_at IS NOT NULL AND stopped_at IS NOT NULL
       THEN (epoch_us(stopped_at) - epoch_us(started_at)) / 1000.0::DOUBLE ELSE 0.0 END AS duration_ms,
  started_at::DATE AS run_date
FROM (SELECT DISTINCT * FROM executions) WHERE workflow_id IS NOT NULL
"""
