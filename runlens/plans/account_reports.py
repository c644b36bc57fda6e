"""Subscription, usage and access jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import access as U
from runlens.operators import billing as B
from runlens.plans.audit_reports import _trim
from runlens.plans.common import AS_OF, AS_OF_SQL, open_tables
from runlens.sources.tables import read_latest, upsert, write_snapshot, write_version

_LIVE = "status IN ('trialing', 'active', 'past_due')"
_USED = (
    "used AS (SELECT subscription_id AS tenant_id, count(*) FILTER (WHERE is_active IS NOT FALSE) AS n "
    "FROM users GROUP BY subscription_id)"
)
_CURRENT = f"""cur AS (
  SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) AS rn
                 FROM billing_subscriptions b WHERE {_LIVE}) WHERE rn = 1)"""


def plan_catalog(spark: SparkSession, source: str) -> DataFrame:
    """The full plan dimension ranked by price, then name."""
    p = B.plan_catalog(open_tables(spark, source).plans)
    return p.select(
        "rank", "id", "code", "name", "monthly_price_cents", "yearly_price_cents", "max_users", "max_workflows",
        "max_tasks", "included_runs_per_month", "overage_price_per_1000_runs", "description", "is_active",
    )


PLAN_CATALOG_SQL = """
SELECT (row_number() OVER (ORDER BY monthly_price_cents, name, id))::INTEGER AS rank, id, code, name,
  monthly_price_cents, yearly_price_cents, max_users, max_workflows, max_tasks, included_runs_per_month,
  overage_price_per_1000_runs, description, is_active
FROM plans
"""


def public_plan_catalog(spark: SparkSession, source: str) -> DataFrame:
    """The public price list."""
    p = B.plan_catalog(open_tables(spark, source).plans, public=True)
    return p.select(
        "rank", "code", "name", "monthly_price_cents", "yearly_price_cents", "max_users", "max_workflows",
        "included_runs_per_month", "description",
    )


PUBLIC_PLAN_CATALOG_SQL = """
SELECT (row_number() OVER (ORDER BY monthly_price_cents, code))::INTEGER AS rank, code, name, monthly_price_cents,
  yearly_price_cents, max_users, max_workflows, included_runs_per_month, description
FROM plans WHERE is_active AND code IN ('STARTER', 'TEAM', 'BUSINESS')
"""


def current_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """The newest live billing subscription of every tenant, with its plan."""
    t = open_tables(spark, source)
    return B.current_subscriptions(t.billing_subscriptions, t.plans)


CURRENT_SUBSCRIPTIONS_SQL = f"""
WITH {_CURRENT}
SELECT c.customer_id, c.id AS billing_id, c.status, c.billing_cycle, c.plan_id, p.code AS plan_code,
  p.name AS plan_name, p.max_users AS plan_max_users, c.trial_ends_at, c.current_period_start,
  c.current_period_end, c.cancel_at_period_end, c.created_at
FROM cur c LEFT JOIN plans p ON p.id = c.plan_id
"""


def seat_usage(spark: SparkSession, source: str) -> DataFrame:
    """Seats used and allowed per tenant, and whether adding a user is blocked."""
    t = open_tables(spark, source)
    return B.seat_usage(t.tenants, t.users, t.billing_subscriptions, t.plans)


SEAT_USAGE_SQL = f"""
WITH {_USED}, {_CURRENT},
s AS (SELECT t.id AS tenant_id, coalesce(used.n, 0) AS seats_used,
        (CASE WHEN t.seat_limit > 0 THEN t.seat_limit WHEN p.max_users > 0 THEN p.max_users ELSE 1 END)::INTEGER AS seats_allowed
      FROM tenants t LEFT JOIN used ON used.tenant_id = t.id
      LEFT JOIN cur ON cur.customer_id = t.id LEFT JOIN plans p ON p.id = cur.plan_id)
SELECT *, seats_used >= seats_allowed AS blocked FROM s
"""


def subscription_report(spark: SparkSession, source: str) -> DataFrame:
    """Admin report of billing subscriptions (suspended hidden), by tenant name."""
    t = open_tables(spark, source)
    return B.subscription_report(t.billing_subscriptions, t.tenants, t.plans, t.users)


SUBSCRIPTION_REPORT_SQL = f"""
WITH {_USED},
j AS (SELECT b.id AS billing_id, b.customer_id, t.name AS customer_name, t.primary_domain, t.status AS customer_status,
        b.status AS subscription_status, b.billing_cycle, b.trial_ends_at, b.current_period_end, b.cancel_at_period_end,
        p.code AS plan_code, p.monthly_price_cents, coalesce(used.n, 0) AS users_used,
        (CASE WHEN t.seat_limit > 0 THEN t.seat_limit ELSE p.max_users END)::INTEGER AS users_allowed
      FROM billing_subscriptions b JOIN tenants t ON t.id = b.customer_id JOIN plans p ON p.id = b.plan_id
      LEFT JOIN used ON used.tenant_id = b.customer_id
      WHERE b.status IN ('trialing', 'active', 'past_due', 'cancelled'))
SELECT row_number() OVER (ORDER BY customer_name, billing_id) AS rank, * FROM j
"""


def trials_ending_soon(spark: SparkSession, source: str) -> DataFrame:
    """Trials ending within seven days of the reporting time, expired included."""
    t = open_tables(spark, source)
    return B.trials_ending_soon(t.billing_subscriptions, t.tenants, t.plans, AS_OF, trial_days=7)


TRIALS_ENDING_SOON_SQL = f"""
SELECT b.id AS billing_id, b.customer_id, t.name AS customer_name, p.code AS plan_code, b.trial_ends_at,
       b.trial_ends_at < {AS_OF_SQL} AS expired
FROM billing_subscriptions b JOIN tenants t ON t.id = b.customer_id JOIN plans p ON p.id = b.plan_id
WHERE b.status = 'trialing' AND b.trial_ends_at IS NOT NULL AND b.trial_ends_at <= {AS_OF_SQL} + INTERVAL 7 DAY
"""


def subscription_details(spark: SparkSession, source: str) -> DataFrame:
    """Nested record per billing subscription with its newest 50 history rows."""
    t = open_tables(spark, source)
    return B.subscription_details(t.billing_subscriptions, t.tenants, t.plans, t.users, t.subscription_history)


SUBSCRIPTION_DETAILS_SQL = f"""
WITH {_USED},
h AS (SELECT h.*, f.code AS from_plan_code, tp.code AS to_plan_code,
        row_number() OVER (PARTITION BY h.subscription_id ORDER BY h.created_at DESC, h.id DESC) AS rn,
        count(*) OVER (PARTITION BY h.subscription_id) AS total
      FROM subscription_history h LEFT JOIN plans f ON f.id = h.from_plan_id LEFT JOIN plans tp ON tp.id = h.to_plan_id),
agg AS (SELECT subscription_id, max(total) AS total,
          list({{'id': id, 'created_at': created_at, 'actor_user_id': actor_user_id, 'note': note,
                 'from_plan_code': from_plan_code, 'to_plan_code': to_plan_code}} ORDER BY rn) AS history
        FROM h WHERE rn <= 50 GROUP BY subscription_id)
SELECT b.id AS billing_id, b.customer_id, t.name AS customer_name, b.status, p.code AS plan_code,
  coalesce(used.n, 0) AS users_used, coalesce(agg.total, 0) AS history_total, coalesce(agg.history, []) AS history
FROM billing_subscriptions b LEFT JOIN tenants t ON t.id = b.customer_id LEFT JOIN plans p ON p.id = b.plan_id
LEFT JOIN used ON used.tenant_id = b.customer_id LEFT JOIN agg ON agg.subscription_id = b.id
"""


def workflow_quota(spark: SparkSession, source: str) -> DataFrame:
    """Workflows used against the tenant plan's limit."""
    t = open_tables(spark, source)
    return B.workflow_quota(t.tenants, t.plans, t.workflows)


WORKFLOW_QUOTA_SQL = """
WITH c AS (SELECT tenant_id, count(*) AS n FROM workflows GROUP BY tenant_id)
SELECT t.id AS tenant_id, p.code AS plan_code, coalesce(c.n, 0) AS workflows_used, p.max_workflows AS workflow_limit,
       coalesce(p.max_workflows > 0 AND coalesce(c.n, 0) >= p.max_workflows, false) AS blocked
FROM tenants t LEFT JOIN plans p ON p.id = t.plan_id LEFT JOIN c ON c.tenant_id = t.id
"""


def tenant_plan_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per tenant: period, active users and the plan named on the tenant row."""
    t = open_tables(spark, source)
    return B.tenant_plan_summary(t.tenants, t.plans, t.users)


TENANT_PLAN_SUMMARY_SQL = f"""
WITH {_USED}
SELECT t.id AS tenant_id, t.name, t.status, t.seat_limit, t.current_period_start, t.current_period_end,
  coalesce(used.n, 0) AS active_users,
  CASE WHEN p.id IS NOT NULL THEN {{'id': p.id, 'code': p.code, 'name': p.name, 'max_users': p.max_users,
                                   'max_workflows': p.max_workflows}} END AS plan
FROM tenants t LEFT JOIN plans p ON p.id = t.plan_id LEFT JOIN used ON used.tenant_id = t.id
"""


def tenant_limits(spark: SparkSession, source: str) -> DataFrame:
    """Per tenant: seats, workflow quota and February 2026 runs against the plan."""
    t = open_tables(spark, source)
    return B.tenant_limits(
        t.tenants, t.users, t.billing_subscriptions, t.plans, t.workflows, t.executions,
        "2026-02-01T00:00:00Z", AS_OF,
    )


TENANT_LIMITS_SQL = f"""
WITH s AS ({SEAT_USAGE_SQL}), q AS ({WORKFLOW_QUOTA_SQL}),
r AS (SELECT tenant_id, count(*) AS n FROM (SELECT DISTINCT tenant_id, id FROM executions
      WHERE started_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND started_at < {AS_OF_SQL}) GROUP BY tenant_id)
SELECT t.id AS tenant_id, s.seats_used, s.seats_allowed, s.blocked AS seats_blocked, q.workflows_used, q.workflow_limit,
  q.blocked AS workflows_blocked, coalesce(r.n, 0) AS runs_this_month, p.included_runs_per_month AS included_runs,
  CASE WHEN p.included_runs_per_month > 0 THEN greatest(coalesce(r.n, 0) - p.included_runs_per_month, 0) ELSE 0 END AS runs_over
FROM tenants t JOIN s ON s.tenant_id = t.id JOIN q ON q.tenant_id = t.id
LEFT JOIN r ON r.tenant_id = t.id LEFT JOIN plans p ON p.id = t.plan_id
"""


def meter_usage(spark: SparkSession, source: str) -> DataFrame:
    """Runs and workflows of each billing row's current period, upserted into the
    usage table keyed by subscription and period."""
    t = open_tables(spark, source)
    usage = B.meter_usage(t.billing_subscriptions, t.executions, t.workflows)
    stored = upsert(usage, spark, "subscription_usage", ["subscription_id", "period_start", "period_end"])
    current = t.billing_subscriptions.select(
        F.col("id").alias("subscription_id"), F.col("current_period_start").alias("period_start"), F.col("current_period_end").alias("period_end")
    )
    return stored.join(current, current.columns, "left_semi")


_RUNS_IN_PERIOD = """
SELECT b.id AS subscription_id, count(r.id) AS runs_count
FROM billing_subscriptions b LEFT JOIN (SELECT DISTINCT tenant_id, id, started_at FROM executions) r
  ON r.tenant_id = b.customer_id AND r.started_at >= b.current_period_start AND r.started_at < b.current_period_end
GROUP BY b.id
"""

METER_USAGE_SQL = f"""
WITH rc AS ({_RUNS_IN_PERIOD}), wc AS (SELECT tenant_id, count(*) AS n FROM workflows GROUP BY tenant_id)
SELECT b.id AS subscription_id, b.current_period_start AS period_start, b.current_period_end AS period_end,
  coalesce(wc.n, 0)::INTEGER AS workflows_count, 0 AS tasks_count, rc.runs_count
FROM billing_subscriptions b JOIN rc ON rc.subscription_id = b.id LEFT JOIN wc ON wc.tenant_id = b.customer_id
"""


def overage_report(spark: SparkSession, source: str) -> DataFrame:
    """Overage charges per billing subscription."""
    t = open_tables(spark, source)
    usage = B.meter_usage(t.billing_subscriptions, t.executions, t.workflows)
    return B.overage_report(usage, t.billing_subscriptions, t.plans)


OVERAGE_REPORT_SQL = f"""
WITH rc AS ({_RUNS_IN_PERIOD})
SELECT b.id AS subscription_id, b.customer_id, p.code AS plan_code, rc.runs_count,
  p.included_runs_per_month AS included_runs,
  CASE WHEN p.included_runs_per_month IS NOT NULL THEN greatest(rc.runs_count - p.included_runs_per_month, 0) END AS over_runs,
  CASE WHEN p.included_runs_per_month IS NOT NULL
       THEN (ceil(greatest(rc.runs_count - p.included_runs_per_month, 0) / 1000.0) * p.overage_price_per_1000_runs)::BIGINT
  END AS overage_cents
FROM billing_subscriptions b JOIN rc ON rc.subscription_id = b.id LEFT JOIN plans p ON p.id = b.plan_id
"""


def close_billing_periods(spark: SparkSession, source: str) -> DataFrame:
    """Every billing period that ended by the reporting time, with runs and overage.

    The closed periods are upserted into the usage table, and the billing table is
    written with its subscriptions renewed or cancelled.
    """
    t = open_tables(spark, source)
    closed = write_snapshot(B.close_billing_periods(t.billing_subscriptions, t.plans, t.executions, AS_OF), spark, "closed_periods")
    keys = ["subscription_id", "period_start", "period_end"]
    counts = closed.select(*keys, F.lit(0).alias("tasks_count"), "runs_count")
    # What was metered about workflows while a period ran stays.
    metered = read_latest(spark, "subscription_usage")
    if metered is None:
        usage = counts.withColumn("workflows_count", F.lit(0))
    else:
        usage = counts.join(metered.select(*keys, "workflows_count"), keys, "left").fillna(0, ["workflows_count"])
    upsert(usage.select(*keys, "workflows_count", "tasks_count", "runs_count"), spark, "subscription_usage", keys)
    write_version(B.renew_subscriptions(t.billing_subscriptions, AS_OF), spark, "billing_after_closing")
    return closed


CLOSE_BILLING_PERIODS_SQL = f"""
WITH live AS (
  SELECT *, CASE WHEN lower({_trim('billing_cycle')}) = 'yearly' THEN 12 ELSE 1 END AS months
  FROM billing_subscriptions WHERE {_LIVE}
),
periods AS (
  SELECT l.*, k::INTEGER AS period_no,
    CASE WHEN k = 0 THEN current_period_start ELSE current_period_end + to_months((months * (k - 1))::INTEGER) END AS period_start,
    current_period_end + to_months((months * k)::INTEGER) AS period_end
  FROM live l, range(0, 600) n(k) WHERE k = 0 OR cancel_at_period_end IS NOT TRUE
),
elapsed AS (SELECT * FROM periods WHERE period_end <= {AS_OF_SQL}),
rc AS (
  SELECT e.id, e.period_no, count(r.id) AS n
  FROM elapsed e LEFT JOIN (SELECT DISTINCT tenant_id, id, started_at FROM executions) r
    ON r.tenant_id = e.customer_id AND r.started_at >= e.period_start AND r.started_at < e.period_end
  GROUP BY e.id, e.period_no
)
SELECT e.id AS subscription_id, e.period_no, e.customer_id, e.period_start, e.period_end,
  e.cancel_at_period_end IS TRUE AS cancels, rc.n AS runs_count, p.included_runs_per_month AS included_runs,
  CASE WHEN p.included_runs_per_month IS NOT NULL THEN greatest(rc.n - p.included_runs_per_month, 0) END AS over_runs,
  CASE WHEN p.included_runs_per_month IS NOT NULL
       THEN (ceil(greatest(rc.n - p.included_runs_per_month, 0) / 1000.0) * p.overage_price_per_1000_runs)::BIGINT
  END AS overage_cents
FROM elapsed e JOIN rc ON rc.id = e.id AND rc.period_no = e.period_no LEFT JOIN plans p ON p.id = e.plan_id
"""


# ------------------------------------------------------------------ access


def user_directory(spark: SparkSession, source: str) -> DataFrame:
    """All users ranked by tenant name, then e-mail."""
    t = open_tables(spark, source)
    return U.user_directory(t.users, t.tenants)


USER_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY t.name NULLS LAST, u.email, u.id) AS rank, u.id, u.subscription_id AS tenant_id,
  t.name AS tenant_name, u.email, u.name, u.role, u.is_active, u.last_login_at, u.created_at
FROM users u LEFT JOIN tenants t ON t.id = u.subscription_id
"""


def entitlements(spark: SparkSession, source: str) -> DataFrame:
    """Access review of every user."""
    return U.entitlements(open_tables(spark, source).users)


ENTITLEMENTS_SQL = f"""
WITH r AS (SELECT id, is_owner, lower({_trim('role')}) AS r0, is_super_admin FROM users),
n AS (SELECT *, CASE WHEN r0 = '' THEN '' WHEN r0 IN ('user', 'developer') THEN 'member'
       WHEN r0 IN ('engineering', 'ops') THEN 'technical' WHEN r0 = 'support' THEN 'cs'
       WHEN r0 = 'superadmin' THEN 'super_admin'
       WHEN r0 IN ('viewer', 'member', 'cs', 'technical', 'admin', 'owner', 'super_admin') THEN r0 ELSE 'member' END AS role_normalized
     FROM r),
e AS (SELECT *, CASE WHEN is_super_admin THEN 'super_admin' ELSE role_normalized END AS effective_role FROM n),
f AS (SELECT *, (effective_role IN ('super_admin', 'owner', 'admin') OR coalesce(is_owner, false)) AS ta FROM e)
SELECT id, role_normalized, effective_role,
  (CASE effective_role WHEN 'super_admin' THEN 4 WHEN 'owner' THEN 3 WHEN 'admin' THEN 2 WHEN 'viewer' THEN 0
     WHEN '' THEN -1 ELSE 1 END)::INTEGER AS role_rank,
  true AS plans_view, effective_role = 'super_admin' AS super_admin, ta AS tenant_admin, ta AS users_manage,
  ta OR effective_role IN ('cs', 'technical') AS subscription_view, ta AS subscription_change_plan,
  ta OR effective_role = 'cs' AS users_view, ta OR effective_role = 'technical' AS workflows_view,
  ta OR effective_role = 'technical' AS workflows_manage, ta OR effective_role = 'technical' AS integrations_view,
  ta OR effective_role = 'technical' AS integrations_manage,
  effective_role IN ('technical', 'super_admin') AS monitoring_view
FROM f
"""


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Each user with tenant, live subscription, plan and super-admin status."""
    t = open_tables(spark, source)
    return U.user_profiles(t.users, t.tenants, t.billing_subscriptions, t.plans)


USER_PROFILES_SQL = f"""
WITH {_CURRENT}
SELECT u.id, u.email, u.name, u.subscription_id AS tenant_id, t.name AS tenant_name, cur.id AS billing_id,
  cur.status AS billing_status, cur.billing_cycle, p.code AS plan_code, p.name AS plan_name,
  coalesce(u.is_super_admin, false) AS is_super_admin
FROM users u LEFT JOIN tenants t ON t.id = u.subscription_id LEFT JOIN cur ON cur.customer_id = u.subscription_id
LEFT JOIN plans p ON p.id = cur.plan_id
"""


def credential_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Integration credentials per tenant, newest first, without secrets."""
    return U.credential_inventory(open_tables(spark, source).integration_credentials)


CREDENTIAL_INVENTORY_SQL = """
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id))::INTEGER AS rank,
  id, user_id, integration_type, label, status, last_error, created_at, updated_at
FROM integration_credentials
"""


def check_secret_envelopes(spark: SparkSession, source: str) -> DataFrame:
    """Stored credential envelopes that cannot be decrypted, with the reason."""
    from runlens.operators.secrets import check_secret_envelopes as check

    return check(open_tables(spark, source).integration_credentials)
