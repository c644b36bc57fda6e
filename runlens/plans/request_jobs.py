"""Jobs that decide the account requests of the request log in bulk.

Each job returns one decision row per request and writes the resulting table
changes (new users, billing rows, history rows, audit entries) as new versions
or appends; inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.operators import audit as A
from runlens.operators import requests as Q
from runlens.plans.account_reports import ENTITLEMENTS_SQL
from runlens.plans.audit_reports import import_changes
from runlens.plans.common import open_tables
from runlens.sources.maintenance import add_months_overflow, uuid_from
from runlens.sources.tables import append_new, write_snapshot, write_version


def _of(t, kind: str) -> DataFrame:
    return t.admin_requests.filter(F.col("kind") == kind)


def review_role_changes(spark: SparkSession, source: str) -> DataFrame:
    """Every requested role change decided against the users table."""
    t = open_tables(spark, source)
    return Q.review_role_changes(_of(t, "role_change"), t.users)


def admit_users(spark: SparkSession, source: str) -> DataFrame:
    """Bulk user import: accepted users are appended to the users table and
    every decision is logged as an audit entry."""
    t = open_tables(spark, source)
    decisions = write_snapshot(
        Q.admit_users(_of(t, "user_import"), t.users, t.tenants, t.billing_subscriptions, t.plans),
        spark, "user_import_decisions",
    )
    append_new(Q.admitted_user_rows(decisions), spark, "users_imported", ["id"])
    audit = A.audit_events(import_changes(decisions))
    append_new(A.ingest_activity(audit), spark, "activity_logs", ["id"])
    return decisions.select("seq", "tenant_id", "email", "name", "accepted", "reason")


def process_invites(spark: SparkSession, source: str) -> DataFrame:
    """Invite issues and redemptions decided in request order; issued invites,
    redemptions and the users they create are appended to their tables."""
    t = open_tables(spark, source)
    reqs = t.admin_requests.filter(F.col("kind").isin("invite_create", "invite_accept"))
    decisions = write_snapshot(
        Q.process_invites(reqs, t.user_invites, t.users, t.tenants, t.billing_subscriptions, t.plans),
        spark, "invite_decisions",
    )
    ok = decisions.filter("accepted")
    issued = ok.filter(F.col("kind") == "invite_create").select(
        uuid_from(F.col("seq").cast("string"), "issued-invite").alias("id"),
        F.col("tenant_id").alias("customer_id"), "email", "role", "token", "expires_at",
        F.col("actor_user_id").alias("invited_by"), F.lit(None).cast("timestamp").alias("accepted_at"),
        F.col("requested_at").alias("created_at"),
    )
    append_new(issued, spark, "user_invites_issued", ["token"])
    redeemed = ok.filter(F.col("kind") == "invite_accept")
    append_new(redeemed.select("token", F.col("requested_at").alias("accepted_at")), spark, "user_invites_redeemed", ["token"])
    new_users = redeemed.select(
        uuid_from(F.col("seq").cast("string"), "invited-user").alias("id"),
        F.col("tenant_id").alias("subscription_id"), F.col("tenant_id").alias("customer_id"), "email",
        F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.substring_index("email", "@", 1)).otherwise(F.col("name")).alias("name"),
        F.coalesce(F.nullif(F.col("role"), F.lit("")), F.lit("member")).alias("role"),
        F.lit(True).alias("is_active"), F.lit(False).alias("is_owner"), F.lit(False).alias("is_super_admin"),
        F.lit(None).cast("timestamp").alias("last_login_at"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
    )
    append_new(new_users, spark, "users_invited", ["id"])
    return decisions


def change_plans(spark: SparkSession, source: str) -> DataFrame:
    """Admin plan changes: billing rows updated or created, one history row per
    accepted change."""
    t = open_tables(spark, source)
    decisions = write_snapshot(
        Q.change_plans(_of(t, "plan_change"), t.plans, t.users, t.billing_subscriptions), spark, "plan_change_decisions"
    )
    ok = decisions.filter("accepted")
    new_id = F.when(F.col("created_row"), uuid_from(F.col("seq").cast("string"), "plan-change-row")).otherwise(F.col("target_id"))
    latest = ok.withColumn("_row", new_id).groupBy("_row").agg(
        F.max_by(F.struct("to_plan_id", "billing_cycle", "tenant_id", "requested_at"), "seq").alias("_last")
    )
    billing = t.billing_subscriptions
    updated = billing.join(latest.withColumnRenamed("_row", "id"), "id", "left").select(
        "id", "customer_id",
        F.coalesce(F.col("_last.to_plan_id"), F.col("plan_id")).alias("plan_id"),
        F.coalesce(F.col("_last.billing_cycle"), F.col("billing_cycle")).alias("billing_cycle"),
        *[c for c in billing.columns if c not in ("id", "customer_id", "plan_id", "billing_cycle")],
    )
    created = latest.join(billing.select(F.col("id").alias("_row")), "_row", "left_anti").select(
        F.col("_row").alias("id"),
        F.col("_last.tenant_id").alias("customer_id"),
        F.col("_last.to_plan_id").alias("plan_id"),
        F.col("_last.billing_cycle").alias("billing_cycle"),
        F.lit("active").alias("status"),
        F.col("_last.requested_at").alias("current_period_start"),
        add_months_overflow(
            F.col("_last.requested_at"), F.when(F.col("_last.billing_cycle") == "yearly", F.lit(12)).otherwise(F.lit(1))
        ).alias("current_period_end"),
        F.col("_last.requested_at").alias("created_at"),
        F.col("_last.requested_at").alias("updated_at"),
        F.lit(False).alias("cancel_at_period_end"),
    )
    write_version(updated.unionByName(created, allowMissingColumns=True), spark, "billing_after_plan_changes")
    history = ok.select(
        uuid_from(F.col("seq").cast("string"), "plan-change-history").alias("id"),
        new_id.alias("subscription_id"),
        F.lit(None).cast("string").alias("actor_user_id"),
        "from_plan_id", "to_plan_id",
        F.lit("Plan changed by admin").alias("note"),
        F.col("requested_at").alias("created_at"),
    )
    append_new(history, spark, "subscription_history_appended", ["id"])
    return decisions.select("seq", "tenant_id", "accepted", "reason", "from_plan_id", "to_plan_id", "created_row")


def self_service_plan_changes(spark: SparkSession, source: str) -> DataFrame:
    """Users' changes of their own tenant's plan; the tenants table is written with
    the plan, seats and period of each tenant's last accepted change."""
    t = open_tables(spark, source)
    asked = _of(t, "plan_change").withColumn("plan_id", F.get_json_object("payload", "$.plan_id"))
    decisions = write_snapshot(Q.change_own_plans(asked, t.tenants, t.plans, t.users), spark, "own_plan_change_decisions")
    changes = decisions.withColumnRenamed("period_start", "requested_at")
    write_version(Q.tenants_on_new_plans(t.tenants, changes), spark, "tenants_after_own_plan_changes")
    return decisions


SELF_SERVICE_PLAN_CHANGES_SQL = f"""
WITH may AS ({ENTITLEMENTS_SQL}),
used AS (SELECT subscription_id AS tenant_id, count(*) FILTER (WHERE is_active IS NOT FALSE) AS n FROM users GROUP BY 1),
j AS (
  SELECT r.seq, r.actor_user_id, u.subscription_id AS tenant_id, p.id AS plan_id, p.max_users AS seat_limit, r.requested_at,
    CASE WHEN u.id IS NULL THEN 'unknown_user' WHEN u.is_active IS FALSE THEN 'inactive_user'
         WHEN may.subscription_change_plan IS NOT TRUE THEN 'not_allowed' WHEN p.id IS NULL THEN 'unknown_plan'
         WHEN t.id IS NULL THEN 'unknown_tenant'
         WHEN p.max_users > 0 AND p.max_users < coalesce(used.n, 0) THEN 'over_limit' END AS reason
  FROM admin_requests r LEFT JOIN users u ON u.id = r.actor_user_id LEFT JOIN may ON may.id = u.id
    LEFT JOIN plans p ON p.is_active AND p.id = json_extract_string(r.payload, '$.plan_id')
    LEFT JOIN tenants t ON t.id = u.subscription_id LEFT JOIN used ON used.tenant_id = u.subscription_id
  WHERE r.kind = 'plan_change')
SELECT seq, actor_user_id, tenant_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN plan_id END AS plan_id, CASE WHEN reason IS NULL THEN seat_limit END AS seat_limit,
  CASE WHEN reason IS NULL THEN requested_at END AS period_start,
  CASE WHEN reason IS NULL THEN date_trunc('month', requested_at) + INTERVAL 1 MONTH
       + (requested_at - date_trunc('month', requested_at)) END AS period_end
FROM j
"""


def open_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """New billing subscriptions opened from requests, with creation history."""
    t = open_tables(spark, source)
    decisions = write_snapshot(
        Q.open_subscriptions(_of(t, "subscription_open"), t.tenants, t.plans, t.billing_subscriptions),
        spark, "subscription_open_decisions",
    )
    ok = decisions.filter("accepted")
    rows = ok.select(
        uuid_from(F.col("seq").cast("string"), "opened-subscription").alias("id"),
        F.col("tenant_id").alias("customer_id"),
        "plan_id", "billing_cycle", "status", "trial_ends_at",
        F.col("period_start").alias("current_period_start"),
        F.col("period_end").alias("current_period_end"),
        F.lit(False).alias("cancel_at_period_end"),
        F.col("period_start").alias("created_at"),
        F.col("period_start").alias("updated_at"),
    )
    append_new(rows, spark, "billing_opened", ["id"])
    history = rows.select(
        uuid_from(F.col("id"), "opened-history").alias("id"),
        F.col("id").alias("subscription_id"),
        F.lit(None).cast("string").alias("actor_user_id"),
        F.lit(None).cast("string").alias("from_plan_id"),
        F.col("plan_id").alias("to_plan_id"),
        F.lit("Subscription created").alias("note"),
        "created_at",
    )
    append_new(history, spark, "subscription_history_appended", ["id"])
    return decisions.drop("plan_id")


def apply_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Lifecycle commands applied to billing subscriptions in order; the final
    state of every touched subscription is written as a new billing version."""
    t = open_tables(spark, source)
    steps = write_snapshot(
        Q.apply_lifecycle(_of(t, "lifecycle"), t.billing_subscriptions, t.plans, t.users), spark, "lifecycle_steps"
    )
    final = steps.filter(F.col("billing_id").isNotNull()).groupBy("billing_id").agg(
        F.max_by(F.struct("status", "plan_id", "billing_cycle", "trial_ends_at", "cancel_at_period_end", "current_period_end"), F.struct("seq", "place")).alias("_s")
    )
    billing = t.billing_subscriptions
    touched = F.col("_s").isNotNull()
    updated = billing.join(final.withColumnRenamed("billing_id", "id"), "id", "left").select(
        *[
            F.when(touched, F.col(f"_s.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("status", "plan_id", "billing_cycle", "trial_ends_at", "cancel_at_period_end", "current_period_end")
            else F.col(c)
            for c in billing.columns
        ]
    )
    write_version(updated, spark, "billing_after_lifecycle")
    # History rows for accepted plan changes (with the plan before them) and
    # cancellations; the previous plan is the prior step's, else the stored one.
    prior = F.lag("plan_id").over(Window.partitionBy("billing_id").orderBy("seq", "place"))
    history = (
        steps.filter(F.col("billing_id").isNotNull())
        .join(billing.select(F.col("id").alias("billing_id"), F.col("plan_id").alias("_stored_plan")), "billing_id")
        .withColumn("_before", F.coalesce(prior, F.col("_stored_plan")))
        .filter(F.col("accepted") & F.col("command").isin("plan_id", "cancel"))
        .join(_of(t, "lifecycle").select("seq", "requested_at"), "seq")
        .select(
            uuid_from(F.concat_ws(":", "seq", "place", "billing_id"), "lifecycle-history").alias("id"),
            F.col("billing_id").alias("subscription_id"),
            F.lit(None).cast("string").alias("actor_user_id"),
            F.when(F.col("command") == "plan_id", F.col("_before")).alias("from_plan_id"),
            F.when(F.col("command") == "plan_id", F.col("plan_id")).alias("to_plan_id"),
            F.when(F.col("command") == "plan_id", F.lit("Plan changed"))
            .when(F.col("status") == "cancelled", F.lit("Subscription cancelled"))
            .otherwise(F.lit("Cancellation scheduled at period end"))
            .alias("note"),
            F.col("requested_at").alias("created_at"),
        )
    )
    append_new(history, spark, "subscription_history_appended", ["id"])
    return steps
