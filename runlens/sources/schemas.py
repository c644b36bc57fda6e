"""Declared schemas of the run and account tables.

Files are read under these schemas so a job never depends on what a writer
happened to infer; a missing column reads as NULL instead of breaking the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, L, B, TS = StringType(), IntegerType(), LongType(), BooleanType(), TimestampType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "executions": _schema(
        ("id", L), ("tenant_id", S), ("workflow_id", S), ("status", S), ("mode", S),
        ("started_at", TS), ("stopped_at", TS), ("data", S),
    ),
    "workflows": _schema(
        ("id", S), ("tenant_id", S), ("name", S), ("active", B), ("nodes", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "tenants": _schema(
        ("id", S), ("name", S), ("seat_limit", I), ("primary_domain", S), ("status", S),
        ("plan_id", S), ("current_period_start", TS), ("current_period_end", TS),
        ("created_at", TS), ("updated_at", TS),
    ),
    "plans": _schema(
        ("id", S), ("code", S), ("name", S), ("monthly_price_cents", I),
        ("yearly_price_cents", I), ("max_users", I), ("max_workflows", I), ("max_tasks", I),
        ("included_runs_per_month", I), ("overage_price_per_1000_runs", I),
        ("description", S), ("is_active", B), ("created_at", TS), ("updated_at", TS),
    ),
    "users": _schema(
        ("id", S), ("subscription_id", S), ("customer_id", S), ("email", S), ("name", S),
        ("role", S), ("is_active", B), ("is_owner", B), ("is_super_admin", B),
        ("last_login_at", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "billing_subscriptions": _schema(
        ("id", S), ("customer_id", S), ("plan_id", S), ("billing_cycle", S), ("status", S),
        ("trial_ends_at", TS), ("current_period_start", TS), ("current_period_end", TS),
        ("cancel_at_period_end", B), ("external_billing_id", S), ("created_at", TS),
        ("updated_at", TS),
    ),
    "subscription_history": _schema(
        ("id", S), ("subscription_id", S), ("actor_user_id", S), ("from_plan_id", S),
        ("to_plan_id", S), ("note", S), ("created_at", TS),
    ),
    "subscription_usage": _schema(
        ("subscription_id", S), ("period_start", TS), ("period_end", TS),
        ("workflows_count", I), ("tasks_count", I), ("runs_count", L),
    ),
    "user_invites": _schema(
        ("id", S), ("customer_id", S), ("email", S), ("role", S), ("token", S),
        ("expires_at", TS), ("invited_by", S), ("accepted_at", TS), ("created_at", TS),
    ),
    "integration_credentials": _schema(
        ("id", S), ("customer_id", S), ("user_id", S), ("integration_type", S), ("label", S),
        ("encrypted_secrets_json", S), ("encryption_version", I), ("n8n_credential_id", S),
        ("status", S), ("last_error", S), ("created_at", TS), ("updated_at", TS),
    ),
    "activity_events": _schema(
        ("id", S), ("customer_id", S), ("user_id", S), ("source_type", S), ("source_id", S),
        ("action", S), ("severity", S), ("message", S), ("message_internal", S),
        ("message_user", S), ("metadata", S), ("created_at", TS),
    ),
    "activity_logs": _schema(
        ("id", S), ("customer_id", S), ("user_id", S), ("source_type", S), ("source_id", S),
        ("action", S), ("severity", S), ("message", S), ("message_internal", S),
        ("message_user", S), ("metadata", S), ("created_at", TS),
    ),
    "admin_requests": _schema(
        ("seq", L), ("request_id", S), ("kind", S), ("tenant_id", S), ("actor_user_id", S),
        ("target_id", S), ("payload", S), ("requested_at", TS),
    ),
    "api_log_lines": _schema(("file", S), ("line_no", L), ("text", S)),
}
