"""Users, roles, permissions and integration credentials.

These jobs report on and transform account tables; they do not authenticate
anyone.  Role normalisation and permissions are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.common import bool_true, js_trim
from runlens.operators.billing import current_subscriptions
from runlens.operators.ranking import global_rank, rank_within

# Roles the service knows, from least to most privileged.
KNOWN_ROLES = ("viewer", "member", "cs", "technical", "admin", "owner", "super_admin")
# Legacy role names and what they mean now.
LEGACY_ROLES = {
    "user": "member",
    "developer": "member",
    "engineering": "technical",
    "ops": "technical",
    "support": "cs",
    "superadmin": "super_admin",
}
# Rank of each effective role; the blank role ranks -1.
ROLE_RANKS = {"super_admin": 4, "owner": 3, "admin": 2, "member": 1, "cs": 1, "technical": 1, "viewer": 0, "": -1}
PLATFORM_ROLES = ("cs", "technical", "super_admin")
PERMISSIONS = (
    "plans_view", "super_admin", "tenant_admin", "users_manage", "subscription_view",
    "subscription_change_plan", "users_view", "workflows_view", "workflows_manage",
    "integrations_view", "integrations_manage", "monitoring_view",
)


def normalize_role(role) -> Column:
    """Trimmed, lower-cased role with legacy names mapped; unknown words become
    'member' and a blank role stays blank (NULL counts as blank)."""
    r = F.lower(js_trim(F.coalesce(role if isinstance(role, Column) else F.col(role), F.lit(""))))
    expr = F.when(r == "", F.lit(""))
    for old, new in LEGACY_ROLES.items():
        expr = expr.when(r == old, F.lit(new))
    return expr.when(r.isin(*KNOWN_ROLES), r).otherwise(F.lit("member"))


def effective_role(role: Column, is_super_admin: Column) -> Column:
    return F.when(bool_true(is_super_admin), F.lit("super_admin")).otherwise(role)


def role_rank(role: Column) -> Column:
    expr = None
    for name, rank in ROLE_RANKS.items():
        expr = F.when(role == name, F.lit(rank)) if expr is None else expr.when(role == name, F.lit(rank))
    return expr.otherwise(F.lit(1)).cast("int")


def permission_columns(eff: Column, is_owner: Column, cs_can_change_plan: bool = False) -> list[Column]:
    """The twelve permission flags of a user with effective role ``eff``."""
    tenant_admin = eff.isin("super_admin", "owner", "admin") | bool_true(is_owner)
    technical = eff == "technical"
    cs = eff == "cs"
    change_plan = tenant_admin | cs if cs_can_change_plan else tenant_admin
    return [
        F.lit(True).alias("plans_view"),
        (eff == "super_admin").alias("super_admin"),
        tenant_admin.alias("tenant_admin"),
        tenant_admin.alias("users_manage"),
        (tenant_admin | cs | technical).alias("subscription_view"),
        change_plan.alias("subscription_change_plan"),
        (tenant_admin | cs).alias("users_view"),
        (tenant_admin | technical).alias("workflows_view"),
        (tenant_admin | technical).alias("workflows_manage"),
        (tenant_admin | technical).alias("integrations_view"),
        (tenant_admin | technical).alias("integrations_manage"),
        (technical | (eff == "super_admin")).alias("monitoring_view"),
    ]


def entitlements(users: DataFrame, cs_can_change_plan: bool = False) -> DataFrame:
    """Access review: normalised and effective role, rank and permissions per user."""
    norm = normalize_role("role")
    eff = effective_role(norm, F.col("is_super_admin"))
    staged = users.select("id", norm.alias("role_normalized"), eff.alias("effective_role"), "is_owner")
    return staged.select(
        "id",
        "role_normalized",
        "effective_role",
        role_rank(F.col("effective_role")).alias("role_rank"),
        *permission_columns(F.col("effective_role"), F.col("is_owner"), cs_can_change_plan),
    )


def user_directory(users: DataFrame, tenants: DataFrame, tenant_id: str | None = None) -> DataFrame:
    """All users ranked by tenant name (NULLs last), then e-mail, then id; or,
    with ``tenant_id``, that tenant's users oldest first."""
    t = tenants.select(F.col("id").alias("tenant_id"), F.col("name").alias("tenant_name"))
    rows = users.select(
        "id", F.col("subscription_id").alias("tenant_id"), "email", "name", "role", "is_active", "last_login_at", "created_at"
    )
    if tenant_id is not None:
        rows = rows.filter(F.col("tenant_id") == F.lit(tenant_id))
    rows = rows.join(t, "tenant_id", "left")
    if tenant_id is not None:
        order = [F.asc_nulls_last("created_at"), F.asc("id")]
    else:
        order = [F.asc_nulls_last("tenant_name"), F.asc("email"), F.asc("id")]
    ranked = global_rank(rows, order)
    return ranked.select(
        "rank", "id", "tenant_id", "tenant_name", "email", "name", "role", "is_active", "last_login_at", "created_at"
    )


def user_profiles(
    users: DataFrame, tenants: DataFrame, billing: DataFrame, plans: DataFrame, super_admin_emails=()
) -> DataFrame:
    """Each user with tenant, newest live subscription and its plan, and whether
    they are a super admin (by flag or by e-mail allow-list)."""
    t = tenants.select(F.col("id").alias("tenant_id"), F.col("name").alias("tenant_name"))
    live = current_subscriptions(billing, plans).select(
        F.col("customer_id").alias("tenant_id"),
        "billing_id",
        F.col("status").alias("billing_status"),
        "billing_cycle",
        "plan_code",
        "plan_name",
    )
    flag = bool_true("is_super_admin")
    if super_admin_emails:
        flag = flag | F.lower(js_trim("email")).isin(*[e.strip().lower() for e in super_admin_emails])
    u = users.select("id", "email", "name", F.col("subscription_id").alias("tenant_id"), flag.alias("is_super_admin"))
    return u.join(t, "tenant_id", "left").join(live, "tenant_id", "left").select(
        "id", "email", "name", "tenant_id", "tenant_name", "billing_id", "billing_status", "billing_cycle",
        "plan_code", "plan_name", "is_super_admin",
    )


def credential_inventory(credentials: DataFrame) -> DataFrame:
    """Credentials per tenant, newest first, without secrets.  Ranks come from a
    distributed sort, so a tenant with a large share of credentials is not
    ranked in a single task."""
    rows = credentials.select(
        "customer_id", "id", "user_id", "integration_type", "label", "status", "last_error", "created_at", "updated_at"
    )
    ranked = rank_within(rows, ["customer_id"], [F.desc("created_at"), F.asc("id")], "rank")
    return ranked.select(
        "customer_id", F.col("rank").cast("int").alias("rank"),
        "id", "user_id", "integration_type", "label", "status", "last_error", "created_at", "updated_at",
    )
