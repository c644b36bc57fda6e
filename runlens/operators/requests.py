"""Ordered account requests decided in bulk.

Each operator decides a whole batch of requests from the request log at once
and returns every request with ``accepted`` and the ``reason`` for a refusal.
Where one accepted request changes the outcome of a later one, the dependency
is expressed with windows over the request order:

* seats: the k-th otherwise valid request of a tenant is admitted iff
  ``used + k <= allowed`` (refusals do not consume seats, so the running count
  of acceptances equals the candidate's rank until the first refusal);
* unique claims (an e-mail address, "one live subscription per tenant"): the
  earliest candidate wins;
* per-row state (plan before a change): the previous accepted request on the
  same row, found with ``lag`` over the accepted requests.

The lifecycle state machine, whose every step depends on the previous state,
is folded per subscription with ``applyInPandas``: a group holds one
subscription's commands only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.common import active_or_null, bool_true, is_live, js_trim
from runlens.operators.access import PLATFORM_ROLES, effective_role, normalize_role, permission_columns, role_rank
from runlens.operators.billing import active_users_per_tenant, seat_usage
from runlens.operators.ranking import rank_within
from runlens.sources.maintenance import add_months_overflow, uuid_from


def _payload(field: str) -> Column:
    return F.get_json_object(F.col("payload"), f"$.{field}")


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _seat_ranks(decided: DataFrame) -> DataFrame:
    """(seq, _k): position of each still-valid request among its tenant's valid
    requests in seq order.  Ranked with a distributed sort, so a tenant with a
    large share of the requests is not ranked in a single task."""
    cands = decided.filter(F.col("_pre").isNull()).select("seq", "tenant_id")
    return rank_within(cands, ["tenant_id"], [F.asc("seq")], "_k").select("seq", "_k")


def _retry_flag(requests: DataFrame) -> Column:
    """True for a request whose request_id already appeared at an earlier seq."""
    return F.row_number().over(Window.partitionBy("request_id").orderBy("seq")) > 1


# ------------------------------------------------------------ role changes


def review_role_changes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Decide each (actor, target, new role) request against the users table as
    given (not against earlier decisions)."""
    people = users.select(
        "id", "subscription_id", "is_super_admin",
        effective_role(normalize_role("role"), F.col("is_super_admin")).alias("role"),
    ).withColumn("rank", role_rank(F.col("role")))
    actor = people.select(*[F.col(c).alias(f"a_{c}") for c in people.columns])
    target = people.select(*[F.col(c).alias(f"t_{c}") for c in people.columns])
    new_role = normalize_role(_payload("role"))
    r = requests.select("seq", "actor_user_id", "target_id", new_role.alias("new_role"))
    j = r.join(actor, r.actor_user_id == actor.a_id, "left").join(target, r.target_id == target.t_id, "left")
    new_rank = role_rank(F.col("new_role"))
    check = _first_reason(
        (F.col("a_id").isNull() | F.col("t_id").isNull(), "unknown_user"),
        (bool_true("a_is_super_admin"), "__ok__"),
        (F.col("t_role").isin(*PLATFORM_ROLES) | F.col("new_role").isin(*PLATFORM_ROLES), "platform_role"),
        (F.col("a_rank") < 2, "actor_rank"),
        (~F.col("a_subscription_id").eqNullSafe(F.col("t_subscription_id")), "other_tenant"),
        ((F.col("a_rank") != 3) & ((F.col("t_rank") == 3) | (new_rank == 3)), "owner_change"),
        (F.col("a_rank") < F.col("t_rank"), "outranked"),
        (F.col("new_role") == "", "blank_role"),
    )
    reason = F.when(check == "__ok__", F.lit(None).cast("string")).otherwise(check)
    return j.select("seq", "actor_user_id", "target_id", "new_role", reason.alias("reason")).select(
        "seq", "actor_user_id", "target_id", "new_role", F.col("reason").isNull().alias("accepted"), "reason"
    )


# ------------------------------------------------------------ user imports


def admit_users(
    requests: DataFrame, users: DataFrame, tenants: DataFrame, billing: DataFrame, plans: DataFrame, email_scope: str = "global"
) -> DataFrame:
    """Bulk user import in seq order: retries, unknown tenants, duplicate
    addresses (existing or claimed by an earlier request), platform roles
    without a super-admin actor, then free seats."""
    e = F.lower(js_trim(_payload("email")))
    name = js_trim(_payload("name"))
    r = requests.select(
        "seq", "tenant_id", "actor_user_id", "requested_at",
        e.alias("email"),
        F.when(F.coalesce(name, F.lit("")) == "", F.substring_index(e, "@", 1)).otherwise(name).alias("name"),
        normalize_role(_payload("role")).alias("role"),
        _retry_flag(requests).alias("_retry"),
    )
    known = tenants.select(F.col("id").alias("tenant_id"), F.lit(True).alias("_known"))
    scope = ["_e"] if email_scope == "global" else ["_e", "tenant_id"]
    existing = users.select(F.lower(F.col("email")).alias("_e"), F.col("subscription_id").alias("tenant_id"))
    existing = existing.select(*scope).distinct().withColumn("_exists", F.lit(True))
    actors = users.select(F.col("id").alias("actor_user_id"), F.col("is_super_admin").alias("_actor_sa"))
    j = (
        r.withColumn("_e", F.col("email"))
        .join(known, "tenant_id", "left")
        .join(existing, scope, "left")
        .join(actors, "actor_user_id", "left")
    )
    # Requests that reach the address check, and the earliest claim per address.
    reaches = ~F.col("_retry") & F.coalesce(F.col("_known"), F.lit(False))
    claim = Window.partitionBy(*[F.col(c) for c in scope], F.when(reaches, F.lit(1))).orderBy("seq")
    j = j.withColumn("_claim", F.when(reaches, F.row_number().over(claim)))
    duplicate = F.coalesce(F.col("_exists"), F.lit(False)) | (F.col("_claim") > 1) | F.col("_e").isNull()
    platform = F.col("role").isin(*PLATFORM_ROLES) & ~bool_true("_actor_sa")
    pre = _first_reason(
        (F.col("_retry"), "retry"),
        (~F.coalesce(F.col("_known"), F.lit(False)), "unknown_tenant"),
        (duplicate, "duplicate_email"),
        (platform, "platform_role"),
    )
    j = j.withColumn("_pre", pre)
    seats = seat_usage(tenants, users, billing, plans).select("tenant_id", "seats_used", "seats_allowed")
    j = j.join(seats, "tenant_id", "left").join(_seat_ranks(j), "seq", "left")
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("seats_used") + F.col("_k") > F.col("seats_allowed"), F.lit("no_seat")),
    )
    return j.select(
        "seq", "tenant_id", "email", "name", reason.isNull().alias("accepted"), reason.alias("reason"),
        "role", "actor_user_id", "requested_at",
    )


def admitted_user_rows(decisions: DataFrame) -> DataFrame:
    """User rows for the accepted import requests (ids derive from the request)."""
    return decisions.filter("accepted").select(
        uuid_from(F.col("seq").cast("string"), "imported-user").alias("id"),
        F.col("tenant_id").alias("subscription_id"),
        F.col("tenant_id").alias("customer_id"),
        "email",
        "name",
        "role",
        F.lit(True).alias("is_active"),
        F.lit(False).alias("is_owner"),
        F.lit(False).alias("is_super_admin"),
        F.lit(None).cast("timestamp").alias("last_login_at"),
        F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )


# -------------------------------------------------------------- invites


def clamp_hours(h: Column) -> Column:
    """Invite lifetime in hours: a missing, zero or non-numeric value means 72,
    and the result is clamped to 1..168."""
    n = h.try_cast("double")
    n = F.when(n.isNull() | (n == 0) | F.isnan(n), F.lit(72.0)).otherwise(n)
    return F.least(F.greatest(n, F.lit(1.0)), F.lit(168.0))


INVITES_OUT = (
    "seq long, kind string, tenant_id string, email string, token string, expires_at timestamp, accepted boolean, "
    "reason string, role string, name string, actor_user_id string, requested_at timestamp"
)


def _decide_invites(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide requests that come ordered by tenant and seq, with the stored invites first."""
    tenant, invites, taken, joined = None, {}, set(), 0
    for batch in batches:
        out = []
        for r in batch.itertuples(index=False):
            if r.tenant_id != tenant:
                tenant, invites, taken, joined = r.tenant_id, {}, set(), 0
            if r.kind == "stored":
                invites[r.token] = {"email": r.email, "role": r.role, "expires_at": r.expires_at, "used": r.used}
                continue
            full = r.seats_used + joined >= r.seats_allowed
            invite = {"email": r.email, "role": r.role, "expires_at": r.expires_at, "used": False}
            if r.kind == "invite_create":
                reason = None
                if r.email is None or r.email_exists or r.email in taken:
                    reason = "duplicate_email"
                if reason is None and r.role in PLATFORM_ROLES and not r.actor_is_super_admin:
                    reason = "platform_role"
                if reason is None and full:
                    reason = "no_seat"
                if reason is None and (r.token is None or r.token in invites):
                    reason = "missing_token" if r.token is None else "repeated_token"
                if reason is None:
                    invites[r.token] = invite
            else:
                invite = invites.get(r.token)
                reason = None
                if invite is None:  # its issue was refused
                    reason, invite = "unknown_token", {"email": None, "role": None, "expires_at": None}
                elif invite["used"]:
                    reason = "already_accepted"
                elif invite["expires_at"] <= r.requested_at:
                    reason = "expired"
                elif r.email_exists or invite["email"] in taken:
                    reason = "duplicate_email"
                elif full:
                    reason = "no_seat"
                else:
                    invite["used"] = True
                    taken.add(invite["email"])
                    joined += 1
            out.append(
                (r.seq, r.kind, tenant, invite["email"], r.token, invite["expires_at"], reason is None, reason,
                 invite["role"], r.name, r.actor_user_id, r.requested_at)
            )
        names = [field.split()[0] for field in INVITES_OUT.split(", ")]
        frame = pd.DataFrame(out, columns=names)
        frame["expires_at"] = pd.to_datetime(frame["expires_at"], utc=True)
        yield frame


def process_invites(
    requests: DataFrame, invites: DataFrame, users: DataFrame, tenants: DataFrame, billing: DataFrame, plans: DataFrame
) -> DataFrame:
    """Issue (``invite_create``) and redeem (``invite_accept``) invites in seq order.

    Issue: refused for retries, unknown tenants, actors who are neither admins of
    the tenant nor super admins, addresses of the tenant's users, platform roles
    without a super-admin actor, and full tenants.  A pending invite holds neither a
    seat nor its address, so an address can be invited again.  Lifetime is 1..168 hours (72 by default).
    Redeem: the token must name an invite that was issued, neither redeemed nor
    expired; its address must be free and the tenant must have a seat.

    What the tables alone refuse (retries, unknown tenants and tokens, actors without
    the right) is settled by joins.  Only the rest depends on earlier decisions of its
    tenant: tenants are dealt to tasks and read in order, row by row, with only one
    tenant's invites in memory.
    """
    seats = seat_usage(tenants, users, billing, plans).select("tenant_id", "seats_used", "seats_allowed")
    existing = users.select(F.col("subscription_id").alias("tenant_id"), F.lower(js_trim("email")).alias("email")).distinct()
    existing = existing.withColumn("email_exists", F.lit(True))
    people = users.select(
        F.col("id").alias("actor_user_id"), F.col("subscription_id").alias("_of"), bool_true("is_super_admin").alias("actor_is_super_admin"),
        role_rank(effective_role(normalize_role("role"), F.col("is_super_admin"))).alias("_rank"),
    )
    known = tenants.select(F.col("id").alias("tenant_id"), F.lit(True).alias("_known"))
    stored = invites.select(
        F.lit(-1).cast("long").alias("seq"), F.lit("stored").alias("kind"), F.col("customer_id").alias("tenant_id"), "token",
        F.lower(js_trim("email")).alias("email"), normalize_role(F.col("role")).alias("role"), "expires_at",
        F.col("accepted_at").isNotNull().alias("used"),
    )
    hours = clamp_hours(_payload("expires_in_hours"))
    creates = requests.filter(F.col("kind") == "invite_create").withColumn("_retry", _retry_flag(requests)).select(
        "seq", "kind", "tenant_id", _payload("token").alias("token"), F.lower(js_trim(_payload("email"))).alias("email"),
        normalize_role(_payload("role")).alias("role"), "actor_user_id", "requested_at", "_retry",
        (F.col("requested_at") + F.make_dt_interval(secs=(hours * 3600).cast("decimal(18,6)"))).alias("expires_at"),
    )
    may_invite = F.col("actor_is_super_admin") | ((F.col("_rank") >= 2) & (F.col("_of") == F.col("tenant_id")))
    creates = creates.join(known, "tenant_id", "left").join(people, "actor_user_id", "left").withColumn(
        "refused",
        _first_reason(
            (F.col("_retry"), "retry"),
            (F.col("_known").isNull(), "unknown_tenant"),
            (~F.coalesce(may_invite, F.lit(False)), "actor_rank"),
        ),
    ).drop("_retry", "_known", "_of", "_rank")
    refused = creates.filter(F.col("refused").isNotNull()).select(
        "seq", "kind", "tenant_id", "email", "token", "expires_at", F.col("refused").alias("reason"), "role", "actor_user_id", "requested_at"
    )
    creates = creates.filter(F.col("refused").isNull())
    # A token leads to its tenant and address; the earliest invite with it counts.
    owners = stored.select("token", "seq", "tenant_id", "email").unionByName(creates.select("token", "seq", "tenant_id", "email"))
    owners = owners.filter(F.col("token").isNotNull()).groupBy("token").agg(F.min_by(F.struct("tenant_id", "email"), "seq").alias("_o"))
    accepts = requests.filter(F.col("kind") == "invite_accept").select(
        "seq", "kind", _payload("token").alias("token"), js_trim(_payload("name")).alias("name"), "requested_at"
    )
    accepts = accepts.join(owners, "token", "left").select("*", "_o.tenant_id", "_o.email").drop("_o")
    unknown = accepts.filter(F.col("tenant_id").isNull()).select(
        "seq", "kind", "token", F.lit("unknown_token").alias("reason"), "name", "requested_at"
    )
    settled = refused.unionByName(unknown, allowMissingColumns=True).withColumn("accepted", F.lit(False))
    accepts = accepts.filter(F.col("tenant_id").isNotNull())
    rows = stored.unionByName(creates, allowMissingColumns=True).unionByName(accepts, allowMissingColumns=True)
    rows = rows.join(existing, ["tenant_id", "email"], "left").join(seats, "tenant_id", "left").fillna(
        {"email_exists": False, "actor_is_super_admin": False, "used": False, "seats_used": 0, "seats_allowed": 0}
    )
    columns = ["tenant_id", "seq", "kind", "token", "email", "role", "expires_at", "used", "actor_is_super_admin",
               "email_exists", "seats_used", "seats_allowed", "name", "actor_user_id", "requested_at"]
    in_order = rows.select(*columns).repartition("tenant_id").sortWithinPartitions("tenant_id", "seq")
    return in_order.mapInPandas(_decide_invites, INVITES_OUT).unionByName(settled)


# ------------------------------------------------------------ plan changes


def _plan_checks(df: DataFrame, plans: DataFrame, users: DataFrame, plan_col: Column) -> DataFrame:
    p = plans.select(
        F.col("id").alias("_plan_id"), F.col("is_active").alias("_plan_active"), F.col("max_users").alias("_plan_max_users")
    )
    used = active_users_per_tenant(users, "_users")
    return df.withColumn("_plan_id", plan_col).join(p, "_plan_id", "left").join(used, "tenant_id", "left")


def change_plans(requests: DataFrame, plans: DataFrame, users: DataFrame, billing: DataFrame) -> DataFrame:
    """Admin plan changes in seq order: unknown, inactive or too-small plans
    (more active users than a positive plan limit, unless forced) are refused.
    An accepted change updates the named billing row of the tenant or creates
    one; ``from_plan_id`` is the row's plan before the change, after earlier
    accepted changes."""
    r = requests.select("seq", "tenant_id", "target_id", "payload", "requested_at")
    r = _plan_checks(r, plans, users, _payload("plan_id"))
    force = F.coalesce(_payload("force") == "true", F.lit(False))
    reason = _first_reason(
        (F.col("_plan_active").isNull(), "unknown_plan"),
        (~F.col("_plan_active"), "inactive_plan"),
        ((F.col("_plan_max_users") > 0) & (F.coalesce(F.col("_users"), F.lit(0)) > F.col("_plan_max_users")) & ~force, "over_limit"),
    )
    rows = billing.select(F.col("id").alias("target_id"), F.col("customer_id").alias("_row_tenant"), F.col("plan_id").alias("_row_plan"))
    j = r.withColumn("reason", reason).join(rows, "target_id", "left")
    existing = F.col("_row_tenant").isNotNull() & (F.col("_row_tenant") == F.col("tenant_id"))
    j = j.withColumn("created_row", F.col("reason").isNull() & ~F.coalesce(existing, F.lit(False)))
    ok = F.col("reason").isNull()
    w = Window.partitionBy("target_id", F.when(ok & ~F.col("created_row"), F.lit(1))).orderBy("seq")
    before = F.coalesce(F.lag("_plan_id").over(w), F.col("_row_plan"))
    return j.select(
        "seq",
        "tenant_id",
        ok.alias("accepted"),
        "reason",
        F.when(ok & ~F.col("created_row"), before).alias("from_plan_id"),
        F.when(ok, F.col("_plan_id")).alias("to_plan_id"),
        F.coalesce(F.col("created_row"), F.lit(False)).alias("created_row"),
        F.when(ok, F.coalesce(_payload("billing_cycle"), F.lit("monthly"))).alias("billing_cycle"),
        "target_id",
        "requested_at",
    )


def tenants_on_new_plans(tenants: DataFrame, decisions: DataFrame) -> DataFrame:
    """The tenants table after plan changes: each tenant's last accepted one puts the
    plan and its seat limit on the tenant's row and starts a one-month period."""
    last = decisions.filter("accepted").groupBy(F.col("tenant_id").alias("id")).agg(
        F.max_by(F.struct("plan_id", "seat_limit", "requested_at"), "seq").alias("_new")
    )
    start = F.col("_new.requested_at")
    return tenants.join(last, "id", "left").select(
        *[
            F.coalesce(F.col("_new.plan_id"), F.col("plan_id")).alias("plan_id") if c == "plan_id"
            else F.coalesce(F.col("_new.seat_limit"), F.col("seat_limit")).alias("seat_limit") if c == "seat_limit"
            else F.coalesce(start, F.col("current_period_start")).alias(c) if c == "current_period_start"
            else F.coalesce(add_months_overflow(start, 1), F.col("current_period_end")).alias(c) if c == "current_period_end"
            else F.coalesce(start, F.col("updated_at")).alias(c) if c == "updated_at"
            else F.col(c)
            for c in tenants.columns
        ]
    )


def self_service_plan_changes(
    requests: DataFrame, tenants: DataFrame, plans: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Tenant-initiated plan changes: (decisions, tenants).

    ``requests`` has seq, tenant_id, plan_code and requested_at.  The code is
    trimmed and upper-cased and must name an active plan; the tenant must exist;
    its active users must not exceed a positive plan limit.  An accepted change
    puts the plan on the tenant row with the plan's user limit as seat limit
    and a new one-month period from the request time; the tenant's last
    accepted change wins.
    """
    code = F.upper(js_trim(F.col("plan_code")))
    p = plans.filter(F.col("is_active") == F.lit(True)).select(
        F.col("code").alias("_code"), F.col("id").alias("_plan_id"), F.col("max_users").alias("_max_users")
    )
    used = active_users_per_tenant(users, "_users")
    known = tenants.select(F.col("id").alias("tenant_id"), F.lit(True).alias("_known"))
    j = requests.withColumn("_code", code).join(p, "_code", "left").join(known, "tenant_id", "left").join(used, "tenant_id", "left")
    reason = _first_reason(
        (F.col("_plan_id").isNull(), "unknown_plan"),
        (F.col("_known").isNull(), "unknown_tenant"),
        ((F.col("_max_users") > 0) & (F.coalesce(F.col("_users"), F.lit(0)) > F.col("_max_users")), "over_limit"),
    )
    decisions = j.select(
        "seq", "tenant_id", F.col("_code").alias("plan_code"), reason.isNull().alias("accepted"), reason.alias("reason"),
        F.col("_plan_id").alias("plan_id"), F.coalesce(F.col("_max_users"), F.lit(0)).alias("seat_limit"), "requested_at",
    )
    changed = tenants_on_new_plans(tenants, decisions)
    return decisions.drop("plan_id", "seat_limit", "requested_at"), changed


def change_own_plans(requests: DataFrame, tenants: DataFrame, plans: DataFrame, users: DataFrame) -> DataFrame:
    """Decide requests of users to move their own tenant to another plan.

    ``requests`` has seq, actor_user_id, plan_id and requested_at.  The tenant is
    the actor's.  Refused are unknown and inactive actors, roles that may not change
    plans, plans that are unknown or no longer sold, unknown tenants, and plans with
    fewer seats than the tenant has users.  An accepted change carries the plan's
    seats and a period of one month from the request.
    """
    role = effective_role(normalize_role("role"), F.col("is_super_admin"))
    actors = users.select(
        F.col("id").alias("actor_user_id"), F.col("subscription_id").alias("tenant_id"), active_or_null().alias("_active"),
        F.lit(True).alias("_actor"), *permission_columns(role, F.col("is_owner")),
    ).select("actor_user_id", "tenant_id", "_active", "_actor", F.col("subscription_change_plan").alias("_allowed"))
    known = tenants.select(F.col("id").alias("tenant_id"), F.lit(True).alias("_tenant"))
    sold = plans.filter(bool_true("is_active")).select(F.col("id").alias("plan_id"), F.col("max_users").alias("_seats"))
    j = (
        requests.select("seq", "actor_user_id", "plan_id", "requested_at")
        .join(actors, "actor_user_id", "left")
        .join(known, "tenant_id", "left")
        .join(active_users_per_tenant(users, "_users"), "tenant_id", "left")
        .join(sold, "plan_id", "left")
    )
    reason = _first_reason(
        (F.col("_actor").isNull(), "unknown_user"),
        (~F.col("_active"), "inactive_user"),
        (~F.coalesce(F.col("_allowed"), F.lit(False)), "not_allowed"),
        (F.col("_seats").isNull(), "unknown_plan"),
        (F.col("_tenant").isNull(), "unknown_tenant"),
        ((F.col("_seats") > 0) & (F.coalesce(F.col("_users"), F.lit(0)) > F.col("_seats")), "over_limit"),
    )
    ok = F.col("reason").isNull()
    return j.withColumn("reason", reason).select(
        "seq", "actor_user_id", "tenant_id", ok.alias("accepted"), "reason",
        F.when(ok, F.col("plan_id")).alias("plan_id"),
        F.when(ok, F.col("_seats")).alias("seat_limit"),
        F.when(ok, F.col("requested_at")).alias("period_start"),
        F.when(ok, add_months_overflow(F.col("requested_at"), 1)).alias("period_end"),
    )


# ------------------------------------------------------ new subscriptions


def open_subscriptions(requests: DataFrame, tenants: DataFrame, plans: DataFrame, billing: DataFrame) -> DataFrame:
    """Open subscriptions in seq order; a tenant with a live subscription, or
    one opened earlier in the batch, is refused.  A positive ``trial_days``
    starts a trial; the period is one month or one year (days past the end of a
    short month roll into the next)."""
    r = requests.select("seq", "tenant_id", "payload", "requested_at")
    known = tenants.select(F.col("id").alias("tenant_id"), F.lit(True).alias("_known"))
    live = billing.filter(is_live("status")).select(F.col("customer_id").alias("tenant_id")).distinct().withColumn("_live", F.lit(True))
    p = plans.select(F.col("id").alias("_plan_id"), F.col("is_active").alias("_plan_active"))
    j = r.withColumn("_plan_id", _payload("plan_id")).join(known, "tenant_id", "left").join(live, "tenant_id", "left").join(p, "_plan_id", "left")
    pre = _first_reason(
        (~F.coalesce(F.col("_known"), F.lit(False)), "unknown_tenant"),
        (~F.coalesce(F.col("_plan_active"), F.lit(False)), "inactive_plan"),
        (F.coalesce(F.col("_live"), F.lit(False)), "already_live"),
    )
    j = j.withColumn("_pre", pre)
    # The earliest still-valid request of a tenant opens its subscription.
    first = j.filter(F.col("_pre").isNull()).groupBy("tenant_id").agg(F.min("seq").alias("_first"))
    j = j.join(first, "tenant_id", "left")
    reason = F.coalesce(F.col("_pre"), F.when(F.col("seq") != F.col("_first"), F.lit("already_live")))
    ok = reason.isNull()
    days = _payload("trial_days").try_cast("int")
    trial_end = F.when(days > 0, F.col("requested_at") + F.make_dt_interval(days=days))
    yearly = F.lower(js_trim(_payload("billing_cycle"))) == "yearly"
    cycle = F.when(F.coalesce(yearly, F.lit(False)), F.lit("yearly")).otherwise(F.lit("monthly"))
    end = add_months_overflow(F.col("requested_at"), F.when(cycle == "yearly", F.lit(12)).otherwise(F.lit(1)))
    j = j.withColumn("reason", reason)
    okc = F.col("reason").isNull()
    return j.select(
        "seq",
        "tenant_id",
        okc.alias("accepted"),
        "reason",
        F.when(okc, F.when(F.coalesce(trial_end > F.col("requested_at"), F.lit(False)), F.lit("trialing")).otherwise(F.lit("active"))).alias("status"),
        F.when(okc, cycle).alias("billing_cycle"),
        F.when(okc, trial_end).alias("trial_ends_at"),
        F.when(okc, F.col("requested_at")).alias("period_start"),
        F.when(okc, end).alias("period_end"),
        F.when(okc, F.col("_plan_id")).alias("plan_id"),
    )


# ------------------------------------------------------------- lifecycle

# Allowed status moves; staying in the same valid status is always allowed.
TRANSITIONS = {
    "trialing": ("active", "suspended", "cancelled"),
    "active": ("past_due", "suspended", "cancelled"),
    "past_due": ("active", "suspended", "cancelled"),
    "suspended": ("active", "cancelled"),
    "cancelled": (),
}

STATUSES = list(TRANSITIONS)
BLOCK_COMMANDS = 500


def _next_statuses() -> Column:
    """What a command makes of each status: an array of places in ``STATUSES``.

    The last entry is for stored statuses that are none of these, which only an
    immediate cancellation ends.
    """
    cancelled = STATUSES.index("cancelled")

    def moved(to: str) -> Column:
        places = [STATUSES.index(to) if to == at or to in TRANSITIONS[at] else i for i, at in enumerate(STATUSES)]
        return F.array(*map(F.lit, [*places, len(STATUSES)]))

    found = F.when((F.col("command") == "cancel") & (F.col("arg") != "true"), F.array(*[F.lit(cancelled)] * (len(STATUSES) + 1)))
    for to in STATUSES:
        found = found.when((F.col("command") == "status") & (F.col("arg") == to), moved(to))
    return found.otherwise(F.array(*map(F.lit, range(len(STATUSES) + 1))))


def _with_statuses(commands: DataFrame, block: int) -> DataFrame:
    """Add the status before each command (``at``) and after it (``to``), as places in ``STATUSES``.

    A command turns each status into another, and so do any number of them in a
    row.  Blocks of a subscription's commands are summed up so on their own; going
    through these sums gives the status that each block begins with, and
    then each block is worked out on its own again.
    """
    ranked = rank_within(commands.withColumn("moves", _next_statuses()), ["target_id"], [F.col("seq"), F.col("place")])
    ranked = ranked.withColumn("block", F.floor((F.col("rank") - 1) / block).cast("int"))
    row = F.struct("rank", *[c for c in ranked.columns if c not in ("target_id", "block", "rank")])
    blocks = ranked.groupBy("target_id", "block").agg(F.array_sort(F.collect_list(row)).alias("rows"))

    def after(moves: Column, at: Column) -> Column:
        return F.get(moves, at)

    unchanged = F.array(*map(F.lit, range(len(STATUSES) + 1)))
    sums = F.aggregate("rows", unchanged, lambda so_far, r: F.transform(so_far, lambda at: after(r["moves"], at)))

    def walk(steps: str, start: Column, moves: str) -> Column:
        """The statuses before each of the steps."""
        begin = F.struct(start.alias("at"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(
            steps, begin, lambda s, r: F.struct(after(r[moves], s["at"]).alias("at"), F.array_append(s["seen"], s["at"]).alias("seen"))
        )["seen"]

    stored = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, STATUSES)), F.col("b_status")), F.lit(0)) - 1, F.lit(len(STATUSES))).cast("int")
    first = blocks.withColumn("b_status", F.get("rows", F.lit(0))["b_status"])
    first = first.select("target_id", F.struct("block", sums.alias("moves")).alias("sum"), stored.alias("stored"))
    entered = first.groupBy("target_id").agg(F.array_sort(F.collect_list("sum")).alias("sums"), F.first("stored").alias("stored"))
    entered = entered.select("target_id", F.posexplode(walk("sums", F.col("stored"), "moves")).alias("block", "entered"))
    each = blocks.join(entered, ["target_id", "block"]).select(
        "target_id", "block", F.inline(F.arrays_zip("rows", walk("rows", F.col("entered"), "moves").alias("at")))
    )
    return each.select("target_id", "block", "rows.*", "at", after(F.col("rows.moves"), F.col("at")).alias("to"))


def _fold_lifecycle(commands: DataFrame, block: int) -> DataFrame:
    """Decide commands in their order; the state after each is what was last set."""
    names = F.array(*map(F.lit, STATUSES))
    steps = _with_statuses(commands, block).withColumns(
        {"was": F.coalesce(F.get(names, F.col("at")), F.col("b_status")), "status": F.coalesce(F.get(names, F.col("to")), F.col("b_status"))}
    )
    command, arg, was = F.col("command"), F.col("arg"), F.col("was")
    ended = F.coalesce(was == "cancelled", F.lit(False))
    reason = _first_reason(
        (~command.isin(*COMMANDS), "unknown_command"),
        ((command == "status") & ~F.coalesce(arg.isin(*STATUSES), F.lit(False)), "invalid_status"),
        ((command == "status") & ~arg.eqNullSafe(F.col("status")), "invalid_transition"),
        ((command == "plan_id") & ~F.col("plan_known"), "unknown_plan"),
        ((command == "plan_id") & ~F.col("plan_active"), "inactive_plan"),
        ((command == "plan_id") & (F.col("plan_max_users") > 0) & (F.col("users") > F.col("plan_max_users")), "over_limit"),
        ((command == "billing_cycle") & ~F.coalesce(arg.isin("monthly", "yearly"), F.lit(False)), "invalid_cycle"),
        ((command == "trial_ends_at") & ~was.eqNullSafe("trialing"), "not_trialing"),
        ((command == "trial_ends_at") & F.col("arg_ts").isNull(), "invalid_date"),
        (command.isin("cancel", "resume") & ended, "already_cancelled"),
    )
    steps = steps.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    ends_now = ok & ~ended & (F.col("status") == "cancelled")
    nothing = F.lit(None)
    # Each field's new value, in a struct so that NULL can be one, where a command sets it.
    sets = {
        "plan_id": F.when(ok & (command == "plan_id"), F.struct(arg.alias("v"))),
        "billing_cycle": F.when(ok & (command == "billing_cycle"), F.struct(arg.alias("v"))),
        "trial_ends_at": F.when(ok & (command == "trial_ends_at"), F.struct(F.col("arg_ts").alias("v"))).when(
            ends_now & (command == "cancel") | (was == "trialing") & (F.col("status") != "trialing"), F.struct(nothing.cast("timestamp").alias("v"))
        ),
        "cancel_at_period_end": F.when(ends_now | ok & (command == "resume"), F.struct(F.lit(False).alias("v"))).when(
            ok & (command == "cancel"), F.struct(F.lit(True).alias("v"))
        ),
        "current_period_end": F.when(ends_now, F.struct(F.col("requested_at").alias("v"))),
    }
    steps = steps.withColumns({f"set_{name}": value for name, value in sets.items()})
    # What was set last: in the block, else in one before it.
    of_block = steps.groupBy("target_id", "block").agg(
        *[F.max_by(f"set_{c}", F.when(F.col(f"set_{c}").isNotNull(), F.col("rank"))).alias(f"last_{c}") for c in sets]
    )
    earlier = Window.partitionBy("target_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = of_block.select("target_id", "block", *[F.last(f"last_{c}", ignorenulls=True).over(earlier).alias(f"last_{c}") for c in sets])
    so_far = Window.partitionBy("target_id", "block").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({f"set_{c}": F.last(f"set_{c}", ignorenulls=True).over(so_far) for c in sets}).join(carried, ["target_id", "block"])

    def current(name: str) -> Column:
        value = F.coalesce(f"set_{name}", f"last_{name}")
        return F.when(value.isNotNull(), value["v"]).otherwise(F.col(f"b_{name}")).alias(name)

    return steps.select(
        "seq", "place", F.col("target_id").alias("billing_id"), "command", ok.alias("accepted"), "reason", "status", *map(current, sets)
    )


COMMANDS = ("status", "plan_id", "billing_cycle", "trial_ends_at", "cancel", "resume")


def _lifecycle_commands(requests: DataFrame, billing: DataFrame) -> DataFrame:
    """One row per command of each request, with the subscription it is for.

    The fields of a payload are separate commands, applied in the order of
    ``COMMANDS``.  Without a target, cancel and resume are for all live
    subscriptions of the tenant; ``refused`` tells why any other command has none.
    """
    m = F.from_json(F.col("payload"), "map<string,string>")

    def command(name: str) -> Column:
        arg = F.coalesce(m["at_period_end"], F.lit("false")) if name == "cancel" else m[name]
        return F.when(F.map_contains_key(m, name), F.struct(F.lit(name).alias("command"), arg.alias("arg")))

    found = F.array_compact(F.array(*map(command, COMMANDS)))
    unknown = F.array(F.struct(F.lit("unknown").alias("command"), F.lit(None).cast("string").alias("arg")))
    found = F.when(F.size(found) > 0, found).otherwise(unknown)
    rows = requests.select("seq", "target_id", "tenant_id", "requested_at", F.posexplode(found).alias("place", "_c"))
    rows = rows.select("seq", "place", "target_id", "tenant_id", "requested_at", "_c.*")
    aimed = rows.filter(F.col("target_id").isNotNull()).withColumn("refused", F.lit(None).cast("string"))
    open_rows = rows.filter(F.col("target_id").isNull()).drop("target_id")
    for_all = F.col("command").isin("cancel", "resume") & F.col("tenant_id").isNotNull()
    live = billing.filter(is_live("status")).select(F.col("customer_id").alias("tenant_id"), F.col("id").alias("target_id"))
    spread = open_rows.filter(for_all).join(live, "tenant_id", "left").withColumn(
        "refused", F.when(F.col("target_id").isNull(), F.lit("no_live_subscription"))
    )
    rest = open_rows.filter(~for_all).withColumns(
        {"target_id": F.lit(None).cast("string"), "refused": F.lit("missing_target")}
    )
    return aimed.unionByName(spread).unionByName(rest)


def apply_lifecycle(
    requests: DataFrame, billing: DataFrame, plans: DataFrame, users: DataFrame, block: int = BLOCK_COMMANDS
) -> DataFrame:
    """Status, plan, cycle, trial, cancel and resume commands applied in seq
    order under the lifecycle state machine.

    Every command of every request has a row with the decision and the
    subscription's state after it.  One for a whole tenant has a row per live
    subscription; one that no subscription can be found for is refused.

    Commands are worked out in blocks of ``block``, so one subscription with very
    many of them is shared by many tasks.
    """
    commands = _lifecycle_commands(requests, billing)
    refused = commands.filter(F.col("refused").isNotNull())
    r = commands.filter(F.col("refused").isNull()).drop("refused")
    r = r.withColumn("arg_ts", F.when(F.col("command") == "trial_ends_at", F.col("arg").try_cast("timestamp")))
    b = billing.select(
        F.col("id").alias("target_id"), F.col("customer_id").alias("_tenant"), F.col("status").alias("b_status"),
        F.col("plan_id").alias("b_plan_id"), F.col("billing_cycle").alias("b_billing_cycle"),
        F.col("trial_ends_at").alias("b_trial_ends_at"), F.col("cancel_at_period_end").alias("b_cancel_at_period_end"),
        F.col("current_period_end").alias("b_current_period_end"), F.lit(True).alias("b_exists"),
    )
    p = plans.select(F.col("id").alias("arg"), F.lit(True).alias("plan_known"), F.col("is_active").alias("plan_active"), F.col("max_users").alias("plan_max_users"))
    used = active_users_per_tenant(users, "users").withColumnRenamed("tenant_id", "_tenant")
    j = (
        r.join(b, "target_id", "left")
        .join(p, "arg", "left")
        .join(used, "_tenant", "left")
        .select(
            "seq", "place", "target_id", "requested_at", "command", "arg", "arg_ts",
            F.coalesce(F.col("b_exists"), F.lit(False)).alias("b_exists"),
            "b_status", "b_plan_id", "b_billing_cycle", "b_trial_ends_at", "b_cancel_at_period_end", "b_current_period_end",
            F.coalesce(F.col("plan_known"), F.lit(False)).alias("plan_known"),
            F.coalesce(F.col("plan_active"), F.lit(False)).alias("plan_active"),
            F.coalesce(F.col("plan_max_users"), F.lit(0)).alias("plan_max_users"),
            F.coalesce(F.col("users"), F.lit(0).cast("long")).alias("users"),
        )
    )
    steps = _fold_lifecycle(j.filter("b_exists").drop("b_exists"), block)
    unknown = j.filter(~F.col("b_exists")).select(
        "seq", "place", F.col("target_id").alias("billing_id"), "command", F.lit("unknown_subscription").alias("refused")
    )
    refused = refused.select("seq", "place", "command", "refused").unionByName(unknown, allowMissingColumns=True)
    answers = refused.withColumnRenamed("refused", "reason").withColumn("accepted", F.lit(False))
    return steps.unionByName(answers, allowMissingColumns=True)
