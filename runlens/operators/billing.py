"""Subscriptions, seats, quotas, usage metering and overage.

The plan catalog is a small dimension; it is broadcast only after a row-count
check (``sized_broadcast``).  Per-tenant figures are aggregated before they are
joined, so joins see one row per tenant or per billing row, never per run or
per user.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.common import active_or_null, is_live, js_trim
from runlens.operators.ranking import global_rank
from runlens.operators.runs import RUN_KEY, _ts, distinct_runs
from runlens.sources.tables import sized_broadcast

PUBLIC_PLAN_CODES = ("STARTER", "TEAM", "BUSINESS")
REPORT_STATUSES = ("trialing", "active", "past_due", "cancelled")
# A customer filter of this shape (versions 1-5, RFC variant) names a tenant id.
CUSTOMER_UUID = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def plan_catalog(plans: DataFrame, public: bool = False) -> DataFrame:
    """The plan dimension ranked by monthly price, then name (then id).

    The public form keeps active STARTER, TEAM and BUSINESS plans ranked by
    price, then code.
    """
    if public:
        p = plans.filter((F.col("is_active") == F.lit(True)) & F.col("code").isin(*PUBLIC_PLAN_CODES))
        order = [F.asc("monthly_price_cents"), F.asc("code")]
    else:
        p = plans
        order = [F.asc("monthly_price_cents"), F.asc("name"), F.asc("id")]
    # The catalog is a handful of rows; a single ordered window is fine here.
    return p.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _number_or(field: Column, default: int) -> Column:
    """A JSON number field read the way ``Number(x) || default`` reads it: a
    missing, empty, zero or non-numeric value gives ``default``."""
    n = field.try_cast("double")
    return F.when(n.isNull() | F.isnan(n) | (n == 0), F.lit(default)).otherwise(F.round(n)).cast("int")


def create_plans(requests: DataFrame, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New catalog plans from creation requests: (decisions, new plan rows).

    ``requests`` has seq, payload (JSON) and requested_at.  The code is trimmed
    and upper-cased and, with the trimmed name, required; a code already in
    the catalog or taken by an earlier request is refused.  Defaults: prices,
    limits and included runs 0 except max_users 1; yearly price and overage
    price stay NULL when absent; description is trimmed text; a plan is active
    unless the payload says false.
    """
    def field(name: str) -> Column:
        return F.get_json_object("payload", f"$.{name}")

    code = F.upper(F.trim(F.coalesce(field("code"), F.lit(""))))
    name = F.trim(F.coalesce(field("name"), F.lit("")))
    r = requests.select("seq", "requested_at", "payload", code.alias("code"), name.alias("name"))
    taken = plans.select("code").distinct().withColumn("_taken", F.lit(True))
    r = r.join(taken, "code", "left")
    valid = (F.col("code") != "") & (F.col("name") != "")
    first = r.filter(valid).groupBy("code").agg(F.min("seq").alias("_first"))
    r = r.join(first, "code", "left")
    reason = (
        F.when(~valid, F.lit("missing_code_or_name"))
        .when(F.coalesce(F.col("_taken"), F.lit(False)) | (F.col("seq") != F.col("_first")), F.lit("duplicate_code"))
    )
    decided = r.withColumn("reason", reason)
    nullable = {
        "yearly_price_cents": F.when(field("yearly_price_cents").isNotNull(), _number_or(field("yearly_price_cents"), 0)),
        "overage_price_per_1000_runs": F.when(
            field("overage_price_per_1000_runs").isNotNull(), _number_or(field("overage_price_per_1000_runs"), 0)
        ),
    }
    created = decided.filter(F.col("reason").isNull()).select(
        F.sha2(F.concat(F.lit("plan:"), F.col("seq").cast("string")), 256).substr(1, 32).alias("id"),
        "code",
        "name",
        _number_or(field("monthly_price_cents"), 0).alias("monthly_price_cents"),
        nullable["yearly_price_cents"].alias("yearly_price_cents"),
        _number_or(field("max_users"), 1).alias("max_users"),
        _number_or(field("max_workflows"), 0).alias("max_workflows"),
        _number_or(field("max_tasks"), 0).alias("max_tasks"),
        _number_or(field("included_runs_per_month"), 0).alias("included_runs_per_month"),
        nullable["overage_price_per_1000_runs"].alias("overage_price_per_1000_runs"),
        F.trim(F.coalesce(field("description"), F.lit(""))).alias("description"),
        (~F.coalesce(field("is_active") == "false", F.lit(False))).alias("is_active"),
        F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )
    decisions = decided.select("seq", "code", F.col("reason").isNull().alias("accepted"), "reason")
    return decisions, created


def current_subscriptions(billing: DataFrame, plans: DataFrame, live_only: bool = True) -> DataFrame:
    """Newest billing row per tenant (greatest created_at, then id), with its plan.

    ``live_only`` considers only trialing, active and past_due rows.
    """
    b = billing.filter(is_live("status")) if live_only else billing
    # The newest row per tenant is an aggregate (partial per task, so a tenant
    # with many rows is reduced where it is read), joined back by its id.
    pick = b.groupBy("customer_id").agg(F.max(F.struct("created_at", "id")).alias("_newest"))
    newest = b.join(pick.select(F.col("_newest.id").alias("id")), "id", "left_semi")
    p = sized_broadcast(
        plans.select(
            F.col("id").alias("plan_id"),
            F.col("code").alias("plan_code"),
            F.col("name").alias("plan_name"),
            F.col("max_users").alias("plan_max_users"),
        )
    )
    return newest.join(p, "plan_id", "left").select(
        "customer_id",
        F.col("id").alias("billing_id"),
        "status",
        "billing_cycle",
        "plan_id",
        "plan_code",
        "plan_name",
        "plan_max_users",
        "trial_ends_at",
        "current_period_start",
        "current_period_end",
        "cancel_at_period_end",
        "created_at",
    )


def active_users_per_tenant(users: DataFrame, name: str = "seats_used") -> DataFrame:
    """Users holding a seat (is_active true or NULL) per tenant."""
    return users.groupBy(F.col("subscription_id").alias("tenant_id")).agg(
        F.count_if(active_or_null("is_active")).alias(name)
    )


def seat_usage(tenants: DataFrame, users: DataFrame, billing: DataFrame, plans: DataFrame) -> DataFrame:
    """Seats used, allowed and whether adding a user is blocked, per tenant.

    Allowed = a positive tenant override, else a positive limit of the newest
    live subscription's plan, else 1.  Blocked when used >= allowed.
    """
    used = active_users_per_tenant(users)
    live = current_subscriptions(billing, plans).select(F.col("customer_id").alias("tenant_id"), "plan_max_users")
    t = tenants.select(F.col("id").alias("tenant_id"), "seat_limit")
    j = t.join(used, "tenant_id", "left").join(live, "tenant_id", "left")
    allowed = (
        F.when(F.col("seat_limit") > 0, F.col("seat_limit"))
        .when(F.col("plan_max_users") > 0, F.col("plan_max_users"))
        .otherwise(F.lit(1))
        .cast("int")
    )
    seats = F.coalesce(F.col("seats_used"), F.lit(0).cast("long"))
    return j.select("tenant_id", seats.alias("seats_used"), allowed.alias("seats_allowed")).withColumn(
        "blocked", F.col("seats_used") >= F.col("seats_allowed")
    )


def subscription_report(
    billing: DataFrame,
    tenants: DataFrame,
    plans: DataFrame,
    users: DataFrame,
    statuses=REPORT_STATUSES,
    plan_code: str | None = None,
    status: str | None = None,
    customer: str | None = None,
    trial_days=None,
    as_of=None,
) -> DataFrame:
    """Admin report of billing rows with tenant, plan and seats, ranked by
    tenant name then billing id.  Suspended rows are hidden by default; seats
    allowed is the tenant override, else the plan limit (no fallback to one).

    Optional filters: ``status`` (compared lower-cased), ``plan_code``
    (upper-cased), ``customer`` (a UUID-shaped value matches the tenant id,
    anything else matches name or primary domain case-insensitively, with
    ``%`` and ``_`` acting as wildcards) and ``trial_days`` (trials ending by
    ``as_of`` plus the clamped number of days, expired ones included).
    """
    b = billing.filter(F.col("status").isin(*statuses))
    if status:
        b = b.filter(F.lower(F.col("status")) == status.strip().lower())
    if trial_days is not None:
        days = clamp_trial_days(trial_days)
        b = b.filter(
            (F.col("status") == "trialing")
            & F.col("trial_ends_at").isNotNull()
            & (F.col("trial_ends_at") <= _ts(as_of) + F.make_dt_interval(F.lit(days)))
        )
    p = sized_broadcast(plans.select(F.col("id").alias("plan_id"), F.col("code").alias("plan_code"), "monthly_price_cents", "max_users"))
    if plan_code:
        p = p.filter(F.col("plan_code") == plan_code.strip().upper())
    t = tenants.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        "primary_domain",
        F.col("status").alias("customer_status"),
        "seat_limit",
    )
    if customer:
        text = customer.strip()
        if re.match(CUSTOMER_UUID, text):
            t = t.filter(F.col("customer_id") == text)
        else:
            t = t.filter(F.col("customer_name").ilike(f"%{text}%") | F.col("primary_domain").ilike(f"%{text}%"))
    used = active_users_per_tenant(users, "users_used").withColumnRenamed("tenant_id", "customer_id")
    j = b.join(t, "customer_id").join(p, "plan_id").join(used, "customer_id", "left")
    rows = j.select(
        F.col("id").alias("billing_id"),
        "customer_id",
        "customer_name",
        "primary_domain",
        "customer_status",
        F.col("status").alias("subscription_status"),
        "billing_cycle",
        "trial_ends_at",
        "current_period_end",
        "cancel_at_period_end",
        "plan_code",
        "monthly_price_cents",
        F.coalesce(F.col("users_used"), F.lit(0).cast("long")).alias("users_used"),
        F.when(F.col("seat_limit") > 0, F.col("seat_limit")).otherwise(F.col("max_users")).cast("int").alias("users_allowed"),
    )
    ranked = global_rank(rows, [F.asc_nulls_last("customer_name"), F.asc("billing_id")])
    return ranked.select("rank", *[c for c in rows.columns])


def clamp_trial_days(value) -> int:
    """Trial look-ahead in days: 1..90; zero, negative-zero or junk means 7."""
    try:
        days = int(value)
    except (TypeError, ValueError):
        return 7
    if days == 0:
        return 7
    return max(1, min(90, days))


def trials_ending_soon(billing: DataFrame, tenants: DataFrame, plans: DataFrame, as_of, trial_days=7) -> DataFrame:
    """Trialing rows whose trial ends by ``as_of + trial_days`` (expired included)."""
    as_of = _ts(as_of)
    days = clamp_trial_days(trial_days)
    b = billing.filter(
        (F.col("status") == "trialing")
        & F.col("trial_ends_at").isNotNull()
        & (F.col("trial_ends_at") <= as_of + F.make_dt_interval(F.lit(days)))
    )
    t = tenants.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    p = sized_broadcast(plans.select(F.col("id").alias("plan_id"), F.col("code").alias("plan_code")))
    return b.join(t, "customer_id").join(p, "plan_id").select(
        F.col("id").alias("billing_id"),
        "customer_id",
        "customer_name",
        "plan_code",
        "trial_ends_at",
        (F.col("trial_ends_at") < as_of).alias("expired"),
    )


def subscription_details(
    billing: DataFrame, tenants: DataFrame, plans: DataFrame, users: DataFrame, history: DataFrame, n: int = 50
) -> DataFrame:
    """Nested record per billing row: plan, seats, and its newest ``n`` history
    rows with from and to plan codes, plus the full history count.

    History is cut to ``n`` per subscription before it is collected, so every
    array is bounded whatever the history volume.
    """
    codes = sized_broadcast(plans.select(F.col("id").alias("_pid"), F.col("code").alias("_code")))
    totals = history.groupBy(F.col("subscription_id").alias("billing_id")).agg(F.count(F.lit(1)).alias("history_total"))
    # A row_number filter plans as a group limit: each task keeps at most n rows
    # per subscription before the shuffle.  Plan codes are looked up afterwards.
    w = Window.partitionBy("subscription_id").orderBy(F.desc("created_at"), F.desc("id"))
    kept = history.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    newest = kept.join(
        codes.withColumnRenamed("_pid", "from_plan_id").withColumnRenamed("_code", "from_plan_code"), "from_plan_id", "left"
    ).join(codes.withColumnRenamed("_pid", "to_plan_id").withColumnRenamed("_code", "to_plan_code"), "to_plan_id", "left")
    arrays = newest.groupBy(F.col("subscription_id").alias("billing_id")).agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("_rn").alias("_rn"),
                        F.struct("id", "created_at", "actor_user_id", "note", "from_plan_code", "to_plan_code").alias("e"),
                    )
                )
            ),
            lambda x: x["e"],
        ).alias("history")
    )
    t = tenants.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    used = active_users_per_tenant(users, "users_used").withColumnRenamed("tenant_id", "customer_id")
    b = billing.select(F.col("id").alias("billing_id"), "customer_id", "status", "plan_id")
    empty = F.array().cast(arrays.schema["history"].dataType)
    return (
        b.join(t, "customer_id", "left")
        .join(codes.withColumnRenamed("_pid", "plan_id").withColumnRenamed("_code", "plan_code"), "plan_id", "left")
        .join(used, "customer_id", "left")
        .join(totals, "billing_id", "left")
        .join(arrays, "billing_id", "left")
        .select(
            "billing_id",
            "customer_id",
            "customer_name",
            "status",
            "plan_code",
            F.coalesce(F.col("users_used"), F.lit(0).cast("long")).alias("users_used"),
            F.coalesce(F.col("history_total"), F.lit(0).cast("long")).alias("history_total"),
            F.coalesce(F.col("history"), empty).alias("history"),
        )
    )


def workflow_quota(tenants: DataFrame, plans: DataFrame, wf: DataFrame) -> DataFrame:
    """Workflows used against the tenant plan's workflow limit (the plan named on
    the tenant row).  No plan or a limit of 0 means no limit."""
    used = wf.groupBy(F.col("tenant_id")).agg(F.count(F.lit(1)).alias("workflows_used"))
    p = sized_broadcast(plans.select(F.col("id").alias("plan_id"), F.col("code").alias("plan_code"), F.col("max_workflows").alias("workflow_limit")))
    t = tenants.select(F.col("id").alias("tenant_id"), "plan_id")
    j = t.join(p, "plan_id", "left").join(used, "tenant_id", "left")
    n = F.coalesce(F.col("workflows_used"), F.lit(0).cast("long"))
    return j.select(
        "tenant_id",
        "plan_code",
        n.alias("workflows_used"),
        "workflow_limit",
        F.coalesce((F.col("workflow_limit") > 0) & (n >= F.col("workflow_limit")), F.lit(False)).alias("blocked"),
    )


def tenant_plan_summary(tenants: DataFrame, plans: DataFrame, users: DataFrame) -> DataFrame:
    """Tenant, period, active users and the plan named on the tenant row."""
    used = active_users_per_tenant(users, "active_users")
    p = sized_broadcast(
        plans.select(
            F.col("id").alias("plan_id"),
            F.struct(
                F.col("id").alias("id"), "code", "name", "max_users", "max_workflows"
            ).alias("plan"),
        )
    )
    t = tenants.select(
        F.col("id").alias("tenant_id"), "name", "status", "seat_limit", "current_period_start", "current_period_end", "plan_id"
    )
    return t.join(p, "plan_id", "left").join(used, "tenant_id", "left").select(
        "tenant_id",
        "name",
        "status",
        "seat_limit",
        "current_period_start",
        "current_period_end",
        F.coalesce(F.col("active_users"), F.lit(0).cast("long")).alias("active_users"),
        "plan",
    )


def runs_in_periods(ex: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct runs of each period row (``period_id``, ``tenant_id``,
    ``period_start``, ``period_end``; start inclusive, end exclusive).

    A range join: runs meet the periods of their own tenant (a handful per
    tenant), then the range test filters them in the same stage.  The period
    table is broadcast when its checked size allows, so the run table is not
    shuffled for the join.  Only runs between the earliest start and the latest
    end of all periods are read.
    """
    first, last = periods.agg(F.min("period_start"), F.max("period_end")).first()
    within = (F.col("started_at") >= F.lit(first)) & (F.col("started_at") < F.lit(last))
    runs = distinct_runs(ex.select(*RUN_KEY, "started_at").filter(within))
    p = sized_broadcast(periods)
    j = runs.join(p, "tenant_id").filter(
        (F.col("started_at") >= F.col("period_start")) & (F.col("started_at") < F.col("period_end"))
    )
    return j.groupBy("period_id").agg(F.count(F.lit(1)).alias("runs_count"))


def meter_usage(billing: DataFrame, ex: DataFrame, wf: DataFrame) -> DataFrame:
    """Runs and workflows of every billing row's current period (tasks stay 0)."""
    periods = billing.select(
        F.col("id").alias("period_id"),
        F.col("customer_id").alias("tenant_id"),
        F.col("current_period_start").alias("period_start"),
        F.col("current_period_end").alias("period_end"),
    )
    runs = runs_in_periods(ex, periods)
    wfs = wf.groupBy("tenant_id").agg(F.count(F.lit(1)).cast("int").alias("workflows_count"))
    return (
        periods.join(runs, "period_id", "left")
        .join(wfs, "tenant_id", "left")
        .select(
            F.col("period_id").alias("subscription_id"),
            "period_start",
            "period_end",
            F.coalesce(F.col("workflows_count"), F.lit(0)).alias("workflows_count"),
            F.lit(0).alias("tasks_count"),
            F.coalesce(F.col("runs_count"), F.lit(0).cast("long")).alias("runs_count"),
        )
    )


def overage_report(usage: DataFrame, billing: DataFrame, plans: DataFrame) -> DataFrame:
    """Runs beyond the plan's included runs, charged per started thousand."""
    p = sized_broadcast(
        plans.select(
            F.col("id").alias("plan_id"),
            F.col("code").alias("plan_code"),
            F.col("included_runs_per_month").alias("included_runs"),
            F.col("overage_price_per_1000_runs").alias("_price"),
        )
    )
    b = billing.select(F.col("id").alias("subscription_id"), "customer_id", "plan_id")
    j = b.join(usage.select("subscription_id", "runs_count"), "subscription_id", "left").join(p, "plan_id", "left")
    return j.select("subscription_id", "customer_id", "plan_code", *_overage())


def _overage() -> list[Column]:
    """Runs, included and further runs and their charge, from ``runs_count``,
    ``included_runs`` and ``_price`` per started thousand."""
    runs = F.coalesce(F.col("runs_count"), F.lit(0).cast("long"))
    over = F.when(F.col("included_runs").isNotNull(), F.greatest(runs - F.col("included_runs"), F.lit(0).cast("long")))
    cents = F.when(
        F.col("_price").isNotNull() & F.col("included_runs").isNotNull(),
        F.ceil(over / F.lit(1000)).cast("long") * F.col("_price"),
    )
    return [
        runs.alias("runs_count"), F.col("included_runs"), over.cast("long").alias("over_runs"), cents.cast("long").alias("overage_cents"),
    ]


def _cycles_later(ts: Column, cycles: Column) -> Column:
    """``ts`` moved by whole billing cycles: calendar years if ``yearly``, else months.

    Day and time stay; a day that the month lacks becomes its last one.  All periods
    count from the same time, so a short month does not move the later ones.
    """
    return ts + F.make_ym_interval(F.lit(0), (cycles * F.when(F.col("yearly"), 12).otherwise(1)).cast("int"))


def elapsed_periods(billing: DataFrame, as_of) -> DataFrame:
    """Live billing rows with a period that ended by ``as_of``.

    Adds ``ends``, the ends of these periods in order (a single one where the
    subscription is to be cancelled), and ``next_end``, that of the one after them.
    """
    end = F.col("current_period_end")
    yearly = F.lower(js_trim(F.col("billing_cycle"))) == "yearly"
    live = billing.filter(is_live("status") & (end <= _ts(as_of))).withColumn("yearly", F.coalesce(yearly, F.lit(False)))
    # No cycle is shorter than 28 days, so this many periods reach beyond ``as_of``.
    most = F.floor((F.unix_seconds(_ts(as_of)) - F.unix_seconds(end)) / F.when(F.col("yearly"), 365 * 86400).otherwise(28 * 86400)) + 1
    ends = F.transform(F.sequence(F.lit(0).cast("long"), most), lambda k: _cycles_later(end, k))
    elapsed = F.filter(ends, lambda e: e <= _ts(as_of))
    return live.withColumn("ends", F.when(F.coalesce("cancel_at_period_end", F.lit(False)), F.array(end)).otherwise(elapsed)).withColumn(
        "next_end", _cycles_later(end, F.size("ends"))
    )


def close_billing_periods(billing: DataFrame, plans: DataFrame, ex: DataFrame, as_of) -> DataFrame:
    """Every elapsed period of live subscriptions with its runs and overage charge.

    ``period_no`` 0 is the stored current period; the next ones follow without a
    gap.  A subscription that is to be cancelled ends with period 0 (``cancels``).

    A run meets each subscription of its tenant once and finds its period among
    the ends, however many have elapsed.  Counts are added up per task before
    their shuffle.
    """
    rows = elapsed_periods(billing, as_of).select(
        F.col("id").alias("subscription_id"), "customer_id", "plan_id", F.col("current_period_start").alias("first_start"), "ends",
        F.coalesce("cancel_at_period_end", F.lit(False)).alias("cancels"),
    )
    first = rows.agg(F.min(F.least("first_start", F.element_at("ends", 1)))).first()[0]
    runs = distinct_runs(
        ex.select(*RUN_KEY, "started_at").filter((F.col("started_at") >= F.lit(first)) & (F.col("started_at") < _ts(as_of)))
    )
    of_tenant = rows.select("subscription_id", F.col("customer_id").alias("tenant_id"), "first_start", "ends")
    period = F.size(F.filter("ends", lambda e: e <= F.col("started_at")))
    counts = (
        runs.join(of_tenant, "tenant_id")
        .withColumn("period_no", period)
        .filter((F.col("period_no") < F.size("ends")) & ((F.col("period_no") > 0) | (F.col("started_at") >= F.col("first_start"))))
        .groupBy("subscription_id", "period_no")
        .agg(F.count(F.lit(1)).alias("runs_count"))
    )
    included = plans.select(
        F.col("id").alias("plan_id"), F.col("included_runs_per_month").alias("included_runs"), F.col("overage_price_per_1000_runs").alias("_price")
    )
    periods = rows.select("*", F.posexplode("ends").alias("period_no", "period_end"))
    start = F.when(F.col("period_no") == 0, F.col("first_start")).otherwise(F.get("ends", F.col("period_no") - 1))
    return periods.join(counts, ["subscription_id", "period_no"], "left").join(included, "plan_id", "left").select(
        "subscription_id", "period_no", "customer_id", start.alias("period_start"), "period_end", "cancels", *_overage()
    )


def renew_subscriptions(billing: DataFrame, as_of) -> DataFrame:
    """All billing rows after their elapsed periods are closed.

    Rows to be cancelled are so, without their flag; other live ones have their first
    period that ends after ``as_of``.  Everything else stays, so closing the result
    again finds nothing.
    """
    closed = elapsed_periods(billing, as_of).select("id", "ends", "next_end")
    ended = F.col("ends").isNotNull() & F.coalesce("cancel_at_period_end", F.lit(False))
    renewed = F.col("ends").isNotNull() & ~ended
    changed = {
        "status": F.when(ended, "cancelled").otherwise(F.col("status")),
        "cancel_at_period_end": F.when(ended, False).otherwise(F.col("cancel_at_period_end")),
        "current_period_start": F.when(renewed, F.element_at("ends", -1)).otherwise(F.col("current_period_start")),
        "current_period_end": F.when(renewed, F.col("next_end")).otherwise(F.col("current_period_end")),
    }
    return billing.join(closed, "id", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in billing.columns])


def tenant_limits(
    tenants: DataFrame, users: DataFrame, billing: DataFrame, plans: DataFrame, wf: DataFrame, ex: DataFrame, month_start, month_end
) -> DataFrame:
    """One limits sheet per tenant: seats, workflow quota, and runs this month
    against the included runs of the tenant's own plan."""
    seats = seat_usage(tenants, users, billing, plans).withColumnRenamed("blocked", "seats_blocked")
    quota = workflow_quota(tenants, plans, wf).withColumnRenamed("blocked", "workflows_blocked").drop("plan_code")
    runs = (
        distinct_runs(ex.select(*RUN_KEY, "started_at").filter(
            (F.col("started_at") >= _ts(month_start)) & (F.col("started_at") < _ts(month_end))
        ))
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("runs_this_month"))
    )
    inc = sized_broadcast(plans.select(F.col("id").alias("plan_id"), F.col("included_runs_per_month").alias("included_runs")))
    t = tenants.select(F.col("id").alias("tenant_id"), "plan_id").join(inc, "plan_id", "left").drop("plan_id")
    n = F.coalesce(F.col("runs_this_month"), F.lit(0).cast("long"))
    return (
        t.join(seats, "tenant_id", "left")
        .join(quota, "tenant_id", "left")
        .join(runs, "tenant_id", "left")
        .select(
            "tenant_id",
            "seats_used",
            "seats_allowed",
            "seats_blocked",
            "workflows_used",
            "workflow_limit",
            "workflows_blocked",
            n.alias("runs_this_month"),
            "included_runs",
            F.when(F.col("included_runs") > 0, F.greatest(n - F.col("included_runs"), F.lit(0).cast("long")))
            .otherwise(F.lit(0).cast("long"))
            .alias("runs_over"),
        )
    )
