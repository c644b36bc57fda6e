"""The service's own rule examples, expressed on small DataFrames."""

import datetime as dt

from pyspark.sql import functions as F

from runlens.functions.common import ellipsize
from runlens.operators import access as U
from runlens.operators import billing as B
from runlens.operators import requests as Q
from runlens.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def test_truncation_keeps_the_limit(spark):
    df = spark.createDataFrame([("x" * 200,), ("short",)], "m string")
    got = [r[0] for r in df.select(ellipsize("m", 50)).collect()]
    assert len(got[0]) == 50 and got[0].endswith("...") and got[1] == "short"


def test_role_names_ranks_and_permissions(spark):
    users = spark.createDataFrame(
        [("a", "user", False, False), ("b", "Member", False, False), ("c", "ADMIN", False, False), ("d", "owner", False, False),
         ("e", "cs", False, False), ("f", "technical", False, False), ("g", "member", True, False), ("h", " ops ", False, False),
         ("i", "", False, False), ("j", "wizard", False, False), ("k", "viewer", False, True)],
        "id string, role string, is_super_admin boolean, is_owner boolean",
    )
    e = {r.id: r for r in U.entitlements(users).collect()}
    assert [e[k].role_normalized for k in "abcd"] == ["member", "member", "admin", "owner"]
    assert e["b"].role_rank < e["c"].role_rank < e["d"].role_rank
    assert (e["h"].role_normalized, e["i"].role_normalized, e["i"].role_rank, e["j"].role_normalized) == ("technical", "", -1, "member")
    cs, tech, admin, sa = e["e"], e["f"], e["c"], e["g"]
    assert cs.subscription_view and cs.users_view and not cs.monitoring_view and not cs.integrations_view
    assert tech.monitoring_view and tech.subscription_view and tech.integrations_view and tech.integrations_manage
    assert not tech.subscription_change_plan and not tech.users_view and not tech.users_manage
    assert admin.subscription_change_plan and admin.users_manage
    assert sa.effective_role == "super_admin" and sa.monitoring_view and sa.subscription_change_plan and sa.users_manage
    assert e["k"].tenant_admin and e["k"].users_manage  # the owner flag makes a viewer a tenant admin
    assert all(r.plans_view for r in e.values())


def test_seat_and_plan_change_limits(spark):
    # Add a seat: allowed at 9 of 10, blocked at 10 and 11 of 10.
    tenants = spark.createDataFrame([(f"t{n}", 10) for n in (9, 10, 11)], "id string, seat_limit int")
    users = spark.createDataFrame(
        [(f"t{n}-u{i}", f"t{n}", True) for n in (9, 10, 11) for i in range(n)], "id string, subscription_id string, is_active boolean"
    )
    billing = spark.createDataFrame([], SCHEMAS["billing_subscriptions"])
    plans = spark.createDataFrame([("p", "P", "Plan", 10, True)], "id string, code string, name string, max_users int, is_active boolean")
    seats = {r.tenant_id: r.blocked for r in B.seat_usage(tenants, users, billing, plans).collect()}
    assert seats == {"t9": False, "t10": True, "t11": True}
    # Change plan: 10 users fit a 10-user plan, 12 do not (unless forced).
    users2 = spark.createDataFrame(
        [(f"{t}-u{i}", t, None) for t, n in (("ten", 10), ("twelve", 12)) for i in range(n)],
        "id string, subscription_id string, is_active boolean",
    )
    reqs = spark.createDataFrame(
        [(1, "ten", None, '{"plan_id": "p"}', dt.datetime(2026, 1, 1, tzinfo=UTC)),
         (2, "twelve", None, '{"plan_id": "p"}', dt.datetime(2026, 1, 1, tzinfo=UTC)),
         (3, "twelve", None, '{"plan_id": "p", "force": true}', dt.datetime(2026, 1, 1, tzinfo=UTC))],
        "seq long, tenant_id string, target_id string, payload string, requested_at timestamp",
    )
    got = {r.seq: r.reason for r in Q.change_plans(reqs, plans, users2, billing.withColumn("plan_id", F.col("plan_id"))).collect()}
    assert got == {1: None, 2: "over_limit", 3: None}
