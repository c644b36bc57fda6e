"""Operator rules on small rows built by the tests (odd cases included)."""

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators import billing as B
from runlens.operators import requests as Q
from runlens.operators import runs as R
from runlens.sources import maintenance as M

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_health_rules_from_the_specification(spark):
    rows = [
        ("a", 0, 0, 0, 0.0), ("b", 100, 98, 2, 12000.0), ("c", 100, 70, 12, 45000.0),
        ("d", 100, 100, 0, 0.0), ("e", 100, 100, 0, 30000.0), ("f", 100, 100, 0, 60000.0),
        ("g", 100, 95, 5, 1000.0), ("h", 100, 79, 0, 1000.0),
    ]
    df = spark.createDataFrame(rows, "w string, total_executions long, successful_executions long, failed_executions long, avg_duration_ms double")
    got = {r.w: (r.health_score, r.health_category) for r in df.select("w", *R.health_columns()).collect()}
    assert got == {
        "a": (None, "No Data"), "b": (99, "Excellent"), "c": (60, "Warning"), "d": (90, "Excellent"),
        "e": (90, "Excellent"), "f": (80, "Healthy"), "g": (83, "Healthy"), "h": (90, "Healthy"),
    }


def test_latest_status_tie_and_mean_of_unfinished_runs(spark):
    ex = spark.createDataFrame(
        [
            (1, "t", "w", "error", ts(2026, 1, 1), ts(2026, 1, 1, 0, 0, 1)),
            (2, "t", "w", "success", ts(2026, 1, 1), None),
            (2, "t", "w", "success", ts(2026, 1, 1), None),  # a re-delivered copy
            (3, "t", "w", None, None, None),
        ],
        "id long, tenant_id string, workflow_id string, status string, started_at timestamp, stopped_at timestamp",
    )
    wf = spark.createDataFrame([("w", "t", "W", True), ("idle", "t", "I", None)], "id string, tenant_id string, name string, active boolean")
    got = {r.workflow_id: r for r in R.workflow_performance(wf, ex).collect()}
    assert got["w"].total_executions == 3 and got["w"].last_status == "success"
    assert abs(got["w"].avg_duration_ms - 1000.0 / 3) < 1e-9
    assert got["idle"].total_executions == 0 and got["idle"].last_status is None and got["idle"].avg_duration_ms == 0.0
    kpi = R.execution_kpis(ex, ts(2026, 3, 1)).collect()[0]
    assert (kpi.total_executions, kpi.failed_executions, kpi.successful_executions) == (3, 1, 1)
    panel = R.panel_kpis(ex).collect()[0]
    assert panel.avg_duration_ms == 1000.0


def test_rate_rounds_half_up(spark):
    from runlens.functions.common import rate_2dp

    df = spark.createDataFrame([(23, 160), (1, 3), (0, 0), (201, 20000)], "n long, d long")
    assert [r[0] for r in df.select(rate_2dp("n", "d")).collect()] == [14.38, 33.33, 0.0, 1.01]


def test_month_overflow(spark):
    df = spark.createDataFrame([(ts(2024, 1, 31, 10),), (ts(2025, 1, 31),), (ts(2028, 2, 29),)], "t timestamp")
    got = [r[0] for r in df.select(M.add_months_overflow(F.col("t"), 1)).collect()]
    assert got[0].replace(tzinfo=None) == dt.datetime(2024, 3, 2, 10)
    assert got[1].replace(tzinfo=None) == dt.datetime(2025, 3, 3)
    year = [r[0] for r in df.select(M.add_months_overflow(F.col("t"), 12)).collect()]
    assert year[2].replace(tzinfo=None) == dt.datetime(2029, 3, 1)


def test_subscription_report_filters(spark):
    billing = spark.createDataFrame(
        [("b1", "3ef72585-eb87-42b6-bbf5-100000000001", "p1", "monthly", "Trialing", ts(2026, 3, 3), ts(2026, 4, 1), False),
         ("b2", "t2", "p1", "monthly", "active", None, ts(2026, 4, 1), False),
         ("b3", "t2", "p1", "monthly", "trialing", ts(2026, 2, 1), ts(2026, 4, 1), False)],
        "id string, customer_id string, plan_id string, billing_cycle string, status string, trial_ends_at timestamp, "
        "current_period_end timestamp, cancel_at_period_end boolean",
    )
    tenants = spark.createDataFrame(
        [("3ef72585-eb87-42b6-bbf5-100000000001", "Acme", "acme.example", "active", 0), ("t2", "Beta 100%", None, "active", 5)],
        "id string, name string, primary_domain string, status string, seat_limit int",
    )
    plans = spark.createDataFrame([("p1", "TEAM", 4900, 10)], "id string, code string, monthly_price_cents int, max_users int")
    users = spark.createDataFrame([("u1", "t2", None)], "id string, subscription_id string, is_active boolean")
    base = dict(billing=billing, tenants=tenants, plans=plans, users=users)
    assert B.subscription_report(**base).count() == 2  # 'Trialing' is not a reported status
    assert [r.billing_id for r in B.subscription_report(**base, customer="ACME").collect()] == []
    assert [r.billing_id for r in B.subscription_report(**base, customer="beta").collect()] == ["b2", "b3"]
    assert [r.billing_id for r in B.subscription_report(**base, plan_code=" team ", trial_days="junk", as_of=ts(2026, 3, 1)).collect()] == ["b3"]
    assert B.clamp_trial_days(0) == 7 and B.clamp_trial_days(500) == 90 and B.clamp_trial_days(-3) == 1


def test_self_service_plan_change_and_soft_delete(spark):
    tenants = spark.createDataFrame(
        [("t1", 0, "p0", ts(2026, 1, 1), ts(2026, 2, 1), ts(2026, 1, 1)), ("t2", 3, None, None, None, ts(2026, 1, 1))],
        "id string, seat_limit int, plan_id string, current_period_start timestamp, current_period_end timestamp, updated_at timestamp",
    )
    plans = spark.createDataFrame(
        [("p1", "TEAM", True, 2), ("p2", "OLD", False, 0), ("p3", "BIG", True, 0)], "id string, code string, is_active boolean, max_users int"
    )
    users = spark.createDataFrame(
        [("u1", "t1", True), ("u2", "t1", None), ("u3", "t1", True), ("u4", "t2", False)], "id string, subscription_id string, is_active boolean"
    )
    reqs = spark.createDataFrame(
        [(1, "t1", " team ", ts(2026, 1, 31)), (2, "t1", "old", ts(2026, 2, 1)), (3, "t2", "TEAM", ts(2026, 1, 31)),
         (4, "t1", "BIG", ts(2026, 1, 31, 12)), (5, "tx", "TEAM", ts(2026, 2, 1))],
        "seq long, tenant_id string, plan_code string, requested_at timestamp",
    )
    decisions, new_tenants = Q.self_service_plan_changes(reqs, tenants, plans, users)
    got = {r.seq: r.reason for r in decisions.collect()}
    assert got == {1: "over_limit", 2: "unknown_plan", 3: None, 4: None, 5: "unknown_tenant"}
    t = {r.id: r for r in new_tenants.collect()}
    assert (t["t1"].plan_id, t["t1"].seat_limit) == ("p3", 0)
    assert t["t1"].current_period_end.replace(tzinfo=None) == dt.datetime(2026, 3, 3, 12)
    assert (t["t2"].plan_id, t["t2"].seat_limit) == ("p1", 2)
    removed = spark.createDataFrame([("u2",), ("u2",)], "id string")
    soft = {r.id: r.is_active for r in M.deactivate_users(users.withColumn("updated_at", F.lit(None).cast("timestamp")), removed, ts(2026, 3, 1)).collect()}
    assert soft == {"u1": True, "u2": False, "u3": True, "u4": False}
    assert M.deactivate_users(users, removed, ts(2026, 3, 1), soft=False).count() == 3


def test_create_plans_defaults_and_duplicates(spark):
    plans = spark.createDataFrame([("p1", "FREE")], "id string, code string")
    reqs = spark.createDataFrame(
        [
            (1, '{"code": " pro ", "name": "Pro", "max_users": 0, "monthly_price_cents": "2900", "yearly_price_cents": null}', ts(2026, 1, 1)),
            (2, '{"code": "PRO", "name": "Again"}', ts(2026, 1, 2)),
            (3, '{"code": "free", "name": "Free again"}', ts(2026, 1, 3)),
            (4, '{"code": "x", "name": "  "}', ts(2026, 1, 4)),
            (5, '{"code": "ent", "name": "Ent", "max_users": "abc", "overage_price_per_1000_runs": 0, "is_active": false, "description": " d "}', ts(2026, 1, 5)),
        ],
        "seq long, payload string, requested_at timestamp",
    )
    decisions, created = B.create_plans(reqs, plans)
    assert {r.seq: r.reason for r in decisions.collect()} == {
        1: None, 2: "duplicate_code", 3: "duplicate_code", 4: "missing_code_or_name", 5: None
    }
    rows = {r.code: r for r in created.collect()}
    assert (rows["PRO"].max_users, rows["PRO"].monthly_price_cents, rows["PRO"].yearly_price_cents) == (1, 2900, None)
    assert rows["PRO"].is_active and rows["PRO"].overage_price_per_1000_runs is None
    assert (rows["ENT"].max_users, rows["ENT"].overage_price_per_1000_runs, rows["ENT"].is_active, rows["ENT"].description) == (1, 0, False, "d")


def test_merge_policies_and_conform(spark):
    from runlens.sources.tables import conform

    stored = spark.createDataFrame([("a", "x", 1, None, "o1"), ("b", "y", 2, "d", "o2")], "id string, name string, n int, dom string, note string")
    new = spark.createDataFrame([("b", "Y", None, None, None), ("c", "z", 3, "e", "n3")], "id string, name string, n int, dom string, note string")
    policies = {"name": "overwrite", "n": "prefer_new", "dom": "prefer_old", "note": "keep"}
    merged = {r.id: r for r in M.merge_with_policies(stored, new, "id", policies).collect()}
    assert (merged["a"].name, merged["a"].n, merged["a"].note) == ("x", 1, "o1")
    assert (merged["b"].name, merged["b"].n, merged["b"].dom, merged["b"].note) == ("Y", 2, "d", "o2")
    assert (merged["c"].name, merged["c"].n, merged["c"].dom, merged["c"].note) == ("z", 3, "e", "n3")
    again = {r.id: tuple(r) for r in M.merge_with_policies(M.merge_with_policies(stored, new, "id", policies), new, "id", policies).collect()}
    assert again == {k: tuple(v) for k, v in merged.items()}
    partial = spark.createDataFrame([("p1", "7")], "id string, max_users string")
    row = conform(partial, "plans").collect()[0]
    assert row.max_users == 7 and row.code is None and len(row) == 14
