import json
import re

import pytest
from pyspark.sql import functions as F

from runlens.plans import maintenance_jobs as P
from runlens.sources.tables import read_latest
from tests.oracle import assert_same, duckdb_rows

WITH_SQL = [
    "conform_tenants", "conform_users", "check_integrity", "tail_logs", "purge_invites",
    "delete_subscriptions", "tenant_cancel_resume", "ingest_executions",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, source), source, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_subscriptions(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = P.backfill_subscriptions(spark, source)
    assert rows.select("id").distinct().count() == rows.count()
    assert_same(rows.drop("id"), source, P.BACKFILL_SUBSCRIPTIONS_SQL)
    stored = read_latest(spark, "billing_subscriptions").count()
    P.backfill_subscriptions(spark, source).count()
    assert read_latest(spark, "billing_subscriptions").count() == stored


def test_ingest_executions_rerun_leaves_table_unchanged(spark, sf001):
    from runlens.plans.common import source_table
    from runlens.session import table_path

    n = P.ingest_executions(spark, sf001).count()
    path = table_path(spark, source_table("runs", sf001))
    assert spark.read.parquet(path).count() == n
    assert P.ingest_executions(spark, sf001).count() == n == spark.read.parquet(path).count()


def test_changed_exports_reach_the_written_tables(spark, sf001, tmp_path):
    """A second export of the same folder with new runs and a new subscription."""
    from runlens.plans.common import source_table
    from runlens.session import table_path

    source = str(tmp_path)
    runs = spark.read.parquet(f"{sf001}/executions.parquet")
    billing = spark.read.parquet(f"{sf001}/billing_subscriptions.parquet")
    for name in ("tenants", "plans"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    runs.filter("id % 2 = 0").write.parquet(f"{source}/executions.parquet")
    billing.write.parquet(f"{source}/billing_subscriptions.parquet")
    half = P.ingest_executions(spark, source).count()
    free = P.backfill_subscriptions(spark, source).orderBy("customer_id").first()

    runs.filter("id % 2 = 1").write.mode("overwrite").parquet(f"{source}/executions.parquet")
    bought = billing.limit(1).withColumns(
        {"id": F.lit("bought"), "customer_id": F.lit(free.customer_id), "status": F.lit("active")}
    )
    billing.union(bought.select(*billing.columns)).write.mode("overwrite").parquet(f"{source}/billing_subscriptions.parquet")
    whole = P.ingest_executions(spark, source).count()
    assert whole == spark.read.parquet(table_path(spark, source_table("runs", source))).count() > half
    P.backfill_subscriptions(spark, source)
    stored = read_latest(spark, "billing_subscriptions").filter(F.col("customer_id") == free.customer_id)
    assert stored.filter("status = 'active'").select("id").collect() == [("bought",)]


def _patch_model(users, requests, kind, fields, null_keeps, dedupe_retries):
    """One-request-at-a-time model of the partial updates."""
    state = {u["id"]: dict(u) for u in users}
    seen = set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["kind"] != kind or r["target_id"] not in state:
            continue
        if dedupe_retries:
            if r["request_id"] in seen:
                continue
            seen.add(r["request_id"])
        try:
            payload = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        applied = False
        for f in fields:
            if f in payload and not (null_keeps and payload[f] is None):
                state[r["target_id"]][f] = payload[f]
                applied = True
        if applied:
            state[r["target_id"]]["updated_at"] = r["requested_at"]
    return state


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_patches_match_sequential_model(spark, request, folder):
    source = request.getfixturevalue(folder)
    cols, urows = duckdb_rows(source, "SELECT id, name, is_active, last_login_at, updated_at FROM users")
    users = [dict(zip(cols, r)) for r in urows]
    rcols, rrows = duckdb_rows(source, "SELECT * FROM admin_requests")
    reqs = [dict(zip(rcols, r)) for r in rrows]
    want = _patch_model(users, reqs, "user_patch", ["name", "is_active", "last_login_at"], False, True)
    got = {r.id: r for r in P.apply_user_patches(spark, source).collect()}
    assert len(got) == len(want)
    for uid, w in want.items():
        g = got[uid]
        assert g.name == w["name"] and g.is_active == w["is_active"]
        assert (g.updated_at is None) == (w["updated_at"] is None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plan_patches_match_sequential_model(spark, request, folder):
    source = request.getfixturevalue(folder)
    cols, prow = duckdb_rows(source, "SELECT id, max_users, is_active, description, updated_at FROM plans")
    plans = [dict(zip(cols, r)) for r in prow]
    rcols, rrows = duckdb_rows(source, "SELECT * FROM admin_requests")
    reqs = [dict(zip(rcols, r)) for r in rrows]
    want = _patch_model(plans, reqs, "plan_patch", ["max_users", "is_active", "description"], True, False)
    got = {r.id: r for r in P.apply_plan_patches(spark, source).collect()}
    for pid, w in want.items():
        g = got[pid]
        assert (g.max_users, g.is_active, g.description) == (w["max_users"], w["is_active"], w["description"])


def test_repair_tenant_ids(spark, odd):
    report = P.repair_tenant_ids(spark, odd).collect()
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$", re.I)
    tenants = {r.row_id: r for r in report if r.table_name == "tenants"}
    mapping = {r.old_tenant_id: r.new_tenant_id for r in tenants.values()}
    assert all(uuid.match(v) for v in mapping.values())
    assert len(set(mapping.values())) == len(mapping)
    for r in report:
        if r.table_name == "users":
            assert r.new_tenant_id == mapping.get(r.old_tenant_id, r.old_tenant_id)
    users = read_latest(spark, "users_repaired")
    assert users.filter(F.col("customer_id").isNotNull() & ~F.col("customer_id").rlike(uuid.pattern)).join(
        read_latest(spark, "tenants_repaired").select(F.col("id").alias("customer_id")), "customer_id"
    ).count() == 0


def test_repair_rewrites_legacy_keys_consistently(spark):
    from runlens.sources import maintenance as M
    from runlens.sources.schemas import SCHEMAS

    good = "3ef72585-eb87-42b6-bbf5-100000000001"
    # made-up tenant and user rows with legacy (non-UUID) tenant keys
    tenants = spark.createDataFrame(
        [(good, "A"), ("legacy-7", "B"), ("LEGACY 8", "C")], "id string, name string"
    )
    users = spark.createDataFrame(
        [("u1", "legacy-7", None), ("u2", good, good), ("u3", "legacy-9", "legacy-9"), ("u4", "LEGACY 8", "LEGACY 8")],
        "id string, subscription_id string, customer_id string",
    )
    report, new_t, new_u = M.repair_tenant_ids(tenants, users)
    rep = {(r.table_name, r.row_id): r.new_tenant_id for r in report.collect()}
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert rep[("tenants", good)] == good
    assert uuid.match(rep[("tenants", "legacy-7")]) and uuid.match(rep[("tenants", "LEGACY 8")])
    assert rep[("tenants", "legacy-7")] != rep[("tenants", "LEGACY 8")]
    assert rep[("users", "u1")] == rep[("tenants", "legacy-7")]
    assert rep[("users", "u3")] == "legacy-9"  # names no tenant, kept
    u = {r.id: r for r in new_u.collect()}
    assert u["u4"].customer_id == u["u4"].subscription_id == rep[("tenants", "LEGACY 8")]
    assert u["u1"].customer_id is None and u["u3"].customer_id == "legacy-9"
    assert sorted(r.id for r in new_t.collect()) == sorted({good, rep[("tenants", "legacy-7")], rep[("tenants", "LEGACY 8")]})
    assert SCHEMAS["tenants"]  # schema module loads
