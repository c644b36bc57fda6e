"""Bulk request decisions compared with a one-request-at-a-time model."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from runlens.operators import requests as Q
from runlens.plans import request_jobs as P
from runlens.sources.schemas import SCHEMAS
from runlens.sources.tables import read_latest, read_table
from tests.oracle import assert_same, duckdb_rows

KNOWN = ("viewer", "member", "cs", "technical", "admin", "owner", "super_admin")
LEGACY = {"user": "member", "developer": "member", "engineering": "technical", "ops": "technical",
          "support": "cs", "superadmin": "super_admin"}
RANK = {"super_admin": 4, "owner": 3, "admin": 2, "member": 1, "cs": 1, "technical": 1, "viewer": 0, "": -1}
PLATFORM = ("cs", "technical", "super_admin")
LIVE = ("trialing", "active", "past_due")
_WS = "\t\n\x0b\x0c\r                  　﻿"


def norm_role(r):
    r = (r or "").strip(_WS).lower()
    if r == "":
        return ""
    return LEGACY.get(r, r if r in KNOWN else "member")


def rows(folder, sql):
    cols, rs = duckdb_rows(folder, sql)
    return [dict(zip(cols, r)) for r in rs]


def payload(r):
    try:
        p = json.loads(r["payload"])
    except ValueError:
        return {}
    return p if isinstance(p, dict) else {}


def seat_model(folder):
    tenants = rows(folder, "SELECT id, seat_limit FROM tenants")
    users = rows(folder, "SELECT subscription_id, is_active FROM users")
    billing = rows(folder, "SELECT b.customer_id, b.status, b.created_at, b.id, p.max_users FROM billing_subscriptions b "
                           "LEFT JOIN plans p ON p.id = b.plan_id")
    used, allowed = {}, {}
    for u in users:
        if u["is_active"] is not False:
            used[u["subscription_id"]] = used.get(u["subscription_id"], 0) + 1
    for t in tenants:
        live = sorted((b for b in billing if b["customer_id"] == t["id"] and b["status"] in LIVE),
                      key=lambda b: (b["created_at"], b["id"]), reverse=True)
        plan_max = live[0]["max_users"] if live else None
        allowed[t["id"]] = t["seat_limit"] if t["seat_limit"] > 0 else (plan_max if plan_max and plan_max > 0 else 1)
    return used, allowed


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_admit_users(spark, request, folder):
    source = request.getfixturevalue(folder)
    used, allowed = seat_model(source)
    users = rows(source, "SELECT id, email, is_super_admin FROM users")
    emails = {u["email"].lower() for u in users}
    sa = {u["id"]: u["is_super_admin"] for u in users}
    tenants = {t["id"] for t in rows(source, "SELECT id FROM tenants")}
    seen_ids, claimed, accepted = set(), set(), {}
    want = {}
    for r in sorted(rows(source, "SELECT * FROM admin_requests WHERE kind = 'user_import'"), key=lambda r: r["seq"]):
        p = payload(r)
        e = (p.get("email") or "").strip(_WS).lower() if isinstance(p.get("email"), str) else None
        reason = None
        if r["request_id"] in seen_ids:
            reason = "retry"
        elif r["tenant_id"] not in tenants:
            reason = "unknown_tenant"
        elif e is None or e in emails or e in claimed:
            reason = "duplicate_email"
            if e is not None and e not in emails:
                pass
        elif norm_role(p.get("role")) in PLATFORM and sa.get(r["actor_user_id"]) is not True:
            reason = "platform_role"
        elif used.get(r["tenant_id"], 0) + accepted.get(r["tenant_id"], 0) >= allowed[r["tenant_id"]]:
            reason = "no_seat"
        if reason not in ("retry", "unknown_tenant") and e is not None:
            claimed.add(e)
        seen_ids.add(r["request_id"])
        if reason is None:
            accepted[r["tenant_id"]] = accepted.get(r["tenant_id"], 0) + 1
        want[r["seq"]] = reason
    got = {r.seq: r for r in P.admit_users(spark, source).collect()}
    assert set(got) == set(want)
    for seq, reason in want.items():
        assert got[seq].reason == reason, (seq, got[seq], reason)
        assert got[seq].accepted == (reason is None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_open_subscriptions(spark, request, folder):
    source = request.getfixturevalue(folder)
    tenants = {t["id"] for t in rows(source, "SELECT id FROM tenants")}
    plans = {p["id"]: p["is_active"] for p in rows(source, "SELECT id, is_active FROM plans")}
    live = {b["customer_id"] for b in rows(source, "SELECT customer_id, status FROM billing_subscriptions") if b["status"] in LIVE}
    want = {}
    for r in sorted(rows(source, "SELECT * FROM admin_requests WHERE kind = 'subscription_open'"), key=lambda r: r["seq"]):
        p = payload(r)
        if r["tenant_id"] not in tenants:
            reason = "unknown_tenant"
        elif plans.get(p.get("plan_id")) is not True:
            reason = "inactive_plan"
        elif r["tenant_id"] in live:
            reason = "already_live"
        else:
            reason = None
            live.add(r["tenant_id"])
        want[r["seq"]] = reason
    got = {r.seq: r for r in P.open_subscriptions(spark, source).collect()}
    assert {s: g.reason for s, g in got.items()} == want
    for g in got.values():
        if g.accepted:
            assert g.period_end > g.period_start and g.billing_cycle in ("monthly", "yearly")
            assert (g.status == "trialing") == (g.trial_ends_at is not None and g.trial_ends_at > g.period_start)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_plans(spark, request, folder):
    source = request.getfixturevalue(folder)
    plans = {p["id"]: p for p in rows(source, "SELECT id, is_active, max_users FROM plans")}
    users = rows(source, "SELECT subscription_id, is_active FROM users")
    billing = {b["id"]: dict(b) for b in rows(source, "SELECT id, customer_id, plan_id FROM billing_subscriptions")}
    want = {}
    for r in sorted(rows(source, "SELECT * FROM admin_requests WHERE kind = 'plan_change'"), key=lambda r: r["seq"]):
        p = payload(r)
        plan = plans.get(p.get("plan_id"))
        n = sum(1 for u in users if u["subscription_id"] == r["tenant_id"] and u["is_active"] is not False)
        if plan is None:
            reason = "unknown_plan"
        elif not plan["is_active"]:
            reason = "inactive_plan"
        elif plan["max_users"] > 0 and n > plan["max_users"] and p.get("force") is not True:
            reason = "over_limit"
        else:
            reason = None
        frm, created = None, False
        if reason is None:
            row = billing.get(r["target_id"])
            if row is not None and row["customer_id"] == r["tenant_id"]:
                frm = row["plan_id"]
                row["plan_id"] = p["plan_id"]
            else:
                created = True
        want[r["seq"]] = (reason, frm, p.get("plan_id") if reason is None else None, created)
    got = {r.seq: (r.reason, r.from_plan_id, r.to_plan_id, r.created_row) for r in P.change_plans(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_review_role_changes(spark, request, folder):
    source = request.getfixturevalue(folder)
    users = {u["id"]: u for u in rows(source, "SELECT id, subscription_id, role, is_super_admin FROM users")}

    def eff(u):
        return "super_admin" if u["is_super_admin"] else norm_role(u["role"])

    want = {}
    for r in rows(source, "SELECT * FROM admin_requests WHERE kind = 'role_change'"):
        new = norm_role(payload(r).get("role"))
        a, t = users.get(r["actor_user_id"]), users.get(r["target_id"])
        if a is None or t is None:
            reason = "unknown_user"
        elif a["is_super_admin"]:
            reason = None
        elif eff(t) in PLATFORM or new in PLATFORM:
            reason = "platform_role"
        elif RANK[eff(a)] < 2:
            reason = "actor_rank"
        elif a["subscription_id"] != t["subscription_id"]:
            reason = "other_tenant"
        elif RANK[eff(a)] != 3 and (RANK[eff(t)] == 3 or RANK[new] == 3):
            reason = "owner_change"
        elif RANK[eff(a)] < RANK[eff(t)]:
            reason = "outranked"
        elif new == "":
            reason = "blank_role"
        else:
            reason = None
        want[r["seq"]] = (new, reason)
    got = {r.seq: (r.new_role, r.reason) for r in P.review_role_changes(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_invites_run(spark, request, folder):
    inv = P.process_invites(spark, request.getfixturevalue(folder)).collect()
    assert inv and all((r.reason is None) == r.accepted for r in inv)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_lifecycle_request_is_answered(spark, request, folder):
    source = request.getfixturevalue(folder)
    asked = {r["seq"]: payload(r) for r in rows(source, "SELECT seq, payload FROM admin_requests WHERE kind = 'lifecycle'")}
    steps = P.apply_lifecycle(spark, source).collect()
    assert {s.seq for s in steps} == set(asked)
    assert all(s.accepted == (s.reason is None) for s in steps)


def test_lifecycle_commands_of_one_payload_and_of_a_tenant(spark):
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [
            (1, "t", "b1", '{"plan_id": "p", "billing_cycle": "yearly"}', at),
            (2, "t", None, '{"cancel": true, "at_period_end": true}', at),
            (3, "t", None, '{"status": "active"}', at),
            (4, "other", None, '{"resume": true}', at),
            (5, "t", "b1", "{}", at),
        ],
        "seq long, tenant_id string, target_id string, payload string, requested_at timestamp",
    )
    billing = spark.createDataFrame(
        [(b, "t", "old", "monthly", s, None, at, at, False) for b, s in (("b1", "active"), ("b2", "active"), ("b3", "cancelled"))],
        "id string, customer_id string, plan_id string, billing_cycle string, status string, trial_ends_at timestamp, "
        "current_period_start timestamp, current_period_end timestamp, cancel_at_period_end boolean",
    )
    plans = spark.createDataFrame([("p", True, 0)], "id string, is_active boolean, max_users int")
    users = spark.createDataFrame([], "id string, subscription_id string, is_active boolean")
    got = {(s.seq, s.command, s.billing_id): s for s in Q.apply_lifecycle(requests, billing, plans, users).collect()}
    assert {k: s.reason for k, s in got.items()} == {
        (1, "plan_id", "b1"): None, (1, "billing_cycle", "b1"): None,
        (2, "cancel", "b1"): None, (2, "cancel", "b2"): None,
        (3, "status", None): "missing_target", (4, "resume", None): "no_live_subscription",
        (5, "unknown", "b1"): "unknown_command",
    }
    last = got[2, "cancel", "b1"]
    assert (last.plan_id, last.billing_cycle, last.cancel_at_period_end) == ("p", "yearly", True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_invites_equal_one_request_at_a_time(spark, request, folder):
    source = request.getfixturevalue(folder)
    used, allowed = seat_model(source)
    users = {u["id"]: u for u in rows(source, "SELECT * FROM users")}
    emails = {(u["subscription_id"], (u["email"] or "").strip(_WS).lower()) for u in users.values()}
    tenants = {t["id"] for t in rows(source, "SELECT id FROM tenants")}
    invites = {
        i["token"]: [i["customer_id"], i["email"].strip(_WS).lower(), i["expires_at"], i["accepted_at"] is not None]
        for i in rows(source, "SELECT * FROM user_invites")
    }
    seen, want = set(), {}
    asked = rows(source, "SELECT * FROM admin_requests WHERE kind IN ('invite_create', 'invite_accept')")
    for r in sorted(asked, key=lambda r: r["seq"]):
        p, tenant, reason = payload(r), r["tenant_id"], None
        if r["kind"] == "invite_create":
            email = p["email"].strip(_WS).lower() if isinstance(p.get("email"), str) else None
            actor = users.get(r["actor_user_id"])
            sa = actor is not None and actor["is_super_admin"] is True
            role = norm_role(p.get("role"))
            if r["request_id"] in seen:
                reason = "retry"
            elif tenant not in tenants:
                reason = "unknown_tenant"
            elif not sa and (actor is None or actor["subscription_id"] != tenant or RANK[norm_role(actor["role"])] < 2):
                reason = "actor_rank"
            elif email is None or (tenant, email) in emails:
                reason = "duplicate_email"
            elif role in PLATFORM and not sa:
                reason = "platform_role"
            elif used.get(tenant, 0) >= allowed[tenant]:
                reason = "no_seat"
            elif p.get("token") is None:
                reason = "missing_token"
            else:
                hours = float(p.get("expires_in_hours") or 72) if not isinstance(p.get("expires_in_hours"), str) else None
                if hours is None:
                    try:
                        hours = float(p["expires_in_hours"]) or 72
                    except ValueError:
                        hours = 72
                ends = r["requested_at"] + dt.timedelta(hours=min(168, max(1, hours)))
                invites[p["token"]] = [tenant, email, ends, False]
            seen.add(r["request_id"])
        else:
            invite = invites.get(p.get("token"))
            if invite is None:
                reason = "unknown_token"
            elif invite[3]:
                reason = "already_accepted"
            elif invite[2] <= r["requested_at"]:
                reason = "expired"
            elif tuple(invite[:2]) in emails:
                reason = "duplicate_email"
            elif used.get(invite[0], 0) >= allowed.get(invite[0], 0):
                reason = "no_seat"
            else:
                invite[3] = True
                emails.add(tuple(invite[:2]))
                used[invite[0]] = used.get(invite[0], 0) + 1
        want[r["seq"]] = reason
    got = {r.seq: r.reason for r in P.process_invites(spark, source).collect()}
    assert got == want


def test_an_address_can_be_invited_again_and_a_log_split(spark):
    """One log gives the same decisions at once or in two runs."""
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

    def request(seq, kind, day, **fields):
        return seq, f"r{seq}", kind, "t", "boss", None, json.dumps(fields), at + dt.timedelta(days=day)

    def create(seq, email, token, day):
        return request(seq, "invite_create", day, email=email, token=token, expires_in_hours=24)

    def accept(seq, token, day):
        return request(seq, "invite_accept", day, token=token)

    log = [create(1, "a@x.org", "k1", 0), accept(2, "k1", 3), create(3, "A@x.org ", "k2", 3), accept(4, "k2", 3),
           create(5, "a@x.org", "k3", 4), accept(6, "nowhere", 4), create(7, "b@x.org", "k2", 5)]
    requests = spark.createDataFrame(
        log, "seq long, request_id string, kind string, tenant_id string, actor_user_id string, target_id string, "
             "payload string, requested_at timestamp"
    )
    tenants = spark.createDataFrame([("t", 9)], "id string, seat_limit int")
    billing, plans = (spark.createDataFrame([], SCHEMAS[name]) for name in ("billing_subscriptions", "plans"))

    def run(asked, invites, users):
        stored = spark.createDataFrame(
            invites, "token string, customer_id string, email string, role string, expires_at timestamp, accepted_at timestamp"
        )
        people = spark.createDataFrame(
            [("boss", "t", "boss@x.org", "owner", True, False), *users],
            "id string, subscription_id string, email string, role string, is_active boolean, is_super_admin boolean",
        )
        return Q.process_invites(asked, stored, people, tenants, billing, plans).collect()

    whole = {r.seq: r.reason for r in run(requests, [], [])}
    assert whole == {1: None, 2: "expired", 3: None, 4: None, 5: "duplicate_email", 6: "unknown_token", 7: "repeated_token"}
    for cut in range(2, 8):
        first = run(requests.filter(F.col("seq") < cut), [], [])
        redeemed = {r.token: r.requested_at for r in first if r.accepted and r.kind == "invite_accept"}
        stored = [
            (r.token, r.tenant_id, r.email, r.role, r.expires_at, redeemed.get(r.token))
            for r in first if r.accepted and r.kind == "invite_create"
        ]
        users = [(r.token, "t", r.email, "member", True, False) for r in first if r.token in redeemed and r.kind == "invite_accept" and r.accepted]
        second = run(requests.filter(F.col("seq") >= cut), stored, users)
        assert {r.seq: r.reason for r in first + second} == whole


def lifecycle_model(commands, billing, plans, users_of):
    """Answers of (seq, subscription, command, value, time), one after the other."""
    moves = {
        "trialing": ("active", "suspended", "cancelled"), "active": ("past_due", "suspended", "cancelled"),
        "past_due": ("active", "suspended", "cancelled"), "suspended": ("active", "cancelled"), "cancelled": (),
    }
    state, out = {k: dict(v) for k, v in billing.items()}, {}
    for seq, target, command, value, at in commands:
        now, reason = state.get(target), None
        if now is None:
            reason = "unknown_subscription"
        elif command == "status":
            if value not in moves:
                reason = "invalid_status"
            elif value != now["status"] and value not in moves.get(now["status"], ()):
                reason = "invalid_transition"
            else:
                if now["status"] == "trialing" != value:
                    now["trial"] = None
                if value == "cancelled" != now["status"]:
                    now |= {"flag": False, "end": at}
                now["status"] = value
        elif command == "plan_id":
            active, most = plans.get(value, (None, 0))
            if active is None:
                reason = "unknown_plan"
            elif not active:
                reason = "inactive_plan"
            elif 0 < most < users_of:
                reason = "over_limit"
            else:
                now["plan"] = value
        elif command == "billing_cycle":
            reason = None if value in ("monthly", "yearly") else "invalid_cycle"
            now["cycle"] = now["cycle"] if reason else value
        elif command == "trial_ends_at":
            day = value if value != "soon" else None
            reason = "not_trialing" if now["status"] != "trialing" else "invalid_date" if day is None else None
            now["trial"] = now["trial"] if reason else dt.datetime.fromisoformat(day)
        elif now["status"] == "cancelled":
            reason = "already_cancelled"
        elif command == "resume":
            now["flag"] = False
        elif value:
            now["flag"] = True
        else:
            now |= {"status": "cancelled", "trial": None, "flag": False, "end": at}
        out[seq] = (reason, *(now.values() if now else [None] * 6))
    return out


@pytest.mark.parametrize("block", [1, 4, 500])
def test_lifecycle_equals_one_command_at_a_time(spark, block):
    """One subscription has most of the commands; small blocks cut them up."""
    rng = random.Random(block)
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    statuses = ["trialing", "active", "past_due", "suspended", "cancelled"]
    names = ["busy", "calm", "done", "odd", "bare", "gone"]
    stored = {
        name: {"status": s, "plan": "old", "cycle": "monthly", "trial": at, "flag": False, "end": at}
        for name, s in zip(names, ["trialing", "active", "cancelled", "canceled", "trialing"])
    }
    values = {
        "status": [*statuses[:4] * 3, "cancelled", "paused"], "plan_id": ["ok", "full", "off", "none"], "billing_cycle": ["monthly", "yearly", "daily"],
        "trial_ends_at": ["2026-05-01T00:00:00+00:00", "soon"], "cancel": [True, True, True, True, False], "resume": [True],
    }
    commands = []
    for seq in range(160):
        command = rng.choice(list(values))
        target = rng.choice(["busy"] * 6 + names) if seq % 40 else "busy"
        commands.append((seq, target, command, rng.choice(values[command]), at + dt.timedelta(hours=seq)))

    def payload_of(command, value):
        return json.dumps({"cancel": True, "at_period_end": value} if command == "cancel" else {command: value})

    requests = spark.createDataFrame(
        [(seq, "t", target, payload_of(command, value), when) for seq, target, command, value, when in commands],
        "seq long, tenant_id string, target_id string, payload string, requested_at timestamp",
    ).repartition(4)
    billing = spark.createDataFrame(
        [(k, "t", v["plan"], v["cycle"], v["status"], v["trial"], at, v["end"], v["flag"]) for k, v in stored.items()],
        "id string, customer_id string, plan_id string, billing_cycle string, status string, trial_ends_at timestamp, "
        "current_period_start timestamp, current_period_end timestamp, cancel_at_period_end boolean",
    )
    plans = {"ok": (True, 2), "full": (True, 1), "off": (False, 0)}
    catalog = spark.createDataFrame([(k, *v) for k, v in plans.items()], "id string, is_active boolean, max_users int")
    users = spark.createDataFrame([("a", "t", True), ("b", "t", None)], "id string, subscription_id string, is_active boolean")

    def utc(v):
        return v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v

    steps = Q.apply_lifecycle(requests, billing, catalog, users, block).collect()
    got = {
        s.seq: (s.reason, s.status, s.plan_id, s.billing_cycle, utc(s.trial_ends_at), s.cancel_at_period_end, utc(s.current_period_end))
        for s in steps
    }
    assert got == lifecycle_model(commands, stored, plans, 2)


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_self_service_plan_changes(spark, request, folder):
    source = request.getfixturevalue(folder)
    decisions = P.self_service_plan_changes(spark, source)
    assert assert_same(decisions, source, P.SELF_SERVICE_PLAN_CHANGES_SQL)
    last = {r.tenant_id: r for r in decisions.filter("accepted").orderBy("seq").collect()}
    before = {r.id: r for r in read_table(spark, source, "tenants").collect()}
    after = {r.id: r for r in read_latest(spark, "tenants_after_own_plan_changes").collect()}
    assert after.keys() == before.keys()
    for tenant, row in after.items():
        if tenant in last:
            new = last[tenant]
            assert (row.plan_id, row.seat_limit) == (new.plan_id, new.seat_limit)
            assert (row.current_period_start, row.current_period_end) == (new.period_start, new.period_end)
        else:
            assert row == before[tenant]
