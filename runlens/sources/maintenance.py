"""Table maintenance: schema conformance, integrity checks, key repair, log
tails, partial updates, deletes, merges and backfills.

Request-driven jobs read the replayable request log (``admin_requests``): one
row per request with a unique, increasing ``seq``; a client retry repeats its
``request_id`` with a later ``seq`` and is ignored.  Results never overwrite an
input: they are new table versions (``runlens.sources.tables.write_version``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.common import is_live, js_trim
from runlens.sources.tables import sized_broadcast

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


# ------------------------------------------------------------ conformance


def conform_tenants(tenants: DataFrame, as_of) -> DataFrame:
    """Blank or NULL status becomes 'active'; a NULL updated_at becomes ``as_of``."""
    status = F.when(F.col("status").isNull() | (F.col("status") == ""), F.lit("active")).otherwise(F.col("status"))
    return tenants.select(
        "id", "name", "seat_limit", "primary_domain", status.alias("status"), "plan_id",
        "current_period_start", "current_period_end", "created_at",
        F.coalesce(F.col("updated_at"), _ts(as_of)).alias("updated_at"),
    )


def conform_users(users: DataFrame) -> DataFrame:
    """Copy the tenant into a NULL customer_id, map NULL, blank, 'user' and
    'developer' roles (any case, untrimmed) to 'member', and default the flags."""
    role = F.col("role")
    legacy = role.isNull() | (role == "") | F.lower(role).isin("user", "developer")
    return users.select(
        "id",
        "subscription_id",
        F.coalesce(F.col("customer_id"), F.col("subscription_id")).alias("customer_id"),
        "email",
        "name",
        F.when(legacy, F.lit("member")).otherwise(role).alias("role"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.coalesce(F.col("is_owner"), F.lit(False)).alias("is_owner"),
        F.coalesce(F.col("is_super_admin"), F.lit(False)).alias("is_super_admin"),
        "last_login_at",
        "created_at",
        "updated_at",
    )


# -------------------------------------------------------------- integrity

# Natural keys checked for duplicates.
DUPLICATE_KEYS = {
    "executions": ["tenant_id", "id"],
    "workflows": ["id"],
    "tenants": ["id"],
    "plans": ["code"],
    "users": ["email"],
    "billing_subscriptions": ["id"],
    "subscription_history": ["id"],
    "user_invites": ["token"],
    "integration_credentials": ["id"],
}
# Columns that must not be NULL.
REQUIRED = {
    "executions": ["workflow_id"],
    "users": ["subscription_id", "email"],
    "billing_subscriptions": ["customer_id", "plan_id"],
    "subscription_history": ["subscription_id"],
}
# (child table, child column, parent table, parent column)
REFERENCES = [
    ("executions", "workflow_id", "workflows", "id"),
    ("users", "subscription_id", "tenants", "id"),
    ("billing_subscriptions", "customer_id", "tenants", "id"),
    ("user_invites", "customer_id", "tenants", "id"),
    ("integration_credentials", "customer_id", "tenants", "id"),
    ("tenants", "plan_id", "plans", "id"),
    ("billing_subscriptions", "plan_id", "plans", "id"),
    ("subscription_history", "subscription_id", "billing_subscriptions", "id"),
    ("integration_credentials", "user_id", "users", "id"),
]


def _finding(df: DataFrame, table: str, check: str, column: str, violations: Column) -> DataFrame:
    return df.agg(violations.cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.lit(column).alias("column_name"), "violations"
    )


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys, NULL required values and dangling references, one row
    per (table, check, column) that finds at least one offending row.

    Each check is an aggregate over key columns only, references with an anti
    join behind it; the findings are a union of one-row aggregates.
    """
    parts = []
    for table, keys in DUPLICATE_KEYS.items():
        if table not in tables:
            continue
        groups = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(_finding(groups, table, "duplicate_key", ",".join(keys), F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))))
    for table, cols in REQUIRED.items():
        if table not in tables:
            continue
        # All required columns of a table are checked in one pass.
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "violations").select(
                F.lit(table).alias("table_name"), F.lit("null_required").alias("check"), "column_name", "violations"
            )
        )
    for child, ccol, parent, pcol in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(pcol).alias(ccol)).filter(F.col(ccol).isNotNull()).distinct()
        # Rows are counted per value first, so the join sees each value once.
        named = tables[child].filter(F.col(ccol).isNotNull()).groupBy(ccol).agg(F.count(F.lit(1)).alias("_n"))
        dangling = named.join(keys, ccol, "left_anti")
        parts.append(_finding(dangling, child, "orphan", ccol, F.coalesce(F.sum("_n"), F.lit(0))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


def missing_columns(spark, source: str, names: list[str]) -> DataFrame:
    """(table_name, check='missing_column', column_name, violations=1) for every
    declared column a stored table lacks, read from the files' own schemas
    (metadata only; no rows are scanned)."""
    from runlens.sources.schemas import SCHEMAS

    rows = []
    for name in names:
        stored = set(spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet").columns)
        rows += [(name, "missing_column", f.name, 1) for f in SCHEMAS[name].fields if f.name not in stored]
    return spark.createDataFrame(rows, "table_name string, check string, column_name string, violations long")


# ------------------------------------------------------------- key repair


def uuid_from(key: Column, namespace: str) -> Column:
    """A version-4-shaped UUID derived from ``key`` (deterministic, so reruns
    and separate tables agree)."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), key), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def tenant_key_mapping(tenants: DataFrame) -> DataFrame:
    """(old_tenant_id, new_tenant_id) for every legacy, non-UUID tenant key."""
    return tenants.filter(~F.col("id").rlike(UUID_PATTERN)).select(
        F.col("id").alias("old_tenant_id"), uuid_from(F.col("id"), "tenant").alias("new_tenant_id")
    ).distinct()


def repair_tenant_ids(tenants: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rewrite legacy tenant keys in tenants and users with one mapping.

    Returns (report, tenants, users): the report has one row per tenants row
    and per users row with the old and new tenant key; users keep legacy keys
    that name no tenant.  The mapping has one row per legacy tenant and is
    broadcast after a size check.
    """
    mapping = sized_broadcast(tenant_key_mapping(tenants))

    def mapped(col_name: str) -> Column:
        return F.coalesce(F.col("new_tenant_id"), F.col(col_name))

    t = tenants.join(mapping, tenants.id == mapping.old_tenant_id, "left")
    new_tenants = t.select(mapped("id").alias("id"), *[c for c in tenants.columns if c != "id"])
    t_report = t.select(
        F.lit("tenants").alias("table_name"), F.col("id").alias("row_id"), F.col("id").alias("old_tenant_id"),
        mapped("id").alias("new_tenant_id"),
    )
    u = users.join(mapping, users.subscription_id == mapping.old_tenant_id, "left")
    u_report = u.select(
        F.lit("users").alias("table_name"), F.col("id").alias("row_id"), F.col("subscription_id").alias("old_tenant_id"),
        mapped("subscription_id").alias("new_tenant_id"),
    )
    cust = mapping.select(F.col("old_tenant_id").alias("_old_c"), F.col("new_tenant_id").alias("_new_c"))
    new_users = (
        u.withColumn("subscription_id", mapped("subscription_id"))
        .drop("old_tenant_id", "new_tenant_id")
        .join(cust, F.col("customer_id") == F.col("_old_c"), "left")
        .withColumn("customer_id", F.coalesce(F.col("_new_c"), F.col("customer_id")))
        .select(*users.columns)
    )
    return t_report.unionByName(u_report), new_tenants, new_users


# ---------------------------------------------------------------- log tails


def read_log_files(spark, path: str) -> DataFrame:
    """Service log files under ``path`` as (file, line_no, text) rows.

    Files are read line by line in splits, so a very large file is spread over
    many tasks.  A line's number is its position inside its split plus the
    number of lines in the file's earlier splits: lines are numbered in each
    split as read, the numbered lines are stored in the checkpoint folder (so
    the numbering is fixed), and a small table with one row per split supplies
    the offsets.  A trailing line break does not add an empty line.
    """
    from runlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    lines = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("text"),
        )
        .checkpoint(eager=True)
    )
    splits = lines.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return lines.join(offsets, ["file", "_block"]).select(
        "file", (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"), "text"
    )


def tail_logs(lines: DataFrame, n: int = 500) -> DataFrame:
    """The last ``n`` (clamped to 1..2000) non-empty lines of every log file,
    numbered 1.. in line order.  A repeated line of the same number counts once.

    Copies share a rank, so each task cuts a file down to its last n lines and
    their copies before anything is shuffled, and copies go after that.
    """
    n = max(1, min(2000, int(n)))
    w = Window.partitionBy("file").orderBy(F.desc("line_no"), "text")
    last = (
        lines.select("file", "line_no", "text")
        .filter(js_trim(F.col("text")) != "")
        .withColumn("_from_end", F.dense_rank().over(w))
        .filter(F.col("_from_end") <= n)
        .distinct()
    )
    found = F.max("_from_end").over(Window.partitionBy("file"))
    return last.select("file", "line_no", (found - F.col("_from_end") + 1).cast("int").alias("pos"), "text")


# ------------------------------------------------------------ request log


def requests_of(admin_requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds, each ``request_id`` once (its first seq)."""
    r = admin_requests.filter(F.col("kind").isin(*kinds))
    w = Window.partitionBy("request_id").orderBy("seq")
    return r.withColumn("_first", F.row_number().over(w) == 1).filter("_first").drop("_first")


def _payload_map() -> Column:
    return F.from_json(F.col("payload"), "map<string,string>")


def _field_values(patches: DataFrame, fields: dict[str, str], null_keeps: bool) -> DataFrame:
    """Long form (target_id, field, value, seq, requested_at) of the fields
    present in each patch.  With ``null_keeps`` a JSON null does not count as
    present (for columns that may not be NULL)."""
    m = patches.withColumn("_m", _payload_map()).filter(F.col("_m").isNotNull())
    parts = []
    for field in fields:
        present = F.map_contains_key("_m", field)
        if null_keeps:
            present = present & F.col("_m")[field].isNotNull()
        parts.append(
            m.filter(present).select(
                "target_id", F.lit(field).alias("field"), F.col("_m")[field].alias("value"), "seq", "requested_at"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_patches(
    target: DataFrame, patches: DataFrame, fields: dict[str, str], null_keeps: bool = False
) -> DataFrame:
    """Partial updates: for each row and field, the present value with the
    greatest seq wins; absent fields keep the stored value.

    ``fields`` maps field name to Spark type.  updated_at becomes the
    requested_at of the row's last patch that set any field.  Patches reduce
    to one value per (row, field) before they meet the target table.
    """
    long = _field_values(patches, fields, null_keeps)
    winners = long.groupBy("target_id", "field").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("_seq")
    )
    last = long.groupBy("target_id").agg(F.max_by("requested_at", "seq").alias("_patched_at"))
    wide = winners.groupBy("target_id").pivot("field", list(fields)).agg(F.first(F.struct(F.lit(True).alias("set"), "value")))
    wide = wide.select(F.col("target_id").alias("id"), *[F.col(f).alias(f"_p_{f}") for f in fields])
    j = target.join(wide, "id", "left").join(
        last.withColumnRenamed("target_id", "id"), "id", "left"
    )
    cols = []
    for c in target.columns:
        if c in fields:
            typed = F.col(f"_p_{c}.value").try_cast(fields[c])
            cols.append(F.when(F.col(f"_p_{c}.set"), typed).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_patched_at"), F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def delete_rows(
    target: DataFrame, keys: DataFrame, key: str = "id", children: tuple[tuple[DataFrame, str], ...] = ()
) -> tuple[DataFrame, list[DataFrame]]:
    """Delete the rows of ``target`` whose ``key`` is listed in ``keys`` together
    with the rows of each child table (``(child, foreign_key)``) that refer to
    them.  Anti joins; returns the new target and the new children."""
    gone = keys.select(F.col(key).alias("_gone")).distinct()
    new_target = target.join(gone, F.col(key) == F.col("_gone"), "left_anti")
    new_children = [child.join(gone, F.col(fk) == F.col("_gone"), "left_anti") for child, fk in children]
    return new_target, new_children


def purge_expired_states(states: DataFrame, as_of, used: DataFrame | None = None) -> DataFrame:
    """Short-lived state rows (``state``, ``expires_at``) still usable at
    ``as_of``: expired rows and rows listed in ``used`` are dropped."""
    kept = states.filter(F.col("expires_at") > _ts(as_of))
    if used is not None:
        kept = kept.join(used.select("state").distinct(), "state", "left_anti")
    return kept


def deactivate_users(users: DataFrame, removed: DataFrame, as_of, soft: bool = True) -> DataFrame:
    """Remove the users listed in ``removed`` (an ``id`` column): a soft delete
    sets is_active false and stamps updated_at; a hard delete drops the rows."""
    gone = removed.select("id").distinct()
    if not soft:
        return users.join(gone, "id", "left_anti")
    flagged = users.join(gone.withColumn("_gone", F.lit(True)), "id", "left")
    hit = F.coalesce(F.col("_gone"), F.lit(False))
    return flagged.select(
        *[
            F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
            else F.when(hit, _ts(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in users.columns
        ]
    )


def purge_invites(invites: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(kept, removed_count): invites that were used or expired at ``as_of`` go."""
    gone = F.col("accepted_at").isNotNull() | (F.col("expires_at") <= _ts(as_of))
    kept = invites.filter(~F.coalesce(gone, F.lit(False)))
    removed = invites.agg(F.count_if(F.coalesce(gone, F.lit(False))).alias("removed"))
    return kept, removed


def delete_subscriptions(requests: DataFrame, billing: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply delete requests in seq order: (decisions, billing, history).

    A request deletes when its target names a billing row not deleted by an
    earlier request; the row's history goes with it.
    """
    ids = billing.select(F.col("id").alias("target_id")).distinct()
    first = Window.partitionBy("target_id").orderBy("seq")
    r = requests.select("seq", "target_id").join(ids.withColumn("_exists", F.lit(True)), "target_id", "left")
    r = r.withColumn("deleted", F.coalesce(F.col("_exists"), F.lit(False)) & (F.row_number().over(first) == 1))
    hist = history.groupBy(F.col("subscription_id").alias("target_id")).agg(F.count(F.lit(1)).alias("_h"))
    decisions = r.join(hist, "target_id", "left").select(
        "seq", "target_id", "deleted",
        F.when(F.col("deleted"), F.coalesce(F.col("_h"), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")).alias("history_deleted"),
    )
    gone = decisions.filter("deleted").select(F.col("target_id").alias("id"))
    new_billing = billing.join(gone, "id", "left_anti")
    new_history = history.join(gone.withColumnRenamed("id", "subscription_id"), "subscription_id", "left_anti").select(*history.columns)
    return decisions, new_billing, new_history


def add_months_overflow(ts: Column, months: Column | int) -> Column:
    """Calendar month addition where a day past the target month's end rolls
    into the next month (Jan 31 + 1 month = Mar 3, or Mar 2 in a leap year),
    keeping the time of day."""
    months = months if isinstance(months, Column) else F.lit(months)
    first = F.date_trunc("month", ts)
    return F.timestamp_add("MONTH", months, first) + (ts - first)


def backfill_subscriptions(tenants: DataFrame, billing: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """An active monthly FREE subscription for every tenant without a live one.

    Ids derive from the tenant and ``as_of``, so a rerun produces the same rows;
    no rows when the catalog has no FREE plan.
    """
    as_of = _ts(as_of)
    live = billing.filter(is_live("status")).select(F.col("customer_id").alias("id")).distinct()
    orphans = tenants.select("id").join(live, "id", "left_anti")
    # The FREE plan is at most one catalog row.
    free = F.broadcast(plans.filter(F.col("code") == "FREE").select(F.col("id").alias("plan_id")).limit(1))
    return orphans.withColumn("_k", F.lit(1)).join(free.withColumn("_k", F.lit(1)), "_k").select(
        F.col("id").alias("customer_id"),
        uuid_from(F.concat_ws("|", F.col("id"), as_of.cast("string")), "free-subscription").alias("id"),
        "plan_id",
        F.lit("monthly").alias("billing_cycle"),
        F.lit("active").alias("status"),
        F.lit(None).cast("timestamp").alias("trial_ends_at"),
        as_of.alias("current_period_start"),
        add_months_overflow(as_of, 1).alias("current_period_end"),
        F.lit(False).alias("cancel_at_period_end"),
        as_of.alias("created_at"),
    )


def tenant_cancel_resume(commands: DataFrame, billing: DataFrame) -> DataFrame:
    """Final cancel-at-period-end flag of every live billing row touched by a
    tenant-level cancel or resume command (the tenant's last command wins)."""
    last = commands.groupBy("tenant_id").agg(
        F.max_by("kind", "seq").alias("_kind"), F.max("seq").alias("last_seq")
    )
    live = billing.filter(is_live("status")).select(F.col("id").alias("billing_id"), "customer_id")
    return live.join(last, live.customer_id == last.tenant_id).select(
        "billing_id", "customer_id", (F.col("_kind") == "tenant_cancel").alias("cancel_at_period_end"), "last_seq"
    )


MERGE_POLICIES = ("overwrite", "keep", "prefer_new", "prefer_old")


def merge_with_policies(stored: DataFrame, new: DataFrame, key: str | list[str], policies: dict[str, str]) -> DataFrame:
    """Insert-or-update ``new`` into ``stored`` by natural ``key``.

    One row per key on either side.  For keys on both sides each column follows
    its policy: ``overwrite`` takes the new value, ``keep`` the stored one,
    ``prefer_new`` the new value unless it is NULL, ``prefer_old`` the stored
    value unless it is NULL.  A full outer join on the key; merging the same
    export twice gives the same table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(policies)
    bad = {p for p in policies.values() if p not in MERGE_POLICIES}
    if bad:
        raise ValueError(f"unknown merge policies: {sorted(bad)}")
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    j = s.join(n, keys, "full")
    in_new, in_old = F.coalesce(F.col("_in_new"), F.lit(False)), F.coalesce(F.col("_in_old"), F.lit(False))
    out = []
    for c, policy in policies.items():
        old, fresh = F.col(f"_s_{c}"), F.col(f"_n_{c}")
        if policy == "overwrite":
            value = F.when(in_new, fresh).otherwise(old)
        elif policy == "keep":
            value = F.when(in_old, old).otherwise(fresh)
        elif policy == "prefer_new":
            value = F.coalesce(fresh, old)
        else:
            value = F.coalesce(old, fresh)
        out.append(value.alias(c))
    return j.select(*keys, *out)


def merge_snapshot(stored: DataFrame, new: DataFrame, key: str, take_new: list[str], prefer_new: list[str]) -> DataFrame:
    """Merge a new export into a stored table by ``key``: one row per key on
    either side; for keys on both, ``take_new`` columns come from the new row
    and ``prefer_new`` columns from the new row when non-NULL, else the stored."""
    policies = {c: "overwrite" for c in take_new} | {c: "prefer_new" for c in prefer_new}
    return merge_with_policies(stored, new, key, policies)


def clean_runs(executions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(runs, quarantine): one row per run with duration and start date, and
    the runs without a workflow set aside with reason 'missing_workflow'.

    Each of the two reads and compares its own rows only.  Copies meet by the
    run's key, and a join on that key needs no other shuffle.
    """

    def unique(rows: DataFrame) -> DataFrame:
        return rows.repartition("tenant_id", "id").distinct()

    dur = F.when(
        F.col("started_at").isNotNull() & F.col("stopped_at").isNotNull(),
        (F.unix_micros("stopped_at") - F.unix_micros("started_at")) / F.lit(1000.0),
    ).otherwise(F.lit(0.0))
    runs = unique(executions.filter(F.col("workflow_id").isNotNull())).select(
        "tenant_id", "id", "workflow_id", "status", "mode", "started_at", "stopped_at", "data",
        dur.alias("duration_ms"), F.to_date("started_at").alias("run_date"),
    )
    quarantine = unique(executions.filter(F.col("workflow_id").isNull())).select(
        "tenant_id", "id", "status", "mode", "started_at", "stopped_at", "data", F.lit("missing_workflow").alias("reason")
    )
    return runs, quarantine
