"""Run analytics: KPIs, busiest and most failing workflows, trends, performance
and health scores, computed for every workflow and tenant in one job.

Runs are deduplicated on ``(tenant_id, id)`` first: run exports re-deliver rows,
and a re-delivered run must count once.  Aggregates are written as
``count_if``/``sum`` over the unique runs, which plan as hash aggregates with a
map-side partial step, so a workflow holding a large share of all runs is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.common import (
    duration_micros,
    is_failed,
    is_status,
    rate_2dp,
    round_half_up_int,
)
from runlens.operators.ranking import running, top_k, top_k_per_group
from runlens.session import ensure_checkpoint_dir

RUN_KEY = ["tenant_id", "id"]


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def distinct_runs(ex: DataFrame) -> DataFrame:
    """One row per run: re-delivered copies of ``(tenant_id, id)`` collapse.

    A re-delivery repeats the whole row, so ``distinct()`` over a projection
    that holds the key yields one row per key.  It plans as a hash aggregate
    with a map-side partial step (``dropDuplicates`` on a key subset keeps the
    other columns with ``first()``, which needs a sort-based aggregate).
    """
    return ex.distinct()


# ---------------------------------------------------------------- workflows


def workflow_counts(wf: DataFrame, overall: bool = True) -> DataFrame:
    """Total, active and inactive workflows per tenant (a NULL flag is inactive),
    plus a row with a NULL tenant for all tenants together."""
    per_tenant = wf.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("total_workflows"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_workflows"),
    ).withColumn("inactive_workflows", F.col("total_workflows") - F.col("active_workflows"))
    if not overall:
        return per_tenant
    total = per_tenant.agg(
        F.lit(None).cast("string").alias("tenant_id"),
        F.coalesce(F.sum("total_workflows"), F.lit(0)).cast("long").alias("total_workflows"),
        F.coalesce(F.sum("active_workflows"), F.lit(0)).cast("long").alias("active_workflows"),
        F.coalesce(F.sum("inactive_workflows"), F.lit(0)).cast("long").alias("inactive_workflows"),
    )
    return per_tenant.unionByName(total)


# --------------------------------------------------------------------- KPIs


def execution_kpis(ex: DataFrame, as_of, by: tuple[str, ...] = ()) -> DataFrame:
    """Headline KPIs: counts by outcome, recent volume, mean duration and rates.

    The mean counts unfinished runs as 0 ms; rates are rounded half up to 2
    decimals.  ``by`` adds group keys (``("tenant_id",)`` for a per-tenant sheet).
    """
    as_of = _ts(as_of)
    runs = distinct_runs(ex.select(*RUN_KEY, "status", "started_at", "stopped_at"))
    started = F.col("started_at")
    aggs = [
        F.count(F.lit(1)).alias("total_executions"),
        F.count_if(is_status("status", "success")).alias("successful_executions"),
        F.count_if(is_failed("status")).alias("failed_executions"),
        F.count_if(is_status("status", "running")).alias("running_executions"),
        F.count_if(started >= as_of - F.expr("INTERVAL 24 HOURS")).alias("last_24h"),
        F.count_if(started >= as_of - F.expr("INTERVAL 7 DAYS")).alias("last_7d"),
        F.sum(duration_micros()).alias("_sum_us"),
    ]
    grouped = runs.groupBy(*by).agg(*aggs) if by else runs.agg(*aggs)
    total = F.col("total_executions")
    return grouped.select(
        *by,
        "total_executions",
        "successful_executions",
        "failed_executions",
        "running_executions",
        "last_24h",
        "last_7d",
        F.when(total > 0, F.col("_sum_us") / (total * F.lit(1000.0))).otherwise(F.lit(0.0)).alias("avg_duration_ms"),
        rate_2dp("successful_executions", "total_executions").alias("success_rate"),
        rate_2dp("failed_executions", "total_executions").alias("failure_rate"),
    )


def panel_kpis(ex: DataFrame) -> DataFrame:
    """Dashboard KPIs: failed means exactly 'error', the mean covers finished runs
    only (NULL when none), and the failure rate is not rounded."""
    runs = distinct_runs(ex.select(*RUN_KEY, "status", "started_at", "stopped_at"))
    finished = F.col("stopped_at").isNotNull()
    return runs.agg(
        F.count(F.lit(1)).alias("total_executions"),
        F.count_if(is_status("status", "success")).alias("successful_executions"),
        F.count_if(is_status("status", "error")).alias("failed_executions"),
        F.count_if(is_status("status", "running")).alias("running_executions"),
        F.sum(F.when(finished, duration_micros())).alias("_sum_us"),
        F.count_if(finished).alias("_n_fin"),
    ).select(
        "total_executions",
        "successful_executions",
        "failed_executions",
        "running_executions",
        F.when(F.col("_n_fin") > 0, F.col("_sum_us") / (F.col("_n_fin") * F.lit(1000.0))).alias("avg_duration_ms"),
        F.when(
            F.col("total_executions") > 0,
            F.col("failed_executions") * F.lit(100.0) / F.col("total_executions"),
        ).otherwise(F.lit(0.0)).alias("failure_rate"),
    )


def recent_failure_rate(ex: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Failed share of runs started in the trailing window (no upper bound)."""
    as_of = _ts(as_of)
    runs = distinct_runs(ex.select(*RUN_KEY, "status", "started_at")).filter(
        F.col("started_at") >= as_of - F.make_dt_interval(F.lit(days))
    )
    return runs.agg(
        F.count(F.lit(1)).alias("total_runs"), F.count_if(is_failed("status")).alias("failed_runs")
    ).select("total_runs", "failed_runs", rate_2dp("failed_runs", "total_runs").alias("failure_rate"))


def status_breakdown(ex: DataFrame) -> DataFrame:
    """Always three rows (Successful, Failed = exactly 'error', Running), zeros kept.

    One aggregate over a single scan, then an unpivot of its one row.
    """
    runs = distinct_runs(ex.select(*RUN_KEY, "status"))
    one = runs.agg(
        F.count_if(is_status("status", "success")).alias("Successful"),
        F.count_if(is_status("status", "error")).alias("Failed"),
        F.count_if(is_status("status", "running")).alias("Running"),
    )
    return one.unpivot([], ["Successful", "Failed", "Running"], "status_label", "run_count")


# ------------------------------------------------------------ per workflow


def _runs_per_workflow(ex: DataFrame, counted: Column, alias: str) -> DataFrame:
    runs = distinct_runs(ex.select(*RUN_KEY, "workflow_id", "status"))
    return (
        runs.filter(F.col("workflow_id").isNotNull())
        .groupBy("workflow_id")
        .agg(F.count_if(counted).alias(alias))
    )


def top_workflows(wf: DataFrame, ex: DataFrame, k: int = 10, active_only: bool = True, keep_zero: bool = False) -> DataFrame:
    """The ``k`` busiest workflows by run count, ties by workflow id.

    The API form keeps active workflows that have runs; the panel form
    (``active_only=False, keep_zero=True``) ranks every workflow.
    Runs are counted per workflow before the join, so the join sees one row per
    workflow instead of one per run.
    """
    counts = _runs_per_workflow(ex, F.lit(True), "execution_count")
    w = wf.select(F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name"), "active")
    if active_only:
        w = w.filter(F.col("active") == F.lit(True))
    joined = w.join(counts, "workflow_id", "left" if keep_zero else "inner").withColumn(
        "execution_count", F.coalesce(F.col("execution_count"), F.lit(0).cast("long"))
    )
    if not keep_zero:
        joined = joined.filter(F.col("execution_count") > 0)
    ranked = top_k(joined, [F.desc("execution_count"), F.asc("workflow_id")], k)
    return ranked.select("rank", "workflow_id", "workflow_name", "execution_count")


def top_failed_workflows(
    wf: DataFrame, ex: DataFrame, k: int = 10, strict: bool = False, keep_zero: bool = False
) -> DataFrame:
    """The ``k`` workflows with most failed runs, active or not.

    API form: failed by the case-insensitive rule, ties by name then id, only
    workflows with failures.  Panel form (``strict=True, keep_zero=True``):
    exactly 'error', zeros kept, ties by id.  The failure filter is applied to
    the runs before the join.
    """
    rule = is_status("status", "error") if strict else is_failed("status")
    counts = _runs_per_workflow(ex, rule, "failure_count")
    w = wf.select(F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name"))
    joined = w.join(counts, "workflow_id", "left" if keep_zero else "inner").withColumn(
        "failure_count", F.coalesce(F.col("failure_count"), F.lit(0).cast("long"))
    )
    if keep_zero:
        order = [F.desc("failure_count"), F.asc("workflow_id")]
    else:
        joined = joined.filter(F.col("failure_count") > 0)
        order = [F.desc("failure_count"), F.asc("workflow_name"), F.asc("workflow_id")]
    return top_k(joined, order, k).select("rank", "workflow_id", "workflow_name", "failure_count")


def top_failed_workflows_per_tenant(wf: DataFrame, ex: DataFrame, k: int = 3) -> DataFrame:
    """For every tenant, its ``k`` workflows with most failed runs."""
    counts = _runs_per_workflow(ex, is_failed("status"), "failure_count").filter(F.col("failure_count") > 0)
    w = wf.select("tenant_id", F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name"))
    joined = w.join(counts, "workflow_id", "inner")
    ranked = top_k_per_group(
        joined, ["tenant_id"], [F.desc("failure_count"), F.asc("workflow_name"), F.asc("workflow_id")], k
    )
    return ranked.select("tenant_id", "rank", "workflow_id", "workflow_name", "failure_count")


def workflow_performance(wf: DataFrame, ex: DataFrame) -> DataFrame:
    """Per workflow: counts by outcome, mean duration (unfinished runs as 0 ms),
    and time and status of the latest run; idle workflows keep zero counts.

    The latest run is ``max(struct(started_at, status))`` over runs with a start
    time, so ties on the start take the greatest status and a NULL status loses.
    """
    runs = distinct_runs(ex.select(*RUN_KEY, "workflow_id", "status", "started_at", "stopped_at")).filter(
        F.col("workflow_id").isNotNull()
    )
    per = runs.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("total_executions"),
        F.count_if(is_status("status", "success")).alias("successful_executions"),
        F.count_if(is_failed("status")).alias("failed_executions"),
        F.count_if(is_status("status", "running")).alias("running_executions"),
        F.sum(duration_micros()).alias("_sum_us"),
        F.max(F.when(F.col("started_at").isNotNull(), F.struct("started_at", "status"))).alias("_last"),
    )
    w = wf.select(F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name"), "active")
    zero = F.lit(0).cast("long")
    total = F.coalesce(F.col("total_executions"), zero)
    return w.join(per, "workflow_id", "left").select(
        "workflow_id",
        "workflow_name",
        "active",
        total.alias("total_executions"),
        F.coalesce(F.col("successful_executions"), zero).alias("successful_executions"),
        F.coalesce(F.col("failed_executions"), zero).alias("failed_executions"),
        F.coalesce(F.col("running_executions"), zero).alias("running_executions"),
        F.when(total > 0, F.col("_sum_us") / (total * F.lit(1000.0))).otherwise(F.lit(0.0)).alias("avg_duration_ms"),
        F.col("_last.started_at").alias("last_execution"),
        F.col("_last.status").alias("last_status"),
    )


def health_columns(total="total_executions", ok="successful_executions", bad="failed_executions", avg="avg_duration_ms") -> list[Column]:
    """Rates, 0-100 score and category from run counts and mean duration.

    score = half the success percentage, +20 when 0 < mean < 30 s (else +10
    when mean < 60 s), +30 when failures < 5 % (else +15 when < 15 %), clamped
    to 0..100.  The category uses the unrounded score; the reported score is
    rounded half up, so a raw 89.5 shows 90 yet stays Healthy.  Without runs the
    rates are 0, the score NULL and the category 'No Data'.
    """
    t, s, f, a = F.col(total), F.col(ok), F.col(bad), F.col(avg)
    has = t > 0
    sr = F.when(has, s / t * F.lit(100.0)).otherwise(F.lit(0.0))
    fr = F.when(has, f / t * F.lit(100.0)).otherwise(F.lit(0.0))
    dur_pts = F.when((a > 0) & (a < 30000), 20).when(a < 60000, 10).otherwise(0)
    fail_pts = F.when(fr < 5, 30).when(fr < 15, 15).otherwise(0)
    raw = F.least(F.greatest(sr / 2 + dur_pts + fail_pts, F.lit(0.0)), F.lit(100.0))
    category = (
        F.when(~has, "No Data")
        .when(raw >= 90, "Excellent")
        .when(raw >= 70, "Healthy")
        .when(raw >= 50, "Warning")
        .otherwise("Critical")
    )
    return [
        sr.alias("success_rate"),
        fr.alias("failure_rate"),
        F.when(has, round_half_up_int(raw)).alias("health_score"),
        category.alias("health_category"),
    ]


HEALTH_COLUMNS = [
    "workflow_id",
    "workflow_name",
    "total_executions",
    "successful_executions",
    "failed_executions",
    "avg_duration_ms",
    "success_rate",
    "failure_rate",
    "health_score",
    "health_category",
]


def workflow_health(wf: DataFrame, ex: DataFrame) -> DataFrame:
    """Score every workflow 0-100 and name its health category (see ``health_columns``)."""
    perf = workflow_performance(wf, ex)
    return perf.select(*HEALTH_COLUMNS[:6], *health_columns())


def average_health(health: DataFrame) -> DataFrame:
    """Platform-wide mean score: NULL scores count 0, idle workflows stay in the denominator."""
    return health.agg(
        F.count(F.lit(1)).alias("workflows"),
        F.count("health_score").alias("scored"),
        F.coalesce(F.sum("health_score"), F.lit(0)).alias("_sum"),
    ).select(
        "workflows",
        "scored",
        F.when(F.col("workflows") > 0, round_half_up_int(F.col("_sum") / F.col("workflows")))
        .otherwise(F.lit(0))
        .alias("average_health"),
    )


def tenant_health_rollup(wf: DataFrame, health: DataFrame) -> DataFrame:
    """Per tenant: workflows per health category and the average score."""
    h = health.join(wf.select(F.col("id").alias("workflow_id"), "tenant_id"), "workflow_id")
    cat = F.col("health_category")
    return h.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("workflows"),
        F.count_if(cat == "Excellent").alias("excellent"),
        F.count_if(cat == "Healthy").alias("healthy"),
        F.count_if(cat == "Warning").alias("warning"),
        F.count_if(cat == "Critical").alias("critical"),
        F.count_if(cat == "No Data").alias("no_data"),
        F.coalesce(F.sum("health_score"), F.lit(0)).alias("_sum"),
    ).select(
        "tenant_id", "workflows", "excellent", "healthy", "warning", "critical", "no_data",
        round_half_up_int(F.col("_sum") / F.col("workflows")).alias("average_health"),
    )


# ------------------------------------------------------------------ trends


def hourly_trend(ex: DataFrame, start, end=None) -> DataFrame:
    """Runs per start hour from ``start`` (inclusive) to ``end`` (exclusive, or
    open), with total, successful and failed counts; empty hours are absent."""
    runs = distinct_runs(ex.select(*RUN_KEY, "status", "started_at"))
    cond = F.col("started_at") >= _ts(start)
    if end is not None:
        cond = cond & (F.col("started_at") < _ts(end))
    return (
        runs.filter(cond)
        .groupBy(F.date_trunc("hour", "started_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(is_status("status", "success")).alias("successful"),
            F.count_if(is_failed("status")).alias("failed"),
        )
    )


def search_executions(
    ex: DataFrame,
    wf: DataFrame,
    workflow_id=None,
    status=None,
    start=None,
    end=None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """A newest-first page of runs with workflow name and duration.

    Filters are optional; status is exact and both time bounds are inclusive.
    Runs of unknown workflows are dropped.  Filters are applied before the
    deduplication so they reach the Parquet scan.
    """
    cond = F.lit(True)
    if workflow_id is not None:
        cond = cond & (F.col("workflow_id") == F.lit(workflow_id))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if start is not None:
        cond = cond & (F.col("started_at") >= _ts(start))
    if end is not None:
        cond = cond & (F.col("started_at") <= _ts(end))
    runs = distinct_runs(
        ex.select(*RUN_KEY, "workflow_id", "status", "started_at", "stopped_at").filter(cond)
    )
    w = wf.select(F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name"))
    joined = runs.join(w, "workflow_id", "inner").withColumn("duration_ms", duration_micros() / F.lit(1000.0))
    order = [F.desc_nulls_first("started_at"), F.asc("tenant_id"), F.desc("id")]
    return top_k(joined, order, limit, offset=offset).select(
        "rank", "tenant_id", "id", "workflow_id", "workflow_name", "status", "started_at", "stopped_at", "duration_ms"
    )


# ------------------------------------------------------- distributions


def finished_durations(ex: DataFrame, *extra: str) -> DataFrame:
    """Unique runs with both start and stop, with ``d`` = duration in ms."""
    runs = distinct_runs(ex.select(*RUN_KEY, "started_at", "stopped_at", *extra))
    return runs.filter(F.col("started_at").isNotNull() & F.col("stopped_at").isNotNull()).withColumn(
        "d", duration_micros() / F.lit(1000.0)
    )


def duration_percentiles(ex: DataFrame) -> DataFrame:
    """Exact median, 95th and 99th percentile and mean of finished-run durations
    (all NULL without finished runs), computed with a distributed sort."""
    from runlens.operators.ranking import exact_percentiles

    d = finished_durations(ex)
    pct = exact_percentiles(d, "d", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    mean = d.agg(F.sum(duration_micros()).alias("_sum_us"), F.count(F.lit(1)).alias("_n"))
    joined = pct.withColumn("_k", F.lit(1)).join(mean.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return joined.select(
        F.col("n").alias("runs"),
        "p50_ms",
        "p95_ms",
        "p99_ms",
        F.when(F.col("_n") > 0, F.col("_sum_us") / (F.col("_n") * F.lit(1000.0))).alias("avg_ms"),
    )


def approx_duration_percentiles(ex: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per workflow: approximate p50, p95 and p99 of finished-run durations.

    ``percentile_approx`` keeps a bounded sketch per workflow (rank error at most
    n / accuracy) and merges sketches after a map-side partial step, so a
    workflow with a large share of runs costs no more memory than any other.
    """
    d = finished_durations(ex, "workflow_id").filter(F.col("workflow_id").isNotNull())
    agg = d.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "workflow_id", "runs", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms")
    )


def daily_duration_summaries(ex: DataFrame, size: int = 2000) -> DataFrame:
    """One row per workflow and UTC start date with finished runs: their number and
    a quantile sketch of their durations in milliseconds.

    A KLL sketch keeps actual durations, all of them up to about ``size`` runs and
    a bounded number beyond; 2000 keeps ranks within about a quarter of a percent.
    Sketches of many days merge without losing that.
    """
    d = finished_durations(ex, "workflow_id").filter(F.col("workflow_id").isNotNull())
    return d.groupBy("workflow_id", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.kll_sketch_agg_double("d", size).alias("durations")
    )


def period_duration_percentiles(summaries: DataFrame, size: int = 2000) -> DataFrame:
    """Median, 95th and 99th percentile duration per workflow and week (from Monday)
    or month, from the ``daily_duration_summaries`` alone."""
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("period_start")) for p in ("week", "month")
    ])
    merged = (
        summaries.select("workflow_id", "day", "runs", "durations", F.inline(periods))
        .groupBy("workflow_id", "period", "period_start")
        .agg(F.sum("runs").alias("runs"), F.kll_merge_agg_double("durations", size).alias("_all"))
    )
    at = F.kll_sketch_get_quantile_double("_all", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    return merged.withColumn("_p", at).select(
        "workflow_id", "period", "period_start", "runs",
        F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"),
    )


def _slice_levels(runs: DataFrame, keys: list[str], unit: str) -> DataFrame:
    """What happens within each ``slice`` of time of each ``keys`` group.

    ``runs`` has every run once in each slice (a ``unit`` such as a day) that it
    starts or stops in.  ``change``: by how much the runs in progress grow over the
    slice.  ``peak``: the highest level at a start, negated and without the runs in
    progress before the slice, with the first time of it; NULL without starts.
    """
    changes = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change"), duration_micros().alias("us")),
        F.struct(F.col("stopped_at").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("us")),
    )
    here = F.filter(changes, lambda c: F.date_trunc(unit, c["at"]) == F.col("slice"))
    # Ordered by time alone, so that all changes of an instant count in its level.
    level = F.sum("change").over(Window.partitionBy(*keys, "slice").orderBy("at"))
    return (
        runs.select(*keys, "slice", F.inline_outer(here))
        .withColumn("level", level)
        .groupBy(*keys, "slice")
        .agg(
            *[F.sum(c).alias(c) for c in ("started", "change", "us")],
            F.min(F.when(F.col("started") > 0, F.struct((-F.col("level")).alias("below"), F.col("at")))).alias("peak"),
        )
    )


def run_concurrency(ex: DataFrame) -> DataFrame:
    """Per tenant and UTC date, and per date for all tenants together (NULL tenant):
    runs started, the most runs in progress at any start, the first time of that
    peak, and the summed duration of the started runs.

    A run is in progress from its start up to, but not at, its stop.  Starts and
    stops are followed within slices of time, a day for a tenant and an hour for
    all tenants.  Only the change over each slice is then added up along time,
    for the runs in progress when the next one begins.
    """
    ensure_checkpoint_dir(ex.sparkSession)
    ends = F.array("started_at", "stopped_at")
    days = F.array_distinct(F.transform(ends, lambda at: F.date_trunc("day", at)))
    finished = ex.select(*RUN_KEY, "started_at", "stopped_at").filter(F.col("stopped_at") > F.col("started_at"))
    # Copies of a run share its dates, so they collapse where the tenant's day is worked on.
    runs = distinct_runs(finished.withColumn("slice", F.explode(days)).repartition("tenant_id", "slice"))
    tenants = _slice_levels(runs, ["tenant_id"], "day")
    # No list of hours is empty.  "Outer" saves a filter for that, with which the runs would be shuffled once more.
    on_day = F.filter(ends, lambda at: F.date_trunc("day", at) == F.col("slice"))
    hours = F.array_distinct(F.transform(on_day, lambda at: F.date_trunc("hour", at)))
    by_hour = runs.select("started_at", "stopped_at", F.explode_outer(hours).alias("slice")).repartition("slice")
    platform = _slice_levels(by_hour, [], "hour").withColumn("tenant_id", F.lit(None).cast("string"))
    # Stored, as sorting reads its input twice.
    slices = running(tenants.unionByName(platform).checkpoint(), ["tenant_id"], ["slice"], "change", "before", before=True)
    peak = F.min(F.struct((F.col("peak.below") - F.coalesce("before", F.lit(0))).alias("below"), F.col("peak.at").alias("at")))
    return (
        slices.filter(F.col("started") > 0)
        .groupBy("tenant_id", F.to_date("slice").alias("day"))
        .agg(F.sum("started").alias("runs"), peak.alias("_peak"), (F.sum("us") / F.lit(1000.0)).alias("run_ms"))
        .select("tenant_id", "day", "runs", (-F.col("_peak.below")).alias("peak_runs"), F.col("_peak.at").alias("peak_at"), "run_ms")
    )


def daily_active_workflows(ex: DataFrame) -> DataFrame:
    """Per UTC day: runs and distinct workflows that ran.

    The distinct count is computed as a two-level aggregate over (day,
    workflow) pairs, a table of at most days x workflows rows, so it is exact
    at the cost of one small extra shuffle.
    """
    runs = distinct_runs(ex.select(*RUN_KEY, "workflow_id", "started_at").filter(F.col("started_at").isNotNull()))
    per_pair = runs.groupBy(F.to_date("started_at").alias("day"), "workflow_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("day").agg(
        F.sum("_n").cast("long").alias("runs"),
        F.count("workflow_id").alias("active_workflows"),
    )


def period_comparison(ex: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The last ``days`` days against the ``days`` before: runs, success rate,
    median duration and failures, with the change between them."""
    from runlens.operators.ranking import exact_percentiles

    as_of = _ts(as_of)
    span = F.make_dt_interval(F.lit(days))
    runs = distinct_runs(ex.select(*RUN_KEY, "status", "started_at", "stopped_at")).filter(
        (F.col("started_at") >= as_of - span - span) & (F.col("started_at") < as_of)
    )
    runs = runs.withColumn("period", F.when(F.col("started_at") >= as_of - span, "current").otherwise("previous"))
    counts = runs.groupBy("period").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(is_status("status", "success")).alias("_ok"),
        F.count_if(is_failed("status")).alias("failures"),
    )
    finished = runs.filter(F.col("stopped_at").isNotNull()).withColumn("d", duration_micros() / F.lit(1000.0))
    med = exact_percentiles(finished, "d", {"median_duration_ms": 0.5}, by=["period"])
    periods = counts.sparkSession.createDataFrame([("current",), ("previous",)], "period string")
    per = periods.join(counts, "period", "left").join(med.drop("n"), "period", "left").select(
        "period",
        F.coalesce(F.col("runs"), F.lit(0).cast("long")).cast("double").alias("runs"),
        F.when(F.col("runs") > 0, F.col("_ok") * F.lit(100.0) / F.col("runs")).alias("success_rate"),
        F.col("median_duration_ms").cast("double").alias("median_duration_ms"),
        F.coalesce(F.col("failures"), F.lit(0).cast("long")).cast("double").alias("failures"),
    )
    long = per.unpivot("period", ["runs", "success_rate", "median_duration_ms", "failures"], "metric", "value")
    wide = long.groupBy("metric").pivot("period", ["current", "previous"]).agg(F.first("value"))
    cur, prev = F.col("current"), F.col("previous")
    change = F.when(
        F.col("metric") == "runs", F.when(prev != 0, (cur - prev) * F.lit(100.0) / prev)
    ).otherwise(cur - prev)
    return wide.select("metric", cur.alias("current"), prev.alias("previous"), change.alias("change"))


def daily_series(ex: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Daily runs for the ``days`` dates before ``as_of`` (empty days as 0),
    min-max scaled, with the peak day (earliest on ties) marked."""
    as_of = _ts(as_of)
    last = F.date_sub(F.to_date(as_of), 1)
    spark = ex.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.date_sub(last, days - 1), last)).alias("day")
    )
    runs = distinct_runs(ex.select(*RUN_KEY, "started_at")).filter(
        (F.col("started_at") >= as_of - F.make_dt_interval(F.lit(days))) & (F.col("started_at") < as_of)
    )
    per_day = runs.groupBy(F.to_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    filled = calendar.join(per_day, "day", "left").withColumn("runs", F.coalesce(F.col("runs"), F.lit(0).cast("long")))
    from pyspark.sql import Window

    whole = Window.partitionBy(F.lit(1))  # the calendar has exactly ``days`` rows
    lo, hi = F.min("runs").over(whole), F.max("runs").over(whole)
    peak = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("runs"), F.asc("day")))
    return filled.select(
        "day",
        "runs",
        F.when(hi > lo, (F.col("runs") - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias("scaled"),
        (peak == 1).alias("is_peak"),
    )


def overview(wf: DataFrame, ex: DataFrame, as_of, k: int = 10) -> DataFrame:
    """One record: workflow counts, run KPIs, and the busiest and most failing
    workflows as rank-ordered arrays (each at most ``k`` entries)."""
    counts = workflow_counts(wf, overall=False).agg(
        F.coalesce(F.sum("total_workflows"), F.lit(0)).cast("long").alias("total_workflows"),
        F.coalesce(F.sum("active_workflows"), F.lit(0)).cast("long").alias("active_workflows"),
        F.coalesce(F.sum("inactive_workflows"), F.lit(0)).cast("long").alias("inactive_workflows"),
    )
    kpis = execution_kpis(ex, as_of)

    def as_array(top: DataFrame, count_col: str, name: str) -> DataFrame:
        entry = F.struct(
            F.col("rank").alias("rank"), "workflow_id", "workflow_name", F.col(count_col).alias("count")
        )
        return top.agg(F.sort_array(F.collect_list(entry)).alias(name))

    busiest = as_array(top_workflows(wf, ex, k), "execution_count", "top_workflows")
    failing = as_array(top_failed_workflows(wf, ex, k), "failure_count", "top_failed_workflows")
    # All four inputs are single-row aggregates, matched on a constant key.
    one = F.lit(1).alias("_k")
    return (
        counts.select("*", one)
        .join(kpis.select("*", one), "_k")
        .join(busiest.select("*", one), "_k")
        .join(failing.select("*", one), "_k")
        .drop("_k")
    )


def silent_workflows(wf: DataFrame, ex: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Active workflows with no run started in the ``days`` before ``as_of``,
    with the start of their latest run ever (NULL if they never ran).

    Both run-side inputs are per-workflow aggregates (one row per workflow),
    so the joins never see individual runs.
    """
    as_of = _ts(as_of)
    started = F.col("started_at")
    per = (
        ex.select("workflow_id", "started_at")
        .filter(F.col("workflow_id").isNotNull() & started.isNotNull())
        .groupBy("workflow_id")
        .agg(
            F.max("started_at").alias("last_execution"),
            F.count_if((started >= as_of - F.make_dt_interval(F.lit(days))) & (started < as_of)).alias("_recent"),
        )
    )
    active = wf.filter(F.col("active") == F.lit(True)).select(
        "tenant_id", F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name")
    )
    return (
        active.join(per, "workflow_id", "left")
        .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("tenant_id", "workflow_id", "workflow_name", "last_execution")
    )


def run_mode_breakdown(ex: DataFrame) -> DataFrame:
    """Unique runs, failed runs and the failure rate (half up, 2 decimals) per
    trigger mode."""
    runs = distinct_runs(ex.select(*RUN_KEY, "mode", "status"))
    return runs.groupBy("mode").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(is_failed("status")).alias("failed_runs")
    ).select("mode", "runs", "failed_runs", rate_2dp("failed_runs", "runs").alias("failure_rate"))
