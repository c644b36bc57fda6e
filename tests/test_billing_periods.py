"""Closing of billing periods: calendar rules, charges and renewed rows."""

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators import billing as B
from runlens.plans import account_reports as P
from runlens.plans.common import AS_OF
from runlens.sources.tables import read_latest

UTC = dt.timezone.utc
SCHEMA = (
    "id string, customer_id string, plan_id string, billing_cycle string, status string, current_period_start timestamp, "
    "current_period_end timestamp, cancel_at_period_end boolean, updated_at timestamp"
)


def day(y, m, d, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def test_month_ends_charges_and_a_second_run(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = day(2020, 1, 1)
    billing = spark.createDataFrame(
        [
            ("monthly", "t", "p", "monthly", "active", day(2025, 12, 31, 5), day(2026, 1, 31, 5), False, at),
            ("leap", "t", "p", " Yearly", "trialing", day(2023, 2, 28), day(2024, 2, 29), None, at),
            ("ends", "u", "none", "monthly", "past_due", day(2025, 10, 1), day(2025, 11, 1), True, at),
            ("annual", "u", "free", "annual", "active", day(2026, 2, 1), day(2026, 3, 1), False, at),
            ("later", "t", "p", "monthly", "active", day(2026, 2, 1), day(2026, 3, 1, 1), False, at),
            ("dead", "t", "p", "monthly", "cancelled", day(2025, 2, 1), day(2025, 3, 1), False, at),
        ],
        SCHEMA,
    )
    plans = spark.createDataFrame(
        [("p", 1, 7), ("free", 5, None)], "id string, included_runs_per_month int, overage_price_per_1000_runs int"
    )
    starts = [day(2026, 1, 31, 4), day(2026, 1, 31, 5), day(2026, 2, 27), day(2026, 2, 28, 5), day(2025, 2, 28), day(2024, 2, 29)]
    runs = [(i, "t", s) for i, s in enumerate(starts)] + [(1, "t", starts[1]), (99, "t", None), (1, "u", day(2025, 10, 1))]
    ex = spark.createDataFrame(runs, "id long, tenant_id string, started_at timestamp")
    got = {(r.subscription_id, r.period_no): r for r in B.close_billing_periods(billing, plans, ex, AS_OF).collect()}

    def times(key):
        return [got[key].period_start.astimezone(UTC), got[key].period_end.astimezone(UTC)]

    assert set(got) == {("monthly", 0), ("monthly", 1), ("leap", 0), ("leap", 1), ("leap", 2), ("ends", 0), ("annual", 0)}
    assert times(("monthly", 1)) == [day(2026, 1, 31, 5), day(2026, 2, 28, 5)]
    assert times(("leap", 2)) == [day(2025, 2, 28), day(2026, 2, 28)]
    assert {k: (r.runs_count, r.over_runs, r.overage_cents) for k, r in got.items()} == {
        ("monthly", 0): (1, 0, 0), ("monthly", 1): (2, 1, 7), ("leap", 0): (0, 0, 0), ("leap", 1): (1, 0, 0), ("leap", 2): (4, 3, 7),
        ("ends", 0): (1, None, None), ("annual", 0): (0, 0, None),
    }
    assert [k for k, r in got.items() if r.cancels] == [("ends", 0)]

    after = B.renew_subscriptions(billing, AS_OF)
    assert after.columns == billing.columns and after.count() == billing.count()
    rows = {r.id: r for r in after.withColumn("current_period_end", F.col("current_period_end").cast("string")).collect()}
    assert rows["monthly"].current_period_end == "2026-03-31 05:00:00" and rows["leap"].current_period_end == "2027-02-28 00:00:00"
    assert (rows["ends"].status, rows["ends"].cancel_at_period_end) == ("cancelled", False)
    assert rows["ends"].current_period_end == "2025-11-01 00:00:00"
    assert after.filter("id IN ('later', 'dead')").exceptAll(billing).count() == 0
    assert B.close_billing_periods(after, plans, ex, AS_OF).count() == 0
    assert B.renew_subscriptions(after, AS_OF).exceptAll(after).count() == 0


def test_written_tables(spark, sf001):
    """The job can be repeated, and its billing table has nothing left to close."""
    closed = P.close_billing_periods(spark, sf001)
    usage = read_latest(spark, "subscription_usage").count()
    assert P.close_billing_periods(spark, sf001).exceptAll(closed).count() == 0
    stored = read_latest(spark, "subscription_usage")
    assert stored.count() == usage == stored.select("subscription_id", "period_start", "period_end").distinct().count()
    assert B.elapsed_periods(read_latest(spark, "billing_after_closing"), AS_OF).count() == 0
