import pytest

from runlens.plans import account_reports as P
from tests.oracle import assert_same

NAMES = [
    "plan_catalog", "public_plan_catalog", "current_subscriptions", "seat_usage", "subscription_report",
    "trials_ending_soon", "subscription_details", "workflow_quota", "tenant_plan_summary", "tenant_limits",
    "meter_usage", "overage_report", "close_billing_periods", "user_directory", "entitlements", "user_profiles", "credential_inventory",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    job = getattr(P, name)
    sql = getattr(P, name.upper() + "_SQL")
    assert_same(job(spark, source), source, sql)
