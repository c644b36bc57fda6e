"""Laws that hold whatever the data: seat bounds, idempotence, and results that
do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from runlens.operators import billing as B
from runlens.operators import requests as Q
from runlens.operators import runs as R
from runlens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_admitted_users_never_exceed_free_seats(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    reqs = t.admin_requests.filter(F.col("kind") == "user_import")
    decided = Q.admit_users(reqs, t.users, t.tenants, t.billing_subscriptions, t.plans)
    admitted = decided.filter("accepted").groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
    seats = B.seat_usage(t.tenants, t.users, t.billing_subscriptions, t.plans)
    over = admitted.join(seats, "tenant_id").filter(F.col("n") > F.greatest(F.col("seats_allowed") - F.col("seats_used"), F.lit(0)))
    assert over.count() == 0


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    t = Tables(spark, sf001)
    ex = t.executions.repartition(parts)
    base = sorted(tuple(r) for r in R.workflow_health(t.workflows, t.executions).collect())
    again = sorted(tuple(r) for r in R.workflow_health(t.workflows.repartition(parts), ex).collect())
    assert base == again
    k1 = R.execution_kpis(t.executions, "2026-03-01T00:00:00Z", by=("tenant_id",)).collect()
    k2 = R.execution_kpis(ex, "2026-03-01T00:00:00Z", by=("tenant_id",)).collect()
    assert sorted(map(tuple, k1)) == sorted(map(tuple, k2))
