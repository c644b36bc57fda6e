import os
import tempfile

from runlens.__main__ import main


def test_cli_writes_a_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kpis")
    assert main(["execution_kpis", sf001, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1
