"""Maintenance operators on small inputs built by the tests."""

import datetime as dt
import os
import tempfile
import uuid

from runlens.session import table_path
from runlens.sources import maintenance as M
from runlens.sources.tables import append_new

UTC = dt.timezone.utc


def test_log_files_read_and_tail(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up service log files for the test
    with open(os.path.join(folder, "api.log"), "w") as f:
        f.write("start\n\n   \nline 4\r\nline 5\n")
    with open(os.path.join(folder, "worker.log"), "w") as f:
        f.write("only\n")
    with open(os.path.join(folder, "empty.log"), "w") as f:
        f.write("\n \n")
    lines = M.read_log_files(spark, folder)
    rows = {(os.path.basename(r.file), r.line_no): r.text for r in lines.collect()}
    assert rows[("api.log", 1)] == "start" and rows[("api.log", 4)] == "line 4" and rows[("api.log", 5)] == "line 5"
    assert ("api.log", 6) not in rows
    tail = sorted((os.path.basename(r.file), r.pos, r.line_no, r.text) for r in M.tail_logs(lines, n=2).collect())
    assert tail == [("api.log", 1, 4, "line 4"), ("api.log", 2, 5, "line 5"), ("worker.log", 1, 1, "only")]
    assert M.tail_logs(lines, n=0).count() == 2  # n is clamped to at least 1


def test_delete_rows_with_children_and_state_purge(spark):
    subs = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "id string")
    hist = spark.createDataFrame([("h1", "s1"), ("h2", "s2"), ("h3", "s1")], "id string, subscription_id string")
    keys = spark.createDataFrame([("s1",), ("s1",), ("zz",)], "id string")
    new_subs, (new_hist,) = M.delete_rows(subs, keys, "id", children=((hist, "subscription_id"),))
    assert sorted(r.id for r in new_subs.collect()) == ["s2", "s3"]
    assert [r.id for r in new_hist.collect()] == ["h2"]
    states = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 2, tzinfo=UTC)), ("b", dt.datetime(2026, 2, 1, tzinfo=UTC)), ("c", dt.datetime(2026, 3, 5, tzinfo=UTC))],
        "state string, expires_at timestamp",
    )
    used = spark.createDataFrame([("c",)], "state string")
    kept = M.purge_expired_states(states, "2026-03-01T00:00:00Z", used)
    assert [r.state for r in kept.collect()] == ["a"]


def test_large_log_file_split_across_tasks_keeps_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a made-up log file large enough to be read in many splits
    lines = [f"{i:05d} request handled" if i % 7 else "" for i in range(1, 3001)]
    with open(os.path.join(folder, "big.log"), "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 1  # the file is read in several splits
        rows = sorted((r.line_no, r.text) for r in M.read_log_files(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == list(enumerate(lines, start=1))


def test_missing_columns_report(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a made-up plans table written without two of its declared columns
    spark.read.parquet(os.path.join(sf001, "plans.parquet")).drop("description", "max_tasks").write.parquet(
        os.path.join(folder, "plans.parquet")
    )
    got = sorted((r.table_name, r.check, r.column_name) for r in M.missing_columns(spark, folder, ["plans"]).collect())
    assert got == [("plans", "missing_column", "description"), ("plans", "missing_column", "max_tasks")]
    assert M.missing_columns(spark, sf001, ["plans", "users"]).count() == 0


def test_tail_counts_repeated_lines_once(spark):
    # made-up log lines; every one is delivered three times
    rows = [("a.log", i, f"line {i}") for i in range(1, 8)] + [("b.log", 1, "only"), ("b.log", 2, " \t")]
    lines = spark.createDataFrame(rows * 3, "file string, line_no long, text string").repartition(5)
    tail = sorted(map(tuple, M.tail_logs(lines, n=3).collect()))
    assert tail == [("a.log", 5, 1, "line 5"), ("a.log", 6, 2, "line 6"), ("a.log", 7, 3, "line 7"), ("b.log", 1, 1, "only")]


def test_append_reads_only_dates_of_the_batch(spark):
    """A broken file of another date would stop the append if it were read."""
    days = [dt.date(2026, 2, 1), dt.date(2026, 2, 2), None]
    first = spark.createDataFrame([(i, days[i % 3], "old") for i in range(9)], "id long, day date, note string")
    name = f"dated-{uuid.uuid4().hex}"
    append_new(first, spark, name, ["id"], partition_by="day")
    other = os.path.join(table_path(spark, name), "day=2026-01-01")
    os.makedirs(other)
    with open(os.path.join(other, "part-0.parquet"), "w") as f:
        f.write("deliberately no Parquet file")
    again = spark.createDataFrame([(1, days[1], "new"), (2, None, "new"), (11, None, "new"), (10, days[1], "new")], "id long, day date, note string")
    append_new(again, spark, name, ["id"], partition_by="day")
    stored = spark.read.schema(first.schema).parquet(table_path(spark, name))
    kept = stored.filter("day is null or day > '2026-01-31'")
    assert sorted((r.id, r.note) for r in kept.collect()) == [(i, "old") for i in range(9)] + [(10, "new"), (11, "new")]
