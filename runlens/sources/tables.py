"""Reading and writing the run and account tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import table_path
from runlens.sources.schemas import SCHEMAS


TENANT_COLUMNS = {
    "executions": "tenant_id",
    "workflows": "tenant_id",
    "tenants": "id",
    "users": "subscription_id",
    "billing_subscriptions": "customer_id",
    "user_invites": "customer_id",
    "integration_credentials": "customer_id",
    "activity_events": "customer_id",
    "activity_logs": "customer_id",
    "admin_requests": "tenant_id",
}


def read_table(
    spark: SparkSession,
    source: str,
    name: str,
    tenant_id: str | None = None,
    fmt: str = "parquet",
    jdbc: dict | None = None,
) -> DataFrame:
    """Scan table ``name``.

    ``fmt='parquet'`` reads ``<source>/<name>.parquet`` under the declared
    schema, so the caller's filters and column selections reach the scan.
    ``fmt='jdbc'`` reads the table from the database at URL ``source`` with
    ``spark.read.jdbc``; ``jdbc`` holds the connection properties and may hold
    ``column``, ``lowerBound``, ``upperBound`` and ``numPartitions`` for a
    partitioned read.  Columns missing from the source read as NULL.
    ``tenant_id`` keeps one tenant's rows.
    """
    schema = SCHEMAS.get(name)
    if fmt == "jdbc":
        props = dict(jdbc or {})
        split = {k: props.pop(k) for k in ("column", "lowerBound", "upperBound", "numPartitions") if k in props}
        df = spark.read.jdbc(source, name, properties=props, **split)
        df = conform(df, name) if schema is not None else df
    else:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(f"{source.rstrip('/')}/{name}.parquet")
    if tenant_id is not None and name in TENANT_COLUMNS:
        df = df.filter(F.col(TENANT_COLUMNS[name]) == F.lit(tenant_id))
    return df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bring ``df`` to the declared schema of table ``name``: missing columns are
    added as NULL, present ones are cast to the declared type, extra columns
    are dropped."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "append", partition_by=None, options=None) -> None:
    """Write ``df`` to ``target`` in format ``fmt`` (parquet, json, orc, csv, or
    jdbc with ``options`` holding url, dbtable and credentials)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    if fmt == "jdbc":
        writer.format("jdbc").save()
    else:
        writer.format(fmt).save(target)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, src).users``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "source"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]


def write_snapshot(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as the new snapshot of table ``name`` and return the written rows.

    Each snapshot is a new immutable version (``read_latest`` finds the current
    one), so a DataFrame returned by an earlier run keeps reading its own files
    and a failed write never destroys the previous snapshot.  Reading the files
    back cuts the lineage, so later stages restart from the stored table rather
    than recomputing the plan.
    """
    return write_version(df, spark, name)


def read_written(spark: SparkSession, name: str, schema=None) -> DataFrame | None:
    """The stored table ``name`` written by an earlier job, or None if there is none."""
    path = table_path(spark, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_new(
    df: DataFrame, spark: SparkSession, name: str, keys: list[str], partition_by: str | None = None, batch: DataFrame | None = None
) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in table ``name``.

    Re-running with the same input appends nothing, which makes backfills and
    retries idempotent.  The anti join is planned against the files present
    when the job starts, so the rows it appends are not read back by itself.

    ``partition_by`` names a date that a key never changes, such as a run's start
    date.  The table then has a folder per date, and only the folders of dates in
    the batch are read.  ``batch`` may give these dates, repeats included, where
    that is cheaper than asking ``df`` for them.
    """
    existing = read_written(spark, name, df.schema)
    if existing is not None and partition_by:
        existing = existing.filter(_on_dates(df if batch is None else batch, partition_by))
    new = df if existing is None else df.join(existing.select(*keys), keys, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        # A day's rows meet before they are written, else every task adds a file to every
        # day.  Adaptive execution splits days too large for one task.
        writer = new.hint("rebalance", F.col(partition_by)).write.mode("append").partitionBy(partition_by)
    writer.parquet(table_path(spark, name))


def _on_dates(batch: DataFrame, column: str) -> Column:
    """Whether ``column`` is a date of the batch (one row per day comes to the driver)."""
    days = [row[0] for row in batch.select(column).distinct().collect()]
    known = F.col(column).isin([day for day in days if day is not None])
    return known | F.col(column).isNull() if None in days else known


def lit_null(dtype: str):
    return F.lit(None).cast(dtype)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, name: str) -> list[int]:
    jpath, fs = _fs(spark, table_path(spark, name))
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        leaf = status.getPath().getName()
        if leaf.startswith("v=") and leaf[2:].isdigit():
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(leaf[2:]))
    return sorted(found)


def read_latest(spark: SparkSession, name: str, schema=None) -> DataFrame | None:
    """The newest committed version of versioned table ``name``, or None."""
    versions = _versions(spark, name)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table_path(spark, name)}/v={versions[-1]}")


def write_version(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of table ``name``, in a folder per value of
    the ``partition_by`` columns if given, and return it as stored.

    Versions are never overwritten, so a job may read the current version while
    writing the next one; a failed write leaves no ``_SUCCESS`` marker and is
    ignored by readers.
    """
    versions = _versions(spark, name)
    path = f"{table_path(spark, name)}/v={(versions[-1] + 1) if versions else 1}"
    df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def upsert(
    new: DataFrame, spark: SparkSession, name: str, keys: list[str], base: DataFrame | None = None
) -> DataFrame:
    """Merge ``new`` into versioned table ``name`` by ``keys``: rows of ``new``
    replace stored rows with the same key; the result is the next version.
    ``base`` seeds the table when it has no version yet."""
    current = read_latest(spark, name, new.schema)
    if current is None:
        current = base
    merged = new if current is None else current.join(new.select(*keys), keys, "left_anti").unionByName(new)
    return write_version(merged, spark, name)


def sized_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows
    (callers pass narrow projections, so this bounds the bytes as well);
    otherwise leave the join strategy to the optimizer (shuffle join with
    adaptive skew splitting).  The check reads at most ``max_rows + 1`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
