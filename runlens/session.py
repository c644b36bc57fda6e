"""Session settings and the shared output location for written tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Configuration key naming the folder under which jobs write their tables.
OUTPUT_DIR_KEY = "spark.runlens.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on.

    All timestamps are interpreted in UTC (hour and date truncation depend on
    the session time zone) and adaptive execution is kept on so that shuffle
    partition counts and skewed joins are re-planned at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    The configured ``spark.checkpoint.dir`` is preferred: it is stable across
    applications, whereas the context's own checkpoint folder gets a fresh
    random subfolder per application, which would lose stream checkpoints and
    stored tables on restart.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write snapshots, logs and streaming checkpoints.

    ``spark.runlens.output.dir`` wins; otherwise a ``runlens`` folder inside the
    shared ``spark.checkpoint.dir``, else inside the SQL warehouse folder, the
    place Spark itself keeps managed tables.
    """
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/runlens"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/runlens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder; when the cluster names none, a folder
    under the job output location (never a machine-local temporary folder)."""
    found = checkpoint_dir(spark)
    if not found:
        found = output_root(spark) + "/checkpoints"
        spark.sparkContext.setCheckpointDir(found)
    return found


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a written table called ``name``."""
    return f"{output_root(spark)}/tables/{name}"
