"""Shared parameters and plumbing of the end-to-end jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession

from runlens.session import configure
from runlens.sources.tables import Tables

# Reporting time of the standard jobs; every trailing window ends here.
AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
AS_OF_SQL = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"


def open_tables(spark: SparkSession, source: str) -> Tables:
    """Pin session settings and return the lazy table accessor for ``source``."""
    configure(spark)
    return Tables(spark, source)


def source_table(name: str, source: str) -> str:
    """Name of a stored table that gathers the exports of one source folder."""
    return f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
