"""Declared schemas, table readers and writers, log archives and table maintenance."""

from runlens.sources.schemas import SCHEMAS
from runlens.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
