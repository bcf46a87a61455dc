"""Declared schemas, table readers, CSV files and partitioned sinks."""

from pulsekit.sources.schemas import SCHEMAS
from pulsekit.sources.tables import read_table, Tables

__all__ = ["SCHEMAS", "read_table", "Tables"]
