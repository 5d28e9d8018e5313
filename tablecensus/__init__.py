"""Spark-native table cataloguing and profiling.

Given a list of file-backed or JDBC tables, ``tablecensus`` reports each one's
columns, types, exact row count and latest timestamp as one lazy DataFrame,
stages those records as JSON for metadata tools, analyses a source database's
column listing and the history of staged runs, checks raw rows against a
declared table contract before loading them, and generates reproducible
synthetic demo tables of any size.  Everything is expressed with built-in
DataFrame operations so Catalyst plans it and executors do the work.
"""

from tablecensus.model import (
    CATALOG_SCHEMA,
    COLUMN_TYPE,
    COLUMNS_TYPE,
    RECORD_SCHEMA,
    STAGED_SCHEMA,
    TableSpec,
    as_catalog,
)

__all__ = [
    "CATALOG_SCHEMA",
    "COLUMN_TYPE",
    "COLUMNS_TYPE",
    "RECORD_SCHEMA",
    "STAGED_SCHEMA",
    "TableSpec",
    "as_catalog",
]
