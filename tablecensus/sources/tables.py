"""Resolve table names to DataFrames.

Resolving touches only metadata: Spark reads file footers or asks the
database for the result columns, and no row is read until an action runs.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablecensus.functions.identifiers import sql_identifier

TableResolver = Callable[[str], DataFrame]


class MissingTableError(LookupError):
    """A spec names a table the source does not have."""

    def __init__(self, table_name: str, detail: str = ""):
        super().__init__(f"table {table_name!r} not found" + (f": {detail}" if detail else ""))
        self.table_name = table_name


class FolderTables:
    """Tables stored as ``<root>/<name><suffix>``, each a file or a folder of
    parts (partitioned folders included) in one of Spark's file formats."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", suffix: str | None = None, options=None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.suffix = f".{fmt}" if suffix is None else suffix
        self.options = dict(options or {})

    def path(self, table_name: str) -> str:
        return posixpath.join(self.root, table_name + self.suffix)

    def __call__(self, table_name: str) -> DataFrame:
        try:
            return self.spark.read.format(self.fmt).options(**self.options).load(self.path(table_name))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingTableError(table_name, str(exc).splitlines()[0]) from exc


class ParquetFolder(FolderTables):
    """Tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        super().__init__(spark, root, "parquet", suffix)


class CatalogTables:
    """Tables registered in Spark's catalog, looked up by exact name."""

    def __init__(self, spark: SparkSession, namespace: str | None = None):
        self.spark = spark
        self.namespace = namespace

    def __call__(self, table_name: str) -> DataFrame:
        name = ".".join(sql_identifier(part) for part in (self.namespace, table_name) if part is not None)
        try:
            return self.spark.table(name)
        except AnalysisException as exc:
            if exc.getCondition() not in ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"):
                raise
            raise MissingTableError(table_name, str(exc).splitlines()[0]) from exc


def table_exists(resolve: TableResolver, table_name: str) -> bool:
    try:
        resolve(table_name)
    except MissingTableError:
        return False
    return True


def propose_freshness_column(schema) -> str | None:
    """The last timestamp column of a schema, else its last date column."""
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    timestamps = [f.name for f in schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    dates = [f.name for f in schema.fields if isinstance(f.dataType, DateType)]
    if timestamps:
        return timestamps[-1]
    return dates[-1] if dates else None


def specs_from_spark_catalog(spark: SparkSession, namespace: str | None = None, database_name: str | None = None):
    """A spec list for every table and view Spark's catalog lists in
    ``namespace`` (the current one by default), in name order, each with a
    proposed freshness column.  Reads schemas only."""
    from tablecensus.model import TableSpec

    listed = sorted(spark.catalog.listTables(namespace), key=lambda t: t.name)
    specs = []
    for pos, t in enumerate(listed, start=1):
        home = t.namespace[0] if t.namespace else None
        schema = CatalogTables(spark, None if t.isTemporary else home)(t.name).schema
        label = database_name or home or namespace or ""
        specs.append(TableSpec(t.name, propose_freshness_column(schema), label, pos))
    return specs
