"""Table profiles: exact row count and freshness in a single scan.

Freshness is the maximum of one named column, ignoring nulls, as ISO text.
The column is matched by exact, case-sensitive, untrimmed name; when it is
not named, not found, or holds no non-null value, the profile falls back to
the run's ``as_of``.  Count and maximum are one global aggregate, so each
table is scanned once and only the timestamp column is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablecensus.functions.identifiers import spark_column
from tablecensus.functions.timefmt import iso_literal, iso_text, is_temporal


class NonTemporalColumnError(TypeError):
    """A freshness column exists but holds neither timestamps nor dates."""

    def __init__(self, table_name: str, column: str, type_text: str):
        super().__init__(f"freshness column {column!r} of table {table_name!r} is {type_text}, not a timestamp or date")
        self.table_name = table_name
        self.column = column


def find_column(schema: StructType, name: str | None) -> StructField | None:
    """The top-level field called exactly ``name``, or None."""
    if name is None:
        return None
    for f in schema.fields:
        if f.name == name:
            return f
    return None


def freshness_field(schema: StructType, name: str | None, table_name: str = "") -> StructField | None:
    """The freshness field for ``name``; raises if it exists but is not temporal."""
    field = find_column(schema, name)
    if field is not None and not is_temporal(field.dataType):
        raise NonTemporalColumnError(table_name, field.name, field.dataType.simpleString())
    return field


def max_text(field: StructField) -> Column:
    """Aggregate: ISO text of the column's maximum, null when it has no value."""
    return iso_text(F.max(spark_column(field.name)), field.dataType)


def profile(df: DataFrame, timestamp_column: str | None, as_of, table_name: str = "") -> DataFrame:
    """One row: table_name, row_count and last_updated, from one aggregate."""
    field = freshness_field(df.schema, timestamp_column, table_name)
    fallback = F.lit(iso_literal(as_of))
    last = F.coalesce(max_text(field), fallback) if field is not None else fallback
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        last.alias("last_updated"),
    )
