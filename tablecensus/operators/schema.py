"""Describe a table's top-level columns from its schema, reading no rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablecensus.functions.typenames import type_name
from tablecensus.model import COLUMNS_TYPE


def describe_columns(schema: StructType, type_style: str = "repr") -> list[tuple[str, str]]:
    """Ordered ``(column_name, data_type)`` pairs; nested types stay one name."""
    return [(f.name, type_name(f.dataType, type_style, f)) for f in schema.fields]


def columns_literal(pairs: Iterable[tuple[str, str]]) -> Column:
    """The column list of a catalog record as a constant ``array<struct>``."""
    items = [F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("data_type")) for n, t in pairs]
    return F.array(*items).cast(COLUMNS_TYPE)


def schema_listing(
    spark: SparkSession,
    schemas: Iterable[tuple[str, StructType]],
    styles: dict[str, str] | None = None,
) -> DataFrame:
    """One row per table and top-level column: table_name, column_position
    (from 1), column_name and one type-name column per entry of ``styles``
    (output column name to style).  Built from schemas alone."""
    styles = styles or {"data_type": "repr"}
    fields = [
        StructField("table_name", StringType()),
        StructField("column_position", IntegerType()),
        StructField("column_name", StringType()),
    ] + [StructField(name, StringType()) for name in styles]
    rows = [
        (table, pos, f.name, *[type_name(f.dataType, style, f) for style in styles.values()])
        for table, schema in schemas
        for pos, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, StructType(fields))
