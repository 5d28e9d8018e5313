"""The values of many columns in one frame, as text that is equal exactly when the values are."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, DoubleType, FloatType, MapType, StringType, StructType

from tablecensus.functions.identifiers import sql_identifier
from tablecensus.functions.timefmt import is_temporal, iso_text_sql
from tablecensus.operators.column_stats import INTEGRAL_TYPES

#: Texts of more bytes are compared by their SHA-256 digest.
LONGEST_PLAIN = 64


class TableColumn(NamedTuple):
    column_id: int
    table_name: str
    column_position: int
    column_name: str
    kind: str


def value_kind(data_type: DataType) -> str | None:
    """integer, text, number (with a fraction), time or boolean; null for types that take no part."""
    kinds = ((INTEGRAL_TYPES, "integer"), (StringType, "text"), ((FloatType, DoubleType, DecimalType), "number"), (BooleanType, "boolean"))
    return "time" if is_temporal(data_type) else next((kind for types, kind in kinds if isinstance(data_type, types)), None)


def value_text_sql(name: str, data_type: DataType) -> str:
    """SQL for a value as text: integers and numbers by value whatever their width, times in ISO form."""
    column = sql_identifier(name)
    if is_temporal(data_type):
        return iso_text_sql(column, data_type)
    if isinstance(data_type, (FloatType, DoubleType)):
        column = f"(CAST({column} AS DOUBLE) + 0D)"  # -0 becomes 0
    return f"CAST({column} AS STRING)"


def comparable(text: Column) -> Column:
    """``text`` itself if short, else its digest; the two never equal each other."""
    return F.when(F.octet_length(text) > LONGEST_PLAIN, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(F.concat(F.lit("="), text))


def list_columns(frames: Mapping[str, DataFrame], kinds: tuple[str, ...]) -> list[TableColumn]:
    """Every top-level column whose values are of one of ``kinds``, numbered over all tables."""
    found = [(table, position, field.name, value_kind(field.dataType))
             for table, df in frames.items() for position, field in enumerate(df.schema.fields, start=1)]
    return [TableColumn(i, *column) for i, column in enumerate(c for c in found if c[-1] in kinds)]


def column_values(df: DataFrame, columns: list[TableColumn]) -> DataFrame:
    """``(column_id, value)`` for every row and each of the table's ``columns``, nulls
    included; the table is scanned once."""
    types = {field.name: field.dataType for field in df.schema.fields}
    rows = ", ".join(f"named_struct('column_id', {c.column_id}, 'value', {value_text_sql(c.column_name, types[c.column_name])})"
                     for c in columns)
    return df.selectExpr(f"inline(array({rows}))")


def row_hash_sql(schema: StructType, seed: int = 0) -> str:
    """SQL for a 64-bit hash of a whole row: equal rows (null equals null, NaN equals
    NaN, 0 equals -0) have one hash."""
    columns = [sql_identifier(field.name) for field in schema.fields]
    # Hashes skip nulls, so where they are counts too; maps are hashed as sorted entries.
    nulls = f"concat({', '.join(f'CAST({c} IS NULL AS STRING)' for c in columns)})"
    values = [f"array_sort(map_entries({c}))" if isinstance(field.dataType, MapType) else c
              for c, field in zip(columns, schema.fields, strict=True)]
    return f"xxhash64({seed}, {nulls}, {', '.join(values)})"
