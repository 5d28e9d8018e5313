"""Type names in the styles catalogs use.

``repr`` is the Python representation of a Spark type (``IntegerType()``,
``ArrayType(FloatType(), True)``), the style staged records carry by default;
``sql`` is Spark's short SQL name (``int``, ``array<float>``); ``native`` is
the source's own name when the reader recorded it (a JDBC column's client
type, or a declared ``varchar(n)``), else the SQL name.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, StructField

TYPE_STYLES = ("repr", "sql", "native")


def repr_name(data_type: DataType) -> str:
    return str(data_type)


def sql_name(data_type: DataType) -> str:
    return data_type.simpleString()


def native_name(field: StructField) -> str:
    meta = field.metadata or {}
    return meta.get("jdbcClientType") or meta.get("__CHAR_VARCHAR_TYPE_STRING") or sql_name(field.dataType)


def type_name(data_type: DataType, style: str = "repr", field: StructField | None = None) -> str:
    if style == "repr":
        return repr_name(data_type)
    if style == "sql":
        return sql_name(data_type)
    if style == "native":
        return native_name(field) if field is not None else sql_name(data_type)
    raise ValueError(f"unknown type style {style!r}; expected one of {TYPE_STYLES}")


# How Spark's JDBC reader types the columns of a PostgreSQL table, by the
# database's own type name (numeric takes its declared precision and scale).
SOURCE_TO_SPARK_REPR = {
    "smallint": "ShortType()",
    "integer": "IntegerType()",
    "bigint": "LongType()",
    "real": "FloatType()",
    "double precision": "DoubleType()",
    "boolean": "BooleanType()",
    "character varying": "StringType()",
    "character": "StringType()",
    "text": "StringType()",
    "json": "StringType()",
    "jsonb": "StringType()",
    "uuid": "StringType()",
    "bytea": "BinaryType()",
    "date": "DateType()",
    "timestamp without time zone": "TimestampType()",
    "timestamp with time zone": "TimestampType()",
}


# The family of a type name in either vocabulary (Spark's repr style or the
# source database's own names), for comparing types across vocabularies.
TYPE_FAMILIES = {
    "ByteType()": "int8",
    "ShortType()": "int16",
    "smallint": "int16",
    "IntegerType()": "int32",
    "integer": "int32",
    "LongType()": "int64",
    "bigint": "int64",
    "FloatType()": "float32",
    "real": "float32",
    "DoubleType()": "float64",
    "double precision": "float64",
    "numeric": "decimal",
    "StringType()": "string",
    "character varying": "string",
    "character": "string",
    "text": "string",
    "json": "string",
    "jsonb": "string",
    "uuid": "string",
    "BooleanType()": "boolean",
    "boolean": "boolean",
    "DateType()": "date",
    "date": "date",
    "TimestampType()": "timestamp",
    "TimestampNTZType()": "timestamp",
    "timestamp without time zone": "timestamp",
    "timestamp with time zone": "timestamp",
    "BinaryType()": "binary",
    "bytea": "binary",
    "ARRAY": "array",
}
# Parametrised repr-style names, by prefix.
TYPE_FAMILY_PREFIXES = (("DecimalType(", "decimal"), ("ArrayType(", "array"), ("StructType(", "struct"), ("MapType(", "map"))
