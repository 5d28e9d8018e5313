"""A source database's column listing, as ``information_schema.columns`` gives it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

LISTING_SCHEMA = StructType(
    [
        StructField("table_catalog", StringType()),
        StructField("table_schema", StringType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("ordinal_position", IntegerType()),
        StructField("data_type", StringType()),
        StructField("is_nullable", StringType()),
        StructField("character_maximum_length", IntegerType()),
        StructField("numeric_precision", IntegerType()),
        StructField("numeric_scale", IntegerType()),
        StructField("column_default", StringType()),
    ]
)


def read_listing(df: DataFrame) -> DataFrame:
    """Project a listing onto the standard columns and types.

    Works on any export of ``information_schema.columns``: a file, a JDBC
    query result, or a catalog table.  Missing optional columns become null.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in LISTING_SCHEMA.fields
        ]
    )
