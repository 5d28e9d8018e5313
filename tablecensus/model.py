"""Record shapes shared by every part of the library.

A *catalog record* describes one table: the label of its database, its name,
its exact row count, its freshness as ISO-8601 text and its top-level columns
in table order.  A *staged record* is a catalog record as written by a run,
with the run's id and time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COLUMN_TYPE = StructType(
    [
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
    ]
)
COLUMNS_TYPE = ArrayType(COLUMN_TYPE)

# The five fields of a record as catalog tools ingest it, in their fixed order.
RECORD_SCHEMA = StructType(
    [
        StructField("database_name", StringType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("last_updated", StringType()),
        StructField("columns", COLUMNS_TYPE),
    ]
)

# A catalog built from a spec list carries the spec's position.
CATALOG_SCHEMA = StructType([StructField("spec_id", LongType())] + RECORD_SCHEMA.fields)

# Records staged by earlier runs.
STAGED_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("staged_at", TimestampNTZType()),
    ]
    + RECORD_SCHEMA.fields
)


@dataclass(frozen=True)
class TableSpec:
    """One entry of a spec list: which table to catalog and how.

    ``timestamp_column`` names the column whose maximum is the table's
    freshness; ``None`` means the table has none and takes the run time.
    """

    table_name: str
    timestamp_column: str | None = None
    database_name: str = ""
    spec_id: int | None = None


def specs_from_frame(specs: DataFrame) -> list[TableSpec]:
    """Read a spec list (spec_id, database_name, table_name, timestamp_column).

    The list names the tables to plan for, so it is brought to the driver;
    its size follows the number of tables, never their rows.
    """
    rows = specs.select("spec_id", "database_name", "table_name", "timestamp_column").collect()
    out = [
        TableSpec(
            table_name=r["table_name"],
            timestamp_column=r["timestamp_column"],
            database_name=r["database_name"],
            spec_id=r["spec_id"],
        )
        for r in rows
    ]
    return sorted(out, key=lambda s: s.spec_id)


def as_catalog(df: DataFrame, schema: StructType = CATALOG_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``: fields in order, each cast to its type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def records_frame(spark: SparkSession, records: list[dict], schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Type records a caller supplies as dicts, rejecting missing or null fields."""
    rows = []
    for i, rec in enumerate(records):
        missing = [f.name for f in schema.fields if rec.get(f.name) is None]
        if missing:
            raise ValueError(f"record {i} has no value for {', '.join(missing)}")
        rows.append(
            tuple(
                [(c["column_name"], c["data_type"]) for c in rec[f.name]] if f.name == "columns" else rec[f.name]
                for f in schema.fields
            )
        )
    return spark.createDataFrame(rows, schema)
