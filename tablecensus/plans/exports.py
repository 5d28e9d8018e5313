"""Reshape catalog records for metadata tools.

* Atlas-style entities: one ``hive_table`` entity per record with the table's
  name and a qualified name ``database.table``.
* A discovery-tool feed: one row per table column with its type and sort order,
  and the table's profile beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def qualified_name(database_name: Column, table_name: Column) -> Column:
    """``database.table``, unquoted and with case kept."""
    return F.concat_ws(".", database_name, table_name)


def atlas_entities(catalog: DataFrame, type_name: str = "hive_table") -> DataFrame:
    """One entity per record, beside its compact JSON text."""
    entity = F.struct(
        F.lit(type_name).alias("typeName"),
        F.struct(
            F.col("table_name").alias("name"),
            qualified_name(F.col("database_name"), F.col("table_name")).alias("qualifiedName"),
        ).alias("attributes"),
    )
    keep = [c for c in ("spec_id",) if c in catalog.columns]
    return catalog.select(*keep, entity.alias("e")).select(
        *keep, "e.typeName", "e.attributes", F.to_json("e").alias("entity_json")
    )


def discovery_feed(catalog: DataFrame, schema: str = "public") -> DataFrame:
    """One row per record and column, in the fields that the column-metadata
    loaders of a data discovery tool read.

    The database label is the cluster and ``schema`` the source schema that was
    catalogued.  Sort orders count from 1.  Descriptions are null, since a
    catalog holds none; the table's profile is carried along.
    """
    keep = [c for c in ("spec_id",) if c in catalog.columns]
    columns = catalog.select(*keep, "database_name", "table_name", "row_count", "last_updated", F.posexplode("columns").alias("pos", "c"))
    return columns.select(
        *keep,
        F.col("database_name").alias("cluster"),
        F.lit(schema).alias("schema"),
        F.col("table_name").alias("name"),
        F.lit(None).cast("string").alias("description"),
        F.col("c.column_name").alias("col_name"),
        F.col("c.data_type").alias("col_type"),
        F.lit(None).cast("string").alias("col_description"),
        (F.col("pos") + 1).cast("int").alias("col_sort_order"),
        "row_count",
        "last_updated",
    )
