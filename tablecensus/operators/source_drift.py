"""Compare each table's latest staged columns with the source's current listing.

Staged table names are ``schema.table`` or unqualified for the default
schema; labels are matched to the listing's catalog ignoring case.  When a
table was staged under several spellings, the latest record wins.  Types are
compared when both sides speak the same vocabulary: a record in the source's
own names is compared as text, one in Spark's repr style through the JDBC
reader's type mapping; any other pair is not judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecensus.functions.typenames import SOURCE_TO_SPARK_REPR
from tablecensus.operators.history import RECORD_FIELDS

KEY = ["table_catalog", "table_schema", "table_name"]


def split_table_name(name: Column, default_schema: str) -> tuple[Column, Column]:
    dotted = F.instr(name, ".") > 0
    schema = F.when(dotted, F.substring_index(name, ".", 1)).otherwise(F.lit(default_schema))
    table = F.when(dotted, F.substring(name, F.instr(name, ".") + 1, F.length(name))).otherwise(name)
    return schema, table


def source_repr(data_type: Column, precision: Column, scale: Column) -> Column:
    """The repr-style name Spark's JDBC reader gives a source type, or null if unknown."""
    mapping = F.create_map(*[x for k, v in SOURCE_TO_SPARK_REPR.items() for x in (F.lit(k), F.lit(v))])
    numeric = F.when(
        (data_type == "numeric") & precision.isNotNull(),
        F.concat(F.lit("DecimalType("), precision.cast("string"), F.lit(","), F.coalesce(scale, F.lit(0)).cast("string"), F.lit(")")),
    )
    return F.coalesce(numeric, F.element_at(mapping, data_type))


def drift_against_listing(staged: DataFrame, listing: DataFrame, default_schema: str = "public") -> DataFrame:
    """One row per difference between a staged table and the source listing.

    change is column_not_staged (in the source only), column_missing_in_source
    (staged only), type_changed, table_not_staged or table_missing_in_source;
    the last has no column name for a table that was staged without columns.
    """
    schema, table = split_table_name(F.col("table_name"), default_schema)
    keyed = staged.select(
        F.lower("database_name").alias("table_catalog"),
        schema.alias("table_schema"),
        table.alias("table_name"),
        *RECORD_FIELDS,
    )
    latest = keyed.groupBy(*KEY).agg(F.max(F.struct(*RECORD_FIELDS)).alias("r")).select(
        *KEY, F.col("r.run_id").alias("staged_run_id"), F.col("r.columns").alias("columns")
    )
    staged_cols = latest.select(*KEY, "staged_run_id", F.explode_outer("columns").alias("c")).select(
        *KEY, "staged_run_id", F.col("c.column_name").alias("column_name"), F.col("c.data_type").alias("staged_type")
    )
    source = (
        listing.select(*KEY, "column_name", "data_type", "numeric_precision", "numeric_scale")
        .distinct()
        .select(
            F.lower("table_catalog").alias("table_catalog"),
            "table_schema",
            "table_name",
            "column_name",
            F.col("data_type").alias("source_type"),
            source_repr(F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale")).alias("source_repr"),
        )
    )
    staged_tables = latest.select(*KEY, "staged_run_id")
    source_tables = source.select(*KEY).distinct().withColumn("_in_source", F.lit(True))
    cols = staged_cols.join(source, on=KEY + ["column_name"], how="full_outer")
    cols = cols.join(staged_tables.withColumnRenamed("staged_run_id", "_run"), on=KEY, how="left").join(
        source_tables, on=KEY, how="left"
    )
    repr_style = F.col("staged_type").endswith(")")
    type_differs = F.when(
        repr_style & (F.col("source_type") == "ARRAY"), ~F.col("staged_type").startswith("ArrayType(")
    ).when(repr_style, F.col("source_repr").isNotNull() & (F.col("staged_type") != F.col("source_repr"))).otherwise(
        F.col("staged_type") != F.col("source_type")
    )
    change = (
        F.when(F.col("_run").isNull(), "table_not_staged")
        .when(F.col("_in_source").isNull(), "table_missing_in_source")
        .when(F.col("column_name").isNull(), None)  # a table staged without columns has no column to compare
        .when(F.col("staged_type").isNull(), "column_not_staged")
        .when(F.col("source_type").isNull(), "column_missing_in_source")
        .when(type_differs, "type_changed")
    )
    flagged = cols.select(*KEY, "column_name", change.alias("change"), "staged_type", "source_type", F.col("_run").alias("staged_run_id"))
    return flagged.where(F.col("change").isNotNull())
