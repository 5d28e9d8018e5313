"""Analyses of a source database's column listing.

The listing has one row per column, in the shape of ``information_schema.
columns``: table_catalog, table_schema, table_name, column_name,
ordinal_position, data_type, is_nullable, character_maximum_length,
numeric_precision, numeric_scale and column_default.  Exact repeated rows
count once.  Every analysis is a grouped aggregate with map-side partial
aggregation, so a schema or table holding a large share of the rows is
reduced on each executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecensus.functions.identifiers import is_plain_identifier, name_words
from tablecensus.sources.files import shared_folder

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]
COLUMN_KEY = TABLE_KEY + ["column_name"]

# Source type names that hold times, in the order a freshness column is preferred.
TIMESTAMP_TYPES = ("timestamp without time zone", "timestamp with time zone")
DATE_TYPES = ("date",)


def distinct_rows(listing: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The listing projected on ``columns``, exact repeats removed."""
    return listing.select(*columns).distinct()


def discover_tables(listing: DataFrame) -> DataFrame:
    """One row per table: column_count (distinct names), max_position, not_null_columns."""
    cols = distinct_rows(listing, COLUMN_KEY + ["ordinal_position", "is_nullable"])
    per_column = cols.groupBy(*COLUMN_KEY).agg(
        F.max("ordinal_position").alias("position"),
        F.max(F.col("is_nullable") == "NO").alias("not_null"),
    )
    return per_column.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("column_count"),
        F.max("position").cast("int").alias("max_position"),
        F.count_if("not_null").alias("not_null_columns"),
    )


def summarise_schemas(listing: DataFrame) -> DataFrame:
    """Per schema: tables, columns (distinct table and column pairs) and the widest table."""
    widths = distinct_rows(listing, COLUMN_KEY).groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("width"))
    return widths.groupBy("table_catalog", "table_schema").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("width").cast("bigint").alias("columns"),
        F.max("width").cast("bigint").alias("widest"),
    )


def type_distribution(listing: DataFrame) -> DataFrame:
    """Per schema and source data type: columns of that type and tables holding one."""
    per_table = (
        distinct_rows(listing, ["table_schema", "data_type", "table_name", "column_name"])
        .groupBy("table_schema", "data_type", "table_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_table.groupBy("table_schema", "data_type").agg(
        F.sum("n").cast("bigint").alias("columns"),
        F.count(F.lit(1)).alias("tables"),
    )


def identifiers_needing_quotes(listing: DataFrame) -> DataFrame:
    """Columns whose table name or column name cannot be used unquoted.

    which is table, column or both.
    """
    table_bad = ~is_plain_identifier(F.col("table_name"))
    column_bad = ~is_plain_identifier(F.col("column_name"))
    flagged = listing.where(table_bad | column_bad)
    return distinct_rows(flagged, ["table_schema", "table_name", "column_name"]).select(
        "table_schema",
        "table_name",
        "column_name",
        F.when(table_bad & column_bad, "both").when(table_bad, "table").otherwise("column").alias("which"),
    )


def same_name_tables(listing: DataFrame) -> DataFrame:
    """Table names found in two or more schemas of one catalog."""
    return (
        distinct_rows(listing, ["table_catalog", "table_name", "table_schema"])
        .groupBy("table_catalog", "table_name")
        .agg(F.count(F.lit(1)).alias("schemas"), F.min("table_schema").alias("first_schema"))
        .where(F.col("schemas") >= 2)
    )


def search_columns(listing: DataFrame, term: str) -> DataFrame:
    """Columns whose name contains ``term``, both lower-cased; blanks count."""
    hits = listing.where(F.lower("column_name").contains(F.lower(F.lit(term))))
    return distinct_rows(hits, ["table_schema", "table_name", "column_name", "ordinal_position", "data_type"])


def catalog_columns(listing: DataFrame) -> DataFrame:
    """The column part of a catalog record for every listed table, in declared order."""
    cols = distinct_rows(listing, TABLE_KEY + ["ordinal_position", "column_name", "data_type"])
    ordered = cols.groupBy(*TABLE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name", "data_type"))).alias("_cols")
    )
    return ordered.select(
        *TABLE_KEY,
        F.concat_ws(".", "table_schema", "table_name").alias("qualified_name"),
        F.transform(
            "_cols", lambda c: F.struct(c["column_name"].alias("column_name"), c["data_type"].alias("data_type"))
        ).alias("columns"),
    )


def native_columns(listing: DataFrame, schema: str = "public") -> DataFrame:
    """Every column of one schema in the source's own type names, by table and position."""
    rows = listing.where(F.col("table_schema") == schema)
    return distinct_rows(
        rows,
        [
            "table_name",
            "ordinal_position",
            "column_name",
            "data_type",
            "character_maximum_length",
            "numeric_precision",
            "numeric_scale",
        ],
    ).orderBy("table_name", "ordinal_position")


def lookup_columns(listing: DataFrame, schema: str, table_names: Iterable[str]) -> DataFrame:
    """Listed columns of the named tables of one schema; exact, case-sensitive names."""
    rows = listing.where((F.col("table_schema") == schema) & F.col("table_name").isin(*list(table_names)))
    return distinct_rows(rows, ["table_name", "ordinal_position", "column_name", "data_type", "is_nullable"])


def freshness_candidates(listing: DataFrame) -> DataFrame:
    """Propose a freshness column for every listed table.

    Candidates are timestamp and date columns.  The proposal is a candidate
    with a default expression if there is one, else the last timestamp, else
    the last date; ties go to the greatest ordinal_position.
    """
    cols = distinct_rows(
        listing, ["table_catalog", "table_schema", "table_name", "column_name", "ordinal_position", "data_type", "column_default"]
    )
    is_ts = F.col("data_type").isin(*TIMESTAMP_TYPES)
    is_date = F.col("data_type").isin(*DATE_TYPES)
    priority = F.when((is_ts | is_date) & F.col("column_default").isNotNull(), 3).when(is_ts, 2).when(is_date, 1)
    ranked = F.when(priority.isNotNull(), F.struct(priority.alias("p"), F.col("ordinal_position").alias("pos"), F.col("column_name").alias("name")))
    return cols.groupBy("table_schema", "table_name").agg(
        F.count_if(is_ts | is_date).alias("candidates"),
        F.max(ranked)["name"].alias("proposed"),
    )


def specs_from_listing(listing: DataFrame, default_schema: str = "public") -> DataFrame:
    """A spec list for every listed table: spec_id from 1 in (catalog, schema,
    table) order, database_name the catalog, table_name qualified as
    ``schema.table`` (bare for the default schema) and the proposed freshness
    column.

    No step gathers one schema into one task: tables are range-sorted, which
    splits a schema with many tables, and numbered inside each partition; the
    sorted rows are checkpointed so the numbers are fixed.  What is broadcast
    is one row per partition, with the number of tables before it.
    """
    cols = distinct_rows(
        listing, ["table_catalog", "table_schema", "table_name", "column_name", "ordinal_position", "data_type", "column_default"]
    )
    is_ts = F.col("data_type").isin(*TIMESTAMP_TYPES)
    is_date = F.col("data_type").isin(*DATE_TYPES)
    priority = F.when((is_ts | is_date) & F.col("column_default").isNotNull(), 3).when(is_ts, 2).when(is_date, 1)
    ranked = F.when(priority.isNotNull(), F.struct(priority.alias("p"), F.col("ordinal_position").alias("pos"), F.col("column_name").alias("name")))
    tables = cols.groupBy(*TABLE_KEY).agg(F.max(ranked)["name"].alias("timestamp_column"))
    shared_folder(listing.sparkSession)
    ordered = tables.orderBy(*TABLE_KEY).withColumn("_g", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("_g", 33)
    sizes = ordered.groupBy(partition.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_before"))
    return ordered.join(F.broadcast(before), partition == F.col("_p")).select(
        (F.col("_before") + F.col("_g") - F.shiftleft("_p", 33) + 1).cast("bigint").alias("spec_id"),
        F.col("table_catalog").alias("database_name"),
        F.when(F.col("table_schema") == default_schema, F.col("table_name"))
        .otherwise(F.concat_ws(".", "table_schema", "table_name"))
        .alias("table_name"),
        "timestamp_column",
    )


def search_index(listing: DataFrame) -> DataFrame:
    """One row per word and table whose table name or column names contain it.

    ``in_table_name`` tells whether the table name does; ``column_count`` counts the
    columns whose names do, each once.
    """
    names = distinct_rows(listing, COLUMN_KEY).select(
        *TABLE_KEY, name_words(F.col("table_name")).alias("table_words"), name_words(F.col("column_name")).alias("column_words"))
    words = names.select("*", F.explode(F.array_union("table_words", "column_words")).alias("word"))
    return words.groupBy("word", *TABLE_KEY).agg(
        F.bool_or(F.array_contains("table_words", F.col("word"))).alias("in_table_name"),
        F.count_if(F.array_contains("column_words", F.col("word"))).alias("column_count"))
