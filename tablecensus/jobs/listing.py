"""Jobs over a source database's column listing (table ``source_columns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecensus.jobs.common import tables
from tablecensus.operators import listing as ops
from tablecensus.sources.listing import read_listing

TABLE_DISCOVERY_SQL = """
SELECT table_catalog, table_schema, table_name,
       count(DISTINCT column_name) AS column_count,
       max(ordinal_position) AS max_position,
       count(DISTINCT CASE WHEN is_nullable = 'NO' THEN column_name END) AS not_null_columns
FROM source_columns
GROUP BY table_catalog, table_schema, table_name
"""

SCHEMA_SUMMARY_SQL = """
WITH widths AS (
  SELECT table_catalog, table_schema, table_name, count(DISTINCT column_name) AS width
  FROM source_columns GROUP BY table_catalog, table_schema, table_name)
SELECT table_catalog, table_schema, count(*) AS tables,
       CAST(sum(width) AS BIGINT) AS columns, CAST(max(width) AS BIGINT) AS widest
FROM widths GROUP BY table_catalog, table_schema
"""

TYPE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT table_schema, data_type, table_name, column_name FROM source_columns)
SELECT table_schema, data_type, count(*) AS columns, count(DISTINCT table_name) AS tables
FROM d GROUP BY table_schema, data_type
"""

IDENTIFIERS_NEEDING_QUOTES_SQL = """
WITH d AS (SELECT DISTINCT table_schema, table_name, column_name FROM source_columns),
f AS (
  SELECT *,
    NOT (regexp_full_match(table_name, '[a-z_][a-z0-9_]*')
         AND table_name NOT IN ('select', 'from', 'where', 'order', 'group', 'table', 'user')) AS table_bad,
    NOT (regexp_full_match(column_name, '[a-z_][a-z0-9_]*')
         AND column_name NOT IN ('select', 'from', 'where', 'order', 'group', 'table', 'user')) AS column_bad
  FROM d)
SELECT table_schema, table_name, column_name,
       CASE WHEN table_bad AND column_bad THEN 'both' WHEN table_bad THEN 'table' ELSE 'column' END AS which
FROM f WHERE table_bad OR column_bad
"""

SAME_NAME_TABLES_SQL = """
SELECT table_catalog, table_name, count(DISTINCT table_schema) AS schemas, min(table_schema) AS first_schema
FROM source_columns GROUP BY table_catalog, table_name
HAVING count(DISTINCT table_schema) >= 2
"""

COLUMN_NAME_SEARCH_SQL = """
SELECT DISTINCT table_schema, table_name, column_name, ordinal_position, data_type
FROM source_columns WHERE contains(lower(column_name), lower('email'))
"""

CATALOG_FROM_LISTING_SQL = """
WITH d AS (SELECT DISTINCT table_catalog, table_schema, table_name, ordinal_position, column_name, data_type
           FROM source_columns)
SELECT table_catalog, table_schema, table_name, table_schema || '.' || table_name AS qualified_name,
       list({'column_name': column_name, 'data_type': data_type}
            ORDER BY ordinal_position, column_name, data_type) AS columns
FROM d GROUP BY table_catalog, table_schema, table_name
"""

NATIVE_COLUMN_LISTING_SQL = """
SELECT DISTINCT table_name, ordinal_position, column_name, data_type,
       character_maximum_length, numeric_precision, numeric_scale
FROM source_columns WHERE table_schema = 'public'
ORDER BY table_name, ordinal_position
"""

COLUMN_LOOKUP_SQL = """
SELECT DISTINCT table_name, ordinal_position, column_name, data_type, is_nullable
FROM source_columns WHERE table_schema = 'public' AND table_name IN ('users', 'products')
"""

FRESHNESS_COLUMN_CANDIDATES_SQL = """
WITH d AS (SELECT DISTINCT table_catalog, table_schema, table_name, column_name, ordinal_position, data_type,
                  column_default FROM source_columns),
c AS (
  SELECT *,
    CASE WHEN data_type IN ('timestamp without time zone', 'timestamp with time zone', 'date')
              AND column_default IS NOT NULL THEN 3
         WHEN data_type IN ('timestamp without time zone', 'timestamp with time zone') THEN 2
         WHEN data_type = 'date' THEN 1 END AS p
  FROM d)
SELECT table_schema, table_name, count(p) AS candidates,
       arg_max(column_name, p * 1000000 + ordinal_position) FILTER (WHERE p IS NOT NULL) AS proposed
FROM c GROUP BY table_schema, table_name
"""


def _listing(spark: SparkSession, tables_dir: str, listing_table: str) -> DataFrame:
    return read_listing(tables(spark, tables_dir)(listing_table))


def table_discovery(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """Every table of the source database with its width, found from the listing."""
    return ops.discover_tables(_listing(spark, tables_dir, listing_table))


def schema_summary(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """Per schema: how many tables and columns, and the widest table's width."""
    return ops.summarise_schemas(_listing(spark, tables_dir, listing_table))


def type_distribution(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """Columns and tables per source data type in each schema."""
    return ops.type_distribution(_listing(spark, tables_dir, listing_table))


def identifiers_needing_quotes(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """Table and column names that must be quoted to be used in a query."""
    return ops.identifiers_needing_quotes(_listing(spark, tables_dir, listing_table))


def same_name_tables(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """Table names that exist in more than one schema."""
    return ops.same_name_tables(_listing(spark, tables_dir, listing_table))


def column_name_search(
    spark: SparkSession, tables_dir: str, term: str = "email", listing_table: str = "source_columns"
) -> DataFrame:
    """Columns whose name contains ``term``, ignoring case."""
    return ops.search_columns(_listing(spark, tables_dir, listing_table), term)


def catalog_from_listing(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """The column part of a catalog record for every listed table, without touching the tables."""
    return ops.catalog_columns(_listing(spark, tables_dir, listing_table))


def native_column_listing(
    spark: SparkSession, tables_dir: str, schema: str = "public", listing_table: str = "source_columns"
) -> DataFrame:
    """Every column of one schema in the source's own type names and declared order."""
    return ops.native_columns(_listing(spark, tables_dir, listing_table), schema)


def column_lookup(
    spark: SparkSession,
    tables_dir: str,
    schema: str = "public",
    table_names: tuple[str, ...] = ("users", "products"),
    listing_table: str = "source_columns",
) -> DataFrame:
    """The listed columns of named tables in one schema."""
    return ops.lookup_columns(_listing(spark, tables_dir, listing_table), schema, table_names)


def freshness_column_candidates(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """A proposed freshness column for every listed table."""
    return ops.freshness_candidates(_listing(spark, tables_dir, listing_table))


def catalog_specs_from_listing(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """A spec list for every listed table with its proposed freshness column, so
    catalog runs need no hand-written list."""
    return ops.specs_from_listing(_listing(spark, tables_dir, listing_table))


CATALOG_SPECS_FROM_LISTING_SQL = """
WITH d AS (SELECT DISTINCT table_catalog, table_schema, table_name, column_name, ordinal_position, data_type,
                  column_default FROM source_columns),
c AS (
  SELECT *,
    CASE WHEN data_type IN ('timestamp without time zone', 'timestamp with time zone', 'date')
              AND column_default IS NOT NULL THEN 3
         WHEN data_type IN ('timestamp without time zone', 'timestamp with time zone') THEN 2
         WHEN data_type = 'date' THEN 1 END AS p
  FROM d),
t AS (
  SELECT table_catalog, table_schema, table_name,
         arg_max(column_name, p * 1000000 + ordinal_position) FILTER (WHERE p IS NOT NULL) AS timestamp_column
  FROM c GROUP BY table_catalog, table_schema, table_name)
SELECT CAST(row_number() OVER (ORDER BY table_catalog, table_schema, table_name) AS BIGINT) AS spec_id,
       table_catalog AS database_name,
       CASE WHEN table_schema = 'public' THEN table_name ELSE table_schema || '.' || table_name END AS table_name,
       timestamp_column
FROM t
"""


def catalog_search_index(spark: SparkSession, tables_dir: str, listing_table: str = "source_columns") -> DataFrame:
    """The words of all table and column names with the tables they lead to, for a discovery tool's search."""
    return ops.search_index(_listing(spark, tables_dir, listing_table))


CATALOG_SEARCH_INDEX_SQL = r"""
WITH d AS (SELECT DISTINCT table_catalog, table_schema, table_name, column_name FROM source_columns),
names AS (
  SELECT table_catalog, table_schema, table_name, table_name AS name, NULL AS column_name FROM d
  UNION ALL SELECT table_catalog, table_schema, table_name, column_name, column_name FROM d),
words AS (
  SELECT table_catalog, table_schema, table_name, column_name,
         lower(unnest(regexp_extract_all(regexp_replace(name, '(\p{Ll})(\p{Lu})', '\1 \2', 'g'), '[\p{L}\p{M}\p{Nd}]+'))) AS word
  FROM names)
SELECT word, table_catalog, table_schema, table_name,
       bool_or(column_name IS NULL) AS in_table_name, count(DISTINCT column_name) AS column_count
FROM words GROUP BY word, table_catalog, table_schema, table_name
"""
