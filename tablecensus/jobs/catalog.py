"""Catalog jobs: which tables there are, their columns, sizes and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.functions.timefmt import iso_text
from tablecensus.jobs.common import DEFAULT_AS_OF, read_specs, tables
from tablecensus.model import TableSpec
from tablecensus.operators.profiling import profile
from tablecensus.operators.schema import schema_listing
from tablecensus.plans import catalog as plan
from tablecensus.sources.tables import ParquetFolder

# The shared tables of a folder, in catalog order, with their freshness columns.
SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)
SHARED_FRESHNESS = {"orders": "o_orderdate", "lineitem": "l_shipdate", "events": "ts"}


def catalog_shared_tables(
    spark: SparkSession, tables_dir: str, database_name: str = "testdata", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Which shared tables are there, how big is each, when was each last updated."""
    specs = [
        TableSpec(name, SHARED_FRESHNESS.get(name), database_name, pos)
        for pos, name in enumerate(SHARED_TABLES, start=1)
    ]
    cat = plan.build_catalog(spark, specs, tables(spark, tables_dir), as_of)
    return cat.withColumnRenamed("spec_id", "position").withColumn("position", F.col("position").cast("int"))


def catalog_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, specs_table: str = "table_specs") -> DataFrame:
    """One typed catalog record per spec of the folder's spec list."""
    return plan.build_catalog(spark, read_specs(spark, tables_dir, specs_table), tables(spark, tables_dir), as_of)


def row_counts(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> DataFrame:
    """Exact row count of every distinct table the spec list names."""
    specs = read_specs(spark, tables_dir, specs_table)
    return plan.row_counts(spark, [s.table_name for s in specs], tables(spark, tables_dir))


def table_freshness(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> DataFrame:
    """Latest value of each spec's freshness column, for specs whose column exists."""
    specs = read_specs(spark, tables_dir, specs_table)
    return plan.column_freshness(spark, specs, tables(spark, tables_dir))


def table_profile(
    spark: SparkSession, tables_dir: str, table_name: str = "users", timestamp_column: str = "created_at", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Row count and freshness of one table in a single scan."""
    return profile(tables(spark, tables_dir)(table_name), timestamp_column, as_of, table_name)


def freshness_fallbacks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, specs_table: str = "table_specs") -> DataFrame:
    """For every spec, whether freshness came from the data or fell back, and why."""
    specs = read_specs(spark, tables_dir, specs_table)
    return plan.freshness_report(spark, specs, tables(spark, tables_dir), as_of)


def _spec_schemas(spark: SparkSession, tables_dir: str, names: list[str]):
    folder = tables(spark, tables_dir)
    frames = plan.resolve_all(folder, list(dict.fromkeys(names)))
    return [(n, df.schema) for n, df in frames.items()]


def table_schemas(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> DataFrame:
    """Ordered column names and repr-style type names of every spec table, from schemas only."""
    names = [s.table_name for s in read_specs(spark, tables_dir, specs_table)]
    return schema_listing(spark, _spec_schemas(spark, tables_dir, names))


def type_name_styles(
    spark: SparkSession,
    tables_dir: str,
    table_names: tuple[str, ...] = ("users", "products", "source_columns", "staged_catalog", "table_specs"),
) -> DataFrame:
    """Each column's type name in repr style and SQL style, side by side."""
    return schema_listing(
        spark, _spec_schemas(spark, tables_dir, list(table_names)), {"repr_name": "repr", "sql_name": "sql"}
    )


def spec_check(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> DataFrame:
    """Check the spec list against the tables' schemas before a catalog run."""
    specs = read_specs(spark, tables_dir, specs_table)
    return plan.check_specs(spark, specs, tables(spark, tables_dir))


def catalog_listing(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, specs_table: str = "table_specs") -> DataFrame:
    """The catalog flattened: each table's facts beside each of its columns."""
    return plan.flatten(catalog_tables(spark, tables_dir, as_of, specs_table))


def iso_timestamp_text(
    spark: SparkSession, tables_dir: str, table_name: str = "users", column: str = "created_at"
) -> DataFrame:
    """Every distinct non-null value of a time column beside its ISO text."""
    df = ParquetFolder(spark, tables_dir)(table_name)
    field = df.schema[column]
    values = df.select(F.col(column)).where(F.col(column).isNotNull()).distinct()
    return values.select(F.col(column), iso_text(F.col(column), field.dataType).alias("iso_text"))


# Reference SQL over the folder's tables registered as views under their names.
# A catalog record needs each table's count, the maximum of each time column
# and the schema; the schema comes from information_schema with DuckDB's type
# names mapped to the repr and SQL styles.
_FOLDER_TABLES = ("users", "products", "source_columns", "staged_catalog", "table_specs") + SHARED_TABLES
_TIME_COLUMNS = (
    ("users", "created_at"),
    ("products", "last_modified"),
    ("staged_catalog", "staged_at"),
    ("orders", "o_orderdate"),
    ("lineitem", "l_shipdate"),
    ("events", "ts"),
)
_STAGED_COLUMNS_REPR = (
    "ArrayType(StructType([StructField(''column_name'', StringType(), True), "
    "StructField(''data_type'', StringType(), True)]), True)"
)
_REPR_CASE = f"""CASE data_type WHEN 'BIGINT' THEN 'LongType()' WHEN 'INTEGER' THEN 'IntegerType()'
  WHEN 'DOUBLE' THEN 'DoubleType()' WHEN 'VARCHAR' THEN 'StringType()' WHEN 'TIMESTAMP' THEN 'TimestampNTZType()'
  WHEN 'FLOAT[]' THEN 'ArrayType(FloatType(), True)'
  WHEN 'STRUCT(column_name VARCHAR, data_type VARCHAR)[]' THEN '{_STAGED_COLUMNS_REPR}' END"""
_SQL_CASE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
  WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'FLOAT[]' THEN 'array<float>'
  WHEN 'STRUCT(column_name VARCHAR, data_type VARCHAR)[]' THEN 'array<struct<column_name:string,data_type:string>>' END"""
_ISO = "regexp_replace(strftime({v}, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '')"

_CATALOG_CTES = (
    f"""
cols AS (
  SELECT table_name, list({{'column_name': column_name, 'data_type': {_REPR_CASE}}} ORDER BY ordinal_position) AS columns
  FROM information_schema.columns GROUP BY table_name),
counts AS ("""
    + "\n  UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _FOLDER_TABLES)
    + """),
maxima AS ("""
    + "\n  UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_ISO.format(v=f'max({c})')} AS m FROM {t}"
        for t, c in _TIME_COLUMNS
    )
    + """),
profiled AS (
  SELECT s.spec_id, s.database_name, s.table_name, s.timestamp_column, n.row_count, x.m, x.column_name AS found,
         cols.columns
  FROM table_specs s JOIN counts n ON n.table_name = s.table_name JOIN cols ON cols.table_name = s.table_name
  LEFT JOIN maxima x ON x.table_name = s.table_name AND x.column_name = s.timestamp_column)
"""
)

CATALOG_TABLES_SQL = (
    "WITH"
    + _CATALOG_CTES
    + """SELECT spec_id, database_name, table_name, row_count, coalesce(m, '2025-01-01T00:00:00') AS last_updated, columns
FROM profiled"""
)

CATALOG_LISTING_SQL = (
    "WITH"
    + _CATALOG_CTES
    + """, e AS (SELECT *, unnest(generate_series(1, len(columns))) AS pos FROM profiled)
SELECT spec_id, database_name, table_name, row_count, coalesce(m, '2025-01-01T00:00:00') AS last_updated,
       CAST(pos AS INTEGER) AS column_position, columns[pos].column_name AS column_name,
       columns[pos].data_type AS data_type
FROM e"""
)

ROW_COUNTS_SQL = (
    "WITH"
    + _CATALOG_CTES
    + "SELECT DISTINCT s.table_name, n.row_count FROM table_specs s JOIN counts n ON n.table_name = s.table_name"
)

TABLE_FRESHNESS_SQL = (
    "WITH" + _CATALOG_CTES + "SELECT spec_id, table_name, timestamp_column, m AS last_updated FROM profiled WHERE found IS NOT NULL"
)

FRESHNESS_FALLBACKS_SQL = (
    "WITH"
    + _CATALOG_CTES
    + """SELECT spec_id, table_name,
  CASE WHEN timestamp_column IS NULL THEN 'no_column' WHEN found IS NULL THEN 'missing_column'
       WHEN m IS NULL THEN 'no_values' ELSE 'data' END AS reason,
  coalesce(m, '2025-01-01T00:00:00') AS last_updated
FROM profiled"""
)

TABLE_PROFILE_SQL = f"""
SELECT 'users' AS table_name, count(*) AS row_count,
       coalesce({_ISO.format(v='max(created_at)')}, '2025-01-01T00:00:00') AS last_updated
FROM users"""

TABLE_SCHEMAS_SQL = f"""
SELECT c.table_name, CAST(ordinal_position AS INTEGER) AS column_position, column_name, {_REPR_CASE} AS data_type
FROM information_schema.columns c WHERE c.table_name IN (SELECT table_name FROM table_specs)"""

TYPE_NAME_STYLES_SQL = f"""
SELECT c.table_name, CAST(ordinal_position AS INTEGER) AS column_position, column_name,
       {_REPR_CASE} AS repr_name, {_SQL_CASE} AS sql_name
FROM information_schema.columns c
WHERE c.table_name IN ('users', 'products', 'source_columns', 'staged_catalog', 'table_specs')"""

CATALOG_SHARED_TABLES_SQL = (
    "WITH"
    + _CATALOG_CTES
    + ", shared AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{t}', {repr(SHARED_FRESHNESS.get(t)) if t in SHARED_FRESHNESS else 'NULL'})" for i, t in enumerate(SHARED_TABLES, 1))
    + """) v(position, table_name, timestamp_column))
SELECT CAST(s.position AS INTEGER) AS position, 'testdata' AS database_name, s.table_name, n.row_count,
       coalesce(x.m, '2025-01-01T00:00:00') AS last_updated, cols.columns
FROM shared s JOIN counts n ON n.table_name = s.table_name JOIN cols ON cols.table_name = s.table_name
LEFT JOIN maxima x ON x.table_name = s.table_name AND x.column_name = s.timestamp_column"""
)

ISO_TIMESTAMP_TEXT_SQL = f"""
SELECT DISTINCT created_at, {_ISO.format(v='created_at')} AS iso_text FROM users WHERE created_at IS NOT NULL"""


def catalog_staleness(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, specs_table: str = "table_specs") -> DataFrame:
    """How old each spec table's data is at ``as_of``, from the live tables."""
    specs = read_specs(spark, tables_dir, specs_table)
    return plan.staleness(spark, specs, tables(spark, tables_dir), as_of)


CATALOG_STALENESS_SQL = (
    "WITH"
    + _CATALOG_CTES
    + """SELECT spec_id, table_name, coalesce(m, '2025-01-01T00:00:00') AS last_updated, m IS NOT NULL AS from_data,
  CAST(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - CAST(m AS TIMESTAMP)) AS DOUBLE) / 3600000000.0 AS age_hours
FROM profiled"""
)

SPEC_CHECK_SQL = """
WITH cols AS (SELECT table_name, column_name, data_type FROM information_schema.columns)
SELECT s.spec_id, s.table_name,
  CASE WHEN s.table_name NOT IN (SELECT table_name FROM cols) THEN 'missing_table'
       WHEN s.timestamp_column IS NULL THEN 'no_column'
       WHEN NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = s.table_name AND c.column_name = s.timestamp_column)
         THEN CASE WHEN EXISTS (SELECT 1 FROM cols c WHERE c.table_name = s.table_name
                                AND lower(c.column_name) = lower(s.timestamp_column))
                   THEN 'case_mismatch' ELSE 'missing_column' END
       WHEN (SELECT max(c.data_type) FROM cols c WHERE c.table_name = s.table_name
             AND c.column_name = s.timestamp_column) IN ('TIMESTAMP', 'DATE', 'TIMESTAMP WITH TIME ZONE') THEN 'ok'
       ELSE 'not_temporal' END AS status,
  EXISTS (SELECT 1 FROM table_specs e WHERE e.spec_id < s.spec_id
          AND e.database_name IS NOT DISTINCT FROM s.database_name
          AND e.table_name IS NOT DISTINCT FROM s.table_name
          AND e.timestamp_column IS NOT DISTINCT FROM s.timestamp_column) AS repeated
FROM table_specs s"""
